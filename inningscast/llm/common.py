"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inningscast.session import shared_dir

# ASCII white space, which is also where bytes.split() parts words.
WHITE_SPACE = b" \t\n\r\x0b\x0c"


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/inningscast/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs one read, not
    the steps before, and a table that is used twice is computed once.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_bytes(text: str | None) -> bytes:
    """UTF-8 of a text; null counts as empty."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def id_fold(column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def map_batches(df: DataFrame, function: Callable[[Iterator[dict[str, list]]], Iterator[dict]],
                schema: str, batch_mb: int = 16) -> DataFrame:
    """Run ``function`` over the rows of each partition as column lists.

    Batches are cut to about ``batch_mb`` of Arrow data, so that a partition
    of long texts does not turn into one huge list of Python strings.
    """
    target = StructType.fromDDL(schema)
    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lists() -> Iterator[dict[str, list]]:
            for batch in batches:
                pieces = max(1, min(batch.num_rows, batch.nbytes // (batch_mb << 20) + 1))
                step = -(-batch.num_rows // pieces) or 1
                for at in range(0, batch.num_rows, step):
                    yield batch.slice(at, step).to_pydict()

        for columns in function(lists()):
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                 for c, f in zip((columns[n] for n in arrow.names), arrow)], schema=arrow)

    return df.mapInArrow(run, target)


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links to one link per node, to the smallest node of its component."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = flat[:len(a)], flat[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, label[x], low)
        np.minimum.at(new, label[y], low)
        new = new[new]
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    away = label != np.arange(len(nodes))
    return nodes[away], nodes[label[away]]


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The connected component of every linked node: ``node``, ``component``
    (the smallest node reachable).

    Alternates two rewrites of the link list (every larger neighbour, then
    every smaller one, is tied to the smallest node around), which shortens
    all paths at once and ends after a number of steps that grows with the
    logarithm of the longest path. No step gathers a node's neighbours in one
    row. Links with a null end or to themselves are ignored.
    """
    kept = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .where("u is not null and v is not null and u <> v").distinct(), "components")
    if kept.isEmpty():
        return kept.select(F.col("u").alias("node"), F.col("v").alias("component"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before = state(kept)
    while True:
        both = kept.union(kept.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        kept = stored(large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                                    F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                      .select("e.*").where("u <> v").distinct(), "components")
        after = state(kept)
        if after == before:
            return kept.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = after
