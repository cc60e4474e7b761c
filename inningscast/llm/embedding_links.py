"""Near-duplicate embeddings by cosine similarity, without a list of pairs.

Vectors are scaled to length one and rotated, which evens out their
components, then cut into low-dimensional blocks. Two vectors within the
allowed squared distance are within a proportional share of it in at least
one block, so each block is searched under that share and the union of what
they find is checked exactly. Only vectors with equal labels meet. A label
with many vectors is cut into chunks and every pair of chunks is a task of
its own, so no task holds a whole label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.llm.common import components, spanning_edges, stored


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def near_pairs(x: np.ndarray, y: np.ndarray, threshold: float, blocks: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of pairs of unit vectors with a cosine of ``threshold`` or more."""
    turn = rotation(x.shape[1])
    a, b = (x @ turn).astype(np.float32), (y @ turn).astype(np.float32)
    edges = np.linspace(0, x.shape[1], min(blocks, x.shape[1]) + 1).astype(int)
    share = np.float32(2 * (1 - threshold) / (len(edges) - 1) + 1e-5)
    for at in range(0, len(a), 512):
        found = np.zeros((min(512, len(a) - at), len(b)), bool)
        for lo, hi in zip(edges, edges[1:]):
            p, q = a[at:at + 512, lo:hi], b[:, lo:hi]
            distance = (p * p).sum(1)[:, None] + (q * q).sum(1) - 2 * (p @ q.T)
            found |= distance <= share
        i, j = np.nonzero(found)
        good = np.einsum("ij,ij->i", x[at + i], y[j]) >= threshold
        yield at + i[good], j[good]


def similar_embeddings(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                       label_column: str = "label", threshold: float = 0.98, blocks: int = 8,
                       chunk: int = 4096) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors link when their labels are equal and not null and their cosine is
    at least ``threshold``. A vector that is null, empty, zero or holds a null
    or a non-finite number links with nothing; so does one of another length.
    ``component_id`` is the smallest id reachable and ``kept`` marks that
    vector. Ids should be unique: rows that share one also share their links.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"),
                          F.col(label_column).alias("label"))
    usable = rows.where("id is not null and label is not null and size(v) > 0 and "
                        "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(v, x -> x <> 0)")
    groups = usable.groupBy("label", F.size("v").alias("length")).agg(F.ceil(F.count("*") / chunk).cast("int").alias("chunks"))
    placed = (usable.withColumn("length", F.size("v")).join(groups, ["label", "length"])
              .withColumn("own", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("label", "length", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                      "own", "id", "v"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        x = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        x = x / np.abs(x).max(1, keepdims=True)
        x = x / np.sqrt((x * x).sum(1, keepdims=True))
        first, second = table["first"][0].as_py(), table["second"][0].as_py()
        own = table["own"].to_numpy()
        left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        tied: list[tuple[np.ndarray, np.ndarray]] = []
        for i, j in near_pairs(x[left], x[right], threshold, blocks) if len(left) and len(right) else ():
            i, j = left[i], right[j]
            i, j = i[i != j], j[i != j]
            links += np.bincount(i, minlength=len(ids))
            if first != second:
                links += np.bincount(j, minlength=len(ids))
            if len(i):
                tied.append(spanning_edges(ids[i], ids[j]))
        if tied:
            node, low = spanning_edges(*map(np.concatenate, zip(*tied)))
            order = np.searchsorted(node, ids).clip(max=max(len(node) - 1, 0))
            root = np.where(node[order] == ids, low[order], ids) if len(node) else ids
        there = links > 0
        return pa.table({"id": ids[there], "links": links[there], "root": root[there]})

    found = stored(placed.groupBy("label", "length", "first", "second").applyInArrow(compare, "id long, links long, root long"),
                   "embedding-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select("id", "root"), "id", "root")
    return (rows.select("id").join(counts, "id", "left").join(joined, F.col("id") == joined["node"], "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
