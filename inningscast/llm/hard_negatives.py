"""Hard negatives: for an anchor and each of its nearest rows of the same
label, the rows of other labels that score nearly as high.

The scores of an anchor's positives are upper limits, and cut its scores into
slots that do not overlap. Every task keeps the best few rows of each slot, and
so does the merge of the tasks. All rows up to a limit lie in its slot and the
ones below, so one descending list of the slots answers every window.

Anchors and rows are dealt into blocks. Each pair of blocks is a task of its
own, which returns a few rows for each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inningscast.llm.common import stored

ANCHORS, ROWS = 4096, 8192


def vectors_of(table: pa.Table) -> np.ndarray:
    return table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors; beyond 64 bits, the nearest 64-bit number."""
    if a.shape[1] * float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) < 1 << 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    exact = a.astype(object) @ b.astype(object).T
    return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def leaders(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group; of equal ones, those with the smallest ids."""
    order = np.lexsort((ids, -score, group))
    first = np.r_[True, np.diff(group[order]) != 0] if len(order) else np.zeros(0, bool)
    starts = np.flatnonzero(first)
    return order[np.arange(len(order)) - starts[np.cumsum(first) - 1] < k]


def lower_limit(score, percent: int):
    """The smallest whole number that is at least ``percent`` % of ``score``, which is not negative."""
    return score // 100 * percent + -(-(score % 100 * percent) // 100)


def by_block(anchors: DataFrame, rows: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` to every pair of a block of anchors and a block of rows with vectors of one length."""
    n_anchors, n_rows = anchors.count(), rows.count()
    blocks = {"_a": -(-n_anchors // ANCHORS), "_r": -(-n_rows // ROWS)}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.toDF(*df.columns).withColumns({"_length": F.size("v"), own: F.pmod("row", F.lit(max(1, blocks[own]))).cast("int"),
                               other: F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks[other]) - 1)))}).groupBy("_length", "_a", "_r")

    return dealt(anchors, "_a", "_r").cogroup(dealt(rows, "_r", "_a")).applyInArrow(function, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` holds whole numbers (``array<bigint>``) and scores are inner
    products; of equal scores, the smaller id comes first. An anchor's
    positives are its best rows of the same label, and a positive's negatives
    are the best rows of other labels from ``percent`` % of its score up to its
    score. Rows with a null id, label, vector or component take no part, and
    vectors of different lengths never meet. Ids should be unique: a row is not
    its own positive, but another row with its id can be.
    """
    rows = stored(vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("v"),
                                 F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.monotonically_increasing_id().alias("row"))
                  .where("id is not null and label is not null and size(v) > 0 and forall(v, x -> x is not null)"), "hard-negatives")
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            a, b, labels = vectors_of(left), vectors_of(right), right["label"].combine_chunks().dictionary_encode()
            ids, rows_a, rows_b = right["id"].to_numpy(), left["row"].to_numpy(), right["row"].to_numpy()
            code = labels.indices.to_numpy()
            own = pa.compute.index_in(left["label"], labels.dictionary).to_pylist()
            order = np.argsort(code, kind="stable")
            starts = np.searchsorted(code[order], np.arange(len(labels.dictionary) + 1))
            members: dict[int, list[int]] = {}
            for i, label in enumerate(own):
                if label is not None:
                    members.setdefault(label, []).append(i)
            for label, group in members.items():
                same = order[starts[label]:starts[label + 1]]
                for at in range(0, len(group), 256):
                    i = np.array(group[at:at + 256])
                    score = products(a[i], b[same])
                    p, q = np.nonzero(rows_a[i][:, None] != rows_b[same])
                    best = leaders(p, score[p, q], ids[same][q], positives)
                    found.append((rows_a[i][p[best]], ids[same][q[best]], score[p[best], q[best]]))
        row, one, score = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return pa.table({"row": row, "id": one, "score": score})

    def rank(df: DataFrame, k: int, *key: str) -> DataFrame:
        """The best ``k`` of each key; Spark keeps as many in each task before the shuffle."""
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "id")
        return df.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k)

    chosen = stored(rank(by_block(anchors, rows, nearest, "row long, id long, score long"), positives, "row"), "hard-negatives")
    limits = chosen.groupBy("row").agg(F.sort_array(F.collect_list("score"), False).alias("limits"))

    def in_slots(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            a, b, ids, own = vectors_of(left), vectors_of(right), right["id"].to_numpy(), left["row"].to_numpy()
            both = pa.chunked_array([*left["label"].chunks, *right["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
            x, y = both[:len(a)], both[len(a):]
            limit = np.full((len(a), positives), -1)  # no slot ends below zero
            for i, scores in enumerate(left["limits"].to_pylist()):
                limit[i, :len(scores)] = scores
            least = lower_limit(np.where(limit >= 0, limit, limit.max(1, keepdims=True)).min(1), percent)
            for at in range(0, len(a), 128):
                i = slice(at, at + 128)
                score = products(a[i], b)
                p, q = np.nonzero((score <= limit[i, :1]) & (score >= np.maximum(least[i], 0)[:, None]) & (x[i, None] != y))
                value = score[p, q]
                slot = (limit[i][p] >= value[:, None]).sum(1)
                best = leaders(p * (positives + 1) + slot, value, ids[q], negatives)
                found.append((own[i][p[best]], slot[best], ids[q[best]], value[best]))
        row, slot, one, score = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 4
        return pa.table({"row": row, "slot": slot, "id": one, "score": score})

    slots = rank(by_block(anchors.join(limits, "row"), rows, in_slots, "row long, slot long, id long, score long"), negatives, "row", "slot")
    falling = slots.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("slot", (-F.col("score")).alias("minus"), "id"))).alias("falling"))
    least = F.expr(f"score div 100 * {percent} + ceil(score % 100 * {percent} / 100)")
    window = F.filter(F.slice(F.filter("falling", lambda x: x["slot"] >= F.col("nth")), 1, negatives), lambda x: -x["minus"] >= least)
    return (chosen.where("score >= 0").join(falling, "row").join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
            .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.posexplode(window).alias("at", "n"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias("negative_id"),
                    "positive_score", (-F.col("n.minus")).alias("negative_score")))
