"""Regression trees and forests on the 21 inputs, grown on binned values.

Rows are packed once into blocks of a byte per input. All trees grow level by
level: tasks add up the labels per node and bin, and others choose each node's
split from these sums, so the driver only sees one row of numbers per node.
Bootstrap weights and the nodes that rows have reached follow from the block
and the tree, so neither is stored.

An unpruned tree has about as many nodes as there are rows. Once a node of a
single tree has few rows, these go to one task, which grows the rest of that
branch. Branches stay in a table, and rows to be scored are sent to them.
"""

from __future__ import annotations

import json
import posixpath
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, StructField, StructType

from inningscast import config
from inningscast.session import job_dir, spread

# A binned tree comes closest to an unpruned one with leaves of one row, this
# depth and this many bins. The search below compares smaller settings.
TREE_DEPTH = 30
TREE_BINS = 256
FOREST_TREES = 100
FOREST_DEPTH = 10
FOREST_BINS = 64
SEED = 2024

# Nodes of a single tree with at most so many rows are finished by one task.
BRANCH_ROWS = 1 << 16
# Rows of a block, and those that one task adds up.
BLOCK_ROWS = 1 << 16
TASK_ROWS = 1 << 22
# Nodes whose splits are chosen together.
NODES_TOGETHER = 64
# Steps from the root in which all rows are asked together; their nodes are numbered up to 62.
STEPS_TOGETHER = 5
# Inputs with few bins are added up together if they have at most so many pairs of bins.
BINS_TOGETHER = 256
# Labels that are whole numbers up to this one are added up together with the number of rows.
LARGEST_TOGETHER = 1 << 12

TEAMS = ("bat_team", "bowl_team")
INPUTS = len(TEAMS) + len(config.NUMERIC_FEATURES)
LEVELS = len(config.REGULAR_TEAMS)

# A row goes to the second child if its bin is one of ``width`` from ``start`` on.
# ``child`` is the first of two children; a leaf is its own child.
NODE = np.dtype([("column", "u1"), ("start", "u1"), ("width", "u1"), ("depth", "u1"), ("child", "i4"), ("rows", "f8"), ("total", "f8"), ("gain", "f8")])
SPLIT = np.dtype([("column", "u1"), ("start", "u1"), ("width", "u1"), ("gain", "f8"), ("rows", "f8"), ("total", "f8"), ("right_rows", "f8"), ("right_total", "f8")])


def memory_mb(text: str) -> float:
    """Megabytes in a Spark memory setting such as ``4g`` or ``512m``."""
    text = text.strip().lower()
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    for suffix in ("kb", "mb", "gb", "tb"):
        if text.endswith(suffix):
            text = text[:-1]
    if text and text[-1] in units:
        return float(text[:-1]) * units[text[-1]]
    return float(text) / (1024 * 1024)


def feature_frame(df: DataFrame, keep=()) -> DataFrame:
    """The inputs and ``label``, for fitting and testing."""
    return df.select(*keep, *TEAMS, *config.NUMERIC_FEATURES, F.col(config.LABEL).cast("double").alias("label"))


def training_frame(df: DataFrame) -> DataFrame:
    """Feature frame for fitting, spread over the cores; callers persist it."""
    return spread(feature_frame(df))


def input_columns() -> list:
    """Each team's place in the vocabulary (one past it if unknown) and the numeric inputs."""
    levels = F.array(*map(F.lit, config.REGULAR_TEAMS))
    place = [F.coalesce(F.nullif(F.array_position(levels, F.col(c)), F.lit(0)), F.lit(LEVELS + 1)) - 1 for c in TEAMS]
    return [c.cast("double").alias(f"_input{i}") for i, c in enumerate([*place, *map(F.col, config.NUMERIC_FEATURES)])]


def cut_points(train: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Per numeric input, the values between bins: between all distinct values, or else at quantiles."""
    names = config.NUMERIC_FEATURES
    values = train.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("x")) for i, c in enumerate(names)]))).distinct()
    few = {r["i"] for r in values.groupBy("i").count().where(F.col("count") <= max_bins).collect()}
    found = {i: [] for i in few}
    for i, x in values.where(F.col("i").isin(list(few))).collect():
        found[i].append(x)
    cuts = {i: (np.sort(x)[1:] + np.sort(x)[:-1]) / 2 for i, x in found.items()}
    many = [i for i in range(len(names)) if i not in few]
    if many:
        at = [k / max_bins for k in range(1, max_bins)]
        row = train.agg(*[F.percentile_approx(F.col(names[i]).cast("double"), at, 100 * max_bins) for i in many]).first()
        cuts |= {i: np.unique(x or []) for i, x in zip(many, row)}
    return [cuts[i] for i in range(len(names))]


def binned(batch: pa.RecordBatch, cuts: list[np.ndarray]) -> np.ndarray:
    """A row of bytes for each row: its bin in every input."""
    inputs = [batch[f"_input{i}"].to_numpy(zero_copy_only=False) for i in range(INPUTS)]
    return np.stack([*inputs[:len(TEAMS)], *[np.searchsorted(c, x) for c, x in zip(cuts, inputs[len(TEAMS):])]], 1).astype(np.uint8)


def reached(nodes: np.ndarray, columns: np.ndarray, steps: int) -> np.ndarray:
    """The node that each row reaches from the first one in so many steps.

    ``columns`` has the bins of one input after the other. Near the root, a
    node's question is put to all rows at once, which takes less time than
    looking up the node and the input of every row.
    """
    n, top = columns.shape[1], min(steps, STEPS_TOGETHER)
    here, at = {0: np.ones(n, bool)}, np.zeros(n, np.uint8)
    for _ in range(top):
        below = {}
        for node, rows in here.items():
            column, start, width, _, child = nodes[node].item()[:5]
            if child == node or not width:
                below[child] = rows
                continue
            second = columns[column] - np.uint8(start) < np.uint8(width)
            second &= rows
            below[child], below[child + 1] = rows ^ second, second
        here = below
    for node, rows in here.items():
        at += rows.view(np.uint8) * np.uint8(node)
    at = at.astype(np.int64)
    if steps > top:
        question = nodes["start"] | nodes["width"].astype(np.int64) << 8 | nodes["column"].astype(np.int64) * n << 16 | nodes["child"].astype(np.int64) << 40
        flat, row, asked, place = columns.ravel(), np.arange(n), np.empty(n, np.int64), np.empty(n, np.uint8)
        for _ in range(steps - top):
            np.take(question, at, out=asked, mode="clip")
            np.right_shift(asked, 16, out=at)
            at &= (1 << 24) - 1
            at += row
            np.take(flat, at, out=place, mode="clip")
            place -= asked.astype(np.uint8)
            np.right_shift(asked, 40, out=at)
            asked >>= 8
            at += place < asked.astype(np.uint8)
    return at


def best_splits(tables: list[tuple[np.ndarray, ...]], n_nodes: int) -> np.ndarray:
    """The split of each node that lowers its squared error most; ``gain`` is zero if none does.

    ``tables`` has, for every input, the node, bin, number of rows and sum of
    labels of all bins that hold rows, in this order.
    """
    node, _, count, total = tables[0]
    best = np.zeros(n_nodes, SPLIT)
    rows, sums = np.bincount(node, count, n_nodes), np.bincount(node, total, n_nodes)
    best["rows"], best["total"] = rows, sums
    # Smaller gains are round-off.
    least = 1e-12 * sums ** 2 / np.maximum(rows, 1)
    for column, (node, place, count, total) in enumerate(tables):
        present, starts = np.unique(node, return_index=True)
        n, s = rows[node], sums[node]
        if column < len(TEAMS):
            right_n, right_s, start, width = count, total, place, np.ones(len(place), int)
        else:
            until_n, until_s, group = np.cumsum(count), np.cumsum(total), np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(node)]))
            right_n = n - until_n + (until_n - count)[starts][group]
            right_s, start, width = s - until_s + (until_s - total)[starts][group], place + 1, 255 - place
        left_n = n - right_n
        real = (right_n > 0) & (left_n > 0) & ((column >= len(TEAMS)) | (place < LEVELS))
        gain = np.where(real, right_s ** 2 / np.where(real, right_n, 1) + (s - right_s) ** 2 / np.where(real, left_n, 1) - s ** 2 / n, 0)
        top = np.maximum.reduceat(gain, starts)
        hits = np.flatnonzero(gain == np.repeat(top, np.diff(np.r_[starts, len(node)])))
        hits = hits[np.unique(node[hits], return_index=True)[1]]
        better = top > np.maximum(best["gain"], least)[present]
        at, hits = present[better], hits[better]
        for name, value in (("column", np.full(len(node), column)), ("start", start), ("width", width), ("gain", gain), ("right_rows", right_n), ("right_total", right_s)):
            best[name][at] = value[hits]
    return best


def root() -> np.ndarray:
    return np.zeros(1, NODE)


def extended(nodes: np.ndarray, at: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """``nodes`` with two children for each node in ``at`` that has a split."""
    nodes = nodes.copy()
    nodes["rows"][at], nodes["total"][at] = splits["rows"], splits["total"]
    at, splits = at[splits["gain"] > 0], splits[splits["gain"] > 0]
    for c in ("column", "start", "width", "gain"):
        nodes[c][at] = splits[c]
    nodes["child"][at] = len(nodes) + 2 * np.arange(len(at))
    new = np.zeros(2 * len(at), NODE)
    new["child"], new["depth"] = len(nodes) + np.arange(len(new)), np.repeat(nodes["depth"][at] + 1, 2)
    for c in ("rows", "total"):
        new[c][1::2] = splits[f"right_{c}"]
        new[c][::2] = splits[c] - splits[f"right_{c}"]
    return np.r_[nodes, new]


def grow_branch(bins: np.ndarray, label: np.ndarray, max_depth: int) -> np.ndarray:
    """The nodes of a whole tree on rows that fit in memory."""
    nodes, at, fresh = root(), np.zeros(len(bins), np.int64), 0
    while len(bins):
        tables, size = [], (len(nodes) - fresh) * 256
        for column in range(INPUTS):
            key = (at - fresh) * 256 + bins[:, column]
            if size <= 4 * len(key):
                count, total = np.bincount(key, minlength=size), np.bincount(key, label, size)
                key = np.flatnonzero(count)
                count, total = count[key], total[key]
            else:
                order = np.argsort(key, kind="stable")
                key, starts, count = np.unique(key[order], return_index=True, return_counts=True)
                total = np.add.reduceat(label[order], starts)
            tables.append((key // 256, key % 256, count, total))
        open_nodes = np.unique(at)
        splits = best_splits(tables, len(nodes) - fresh)[open_nodes - fresh]
        splits["gain"][nodes["depth"][open_nodes] >= max_depth] = 0
        fresh = len(nodes)
        nodes = extended(nodes, open_nodes, splits)
        at = nodes["child"][at] + ((bins[np.arange(len(bins)), nodes["column"][at]] - nodes["start"][at]) < nodes["width"][at])
        left = (at >= fresh) & (nodes["rows"][at] > 1) & (nodes["depth"][at] < max_depth)
        bins, label, at = bins[left], label[left], at[left]
    return nodes


def gains(nodes: np.ndarray) -> np.ndarray:
    """The gain of a tree's splits by each of the 21 inputs."""
    inner = nodes[nodes["gain"] > 0]
    column = inner["column"].astype(int)
    feature = np.where(column < len(TEAMS), column * LEVELS + inner["start"], column + len(TEAMS) * (LEVELS - 1))
    return np.bincount(feature, inner["gain"], len(config.feature_names())).astype(float)


@dataclass
class TreeModel:
    """One tree or the mean of several.

    ``branches`` is a table of the branches that were grown apart (of a single
    tree only), with the node ``at`` which each one takes the place of.
    """

    trees: list[np.ndarray]
    cuts: list[np.ndarray]
    branches: DataFrame | None = None
    column: str = "prediction"

    def setPredictionCol(self, column: str) -> TreeModel:
        model = copy(self)
        model.column = column
        return model

    def _of_branches(self, *columns):
        return self.branches.agg(*columns).first() if self.branches is not None else None

    @property
    def depth(self) -> int:
        found = self._of_branches(F.max("depth"))
        return max(*(int(t["depth"].max()) for t in self.trees), (found and found[0]) or 0, 0)

    @property
    def numNodes(self) -> int:
        found = self._of_branches(F.sum(F.col("size") - 1))
        return sum(map(len, self.trees)) + ((found and found[0]) or 0)

    @property
    def featureImportances(self) -> np.ndarray:
        """Each input's share of the gain, averaged over the trees."""
        found = [gains(t) for t in self.trees]
        if self.branches is not None:
            found[0] = found[0] + np.array([x or 0.0 for x in self._of_branches(*[F.sum(F.col("gains")[i]) for i in range(len(found[0]))])])
        shares = sum(g / g.sum() for g in found if g.sum() > 0) + np.zeros(len(found[0]))
        return shares / (shares.sum() or 1.0)

    @property
    def toDebugString(self) -> str:
        """All nodes as text, for trees that are small enough to read."""
        parts = [*enumerate(self.trees)]
        if self.branches is not None:
            parts += [(r["at"], np.frombuffer(r["nodes"], NODE)) for r in self.branches.orderBy("at").collect()]
        return "\n".join([f"{len(self.trees)} trees", *(f"{at}: {n}" for at, part in parts for n in part.tolist())])

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the predicted label."""
        trees, cuts, apart = self.trees, self.cuts, self.branches is not None

        def start(batches):
            for b in batches:
                bins, value, at = binned(b, cuts), np.zeros(b.num_rows), None
                by_column = np.ascontiguousarray(bins.T)
                for nodes in trees:
                    at = reached(nodes, by_column, int(nodes["depth"].max()))
                    value += nodes["total"][at] / nodes["rows"][at] / len(trees)
                columns = [b["_row"], pa.array(value)]
                if apart:
                    columns += [pa.array(at.astype(np.int32)), pa.array([x.tobytes() for x in bins], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["_row", "_value", "_at", "_bins"][:len(columns)])

        row = StructType([StructField("_row", rows.schema), StructField("_value", DoubleType())])
        inputs = rows.select(F.struct("*").alias("_row"), *input_columns())
        if not apart:
            return inputs.mapInArrow(start, row).select("_row.*", F.col("_value").alias(self.column))

        def finish(batches):
            held, nodes = None, None
            for b in batches:
                at, trees_here = b["_at"].to_numpy(), b["_nodes"]
                value = b["_value"].to_numpy(zero_copy_only=False).copy()
                edges = np.r_[0, np.flatnonzero(np.diff(at)) + 1, len(at)] if len(at) else [0]
                for low, high in zip(edges[:-1], edges[1:]):
                    key = at[low]
                    if trees_here[int(low)].is_valid:
                        held, nodes = key, np.frombuffer(trees_here[int(low)].as_py(), NODE)
                        low += 1
                    if held == key and low < high:
                        bins = np.frombuffer(b"".join(b["_bins"].slice(low, high - low).to_pylist()), np.uint8).reshape(-1, INPUTS)
                        last = reached(nodes, np.ascontiguousarray(bins.T), int(nodes["depth"].max()))
                        value[low:high] = nodes["total"][last] / nodes["rows"][last]
                scored = pa.RecordBatch.from_arrays([b["_row"], pa.array(value)], names=["_row", "_value"])
                yield scored.filter(b["_nodes"].is_null())

        asked = inputs.mapInArrow(start, StructType([*row, StructField("_at", IntegerType()), StructField("_bins", BinaryType())])).withColumn("_nodes", F.lit(None).cast("binary"))
        branches = self.branches.select(F.lit(None).cast(row["_row"].dataType).alias("_row"), F.lit(None).cast("double").alias("_value"),
                                        F.col("at").alias("_at"), F.lit(None).cast("binary").alias("_bins"), F.col("nodes").alias("_nodes"))
        # Each branch comes before the rows that it scores.
        together = asked.union(branches).repartition("_at").sortWithinPartitions("_at", F.col("_nodes").isNull())
        return together.mapInArrow(finish, row).select("_row.*", F.col("_value").alias(self.column))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model in a new folder."""
        cuts = json.dumps([c.tolist() for c in self.cuts])
        spark.createDataFrame([(i, t.tobytes(), cuts) for i, t in enumerate(self.trees)], "tree int, nodes binary, cuts string").coalesce(1).write.parquet(posixpath.join(path, "trees"))
        branches = self.branches if self.branches is not None else spark.createDataFrame([], BRANCH)
        branches.write.parquet(posixpath.join(path, "branches"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        rows = spark.read.parquet(posixpath.join(path, "trees")).orderBy("tree").collect()
        branches = spark.read.schema(BRANCH).parquet(posixpath.join(path, "branches"))
        return cls([np.frombuffer(r["nodes"], NODE) for r in rows], [np.array(c) for c in json.loads(rows[0]["cuts"])], None if branches.isEmpty() else branches)


BRANCH = "at int, depth int, size long, gains array<double>, nodes binary"


def packed_rows(train: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """Blocks of binned rows, one input after the other, and their labels, each with a number of its own."""
    def pack(batches):
        number, bins, labels = TaskContext.get().partitionId() << 32, [], []

        def block():
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([np.concatenate(bins).T.tobytes()], pa.binary()),
                                               pa.array([np.concatenate(labels).tobytes()], pa.binary())], names=["block", "bins", "label"])
        for b in batches:
            bins.append(binned(b, cuts))
            labels.append(b["label"].to_numpy())
            if sum(map(len, labels)) >= BLOCK_ROWS:
                yield block()
                number, bins, labels = number + 1, [], []
        if sum(map(len, labels)):
            yield block()

    return train.select(*input_columns(), "label").mapInArrow(pack, "block long, bins binary, label binary")


def unpacked(batch: pa.RecordBatch):
    for number, bins, label in zip(batch["block"].to_pylist(), batch["bins"], batch["label"]):
        yield number, np.frombuffer(bins.as_buffer(), np.uint8).reshape(INPUTS, -1), np.frombuffer(label.as_buffer())


# How often a row is drawn, for each of 65,536 equally likely cases: a Poisson variable of mean one.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def drawn_rows(seed: list[int], n_rows: int) -> np.ndarray:
    """How often a tree draws each row of a block."""
    cases = np.random.default_rng(seed).bit_generator.random_raw(-(-n_rows // 4)).astype("<u8", copy=False).view("<u2")[:n_rows]
    return DRAWS.take(cases)


def paired_inputs(sizes: list[int]) -> list[tuple[int, int | None]]:
    """All inputs, those with few bins in pairs."""
    found, order = [], sorted(range(len(sizes)), key=lambda i: sizes[i])
    while order:
        first = order.pop(0)
        found.append((first, order.pop(0) if order and sizes[first] * sizes[order[0]] <= BINS_TOGETHER else None))
    return found


def add_sums(sums: list[np.ndarray], together: list[tuple[int, int | None]], at: np.ndarray, keys: list[np.ndarray], label: np.ndarray,
             whole: bool, weight: np.ndarray | None) -> None:
    """Add a block's rows and labels to ``sums``, which has both per node and bin for each input.

    If all labels are ``whole`` numbers, one sum holds the rows in its upper
    bits and the labels in its lower ones, and no digit of either is lost.
    """
    shift = 2.0 ** 32
    whole = whole and len(label) * int(DRAWS[-1]) * LARGEST_TOGETHER < shift and len(label) * int(DRAWS[-1]) < 1 << 20
    values = [label + shift] if whole else [None, label]
    if weight is not None:
        weight = weight.astype(float)
        values = [weight if v is None else weight * v for v in values]
    for (i, j), key in zip(together, keys):
        shape = (sums[i].shape[1], sums[i].shape[2], 1 if j is None else sums[j].shape[2])
        cell = at * (shape[1] * shape[2]) + key
        found = [np.bincount(cell, v, shape[0] * shape[1] * shape[2]).reshape(shape) for v in values]
        if whole:
            rows = np.floor(found[0] / shift)
            found = [rows, found[0] - rows * shift]
        for k, f in enumerate(found):
            sums[i][k] += f.sum(2)
            if j is not None:
                sums[j][k] += f.sum(1)


def level_splits(packed: DataFrame, n_tasks: int, trees: list[np.ndarray], open_nodes: list[np.ndarray], sizes: list[int],
                 seed: int | None) -> list[np.ndarray]:
    """The best split of every open node. With a ``seed``, each tree draws its own rows."""
    spark = packed.sparkSession
    groups = min(len(trees), -(-2 * spark.sparkContext.defaultParallelism // n_tasks))
    together = paired_inputs(sizes)

    def add_up(batches):
        dealt = {}
        for b in batches:
            for group, (number, columns, label) in zip(b["group"].to_pylist(), unpacked(b)):
                keys = [columns[i] if j is None else columns[i] * np.uint8(sizes[j]) + columns[j] for i, j in together]
                whole = bool(((label >= 0) & (label <= LARGEST_TOGETHER) & (label == np.floor(label))).all())
                dealt.setdefault(group, []).append((number, columns, keys, label, whole))
        for tree, blocks in [(t, blocks) for group, blocks in dealt.items() for t in range(group, len(trees), groups)]:
            nodes, here = trees[tree], open_nodes[tree]
            if not len(here):
                continue
            slot = np.full(len(nodes), len(here))
            slot[here] = np.arange(len(here))
            sums, depth = [np.zeros((2, len(here) + 1, size)) for size in sizes], int(nodes["depth"].max())
            for number, columns, keys, label, whole in blocks:
                weight = drawn_rows([seed, tree, number], len(label)) if seed is not None else None
                add_sums(sums, together, slot[reached(nodes, columns, depth)], keys, label, whole, weight)
            for low in range(0, len(here), NODES_TOGETHER):
                high = min(len(here), low + NODES_TOGETHER)
                part = np.concatenate([s[:, low:high].ravel() for s in sums])
                yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([low], pa.int32()), pa.array([part.tobytes()], pa.binary())], names=["tree", "low", "sums"])

    def choose(key, table):
        total = sum(np.frombuffer(s.as_buffer()) for s in table["sums"])
        n_nodes, tables, start = len(total) // (2 * sum(sizes)), [], 0
        for size in sizes:
            count, label = total[start:start + 2 * n_nodes * size].reshape(2, -1)
            full = np.flatnonzero(count)
            tables.append((full // size, full % size, count[full], label[full]))
            start += 2 * n_nodes * size
        return pa.table({"tree": pa.array([key[0].as_py()], pa.int32()), "low": pa.array([key[1].as_py()], pa.int32()), "splits": pa.array([best_splits(tables, n_nodes).tobytes()], pa.binary())})

    # A union of single partitions would be a single one again.
    parts = reduce(DataFrame.union, [packed.coalesce(max(2, n_tasks)).withColumn("group", F.lit(g)) for g in range(groups)])
    rows = (parts.mapInArrow(add_up, "tree int, low int, sums binary").groupBy("tree", "low")
            .applyInArrow(choose, "tree int, low int, splits binary").collect())
    found = [[] for _ in trees]
    for r in sorted(rows, key=lambda r: (r["tree"], r["low"])):
        found[r["tree"]].append(np.frombuffer(r["splits"], SPLIT))
    return [np.concatenate(f) if f else np.zeros(0, SPLIT) for f in found]


def _fit(train: DataFrame, num_trees: int, max_depth: int, max_bins: int, seed: int | None, branch_rows: int) -> TreeModel:
    spark = train.sparkSession
    cuts = cut_points(train, max_bins)
    packed = packed_rows(train, cuts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_rows = packed.agg(F.sum(F.length("label"))).first()[0]
        if not n_rows:
            raise ValueError("no training rows")
        n_tasks = -(-n_rows // 8 // TASK_ROWS)
        sizes = [LEVELS + 1] * len(TEAMS) + [len(c) + 1 for c in cuts]
        trees, open_nodes = [root() for _ in range(num_trees)], [np.zeros(1, int) for _ in range(num_trees)]
        while any(map(len, open_nodes)):
            splits = level_splits(packed, n_tasks, trees, open_nodes, sizes, seed)
            for i, s in enumerate(splits):
                old = len(trees[i])
                trees[i] = extended(trees[i], open_nodes[i], s) if len(s) else trees[i]
                new = trees[i][old:]
                open_nodes[i] = old + np.flatnonzero((new["rows"] > max(1, branch_rows)) & (new["depth"] < max_depth))
        top = trees[0]
        apart = (top["gain"] == 0) & (top["rows"] > 1) & (top["rows"] <= branch_rows) & (top["depth"] < max_depth)
        if not apart.any():
            return TreeModel(trees, cuts)

        def deal(batches):
            for b in batches:
                for _, columns, label in unpacked(b):
                    at, bins = reached(top, columns, int(top["depth"].max())), np.ascontiguousarray(columns.T)
                    order = np.argsort(at, kind="stable")
                    order = order[apart[at[order]]]
                    nodes, starts = np.unique(at[order], return_index=True)
                    pieces = np.split(order, starts[1:]) if len(nodes) else []
                    yield pa.RecordBatch.from_arrays([pa.array(nodes.astype(np.int32)), pa.array([bins[p].tobytes() for p in pieces], pa.binary()),
                                                      pa.array([label[p].tobytes() for p in pieces], pa.binary())], names=["at", "bins", "label"])

        def finish(key, table):
            at = key[0].as_py()
            bins, label = (b"".join(table[c].to_pylist()) for c in ("bins", "label"))
            nodes = grow_branch(np.frombuffer(bins, np.uint8).reshape(-1, INPUTS), np.frombuffer(label), max_depth - int(top["depth"][at]))
            return pa.table({"at": pa.array([at], pa.int32()), "depth": pa.array([int(nodes["depth"].max()) + int(top["depth"][at])], pa.int32()), "size": [len(nodes)],
                             "gains": [gains(nodes).tolist()], "nodes": pa.array([nodes.tobytes()], pa.binary())})

        path = job_dir(spark, "tree_branches")
        packed.mapInArrow(deal, "at int, bins binary, label binary").groupBy("at").applyInArrow(finish, BRANCH).write.parquet(path)
        return TreeModel(trees, cuts, spark.read.schema(BRANCH).parquet(path))
    finally:
        packed.unpersist()


def fit_tree(train: DataFrame, max_depth: int | None = None, max_bins: int | None = None) -> TreeModel:
    """Squared-error tree; depth and bins default to TREE_DEPTH and TREE_BINS."""
    return _fit(train, 1, max_depth or TREE_DEPTH, max_bins or TREE_BINS, None, BRANCH_ROWS)


def fit_forest(train: DataFrame, num_trees: int | None = None, max_depth: int | None = None,
               max_bins: int | None = None, seed: int = SEED) -> TreeModel:
    """Bootstrapped trees that try every input at each split."""
    return _fit(train, num_trees or FOREST_TREES, max_depth or FOREST_DEPTH, max_bins or FOREST_BINS, seed, 0)


def fit_grid(train: DataFrame, settings: list[tuple[int, int]], parallelism: int = 4) -> list[tuple[int, int, TreeModel]]:
    """Fit one tree per (depth, bins) setting, several at a time.

    Each fit is a series of Spark jobs; running fits from a few driver
    threads lets the cluster work on several at once.
    """
    def one(setting):
        depth, bins = setting
        return depth, bins, fit_tree(train, depth, bins)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(one, settings))
