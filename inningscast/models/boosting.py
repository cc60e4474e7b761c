"""AdaBoost.R2 (Drucker, 1997) with weighted least-squares members.

The training rows are packed once into blocks that are kept in memory, sorted by
their pair of teams, so that only the numbers are stored per row. A round is two
passes over them: one for the weighted sums that the fit needs, one for the
largest absolute error and the weighted mean loss. Both are a few products of
small matrices per block.
Every ten rounds the rows' weights are kept with them, so that a pass only
evaluates the members since then, however many there are. Tasks' sums are added
up by Spark; the driver sees one matrix of a few hundred numbers and the
members' coefficients.

Members are fitted on weights rather than on weighted resamples, so the
result is deterministic.

Prediction is the weighted median of the members' predictions: the smallest
member prediction whose cumulative member weight reaches half of the total.
It is always one member's value.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast import config
from inningscast.models.linear import LinearScoreModel, NormalEquations, team_blocks
from inningscast.session import spread


# Residuals below this fraction of the label scale count as an exact fit.
EXACT_FIT_TOLERANCE = 1e-9
# After so many rounds, the weights are stored with the rows.
ROUNDS_UNTIL_STORED = 10
# Rows of a block, so few that its numbers stay in the cache of a core.
BLOCK_ROWS = 1 << 13


@dataclass(frozen=True)
class Member:
    round: int
    avg_loss: float
    member_weight: float
    model: LinearScoreModel


def packed_rows(train: DataFrame, numeric, label: str) -> DataFrame:
    """Blocks of rows sorted by their pair of teams: how many rows each pair has, the numeric inputs and the label, and the logarithms of the weights."""
    places = [F.coalesce(F.array_position(F.array(*map(F.lit, b.free_levels)), F.col(b.column)), F.lit(0)) for b in team_blocks()]
    pair, n_pairs = places[0], len(team_pairs())
    for place, b in zip(places[1:], team_blocks()[1:]):
        pair = pair * (len(b.free_levels) + 1) + place
    numbers = [F.col(c).cast("double").alias(f"_number{i}") for i, c in enumerate([*numeric, label])]
    n_numbers = len(numbers)

    def packed(read):
        pairs = np.concatenate([b["_pair"].to_numpy() for b in read])
        order = np.argsort(pairs, kind="stable")
        values = [np.concatenate([b[f"_number{i}"].to_numpy() for b in read])[order] for i in range(n_numbers)]
        return block(np.bincount(pairs, minlength=n_pairs).tobytes(), [small(v).tobytes() for v in values], bytes(8 * len(pairs)))

    def pack(batches):
        read = []
        for batch in batches:
            read.append(batch)
            if sum(b.num_rows for b in read) >= BLOCK_ROWS:
                yield packed(read)
                read = []
        if sum(b.num_rows for b in read):
            yield packed(read)

    return spread(train.select(pair.cast("int").alias("_pair"), *numbers)).mapInArrow(pack, BLOCK)


BLOCK = "pairs binary, numbers array<binary>, weights binary"


def team_pairs() -> np.ndarray:
    """For every pair of teams, which free levels of both it has."""
    levels = [np.eye(len(b.free_levels) + 1)[:, 1:] for b in team_blocks()]
    places = np.indices([len(x) for x in levels]).reshape(len(levels), -1)
    return np.concatenate([x[p] for x, p in zip(levels, places)], 1)


def small(values: np.ndarray) -> np.ndarray:
    """Whole numbers in one or two bytes if they fit, and all others as they are."""
    for kind in (np.uint8, np.uint16):
        if ((values >= 0) & (values <= np.iinfo(kind).max) & (values == np.floor(values))).all():
            return values.astype(kind)
    return values


def block(pairs: bytes, numbers: list[bytes], weights: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([pairs], pa.binary()), pa.array([numbers], pa.list_(pa.binary())), pa.array([weights], pa.binary())],
                                      names=["pairs", "numbers", "weights"])


def unpacked(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of rows of each pair of teams; a one, the numeric inputs and the label of each row; and the logarithms of the weights."""
    pairs, logs = np.frombuffer(batch["pairs"][i].as_buffer(), np.int64), np.frombuffer(batch["weights"][i].as_buffer())
    columns = [x.as_buffer() for x in batch["numbers"][i]]
    rows = np.ones((1 + len(columns), len(logs)))
    for row, column in zip(rows[1:], columns):
        row[:] = np.frombuffer(column, {1: np.uint8, 2: np.uint16, 8: np.float64}[column.size // len(logs)])
    return pairs, rows, logs


def summed(packed: DataFrame, function: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sum and the maximum, over all blocks, of each number that ``function`` returns for one."""
    def run(batches):
        total = most = None
        for batch in batches:
            for i in range(batch.num_rows):
                found = function(*unpacked(batch, i))
                total, most = (found, found) if total is None else (total + found, np.maximum(most, found))
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total), pa.array(most)], names=["i", "total", "most"])

    rows = packed.mapInArrow(run, "i long, total double, most double").groupBy("i").agg(F.sum("total"), F.max("most")).collect()
    _, total, most = map(np.array, zip(*sorted(rows))) if rows else (np.zeros(0),) * 3
    return total, most


def fit_adaboost(train: DataFrame, max_rounds: int = 100, label: str = config.LABEL,
                 numeric=config.NUMERIC_FEATURES) -> list[Member]:
    """Boost least squares with linear loss and learning rate 1.

    ``train`` needs bat_team and bowl_team (regular teams), the numeric inputs
    and the label, with no nulls.
    """
    blocks, numeric, teams = team_blocks(), tuple(numeric), team_pairs()
    n_pairs, width = len(teams), len(numeric) + 2
    packed = packed_rows(train, numeric, label).persist(StorageLevel.MEMORY_AND_DISK)
    members: list[Member] = []
    # Per member since the weights were stored: what turns a pair of teams and a row's numbers into its error, and the log of beta by the largest error.
    of_pairs, of_numbers, betas = np.zeros((0, n_pairs)), np.zeros((0, width)), np.zeros(0)
    shift = 0.0  # keeps the mean weight near one

    def log_weights(pairs: np.ndarray, rows: np.ndarray, logs: np.ndarray) -> np.ndarray:
        if not len(betas):
            return logs - shift
        errors = of_numbers @ rows
        errors += np.repeat(of_pairs, pairs, 1)
        return logs - betas @ np.abs(errors, out=errors) - shift

    def products(pairs: np.ndarray, rows: np.ndarray, logs: np.ndarray) -> np.ndarray:
        weighted, there = rows * np.exp(log_weights(pairs, rows, logs)), np.flatnonzero(pairs)
        by_pair = np.zeros((width, n_pairs))
        by_pair[:, there] = np.add.reduceat(weighted, (np.cumsum(pairs) - pairs)[there], 1)
        return np.r_[len(logs), (weighted @ rows.T).ravel(), by_pair.ravel()]

    def with_weights(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield block(batch["pairs"][i].as_py(), batch["numbers"][i].as_py(), log_weights(*unpacked(batch, i)).tobytes())

    try:
        while len(members) < max_rounds:
            sums, _ = summed(packed, products)
            if not len(sums):
                raise ValueError("no training rows")
            moments, by_pair = sums[1:1 + width ** 2].reshape(width, width), sums[1 + width ** 2:].reshape(width, n_pairs)
            by_team = by_pair @ teams
            inputs = np.block([[(teams.T * by_pair[0]) @ teams, by_team[1:-1].T], [by_team[1:-1], moments[1:-1, 1:-1]]])
            equations = NormalEquations(blocks, numeric, n=moments[0, 0], rows=int(sums[0]), sx=np.r_[by_team[0], moments[0, 1:-1]], sxx=inputs,
                                        sxy=np.r_[by_team[-1], moments[1:-1, -1]], sy=moments[0, -1], syy=moments[-1, -1])
            model = equations.solve()
            effects = np.array([e for b, effects in zip(blocks, model.effects) for e in effects[len(b.levels) - len(b.free_levels):]])
            of_pair, of_number = -teams @ effects, -np.array([model.intercept, *model.slopes, -1.0])

            def errors(pairs: np.ndarray, rows: np.ndarray, logs: np.ndarray) -> np.ndarray:
                error, w = np.abs(of_number @ rows + np.repeat(of_pair, pairs)), np.exp(log_weights(pairs, rows, logs))
                return np.array([error.max(), w @ error, w.sum(), np.abs(rows[-1]).max()])

            (_, weighted, weight, _), (most, _, _, scale) = summed(packed, errors)
            # An exact fit leaves only round-off in the residuals.
            if most <= EXACT_FIT_TOLERANCE * scale:
                members.append(Member(len(members) + 1, 0.0, 1.0, model))
                break
            loss = float(weighted / (most * weight))
            if loss >= 0.5:
                if not members:
                    members.append(Member(1, loss, 1.0, model))
                break
            beta = math.log(loss / (1.0 - loss))
            members.append(Member(len(members) + 1, loss, -beta, model))
            of_pairs, of_numbers, betas = np.r_[of_pairs, [of_pair]], np.r_[of_numbers, [of_number]], np.r_[betas, beta / most]
            # The next weights are at least beta times these and at most as large. That all get this factor is left out.
            shift += math.log(weight / equations.rows) - beta / 2
            if len(betas) == ROUNDS_UNTIL_STORED:
                before, packed = packed, packed.mapInArrow(with_weights, BLOCK).persist(StorageLevel.MEMORY_AND_DISK)
                packed.count()
                before.unpersist()
                of_pairs, of_numbers, betas, shift = np.zeros((0, n_pairs)), np.zeros((0, width)), np.zeros(0), 0.0
    finally:
        packed.unpersist()
    return members


def medians(predictions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row, the smallest prediction whose cumulative weight reaches half the total."""
    order = predictions.argsort(1)
    middle = (weights[order].cumsum(1) >= 0.5 * weights.sum()).argmax(1)
    rows = np.arange(len(order))
    return predictions[rows, order[rows, middle]]


def weighted_median(predictions: Column, weights: list[float]) -> Column:
    """``medians`` of an array column with a prediction for each weight."""
    w = np.array(weights, float)

    @F.arrow_udf("double")
    def found(rows: pa.Array) -> pa.Array:
        return pa.array(medians(rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(w)), w))

    return found(predictions)


def ensemble_prediction(members: list[Member]) -> Column:
    """The boosted ensemble's prediction: the weighted median of its members.

    It is null where an input is missing or a team unknown.
    """
    blocks, numeric = members[0].model.blocks, members[0].model.numeric
    weights, intercepts = np.array([m.member_weight for m in members]), np.array([m.model.intercept for m in members])
    effects, slopes = [np.array(e).T for e in zip(*(m.model.effects for m in members))], np.array([m.model.slopes for m in members]).T
    places = [F.coalesce(F.array_position(F.array(*map(F.lit, b.levels)), F.col(b.column)), F.lit(0)) for b in blocks]
    numbers = [F.col(c).cast("double") for c in numeric]

    @F.arrow_udf("double")
    def predict(rows: pa.Array) -> pa.Array:
        inputs = [rows.field(i).to_numpy(zero_copy_only=False) for i in range(rows.type.num_fields)]
        found = np.stack(inputs[len(effects):], 1) @ slopes + intercepts
        for place, effect in zip(inputs, effects):
            found += effect[place - 1]
        return pa.array(medians(found, weights))

    known = reduce(Column.__and__, [*(p > 0 for p in places), *(n.isNotNull() for n in numbers)])
    return F.when(known, predict(F.struct(*[c.alias(f"_{i}") for i, c in enumerate([*places, *numbers])])))


def rounds_frame(spark: SparkSession, members: list[Member]) -> DataFrame:
    """One row per kept round: its number, weighted mean loss and member weight."""
    return spark.createDataFrame([(m.round, m.avg_loss, m.member_weight) for m in members],
                                 "round int, avg_loss double, member_weight double")


def save_members(spark: SparkSession, members: list[Member], path: str) -> None:
    """Store members and their weights, one row per kept round."""
    rows = [(m.round, m.avg_loss, m.member_weight, m.model.to_json()) for m in members]
    (spark.createDataFrame(rows, "round int, avg_loss double, member_weight double, model string")
     .coalesce(1).write.mode("overwrite").parquet(path))


def load_members(spark: SparkSession, path: str) -> list[Member]:
    """Members saved by ``save_members``, in round order."""
    rows = spark.read.parquet(path).orderBy("round").collect()
    return [Member(r["round"], r["avg_loss"], r["member_weight"], LinearScoreModel.from_json(r["model"]))
            for r in rows]


def members_json(members: list[Member]) -> str:
    """Members as JSON text, for logging or storing outside Spark."""
    return json.dumps([[m.round, m.avg_loss, m.member_weight, m.model.to_json()] for m in members])
