"""Ridge regression with one indicator per level of two crossed columns.

Batsmen and bowlers can be far too many for one machine's equations, and they
meet each other, so neither column can be averaged away alone. The levels of
the first column are eliminated exactly: whatever the others' effects are, the
best effect of a level follows from the sums over its rows. The equations left
for the second column are solved by conjugate gradients in Spark, for all other
inputs and the label at once. Spark only ever handles how often two levels
meet and one short array per level; the driver gets sums of products of the
other inputs, and solves a system with 22 unknowns. The effects stay in tables
that are joined when rows are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast import config
from inningscast.models.linear import LinearScoreModel, equations, team_blocks


@dataclass(frozen=True)
class CrossedModel:
    """``base`` predicts without the two columns; ``effects`` maps each column
    to its table (column, ``effect``), and ``levels`` counts their rows."""

    base: LinearScoreModel
    effects: dict[str, DataFrame]
    levels: int

    def score(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """``rows`` with a prediction; a null or unseen level adds nothing."""
        total = self.base.prediction()
        for i, (column, effects) in enumerate(self.effects.items()):
            rows = rows.join(effects.withColumnRenamed("effect", f"_effect{i}"), column, "left")
            total = total + F.coalesce(f"_effect{i}", F.lit(0.0))
        return rows.withColumn(name, total).drop(*[f"_effect{i}" for i in range(len(self.effects))])


def _vector_sums(size: int, term: str):
    """An array of ``size`` sums; ``term`` is SQL with ``{k}`` for the position."""
    return F.expr(f"array({', '.join(f'sum({term.format(k=k)})' for k in range(size))})")


def _matrix_sum(table: DataFrame, products: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """The sum over all rows of a matrix that ``products`` makes of a batch of them."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [products(b) for b in batches if len(b)]
        if found:
            total = np.sum(found, axis=0)
            yield pd.DataFrame({"shape": [list(total.shape)], "total": [total.ravel()]})

    parts = table.mapInPandas(sums, "shape array<int>, total array<double>").collect()
    return np.sum([np.reshape(p["total"], p["shape"]) for p in parts], axis=0) if parts else np.zeros(())


def _rows(column: pd.Series) -> np.ndarray:
    return np.vstack(column.to_numpy())


def fit_crossed(train: DataFrame, columns: tuple[str, str], path: str, penalty: float = 1.0,
                numeric=config.NUMERIC_FEATURES, label: str = config.LABEL,
                tolerance: float = 1e-10, max_steps: int = 1000) -> CrossedModel:
    """Minimise squared error plus ``penalty`` (above 0) times the sum of squared
    coefficients, intercept left out.

    Inputs are the 21 of the linear model and one indicator per non-null level
    of each of the two ``columns``. Tables are written below ``path``. The
    steps end once every residual is below ``tolerance`` times its first value;
    a fit that needs more than ``max_steps`` raises an error.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be above 0")
    spark = train.sparkSession
    blocks = tuple(replace(b, drop_first=False) for b in team_blocks())
    eq = equations(train, blocks, numeric, label)
    if not eq.n:
        raise ValueError("no training rows")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.schema(table.schema).parquet(f"{path}/{name}")

    # Sums of (1, inputs, label) per pair of levels, from one pass over the rows.
    inputs = ["1.0D", *[f"IF({b.column} = '{level}', 1.0D, 0.0D)" for b in blocks for level in b.levels],
              *[f"CAST({c} AS DOUBLE)" for c in (*numeric, label)]]
    size = len(inputs)
    first, second = columns
    cells = stored(train.groupBy(F.col(first).alias("a"), F.col(second).alias("b"))
                   .agg(F.expr(f"array({', '.join(f'sum({x})' for x in inputs)})").alias("sums")), "cells")
    a_side = stored(cells.where("a IS NOT NULL").groupBy("a").agg(_vector_sums(size, "sums[{k}]").alias("sums")), "first")
    # A pair's number of rows, and its share in the penalised rows of the first level.
    meets = stored(cells.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b", F.expr("sums[0]").alias("n"))
                   .join(a_side.select("a", (F.expr("sums[0]") + penalty).alias("rows")), "a")
                   .select("a", "b", "n", (F.col("n") / F.col("rows")).alias("share")), "meets")

    def passed_on(by_first: DataFrame, vector: str) -> DataFrame:
        """What the first column's levels, at their best effects, explain of each second level's sums."""
        return (meets.join(by_first, "a").groupBy("b")
                .agg(_vector_sums(size, f"share * {vector}[{{k}}]").alias("through")))

    zeros = F.array_repeat(F.lit(0.0), size)
    state = (cells.where("b IS NOT NULL").groupBy("b").agg(_vector_sums(size, "sums[{k}]").alias("sums"))
             .join(passed_on(a_side, "sums"), "b", "left")
             .select("b", F.expr("sums[0]").alias("n"), F.zip_with("sums", F.coalesce("through", zeros), lambda s, t: s - t).alias("left")))
    state = stored(state.select("b", "n", F.col("left").alias("target"), zeros.alias("found"), "left",
                                F.transform("left", lambda x: x / (F.col("n") + penalty)).alias("way")), "step0")
    schema = state.schema

    def products(batch: pd.DataFrame) -> np.ndarray:
        rows = batch["n"].to_numpy()[:, None] + penalty
        left, way = _rows(batch["left"]), _rows(batch["way"])
        change = rows * way - _rows(batch["through"])
        return np.array([(left * left / rows).sum(0), (way * change).sum(0), (left * change / rows).sum(0), (change * change / rows).sum(0)])

    start = None
    for step in range(1, max_steps + 2):
        by_first = meets.join(state.select("b", "way"), "b").groupBy("a").agg(_vector_sums(size, "n * way[{k}]").alias("met"))
        tried = stored(state.join(passed_on(by_first, "met"), "b", "left").withColumn("through", F.coalesce("through", zeros)), f"step{step}")
        sums = _matrix_sum(tried, products)
        if not sums.shape:
            break  # no row has a level of the second column
        length, curve, across, bent = sums
        start = length if start is None else start
        open_ = length > tolerance ** 2 * start
        if not open_.any():
            break
        if step > max_steps:
            raise ArithmeticError(f"no solution within {max_steps} steps")
        by = np.where(open_, length / np.where(open_, curve, 1), 0)
        after = np.maximum(length - 2 * by * across + by * by * bent, 0)
        turn = np.where(open_, after / np.where(open_, length, 1), 0)

        def advance(batches, by=by, turn=turn):
            for b in batches:
                if len(b):
                    rows = b["n"].to_numpy()[:, None] + penalty
                    left, way = _rows(b["left"]), _rows(b["way"])
                    found = _rows(b["found"]) + by * way
                    left = left - by * (rows * way - _rows(b["through"]))
                    yield b[["b", "n", "target"]].assign(found=list(found), left=list(left), way=list(left / rows + turn * way))

        state = tried.mapInPandas(advance, schema)

    # Squares and products of (1, inputs, label) that no level of either column explains.
    whole = np.zeros((size, size))
    whole[0] = whole[:, 0] = np.r_[eq.n, eq.sx, eq.sy]
    whole[1:-1, 1:-1], whole[1:-1, -1], whole[-1, 1:-1] = eq.sxx, eq.sxy, eq.sxy
    whole = whole - _matrix_sum(a_side, lambda b: (s := _rows(b["sums"])).T @ (s / (s[:, :1] + penalty)))
    whole = whole - _matrix_sum(state, lambda b: _rows(b["target"]).T @ _rows(b["found"]))
    inner = whole[:-1, :-1] + penalty * np.diag(np.r_[0, np.ones(size - 2)])
    slopes = np.linalg.lstsq((inner + inner.T) / 2, whole[:-1, -1], rcond=None)[0]

    weights = [float(w) for w in np.r_[-slopes, 1]]
    rest = lambda vector: F.aggregate(F.zip_with(vector, F.array(*map(F.lit, weights)), lambda s, w: s * w), F.lit(0.0), lambda s, x: s + x)
    b_effects = stored(state.select(F.col("b").alias(second), rest("found").alias("effect")), "second_effects")
    met = meets.join(b_effects.withColumnRenamed(second, "b"), "b").groupBy("a").agg(F.sum(F.col("share") * F.col("effect")).alias("met"))
    a_effects = stored(a_side.join(met, "a", "left").select(
        F.col("a").alias(first), (rest("sums") / (F.expr("sums[0]") + penalty) - F.coalesce("met", F.lit(0.0))).alias("effect")), "first_effects")

    edges = np.cumsum([1, *[len(b.levels) for b in blocks]])
    base = LinearScoreModel(blocks, tuple(numeric), float(slopes[0]),
                            tuple(tuple(map(float, slopes[lo:hi])) for lo, hi in zip(edges, edges[1:])),
                            tuple(map(float, slopes[edges[-1]:])), train_rows=eq.rows)
    return CrossedModel(base, {first: a_effects, second: b_effects}, a_effects.count() + b_effects.count())
