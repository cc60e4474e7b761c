"""Least squares with one indicator per level of a column of any size.

A column such as the venue can have far more levels than a driver can solve
for. Its effects are therefore eliminated first: whatever the other
coefficients are, the best effect of a level is the mean error of its rows.
What is left are the team and numeric terms, fitted on the differences from
each level's mean. Spark computes the means per level and the sums over them,
the driver solves a system with 21 unknowns, and the effects stay in a table
that is joined when rows are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast import config
from inningscast.models.linear import LinearScoreModel, equations, team_blocks

# Share of a variance, or of an eigenvalue, below which it counts as zero.
ROUND_OFF = 1e-10


@dataclass(frozen=True)
class LevelModel:
    """``base`` predicts without the column; ``effects`` holds (``column``, ``effect``)."""

    base: LinearScoreModel
    column: str
    effects: DataFrame

    def score(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """``rows`` with a prediction; a null or unseen level adds nothing."""
        return (rows.join(self.effects, self.column, "left")
                .withColumn(name, self.base.prediction() + F.coalesce("effect", F.lit(0.0))).drop("effect"))


def _moments(means: DataFrame, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over levels of the products of (1, means - centre): by rows, and plain."""
    size = len(centre) + 1

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_rows, plain = np.zeros((size, size)), np.zeros((size, size))
        for batch in batches:
            if len(batch):
                m = np.c_[np.ones(len(batch)), np.vstack(batch["means"]) - centre]
                by_rows += (m * batch["n"].to_numpy()[:, None]).T @ m
                plain += m.T @ m
        yield pd.DataFrame({"by_rows": [by_rows.ravel()], "plain": [plain.ravel()]})

    parts = means.select("n", "means").mapInPandas(sums, "by_rows array<double>, plain array<double>").collect()
    return tuple(np.sum([p[i] for p in parts], axis=0).reshape(size, size) for i in (0, 1))


def fit_with_levels(train: DataFrame, column: str, path: str, numeric=config.NUMERIC_FEATURES,
                    label: str = config.LABEL) -> LevelModel:
    """Fit the 21 inputs and one indicator per non-null level of ``column``.

    The means per level are written to ``path``. Of equally good fits, the one
    with the smallest sum of squared coefficients is taken, intercept left
    out and no level dropped, so every prediction is unique.
    """
    blocks = tuple(replace(b, drop_first=False) for b in team_blocks())
    eq = equations(train, blocks, numeric, label)
    if not eq.n:
        raise ValueError("no training rows")
    inputs = [F.col(b.column) == level for b in blocks for level in b.levels] + [F.col(c) for c in (*numeric, label)]
    train.groupBy(column).agg(F.count("*").alias("n"), F.array(*[F.avg(c.cast("double")) for c in inputs]).alias("means")) \
        .write.parquet(path)
    means = train.sparkSession.read.parquet(path)

    # Rows without a level fix the intercept; without such rows it is free.
    cov, cross, mean_x, mean_y = eq.centered()
    overall = np.r_[mean_x, mean_y]
    bare = means.where(F.col(column).isNull()).select("means").first()
    centre = np.array(bare["means"]) if bare else overall
    by_rows, plain = _moments(means, centre)
    away = overall - centre
    total = eq.n * (cov + np.outer(away[:-1], away[:-1]))
    within = total - by_rows[1:-1, 1:-1]
    target = eq.n * (cross + away[:-1] * away[-1]) - by_rows[1:-1, -1]

    spread = np.diag(within)
    varies = spread > ROUND_OFF * np.diag(total)
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, spread, 1)), 1)
    within = np.where(np.outer(varies, varies), within * np.outer(scale, scale), 0)
    values, vectors = np.linalg.eigh(within)
    fixed = values > ROUND_OFF
    slopes = scale * (vectors[:, fixed] @ (vectors[:, fixed].T @ (scale * target * varies) / values[fixed]))

    # A level's effect is (1, means - centre) @ k. Directions that change no
    # fitted value are used to make the squares of all coefficients small.
    k = np.r_[0, -slopes, 1]
    free = np.vstack([np.zeros((1, (~fixed).sum())), scale[:, None] * vectors[:, ~fixed], np.zeros((1, (~fixed).sum()))])
    if not bare:
        free = np.c_[free, np.eye(len(k))[0]]
    squares = plain + np.diag(np.r_[0, np.ones(len(slopes)), 0])
    k = k - free @ np.linalg.lstsq(free.T @ squares @ free, free.T @ squares @ k, rcond=None)[0]

    slopes = -k[1:-1]
    intercept = float(centre[-1] - centre[:-1] @ slopes - k[0])
    edges = np.cumsum([0, *[len(b.levels) for b in blocks]])
    base = LinearScoreModel(blocks, tuple(numeric), intercept,
                            tuple(tuple(map(float, slopes[lo:hi])) for lo, hi in zip(edges, edges[1:])),
                            tuple(map(float, slopes[edges[-1]:])), train_rows=eq.rows)
    parts = F.zip_with("means", F.array(*[F.lit(float(x)) for x in k[1:]]), lambda m, c: m * c)
    effects = means.where(F.col(column).isNotNull()).select(
        column, F.aggregate(parts, F.lit(-intercept), lambda s, x: s + x).alias("effect"))
    return LevelModel(base, column, effects)
