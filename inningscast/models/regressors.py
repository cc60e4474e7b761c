"""The four regressors behind one interface, with one saved form.

A saved regressor is a folder: ``model`` in the form of its kind, and ``kind``,
which is written last and says how to read it.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast import config
from inningscast.functions import is_regular_team
from inningscast.models import trees
from inningscast.models.boosting import ensemble_prediction, fit_adaboost, load_members, save_members
from inningscast.models.linear import LinearScoreModel, fit_least_squares

KINDS = ("adaboost", "decision_tree", "linear", "random_forest")


def scorable(teams=config.REGULAR_TEAMS) -> Column:
    """Both teams regular exactly and all numeric inputs there (overs not NaN)."""
    ok = is_regular_team("bat_team", teams) & is_regular_team("bowl_team", teams)
    for c in config.NUMERIC_FEATURES:
        ok = ok & F.col(c).isNotNull()
    return ok & ~F.isnan(F.col("overs"))


@dataclass(frozen=True)
class Regressor:
    """``fitted`` is a LinearScoreModel, the members of an ensemble, or a ``TreeModel``."""

    kind: str
    fitted: object

    def score(self, rows: DataFrame, column: str = "prediction") -> DataFrame:
        """``rows`` with the expected total, which is null where an input is missing or a team unknown."""
        if self.kind == "linear":
            return rows.withColumn(column, F.when(scorable(), self.fitted.prediction()))
        if self.kind == "adaboost":
            return rows.withColumn(column, F.when(scorable(), ensemble_prediction(self.fitted)))
        numbers = {c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in config.NUMERIC_FEATURES}
        inputs = rows.select(F.struct("*").alias("_row"), scorable().alias("_ok"), "bat_team", "bowl_team", *[v.alias(c) for c, v in numbers.items()])
        return self.fitted.setPredictionCol("_prediction").transform(inputs).select("_row.*", F.when(F.col("_ok"), F.col("_prediction")).alias(column))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the regressor in a new folder that any scoring job can load."""
        model = posixpath.join(path, "model")
        if self.kind == "linear":
            self.fitted.save(spark, model)
        elif self.kind == "adaboost":
            save_members(spark, self.fitted, model)
        else:
            self.fitted.save(spark, model)
        spark.createDataFrame([(self.kind,)], "kind string").coalesce(1).write.json(posixpath.join(path, "kind"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Regressor:
        kind = spark.read.schema("kind string").json(posixpath.join(path, "kind")).first()["kind"]
        model = posixpath.join(path, "model")
        if kind == "linear":
            return cls(kind, LinearScoreModel.load(spark, model))
        if kind == "adaboost":
            return cls(kind, load_members(spark, model))
        return cls(kind, trees.TreeModel.load(spark, model))


def fit_regressor(kind: str, train: DataFrame) -> Regressor:
    """Fit a regressor of one of the ``KINDS`` with its default settings."""
    if kind == "linear":
        return Regressor(kind, fit_least_squares(train))
    if kind == "adaboost":
        return Regressor(kind, fit_adaboost(train))
    if kind not in KINDS:
        raise ValueError(f"unknown kind of regressor: {kind}")
    rows = trees.training_frame(train).persist()
    try:
        return Regressor(kind, trees.fit_tree(rows) if kind == "decision_tree" else trees.fit_forest(rows))
    finally:
        rows.unpersist()
