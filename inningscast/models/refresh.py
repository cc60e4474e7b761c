"""Least squares that follows an archive as matches are added and replaced.

The fit needs only sums over rows, and sums add up. A store keeps them per
match, so a new season costs one pass over its own rows, and a match that comes
again replaces its earlier sums. No refit reads older deliveries again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast import config
from inningscast.models.linear import NormalEquations, cell_statistics, team_blocks
from inningscast.operators.cleaning import clean_deliveries, model_rows
from inningscast.operators.merge import add_run, newest_run_of_each


def add_matches(store: str, deliveries: DataFrame) -> None:
    """Add the sums of all matches in ``deliveries``, in the archive's layout.

    They replace what the store has of the same matches. A match without a row
    for the model is stored without sums, so it replaces earlier ones too. Rows
    without a match id are left out.
    """
    rows = model_rows(clean_deliveries(deliveries, extra=("mid",))).withColumn("season", F.year("date"))
    sums = cell_statistics(rows, team_blocks(), group=("mid", "season"))
    add_run(store, deliveries.select("mid").where("mid is not null").distinct().join(sums, "mid", "left"))


def equations_by_season(spark: SparkSession, store: str) -> dict[int, NormalEquations]:
    """What a fit needs of each season, from one row per match and pair of teams."""
    blocks = team_blocks()
    sums = newest_run_of_each(spark, store, "mid").where("rows > 0").drop("mid")
    keys = ["season", *(b.column for b in blocks)]
    found: dict[int, NormalEquations] = {}
    for row in sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in keys]).collect():
        found.setdefault(row["season"], NormalEquations(blocks, config.NUMERIC_FEATURES)).add_cell(row)
    return found
