"""Jobs over the ball-by-ball archive: loading, cleaning, profiling and the
per-match reports."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast import config
from inningscast.operators import cleaning, encoding, matches, profiling
from inningscast.plans.inputs import cleaned, deliveries
from inningscast.session import job_dir
from inningscast.sources import read_table


# ------------------------------------------------------------ load & clean

def deliveries_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bind the archive by name, parse dates, quarantine unreadable dates,
    and write the typed table partitioned by season."""
    out = out or job_dir(spark, "deliveries_load")
    typed, quarantine = cleaning.load_deliveries(deliveries(spark, folder))
    cleaning.write_by_season(typed, posixpath.join(out, "deliveries"))
    quarantine.write.mode("overwrite").parquet(posixpath.join(out, "quarantine"))
    return spark.read.parquet(posixpath.join(out, "deliveries")).select(*cleaning.DELIVERY_COLUMNS)


def deliveries_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Each exact delivery row once."""
    return cleaning.dedupe_deliveries(deliveries(spark, folder))


def deliveries_clean(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The project's cleaning, written as a table."""
    out = out or job_dir(spark, "deliveries_clean")
    cleaned(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def split_by_year(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Cleaned rows tagged train (<= 2016) or test (>= 2017), written as two tables."""
    out = out or job_dir(spark, "split_by_year")
    split = cleaning.split_by_year(cleaned(spark, folder))
    split.write.mode("overwrite").partitionBy("split").parquet(out)
    return spark.read.parquet(out).select(*config.CLEAN_COLUMNS, "split")


def team_name_normalize(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Repair case and spacing variants of team names against the reference, written."""
    out = out or job_dir(spark, "team_name_normalize")
    fixed = cleaning.normalize_team_names(deliveries(spark, folder), read_table(spark, folder, "teams"))
    fixed.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def unknown_team_report(spark: SparkSession, folder: str) -> DataFrame:
    """Team names the exact regular-team filter removes, per role, with row
    and match counts and the regular team each may misspell."""
    return cleaning.unknown_team_report(deliveries(spark, folder))


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Matches carrying exact repeated rows, with their row count, distinct rows and extra copies."""
    return cleaning.duplicate_rows_report(deliveries(spark, folder))


def label_consistency_check(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flag matches with a missing, mixed or implausible label; the flagged
    matches are written out and the archive without them is written as the
    training input."""
    out = out or job_dir(spark, "label_consistency_check")
    raw = deliveries(spark, folder)
    flagged = cleaning.label_consistency_check(raw)
    flagged.write.mode("overwrite").parquet(posixpath.join(out, "flagged"))
    flagged = spark.read.parquet(posixpath.join(out, "flagged"))
    cleaning.quarantine_matches(raw, flagged).write.mode("overwrite").parquet(
        posixpath.join(out, "trainable"))
    return flagged


# ---------------------------------------------------------------- profiles

def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's shape and schema: each column's position, name and
    Spark type, with row and column counts."""
    return profiling.table_profile(deliveries(spark, folder))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` archive rows under a stated total order, ranked 1 to n."""
    return profiling.preview_rows(deliveries(spark, folder), n)


def missing_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls and NaN in every archive column before cleaning."""
    return profiling.missing_value_report(deliveries(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns after each cleaning step and in the training and test splits, from one pass."""
    return profiling.stage_counts(deliveries(spark, folder))


def distinct_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct batting-team names with their row counts, raw and after cleaning."""
    return profiling.distinct_teams(deliveries(spark, folder))


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair among the five numeric inputs and the final total on cleaned rows."""
    return profiling.corr_matrix(cleaned(spark, folder))


def feature_means_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each model input and the label per season on cleaned rows, to spot drift between seasons."""
    return matches.feature_means_by_season(cleaned(spark, folder))


def runs_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Running runs of cleaned rows in twenty fixed buckets of fifteen runs, empty buckets included."""
    return matches.runs_histogram(cleaned(spark, folder))


def overs_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows and matches per whole over, empty overs included."""
    return matches.overs_histogram(deliveries(spark, folder))


def run_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per six legal balls after every archived delivery, reading overs as overs.balls."""
    return matches.run_rate(deliveries(spark, folder))


def match_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Share of a twenty-over innings bowled after every archived delivery."""
    return matches.match_progress(deliveries(spark, folder))


# ----------------------------------------------------------- per match

def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per match: its modal date, venue, teams and total, with row count and maxima."""
    return matches.match_summary(deliveries(spark, folder))


def scores_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """First-innings totals per batting team, each match counted once."""
    return matches.scores_by_team(match_summary(spark, folder))


def scores_by_venue(spark: SparkSession, folder: str) -> DataFrame:
    """First-innings totals per venue, each match counted once."""
    return matches.scores_by_venue(match_summary(spark, folder))


def scores_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """First-innings totals per season, each match counted once."""
    return matches.scores_by_season(match_summary(spark, folder))


def team_matchup_scores(spark: SparkSession, folder: str) -> DataFrame:
    """First-innings totals per batting and bowling side, each match counted once."""
    return matches.team_matchup_scores(match_summary(spark, folder))


def total_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of match totals per venue, from mergeable sketches."""
    return matches.total_quantiles_approx(match_summary(spark, folder))


def distinct_players_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate numbers of distinct batsmen and bowlers each team has used."""
    return matches.distinct_players_approx(deliveries(spark, folder))


def consistent_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Team names with the seasons they appear in, and whether they played every season."""
    return matches.consistent_teams(deliveries(spark, folder))


# ---------------------------------------------------------------- encoding

def one_hot_discovered(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot levels of the two team columns learned from the cleaned rows."""
    return encoding.one_hot_discovered(cleaned(spark, folder))


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Alphabetical integer codes for every distinct team, venue and player name."""
    return encoding.label_encode(deliveries(spark, folder))


def context_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Venue, batsman and bowler indices with levels learned on training
    seasons; the levels are written for scoring."""
    out = out or job_dir(spark, "context_features")
    rows = cleaning.clean_deliveries(deliveries(spark, folder),
                                     extra=("mid", "venue", "batsman", "bowler"))
    rows = rows.where(F.col("date").isNotNull())
    train = rows.where(F.year("date") <= config.LAST_TRAIN_YEAR)
    levels = encoding.learn_levels(train)
    levels.write.mode("overwrite").parquet(posixpath.join(out, "levels"))
    levels = spark.read.parquet(posixpath.join(out, "levels"))
    indexed = encoding.apply_levels(rows, levels)
    return indexed.select("mid", "overs", "venue", "batsman", "bowler",
                          "venue_index", "batsman_index", "bowler_index")


def remaining_runs_by_over(spark: SparkSession, folder: str) -> DataFrame:
    """Runs still to come after each whole over: the baseline a forecast has to beat."""
    return matches.remaining_runs_by_over(deliveries(spark, folder))


def training_table_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the model's training table from the raw archive and write it.

    Deliveries of matches with contradictory dates or totals are written to a
    quarantine beside it.
    """
    out = out or job_dir(spark, "training_table")
    table, quarantine = cleaning.training_table(deliveries(spark, folder))
    table.write.partitionBy("split").parquet(posixpath.join(out, "table"))
    quarantine.write.parquet(posixpath.join(out, "quarantine"))
    return spark.read.parquet(posixpath.join(out, "table")).select("mid", "date", "split", "features", "total")
