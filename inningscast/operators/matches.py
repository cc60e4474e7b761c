"""Per-match reduction of the archive and the reports built on it.

A match's rows are reduced once (``match_summary``) so that every later
report counts each match once, however many deliveries it has. Grouping by
venue or team runs with partial aggregation on the map side, so a venue that
hosts a tenth of all matches costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast import config
from inningscast.functions import balls_from_overs, parse_match_date
from inningscast.operators.common import roles_exploded


def _non_nan(c: str):
    return F.when(~F.isnan(F.col(c)), F.col(c))


def match_summary(df: DataFrame) -> DataFrame:
    """One row per mid: modal date, venue, teams and total, plus maxima.

    Each attribute is its most frequent non-null value in the match, ties to
    the smallest (text by code point), null when there is none.
    """
    per = df.groupBy("mid").agg(
        F.mode("date", deterministic=True).alias("date_text"),
        F.mode("venue", deterministic=True).alias("venue"),
        F.mode("bat_team", deterministic=True).alias("bat_team"),
        F.mode("bowl_team", deterministic=True).alias("bowl_team"),
        F.mode("total", deterministic=True).alias("total"),
        F.count(F.lit(1)).alias("rows"),
        F.max("runs").alias("max_runs"),
        F.max("wickets").alias("max_wickets"),
        F.max(_non_nan("overs")).alias("max_overs"),
    )
    return per.select("mid", parse_match_date("date_text").alias("date"), "venue",
                      "bat_team", "bowl_team", "total", "rows", "max_runs",
                      "max_wickets", "max_overs")


def _total_stats(matches: DataFrame, keys: list) -> DataFrame:
    return (matches.where(F.col("total").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("total").alias("avg_total"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total")))


def scores_by_team(matches: DataFrame) -> DataFrame:
    """Totals per batting team over ``match_summary`` rows with a total."""
    return _total_stats(matches, ["bat_team"])


def scores_by_venue(matches: DataFrame) -> DataFrame:
    """Totals per venue over ``match_summary`` rows with a total; a null venue is its own group."""
    return _total_stats(matches, ["venue"])


def scores_by_season(matches: DataFrame) -> DataFrame:
    """Totals per calendar year over ``match_summary`` rows with a total."""
    return _total_stats(matches, [F.year("date").alias("season")])


def team_matchup_scores(matches: DataFrame) -> DataFrame:
    """Totals per (batting, bowling) pair over ``match_summary`` rows with a total."""
    return _total_stats(matches, ["bat_team", "bowl_team"]).drop("min_total")


QUARTILES = (0.25, 0.5, 0.75)


def total_quantiles_approx(matches: DataFrame, qs=QUARTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of match totals per venue.

    ``percentile_approx`` keeps a mergeable sketch per venue, so a venue with
    many matches is summarised on every executor before the shuffle; its
    rank error is at most ``n / accuracy``.
    """
    qs = list(qs)
    per = (matches.where(F.col("total").isNotNull()).groupBy("venue").agg(
        F.count(F.lit(1)).alias("matches"),
        F.percentile_approx("total", qs, accuracy).alias("values")))
    return per.select("venue", "matches", F.posexplode("values").alias("i", "value")).select(
        "venue", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        "matches", F.col("value").cast("int").alias("value"))


def distinct_players_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct batsmen and bowlers per team, in one grouped pass.

    Each row is split into its batting and bowling role; HyperLogLog++
    sketches per team merge across executors.
    """
    roles = df.select(F.inline(F.array(
        F.struct(F.col("bat_team").alias("team"), F.col("batsman").alias("batsman"),
                 F.lit(None).cast("string").alias("bowler")),
        F.struct(F.col("bowl_team").alias("team"), F.lit(None).cast("string").alias("batsman"),
                 F.col("bowler").alias("bowler")))))
    return (roles.where(F.col("team").isNotNull()).groupBy("team").agg(
        F.approx_count_distinct("batsman", rsd).alias("batsmen"),
        F.approx_count_distinct("bowler", rsd).alias("bowlers")))


def consistent_teams(df: DataFrame) -> DataFrame:
    """Team names with the seasons they appear in, and whether that is all of them."""
    dated = df.select("bat_team", "bowl_team", F.year(parse_match_date("date")).alias("year")) \
        .where(F.col("year").isNotNull())
    per_year = roles_exploded(dated, ["year"]).where(F.col("team").isNotNull()) \
        .groupBy("team", "year").agg(F.count(F.lit(1)).alias("n"))
    # Both branches read the same shuffle output; Spark reuses the exchange.
    seasons_present = per_year.agg(F.countDistinct("year").alias("all_seasons"))
    per_team = per_year.groupBy("team").agg(
        F.count(F.lit(1)).cast("int").alias("seasons"),
        F.min("year").alias("first_season"), F.max("year").alias("last_season"))
    # The seasons-present count is a single row.
    return (per_team.crossJoin(F.broadcast(seasons_present))
            .select("team", "seasons", "first_season", "last_season",
                    (F.col("seasons") == F.col("all_seasons")).alias("every_season")))


def overs_histogram(df: DataFrame, buckets: int = 20) -> DataFrame:
    """Deliveries per whole over, empty overs included; 20.0 and up go to the last."""
    v = F.col("overs")
    valid = v.isNotNull() & ~F.isnan(v) & (v >= 0)
    bucket = F.least(F.floor(v), F.lit(buckets - 1)).cast("int")
    counts = (df.where(valid).groupBy(bucket.alias("over_no"))
              .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("mid").alias("matches")))
    spark = df.sparkSession
    # The bucket axis has exactly ``buckets`` rows.
    axis = spark.range(buckets).select(F.col("id").cast("int").alias("over_no"))
    return (F.broadcast(axis).join(counts, "over_no", "left")
            .select("over_no", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")))


def runs_histogram(clean: DataFrame, low: int = 0, high: int = 300, buckets: int = 20) -> DataFrame:
    """Running runs in fixed-width buckets, 1-based; values at or above ``high`` go last."""
    width = (high - low) / buckets
    v = F.col("runs")
    bucket = F.least(F.floor((v - low) / width) + 1, F.lit(buckets)).cast("int")
    counts = (clean.where(v.isNotNull() & (v >= low)).groupBy(bucket.alias("bucket"))
              .agg(F.count(F.lit(1)).alias("rows")))
    spark = clean.sparkSession
    # The bucket axis has exactly ``buckets`` rows.
    axis = spark.range(1, buckets + 1).select(F.col("id").cast("int").alias("bucket"))
    return (F.broadcast(axis).join(counts, "bucket", "left").select(
        "bucket",
        (F.lit(low) + F.lit(width) * (F.col("bucket") - 1)).cast("int").alias("low_edge"),
        (F.lit(low) + F.lit(width) * F.col("bucket")).cast("int").alias("high_edge"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def feature_means_by_season(clean: DataFrame) -> DataFrame:
    """Mean of each input and the label per calendar year, null dates left out."""
    cols = ["runs", "wickets", "overs", "runs_last_5", "wickets_last_5", "total"]
    return (clean.where(F.col("date").isNotNull())
            .groupBy(F.year("date").alias("season"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[F.avg(c).alias(f"avg_{c}") for c in cols]))


def run_rate(df: DataFrame) -> DataFrame:
    """Runs per six legal balls for every delivery."""
    balls = balls_from_overs("overs")
    return df.select("mid", "overs", "runs", balls.alias("balls")).withColumn(
        "run_rate", F.try_divide(F.lit(6.0) * F.col("runs"), F.col("balls").cast("double")))


def match_progress(df: DataFrame, innings_balls: int = config.INNINGS_BALLS) -> DataFrame:
    """Share of the innings bowled after each delivery."""
    balls = balls_from_overs("overs")
    return df.select("mid", "overs", balls.alias("balls")).withColumn(
        "progress", F.col("balls") / F.lit(float(innings_balls)))


def remaining_runs_by_over(df: DataFrame, buckets: int = 20) -> DataFrame:
    """Runs still to come after each whole over: the naive baseline a
    forecast has to beat.

    Per whole over (as in ``overs_histogram``): rows with runs and total
    present, the mean running runs, the mean final total, and the mean and
    spread (population standard deviation) of ``total - runs``.
    """
    v = F.col("overs")
    valid = (v.isNotNull() & ~F.isnan(v) & (v >= 0)
             & F.col("runs").isNotNull() & F.col("total").isNotNull())
    bucket = F.least(F.floor(v), F.lit(buckets - 1)).cast("int")
    remaining = (F.col("total") - F.col("runs")).cast("double")
    return (df.where(valid).groupBy(bucket.alias("over_no")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("runs").alias("avg_runs"),
        F.avg("total").alias("avg_total"),
        F.avg(remaining).alias("avg_remaining"),
        F.stddev_pop(remaining).alias("sd_remaining")))
