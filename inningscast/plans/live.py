"""Jobs over the live ball feed and the stream of forecast requests."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast.operators import live
from inningscast.operators.merge import add_run, finished, newest_run_of_each
from inningscast.session import job_dir
from inningscast.sources import read_table
from inningscast.sources.tables import table_path


# What sums over deliveries need of a message.
COUNTED = ["mid", "innings", "runs_bat", "extras", "extra_type", "is_wicket"]
# What running totals need besides.
PLACED = [*COUNTED, "event_id", "event_time", "over_no", "ball_no"]


def _latest(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return live.latest_versions(read_table(spark, folder, "ball_events"), columns)


def _states(spark: SparkSession, folder: str, also: tuple[str, ...] = ()) -> DataFrame:
    """First-innings states, split over partitions if an innings is huge."""
    events = read_table(spark, folder, "ball_events")
    return live.innings_states(live.latest_versions(events, [*PLACED, "match_date", "bat_team", "bowl_team", *also]), innings=1, split=live.needs_split(events))


def live_innings_states(spark: SparkSession, folder: str) -> DataFrame:
    """States of play after every delivery of each live first innings, in the archive's layout."""
    states = _states(spark, folder)
    return states.select("mid", "event_id", "match_date", "bat_team", "bowl_team", "overs",
                         "runs", "wickets", "runs_last_5", "wickets_last_5")


def live_innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, wickets, deliveries and legal balls of each live innings from the latest versions."""
    return live.innings_totals(_latest(spark, folder, COUNTED))


def player_form(spark: SparkSession, folder: str) -> DataFrame:
    """Batting and bowling records that each player of a live match brings from earlier days."""
    return live.player_form(_latest(spark, folder, ["mid", "match_date", "batsman", "bowler", "runs_bat", "extra_type", "is_wicket"]))


def fall_of_wickets(spark: SparkSession, folder: str) -> DataFrame:
    """Each wicket of each live innings with the score and overs at which it fell."""
    events = read_table(spark, folder, "ball_events")
    return live.fall_of_wickets(live.latest_versions(events, [*PLACED, "batsman"]), split=live.needs_split(events))


def feed_quality_by_match(spark: SparkSession, folder: str, late_after_minutes: float = 10.0) -> DataFrame:
    """Resent, corrected and late messages per live match, to monitor the feed."""
    return live.feed_quality(read_table(spark, folder, "ball_events"), late_after_minutes * 60.0)


def run_rate_by_over(spark: SparkSession, folder: str) -> DataFrame:
    """Average runs and wickets per over number across live first innings."""
    return live.run_rate_by_over(_latest(spark, folder, [*COUNTED, "over_no"]))


def archive_live_innings(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Add live first innings to an archive table in the per-delivery layout.

    A match that is written again, also under another date, replaces all of
    its earlier rows.
    """
    archive = archive or posixpath.join(job_dir(spark, "archive_live_innings"), "archive")
    events = read_table(spark, folder, "ball_events")
    add_run(archive, live.archive_rows(live.latest_versions(events), split=live.needs_split(events)))
    return newest_run_of_each(spark, archive, "mid")


# ------------------------------------------------------------------ streams

def ball_events_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the feed into the per-delivery table that keeps each latest version."""
    from inningscast.sources.tables import BALL_EVENTS_SCHEMA
    from inningscast.streaming.feed import follow_feed, read_feed
    root = root or job_dir(spark, "ball_events_upsert")
    paths = follow_feed(spark, table_path(folder, "ball_events"), root)
    return read_feed(spark, paths["deliveries"]).select(*[n for n, _ in BALL_EVENTS_SCHEMA])


def live_over_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the feed and keep per-over totals current as messages arrive."""
    from inningscast.streaming.feed import follow_feed, read_feed
    root = root or job_dir(spark, "live_over_summary")
    paths = follow_feed(spark, table_path(folder, "ball_events"), root, overs=True)
    return read_feed(spark, paths["overs"]).select(
        "mid", "innings", "over_no", "runs", "extras", "wickets", "legal_balls", "deliveries")


def live_score_forecast(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the feed and forecast each first innings' total after every
    delivery from five overs on, with the model trained on the archive."""
    from inningscast.plans.modeling import fit_linear
    from inningscast.streaming.feed import follow_feed, read_feed
    root = root or job_dir(spark, "live_score_forecast")
    model, _ = fit_linear(spark, folder)
    paths = follow_feed(spark, table_path(folder, "ball_events"), root, model=model)
    return read_feed(spark, paths["forecasts"]).select(
        "mid", "event_id", "overs", "runs", "wickets", "prediction", "score", "low", "high")


def live_forecasts(spark: SparkSession, folder: str, model, players: bool = False) -> DataFrame:
    """The forecasts of ``live_score_forecast`` for the whole feed at once, with the ``final`` runs of each innings.

    With ``players``, each has its ``event_time``, ``batsman`` and ``bowler`` too.
    """
    from inningscast.streaming.feed import forecast_rows
    # Each state carries its innings' final runs, so no join is needed.
    names = ("batsman", "bowler") if players else ()
    return forecast_rows(_states(spark, folder, names).withColumn("final", F.col("total")), model,
                         keep=("final", *(("event_time", *names) if players else ())))


def player_forecast_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Rate batsmen and bowlers by how far the forecast total moved on their deliveries."""
    from inningscast.plans.modeling import fit_linear
    return live.forecast_impact(live_forecasts(spark, folder, fit_linear(spark, folder)[0], players=True))


def live_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How close live forecasts came to the final first-innings total, by over."""
    from inningscast.plans.modeling import fit_linear
    model, _ = fit_linear(spark, folder)
    joined = live_forecasts(spark, folder, model).where(F.col("score").isNotNull())
    return joined.groupBy(F.floor("overs").cast("int").alias("over_no")).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs(F.col("final") - F.col("prediction"))).alias("mae"),
        F.avg(F.col("final").between(F.col("low"), F.col("high")).cast("double")).alias("hit_rate"))


def live_runs_by_window(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream runs and wickets per match in ten-minute event-time windows."""
    from inningscast.streaming.feed import read_window_totals, window_totals
    root = root or job_dir(spark, "live_runs_by_window")
    changes = window_totals(spark, table_path(folder, "ball_events"), root)
    return read_window_totals(spark, changes).where(F.col("deliveries") > 0)


def score_requests_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Answer forecast requests as they arrive with the saved linear model."""
    from inningscast.plans.modeling import linear_train_eval
    from inningscast.streaming.requests import answer_requests
    root = root or job_dir(spark, "score_requests_stream")
    model_path = posixpath.join(root, "model")
    # A restarted stream goes on with the model it began with.
    if not finished(spark, model_path):
        linear_train_eval(spark, folder, model_path=model_path).collect()
    answers = answer_requests(spark, table_path(folder, "match_states"), model_path, root)
    return spark.read.parquet(answers).select("state_id", "prediction", "score", "low", "high")
