"""Streaming jobs over the live ball feed.

``follow_feed`` reads the feed as a stream and, for every micro-batch:

1. adds the batch's latest version of each delivery to a log (see
   ``versions``);
2. rebuilds the match days that the batch touched from the log, keeping the
   highest ``seq`` per ``event_id`` - resends change nothing, a lower version
   arriving late changes nothing, and a correction that moves a delivery takes
   it off its earlier day;
3. optionally recomputes the over totals and the forecasts of these days. A
   correction therefore revises every later state of its match.

All tables follow from the log, so a batch that runs again after a failure
repairs whatever its first run left half-written, and a stopped job resumes
without loss or double counting.

``window_totals`` counts runs and wickets per match in ten-minute event-time
windows, each delivery once at its latest admitted version. It keeps a log of
the same kind and recomputes the windows that a batch touched.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inningscast.models.linear import LinearScoreModel
from inningscast.operators import live
from inningscast.operators.merge import overwrite_partitions
from inningscast.sources.tables import BALL_EVENTS_SCHEMA, stream_table
from inningscast.streaming.versions import add_versions, current_versions, places

DAY = "match_date"


def forecast_rows(states: DataFrame, model: LinearScoreModel, min_overs: float = 5.0,
                  keep=()) -> DataFrame:
    """Forecasts for first-innings states from ``min_overs`` on.

    Prediction, score and range are null when a side is not a regular team.
    """
    from inningscast.plans.modeling import score_columns
    return states.where(F.col("overs") >= min_overs).select(
        DAY, "mid", "event_id", "overs", "runs", "wickets", *keep, *score_columns(model.prediction()))


def follow_feed(spark: SparkSession, source: str, root: str, *, overs: bool = False,
                model: LinearScoreModel | None = None,
                max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Run the feed job until the available input is consumed.

    Tables are written under ``root``: ``deliveries`` always, ``overs`` when
    asked, ``forecasts`` when a model is given. Returns their paths. Calling
    again with the same ``root`` resumes from the checkpoint.
    """
    paths = {"deliveries": posixpath.join(root, "deliveries")}
    if overs:
        paths["overs"] = posixpath.join(root, "overs")
    if model is not None:
        paths["forecasts"] = posixpath.join(root, "forecasts")
    checkpoint = posixpath.join(root, "_checkpoint")

    log = posixpath.join(root, "log")

    def on_days(rows: DataFrame, days: DataFrame, how: str = "left_semi") -> DataFrame:
        return rows.join(days.toDF("_day"), F.col(DAY).eqNullSafe(F.col("_day")), how)

    def rebuild(table: str, rows: DataFrame, days: DataFrame) -> None:
        """Replace ``days`` of a table. A day that lost all its deliveries gets a row without a match."""
        rows = on_days(rows, days)
        empty = on_days(days, rows.select(DAY).distinct(), "left_anti")
        overwrite_partitions(paths[table], rows.unionByName(empty, allowMissingColumns=True), DAY)

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = add_versions(log, batch_id, live.latest_versions(batch), DAY, [DAY, "mid"])
        # A correction can leave a match on several days. All of them are
        # rebuilt, from all deliveries of the matches that are on them.
        placed = places(batch.sparkSession, log, batch_id)
        days = placed.join(touched.select("mid").distinct(), "mid", "left_semi").select(DAY).distinct().persist()
        matches = on_days(placed, days).select("mid").distinct()
        read = placed.join(matches, "mid", "left_semi").select(DAY).distinct()
        current = current_versions(batch.sparkSession, log, batch_id, DAY, read).persist()
        try:
            rebuild("deliveries", current, days)
            if overs:
                first_day = F.min(DAY).over(Window.partitionBy("mid"))
                rebuild("overs", live.over_summary(current.withColumn(DAY, first_day), by=(DAY,)), days)
            if model is not None:
                rebuild("forecasts", forecast_rows(live.innings_states(current), model), days)
        finally:
            current.unpersist()
            days.unpersist()

    stream = stream_table(spark, source, BALL_EVENTS_SCHEMA, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return paths


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A table of ``follow_feed``, without the marks of days that lost all their deliveries."""
    return spark.read.parquet(path).where("mid is not null")


def window_totals(spark: SparkSession, source: str, root: str, window_minutes: int = 10,
                  max_delay_minutes: int = 30, max_files_per_trigger: int | None = None) -> str:
    """Stream runs, wickets and deliveries per match per event-time window.

    A message counts when it was sent at most ``max_delay_minutes`` after its
    event time; nothing else decides, so files may arrive in any order. Each
    micro-batch adds its admitted messages to a log and recomputes the windows
    where their deliveries are or were; one that lost them all has zeros. ``closed`` marks windows that end before the
    watermark, the latest event time less the delay; an admitted latecomer
    still revises them. Every update goes to the batch's own folder of a
    change log, so a batch that runs again replaces what it wrote. The current
    value of a window is its newest entry (see ``read_window_totals``).
    """
    changes, log, clock = (posixpath.join(root, name) for name in ("changes", "deliveries", "clock"))
    span = F.expr(f"interval {int(window_minutes)} minutes")
    stream = stream_table(spark, source, BALL_EVENTS_SCHEMA, max_files_per_trigger)
    counted = live.admitted(stream, max_delay_minutes).select(
        "mid", "event_id", "seq", "event_time",
        F.window("event_time", f"{int(window_minutes)} minutes").start.alias("window_start"),
        live.delivery_runs().cast("long").alias("runs"), live.wicket_flag().cast("long").alias("wicket"))

    def write(batch: DataFrame, batch_id: int) -> None:
        session, window = batch.sparkSession, ["mid", "window_start"]
        # The latest event time of each batch, one row each.
        batch.agg(F.max("event_time").alias("latest")).write.mode("overwrite").parquet(posixpath.join(clock, f"_batch={batch_id}"))
        latest_event = session.read.parquet(clock).where(F.col("_batch") <= batch_id).agg(F.max("latest")).first()[0]
        latest = live.latest_versions(batch, batch.columns).withColumn("day", F.to_date("window_start"))
        touched = add_versions(log, batch_id, latest, "day", window)
        newest = current_versions(session, log, batch_id, "day", touched.select(F.to_date("window_start")).distinct())
        totals = touched.join(newest, window, "left").groupBy(*window).agg(
            F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"), F.coalesce(F.sum("wicket"), F.lit(0)).alias("wickets"), F.count("event_id").alias("deliveries"))
        watermark = F.lit(latest_event) - F.expr(f"interval {int(max_delay_minutes)} minutes")
        (totals.withColumn("closed", F.col("window_start") + span <= watermark)
         .write.mode("overwrite").parquet(posixpath.join(changes, f"_batch={batch_id}")))

    query = (counted.writeStream.foreachBatch(write)
             .option("checkpointLocation", posixpath.join(root, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return changes


def read_window_totals(spark: SparkSession, changes: str) -> DataFrame:
    """The newest emitted totals of every window."""
    log = spark.read.parquet(changes)
    latest = log.groupBy("mid", "window_start").agg(
        F.max_by(F.struct("runs", "wickets", "deliveries"), F.col("_batch")).alias("t"))
    return latest.select("mid", "window_start", "t.runs", "t.wickets", "t.deliveries")
