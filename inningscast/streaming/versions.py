"""A log of delivery versions that streams add to and rebuild results from.

The log is partitioned by day, so a batch reads back only the days it touched.
A correction may move a delivery to another day. Its newest version is then
logged under every day that it has been on, so the log of a day alone tells
which deliveries are on it now. Batches have folders of their own and are never
rewritten by later ones, so a batch that runs again repairs what it left half
done.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast.operators.common import bounded_collect
from inningscast.operators.merge import finished

# A batch touching more days than this is read back with a join instead of a
# literal partition filter.
MAX_LITERAL_DAYS = 1_000


def _batches(spark: SparkSession, path: str, last: int) -> DataFrame | None:
    """The rows of all finished batches up to ``last``."""
    folders = [f for f in finished(spark, posixpath.join(path, "_batch=*")) if int(f.rsplit("=", 1)[1]) <= last]
    return spark.read.option("basePath", path).parquet(*folders) if folders else None


def add_versions(log: str, batch_id: int, latest: DataFrame, day: str, place: list[str]) -> DataFrame:
    """Log the ``latest`` versions of a batch (``event_id``, ``seq`` and more).

    ``day`` names the column that the log is partitioned by. Returns every
    ``place`` (a list of columns) where a delivery of this batch is or was.
    """
    spark, columns = latest.sparkSession, latest.columns
    versions, touched = posixpath.join(log, "versions"), posixpath.join(log, "touched", f"_batch={batch_id}")
    latest = latest.persist()
    try:
        first, last = latest.agg(F.min("event_id"), F.max("event_id")).first()
        earlier, known = _batches(spark, versions, batch_id - 1), latest.withColumn("_day", F.col(day))
        if earlier is not None and first is not None:
            # Ids grow with time and files are sorted by them, so old files are skipped.
            near = earlier.where(F.col("event_id").between(first, last)).join(latest.select("event_id"), "event_id", "left_semi")
            known = known.unionByName(near.select(*columns, "_day"))
        known = known.persist()
        try:
            known.select(*place).distinct().write.mode("overwrite").parquet(touched)
            newest = known.groupBy("event_id").agg(F.max_by(F.struct(*columns), F.col("seq")).alias("m"), F.collect_set(F.struct("_day")).alias("days"))
            (newest.select("m.*", F.inline("days")).hint("rebalance", "_day").sortWithinPartitions("_day", "event_id")
             .write.mode("overwrite").partitionBy("_day").parquet(posixpath.join(versions, f"_batch={batch_id}")))
        finally:
            known.unpersist()
    finally:
        latest.unpersist()
    return spark.read.parquet(touched)


def places(spark: SparkSession, log: str, batch_id: int) -> DataFrame:
    """Every place where deliveries have been, up to ``batch_id``."""
    return _batches(spark, posixpath.join(log, "touched"), batch_id).drop("_batch").distinct()


def current_versions(spark: SparkSession, log: str, batch_id: int, day: str, days: DataFrame) -> DataFrame:
    """The deliveries that are on ``days`` (one column) after ``batch_id``, each in its newest version."""
    seen = _batches(spark, posixpath.join(log, "versions"), batch_id)
    found, wanted = bounded_collect(days, MAX_LITERAL_DAYS), F.col("_day")
    if found is None:
        seen = seen.join(days.toDF("_wanted"), wanted.eqNullSafe(F.col("_wanted")), "left_semi")
    else:  # a null day is a partition too
        seen = seen.where(wanted.isin([r[0] for r in found if r[0]]) | (wanted.isNull() if any(r[0] is None for r in found) else F.lit(False)))
    columns = [c for c in seen.columns if c not in ("_day", "_batch")]
    newest = seen.groupBy("_day", "event_id").agg(F.max_by(F.struct(*columns), F.col("seq")).alias("m"))
    return newest.where(F.col(f"m.{day}").eqNullSafe(wanted)).select("m.*")
