"""Tables that grow by runs and can be corrected by later ones.

Every run (a job's, or a stream's micro-batch) writes its rows to a folder of
its own and touches no earlier one, so a run that stops half-way loses
nothing. Readers take only finished runs and choose between them: the newest
run of a match, or the highest version of a delivery.
"""

from __future__ import annotations

import posixpath
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write ended well."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(pattern, "_SUCCESS"))
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def add_run(table: str, rows: DataFrame) -> None:
    """Write ``rows`` as the newest run of ``table``."""
    rows.write.parquet(posixpath.join(table, f"_run={time.time_ns()}"))


def newest_run_of_each(spark: SparkSession, table: str, key: str) -> DataFrame:
    """The rows of ``table``, of each ``key`` those of the newest run that holds it."""
    runs = spark.read.option("basePath", table).parquet(*finished(spark, posixpath.join(table, "_run=*")))
    newest = runs.groupBy(key).agg(F.max("_run").alias("_run"))
    return runs.join(newest, [key, "_run"], "left_semi").drop("_run")


def overwrite_partitions(path: str, rows: DataFrame, partition_col: str) -> None:
    """Replace the partitions that ``rows`` cover with ``rows``.

    For rows computed from another table, so that running again repairs a
    write that stopped half-way. Small partitions are packed together and a
    skewed one is split over several tasks.
    """
    (rows.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
