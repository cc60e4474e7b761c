"""Session settings and the shared folder for job outputs.

Jobs that write tables, checkpoints or streaming state put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
shared storage; nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings a cluster session should carry for these jobs: adaptive execution
# re-plans joins and partition counts at run time and splits skewed
# partitions; dates and timestamps are read in UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "inningscast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session without that setting uses its context's checkpoint folder, or
    else a folder in the warehouse, which a cluster shares too. The folder
    also becomes the context's checkpoint folder, so that
    ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and sc.getCheckpointDir():
        base = posixpath.dirname(sc.getCheckpointDir().rstrip("/"))
    if not base:
        base = posixpath.join(spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "_shared")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared folder.

    A fresh run id is taken when none is given, so runs never overwrite each
    other; pass the same id to resume a streaming job from its checkpoint.
    """
    return posixpath.join(shared_dir(spark), "inningscast", job, run_id or uuid.uuid4().hex)


def spread(df, spark: SparkSession | None = None):
    """Round-robin ``df`` over the cluster's cores when it has fewer
    partitions than that.

    Iterative jobs (boosting, trees) pass over the same persisted rows many
    times; a small input that arrives in few splits would otherwise keep
    most cores idle on every pass. Inputs with enough partitions are left
    as they are, so large tables pay no extra shuffle.
    """
    spark = spark or df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
