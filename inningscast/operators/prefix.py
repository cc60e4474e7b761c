"""Running sums within a key when one key may be too large for one task.

A window function sorts all rows of a key in one task. ``running_sums``
instead range-partitions the rows by (key, order), so a large key spans many
partitions; each partition computes local running sums, per-partition
totals (one row per partition and key) give each partition its offset, and
sums over the last ``n`` rows come from a self-join on the row position.
Every step is a distributed shuffle or aggregate; no task sees more than
its range partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inningscast.session import shared_dir


def running_sums(df: DataFrame, key: list[str], order: list[str], values: dict[str, Column],
                 last_n: int | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``<name>_so_far`` (sum up to and including the row) and, with
    ``last_n``, ``<name>_last`` (sum over the last ``last_n`` rows) for each
    value, plus ``position`` (1-based row number within the key).

    ``order`` must order the rows of a key totally; keys must not be null.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = list(values)
    base = df.withColumns({f"_v_{k}": values[k].cast("bigint") for k in names})
    ranged = (base.repartitionByRange(n, *[F.col(c) for c in key + order])
              .withColumn("_part", F.spark_partition_id()))
    # Fix the partition ids for the passes below.
    ranged = ranged.checkpoint(eager=True)
    local = Window.partitionBy("_part", *key).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    stepped = ranged.withColumns({f"_c_{k}": F.sum(f"_v_{k}").over(local) for k in names}) \
        .withColumn("_r", F.row_number().over(Window.partitionBy("_part", *key).orderBy(*order)))
    sizes = ranged.groupBy("_part", *key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{k}").alias(f"_s_{k}") for k in names])
    before = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", *key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_on"),
        *[F.coalesce(F.sum(f"_s_{k}").over(before), F.lit(0)).alias(f"_os_{k}") for k in names])
    out = (stepped.join(offsets, ["_part", *key])
           .withColumn("position", (F.col("_r") + F.col("_on")).cast("bigint"))
           .withColumns({f"{k}_so_far": F.col(f"_c_{k}") + F.col(f"_os_{k}") for k in names}))
    if last_n:
        earlier = out.select(*key, (F.col("position") + last_n).alias("position"),
                             *[F.col(f"{k}_so_far").alias(f"_p_{k}") for k in names])
        out = (out.join(earlier, [*key, "position"], "left")
               .withColumns({f"{k}_last": F.col(f"{k}_so_far") - F.coalesce(F.col(f"_p_{k}"), F.lit(0))
                             for k in names}))
    helpers = [c for c in out.columns if c.startswith("_")]
    return out.drop(*helpers)
