"""Exact order statistics of large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def values_at_ranks(rows: DataFrame, by: str, value: Column, shares: dict[str, tuple[int, int]],
                    accuracy: int = 10_000, margin: float = 4e-4) -> DataFrame:
    """``by``, the number ``n`` of its values, and for every name in ``shares``
    the value at rank ceil(n * a / b) in ascending order, given (a, b).

    Equal values each take a rank; nulls take none. No group is sorted as a
    whole: approximate quantiles bound each rank from both sides, a second pass
    counts the values below and keeps the few in between, and only these are
    put in order, equal ones as one row. Should a rank lie outside its bounds,
    they are widened, in the end to all values.
    """
    values = rows.select(F.col(by).alias("own"), value.alias("value")).where("value is not null")
    names = list(shares)
    ends = [F.percentile_approx("value", [max(0.0, a / b - margin), min(1.0, a / b + margin)], accuracy).alias(f"ends{i}")
            for i, (a, b) in enumerate(shares.values())]
    ranks = F.array(*[F.struct(F.lit(i).alias("i"), F.ceil(F.col("n") * a / b).alias("rank"), F.col(f"ends{i}")[0].alias("low"), F.col(f"ends{i}")[1].alias("high"))
                      for i, (a, b) in enumerate(shares.values())])
    bounds = values.groupBy(F.col("own").alias("key")).agg(F.count("*").alias("n"), *ends).select("key", "n", ranks.alias("ranks")).persist()
    try:
        groups = bounds.count()  # once cached, Spark knows whether they are small enough to broadcast
        near = F.filter("ranks", lambda r: F.col("value") <= r["high"])
        # Below its lower bound a value is only counted, so it needs no row of its own.
        seen = (values.join(bounds, F.col("own").eqNullSafe(F.col("key"))).select("key", "n", "value", F.inline(near))
                .groupBy("key", "n", "i", "rank", F.when(F.col("value") >= F.col("low"), F.col("value")).alias("value")).count())
        so_far = F.sum("count").over(Window.partitionBy("key", "i").orderBy(F.asc_nulls_first("value")))
        found = (seen.withColumn("so_far", so_far).where("so_far >= rank").groupBy("key", "n", "i")
                 .agg(F.min_by(F.struct("value"), "so_far")["value"].alias("value"))
                 .groupBy("key", "n").agg(*[F.max(F.when(F.col("i") == i, F.col("value"))).alias(name) for i, name in enumerate(names)])
                 .withColumnRenamed("key", by).persist())
        missed = F.lit(False)
        for name in names:
            missed = missed | F.col(name).isNull()
        if margin < 1 and (found.where(missed).limit(1).count() or found.count() < groups):
            found.unpersist()
            return values_at_ranks(rows, by, value, shares, accuracy, 100 * margin)
        return found
    finally:
        bounds.unpersist()
