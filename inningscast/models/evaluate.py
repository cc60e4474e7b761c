"""Regression error metrics computed as one aggregate.

Errors are averaged per row. R² is ``1 - MSE / population variance`` of the
label (null when the label is constant), which is not the squared
correlation that ``regr_r2`` returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metric_columns(label: str = "total", prediction: str = "prediction",
                   suffix: str = "") -> list[Column]:
    """Aggregate columns rows, mae, mse, rmse, r2 and bias (+ ``suffix``)."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    err = y - p
    mse = F.avg(err * err)
    return [
        F.count(F.lit(1)).alias("rows" + suffix),
        F.avg(F.abs(err)).alias("mae" + suffix),
        mse.alias("mse" + suffix),
        F.sqrt(mse).alias("rmse" + suffix),
        (F.lit(1.0) - F.try_divide(mse, F.var_pop(y))).alias("r2" + suffix),
        F.avg(err).alias("bias" + suffix),
    ]


def compare_models(scored: DataFrame, predictions: dict[str, str], label: str = "total") -> DataFrame:
    """Metrics for several prediction columns of the same rows, in one pass.

    ``predictions`` maps a model name to its prediction column; the result
    has one row per model.
    """
    aggs = []
    for i, col in enumerate(predictions.values()):
        aggs += metric_columns(label, col, suffix=f"_{i}")
    stats = scored.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("model"),
                        *[F.col(f"{m}_{i}").alias(m) for m in ("rows", "mae", "mse", "rmse", "r2", "bias")])
               for i, name in enumerate(predictions)]
    return stats.select(F.inline(F.array(*entries)))


def regression_metrics(df: DataFrame, label: str = "total", prediction: str = "prediction",
                       by: list[str] | None = None) -> DataFrame:
    """rows, mae, mse, rmse, r2 and bias (mean of label - prediction)."""
    cols = metric_columns(label, prediction)
    return df.groupBy(*by).agg(*cols) if by else df.agg(*cols)
