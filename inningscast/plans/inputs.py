"""Inputs shared by the jobs: the archive, cleaned and split for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inningscast import config
from inningscast.operators.cleaning import (
    clean_deliveries,
    model_rows,
    test_rows,
    train_rows,
)
from inningscast.sources import read_table


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The ball-by-ball archive of a data folder."""
    return read_table(spark, folder, "deliveries")


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The archive after the project's cleaning (see ``clean_deliveries``)."""
    return clean_deliveries(deliveries(spark, folder))


def modelling_split(spark: SparkSession, folder: str,
                    last_train_year: int = config.LAST_TRAIN_YEAR,
                    keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the cleaned archive, without nulls.

    ``keep`` names extra raw columns (such as ``mid`` or ``venue``) to carry
    next to the cleaned ones.
    """
    raw = deliveries(spark, folder)
    clean = clean_deliveries(raw, extra=keep) if keep else clean_deliveries(raw)
    rows = model_rows(clean)
    return train_rows(rows, last_train_year), test_rows(rows, last_train_year)
