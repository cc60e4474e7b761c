"""Jobs over the hand-entered forecast requests."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from inningscast.operators import requests
from inningscast.session import job_dir
from inningscast.sources import read_table


def match_states_validate(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every failed check per request; failing requests are written to a
    quarantine table and the rest to the table that scoring reads."""
    out = out or job_dir(spark, "match_states_validate")
    states = read_table(spark, folder, "match_states")
    reasons = requests.validate_states(states)
    reasons.write.mode("overwrite").parquet(posixpath.join(out, "quarantine"))
    requests.valid_states(states).write.mode("overwrite").parquet(posixpath.join(out, "valid"))
    return spark.read.parquet(posixpath.join(out, "quarantine"))


def repeated_requests_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that repeat the same state of play under different ids, so each can be answered once."""
    return requests.repeated_requests(read_table(spark, folder, "match_states"))


def settle_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each request's match in the live feed, and check the total typed by hand against it."""
    from inningscast.operators.live import latest_versions
    columns = ["mid", "innings", "match_date", "bat_team", "bowl_team", "runs_bat", "extras"]
    latest = latest_versions(read_table(spark, folder, "ball_events"), columns).where("innings = 1")
    return requests.settle(read_table(spark, folder, "match_states"), latest)


def forecast_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """How many runs each input of a request adds to its forecast or takes away.

    Effects are counted from ``baseline``, the mean total of the model's
    training rows, and add up to the prediction. Requests that can't be scored
    are left out.
    """
    from inningscast.models.linear import equations
    from inningscast.models.regressors import scorable
    from inningscast.plans.inputs import modelling_split
    fitted = equations(modelling_split(spark, folder)[0])
    states = read_table(spark, folder, "match_states").where(scorable())
    return states.select("state_id", *fitted.explained(), fitted.solve().prediction().alias("prediction"))
