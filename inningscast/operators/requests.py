"""Hand-entered forecast requests: checks before they are scored, and how their matches ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast import config
from inningscast.functions import is_regular_team, parse_match_date
from inningscast.operators.cleaning import team_key
from inningscast.operators.live import delivery_runs

# Columns that make up the state of play of a request.
STATE_COLUMNS = ("match_date", "bat_team", "bowl_team", "overs", "runs", "wickets",
                 "runs_last_5", "wickets_last_5")


def state_reasons(teams=config.REGULAR_TEAMS) -> list[tuple[str, Column]]:
    """(reason, failing condition) for each check, in report order."""
    bat, bowl = F.col("bat_team"), F.col("bowl_team")
    overs = F.col("overs")
    ball_digit = F.round(10 * (overs - F.floor(overs)))
    w, w5 = F.col("wickets"), F.col("wickets_last_5")
    r, r5 = F.col("runs"), F.col("runs_last_5")
    return [
        ("unknown_team", ~is_regular_team(bat, teams) | ~is_regular_team(bowl, teams)),
        ("same_team", F.coalesce(bat == bowl, F.lit(False))),
        ("bad_overs", overs.isNull() | F.isnan(overs) | (overs < 0) | (overs >= 20) | (ball_digit > 6)),
        ("bad_wickets", w.isNull() | w5.isNull() | (w < 0) | (w > 10) | (w5 < 0) | (w5 > w)),
        ("bad_runs", r.isNull() | r5.isNull() | (r < 0) | (r5 < 0) | (r5 > r)),
    ]


def validate_states(states: DataFrame, teams=config.REGULAR_TEAMS) -> DataFrame:
    """One row per (state_id, reason) that applies; valid states are absent."""
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in state_reasons(teams)]),
        lambda x: x.isNotNull())
    return states.select("state_id", F.explode(reasons).alias("reason"))


def valid_states(states: DataFrame, teams=config.REGULAR_TEAMS) -> DataFrame:
    """Requests that pass every check."""
    failing = None
    for _, cond in state_reasons(teams):
        c = F.coalesce(cond, F.lit(True))
        failing = c if failing is None else failing | c
    return states.where(~failing)


def repeated_requests(states: DataFrame) -> DataFrame:
    """Groups of two or more requests with the same state of play.

    Null equals null and NaN equals NaN, as in Spark's grouping.
    """
    groups = states.groupBy(*STATE_COLUMNS).agg(
        F.min("state_id").alias("first_state_id"),
        F.count(F.lit(1)).alias("requests"),
        F.array_sort(F.collect_list("state_id")).alias("state_ids"))
    return groups.where(F.col("requests") >= 2).select("first_state_id", "requests", "state_ids")


def settle(states: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The match that each request is about, and how its first innings ended.

    ``deliveries`` has the latest version of every first-innings delivery. A
    match fits a request with its day and both of its sides, whatever the case
    and the white space around their names. Matches are reduced to one row for
    each day and pair of sides before they meet the requests.
    """
    sides = [team_key(F.col(c)).alias(f"_{c}") for c in ("bat_team", "bowl_team")]
    totals = deliveries.groupBy("mid").agg(F.sum(delivery_runs()).cast("bigint").alias("final_total"))
    fits = (deliveries.select("mid", F.col("match_date").alias("_day"), *sides).distinct().join(totals, "mid")
            .groupBy("_day", "_bat_team", "_bowl_team").agg(F.count("*").alias("candidates"), F.min(F.struct("mid", "final_total")).alias("match")))
    one = F.when(F.col("candidates") == 1, F.col("match"))
    return (states.select("state_id", parse_match_date("match_date").alias("_day"), *sides, F.col("actual").alias("typed_total"))
            .join(fits, ["_day", "_bat_team", "_bowl_team"], "left")
            .select("state_id", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), one["mid"].alias("mid"),
                    one["final_total"].alias("final_total"), "typed_total", (F.col("typed_total") == one["final_total"]).alias("agrees")))
