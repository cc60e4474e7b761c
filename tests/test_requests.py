"""Request checks on hand-built rows (all made up for the test)."""

import numpy as np
from pyspark.sql import functions as F

from inningscast.models.linear import equations
from inningscast.operators.requests import repeated_requests, settle, valid_states, validate_states
from inningscast.plans import modeling, requests
from inningscast.plans.inputs import modelling_split

DDL = ("state_id bigint, match_date string, bat_team string, bowl_team string, overs double, "
       "runs int, wickets int, runs_last_5 int, wickets_last_5 int")


def test_every_reason_is_reported(spark):
    rows = [
        (1, "2018-4-1", "Bay Thunder", "Forest Owls", 9.2, 79, 2, 40, 1),      # valid
        (2, "2018-4-1", "Bay Thunder", "forest owls", 9.2, 79, 2, 40, 1),      # unknown team
        (3, "2018-4-1", "Bay Thunder", "Bay Thunder", 9.2, 79, 2, 40, 1),      # same team
        (4, "2018-4-1", "Bay Thunder", "Forest Owls", 9.7, 79, 2, 40, 1),      # ball digit 7
        (5, "2018-4-1", "Bay Thunder", "Forest Owls", float("nan"), 79, 11, 40, 1),
        (6, "2018-4-1", None, "Forest Owls", 20.0, 30, 2, 40, 3),              # several at once
        (7, None, "Bay Thunder", "Forest Owls", 5.0, None, 0, 0, 0),
    ]
    df = spark.createDataFrame(rows, DDL)
    got = {}
    for r in validate_states(df).collect():
        got.setdefault(r.state_id, set()).add(r.reason)
    assert 1 not in got
    assert got[2] == {"unknown_team"}
    assert got[3] == {"same_team"}
    assert got[4] == {"bad_overs"}
    assert got[5] == {"bad_overs", "bad_wickets"}
    assert got[6] == {"unknown_team", "bad_overs", "bad_wickets", "bad_runs"}
    assert got[7] == {"bad_runs"}
    assert [r.state_id for r in valid_states(df).collect()] == [1]


def test_repeats_group_null_and_nan_together(spark):
    rows = [
        (10, None, "Bay Thunder", "Forest Owls", float("nan"), 50, 1, 30, 0),
        (11, None, "Bay Thunder", "Forest Owls", float("nan"), 50, 1, 30, 0),
        (12, "2018-4-1", "Bay Thunder", "Forest Owls", 9.2, 50, 1, 30, 0),
        (13, "2018-4-1", "Bay Thunder ", "Forest Owls", 9.2, 50, 1, 30, 0),
        (14, "2018-4-1", "Bay Thunder", "Forest Owls", 9.2, 50, 1, 30, 0),
    ]
    out = {r.first_state_id: (r.requests, list(r.state_ids))
           for r in repeated_requests(spark.createDataFrame(rows, DDL)).collect()}
    assert out == {10: (2, [10, 11]), 12: (2, [12, 14])}


def test_effects_add_up_to_the_forecast(spark, odd):
    rows = requests.forecast_explanations(spark, odd).toPandas().set_index("state_id")
    scored = modeling.score_match_states(spark, odd).where("prediction is not null").toPandas().set_index("state_id")
    assert len(rows) == len(scored) and np.allclose(rows.prediction, scored.prediction[rows.index])
    assert np.allclose(rows.baseline + rows.filter(like="_effect").sum(axis=1), rows.prediction)
    train, _ = modelling_split(spark, odd)
    effects = train.select(*equations(train).explained()).toPandas()
    assert np.allclose(effects.filter(like="_effect").mean(), 0, atol=1e-8)  # every effect is zero on average
    assert np.isclose(effects.baseline[0], train.toPandas().total.mean())


def test_requests_are_settled_by_day_and_sides(spark):
    """Made-up matches: 1 is the only one of its day, 2 and 3 are alike."""
    balls = spark.createDataFrame([(1, "2018-04-01", "Owls", "Gulls", 4, 1), (1, "2018-04-01", "Owls", "Gulls", 6, None),
                                   (2, "2018-04-02", "Owls", "Gulls", 1, 0), (3, "2018-04-02", "owls ", "Gulls", 1, 0)],
                                  "mid long, day string, bat_team string, bowl_team string, runs_bat int, extras int")
    states = spark.createDataFrame([(1, "2018-4-1", " OWLS", "gulls\t", 11), (2, "2018-04-01", "Owls", "Gulls", None), (3, "2018-04-02", "Owls", "Gulls", 1),
                                    (4, None, "Owls", "Gulls", 1), (5, "soon", "Owls", None, 1), (6, "2018-04-01", "Gulls", "Owls", 11), (7, "2018-04-01", "Owls", "Gulls", 9)],
                                   "state_id long, match_date string, bat_team string, bowl_team string, actual int")
    got = settle(states, balls.withColumn("match_date", F.to_date("day")))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 1, 1, 11, 11, True), (2, 1, 1, 11, None, None), (3, 2, None, None, 1, None), (4, 0, None, None, 1, None),
        (5, 0, None, None, 1, None), (6, 0, None, None, 11, None), (7, 1, 1, 11, 9, False)]
