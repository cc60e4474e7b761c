"""Column expressions and small operators on hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from inningscast.functions import (
    balls_from_overs,
    min_progress_predicate,
    parse_match_date,
    range_high,
    range_low,
    truncate_toward_zero,
)
from inningscast.models.boosting import weighted_median
from inningscast.models.evaluate import regression_metrics
from inningscast.operators.matches import runs_histogram


def test_min_progress_excludes_null_and_nan(spark):
    df = spark.createDataFrame([(4.6,), (5.0,), (5.1,), (None,), (float("nan"),)], "overs double")
    kept = [r.overs for r in df.where(min_progress_predicate()).collect()]
    assert sorted(kept) == [5.0, 5.1]


def test_parse_match_date(spark):
    df = spark.createDataFrame([("2008-4-8",), ("2008-04-08",), ("2008-02-30",), (None,)], "date string")
    got = [r.d for r in df.select(parse_match_date("date").alias("d")).collect()]
    assert str(got[0]) == "2008-04-08" and got[0] == got[1]
    assert got[2] is None and got[3] is None


def test_truncate_and_range(spark):
    df = spark.createDataFrame([(169.9,), (-1.9,), (float("nan"),)], "p double")
    score = truncate_toward_zero("p")
    rows = df.select(score.alias("s"), range_low(score).alias("lo"), range_high(score).alias("hi")).collect()
    assert (rows[0].s, rows[0].lo, rows[0].hi) == (169, 159, 174)
    assert (rows[1].s, rows[1].lo, rows[1].hi) == (-1, -11, 4)
    assert rows[2].s is None


def test_balls_and_run_rate_example(spark):
    from inningscast.operators.matches import run_rate
    df = spark.createDataFrame([(1, 9.2, 79), (1, 0.0, 0), (1, None, 5), (1, float("nan"), 5)],
                               "mid bigint, overs double, runs int")
    rows = run_rate(df).collect()
    assert rows[0].balls == 56 and math.isclose(rows[0].run_rate, 8.4642857, rel_tol=1e-6)
    assert rows[1].balls == 0 and rows[1].run_rate is None
    assert rows[2].balls is None and rows[3].balls is None


def test_metrics_example(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 5.0)], "total int, prediction double")
    m = regression_metrics(df).first()
    assert m.mae == pytest.approx(1.0)
    assert m.mse == pytest.approx(5 / 3)
    assert m.r2 == pytest.approx(-1.5)


def test_metrics_constant_label_gives_null_r2(spark):
    df = spark.createDataFrame([(3, 2.0), (3, 4.0)], "total int, prediction double")
    assert regression_metrics(df).first().r2 is None


def test_weighted_median_is_a_member(spark):
    df = spark.createDataFrame([(40.0, 10.0, 30.0, 20.0)], "a double, b double, c double, d double")
    got = df.select(weighted_median(F.array("a", "b", "c", "d"), [1.0, 1.0, 1.0, 1.0]).alias("m")).first().m
    assert got == 20.0
    heavy = df.select(weighted_median(F.array("a", "b", "c", "d"), [5.0, 1.0, 1.0, 1.0]).alias("m")).first().m
    assert heavy == 40.0


def test_runs_histogram_upper_bound_goes_to_last_bucket(spark):
    rows = [(v,) for v in (0, 14, 15, 299, 300, 450, -1, None)]
    df = spark.createDataFrame(rows, "runs int")
    hist = {r.bucket: r.rows for r in runs_histogram(df).collect()}
    assert len(hist) == 20
    assert hist[1] == 2 and hist[2] == 1 and hist[20] == 3
    assert sum(hist.values()) == 6


def test_balls_from_overs_notation(spark):
    df = spark.createDataFrame([(0.1,), (9.2,), (19.6,), (20.0,)], "overs double")
    assert [r.b for r in df.select(balls_from_overs("overs").alias("b")).collect()] == [1, 56, 120, 120]


def test_memory_settings_parse():
    from inningscast.models.trees import memory_mb
    assert memory_mb("4g") == 4096 and memory_mb("512m") == 512 and memory_mb("2048MB") == 2048


def test_team_names_lose_white_space_of_any_kind(spark):
    from inningscast.operators.cleaning import normalize_team_names
    rows = spark.createDataFrame([(1, 0.1, "\tbay thunder\u00a0", "Forest Owls")], "mid long, overs double, bat_team string, bowl_team string")
    teams = spark.createDataFrame([("Bay Thunder",), ("Forest Owls",)], "team_name string")
    got = normalize_team_names(rows, teams).first()
    assert (got.bat_team, got.bat_fixed, got.bowl_fixed) == ("Bay Thunder", True, False)
