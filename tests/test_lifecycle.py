"""Choosing, refreshing and calibrating the forecast model."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from inningscast import config
from inningscast.models.boosting import fit_adaboost
from inningscast.models.linear import fit_least_squares
from inningscast.models.refresh import add_matches, equations_by_season
from inningscast.models.regressors import KINDS, Regressor, fit_regressor
from inningscast.operators.cleaning import clean_deliveries, model_rows
from inningscast.operators.ranks import values_at_ranks
from inningscast.plans import lifecycle, live, modeling
from inningscast.plans.inputs import deliveries, modelling_split

SHARES = {"low": (1, 10), "middle": (1, 2), "high": (9, 10), "last": (1, 1)}


@pytest.mark.parametrize(("accuracy", "margin"), [(10_000, 4e-4), (20, 0.01)])  # the second needs wider bounds
def test_values_at_ranks_match_a_full_sort(spark, accuracy, margin):
    rng = random.Random(1)
    rows = [(g, rng.choice([1.5, rng.random(), -rng.random()])) for g in (1, 1, 1, 2, None) for _ in range(700)]
    rows += [(3, 7.0)] * 500 + [(4, 2.0), (5, None), (1, None)]
    got = values_at_ranks(spark.createDataFrame(rows, "g int, x double").repartition(6), "g", F.col("x"), SHARES, accuracy, margin)
    expected = set()
    for g in {g for g, x in rows if x is not None}:
        xs = sorted(x for h, x in rows if h == g and x is not None)
        expected.add((g, len(xs), *[xs[math.ceil(len(xs) * a / b) - 1] for a, b in SHARES.values()]))
    assert {tuple(r) for r in got.collect()} == expected


def test_ranges_match_numpy_and_can_be_used_for_scoring(spark, sf001, tmp_path):
    rows = {r.over_no: r for r in lifecycle.calibrated_ranges(spark, sf001, str(tmp_path / "offsets")).collect()}
    model, test = modeling.fit_linear(spark, sf001)
    held = test.select(F.floor("overs").alias("o"), (F.col("total") - model.prediction()).alias("e")).toPandas()
    live_rows = live.live_forecasts(spark, sf001, model).where("prediction is not null").toPandas()
    assert set(rows) == set(held.o)
    for over, r in rows.items():
        errors = np.sort(held.e[held.o == over])
        n = len(errors)
        assert (r.errors, r.low_offset, r.high_offset) == (n, errors[math.ceil(n / 10) - 1], errors[math.ceil(9 * n / 10) - 1])
        mine = live_rows[np.floor(live_rows.overs) == over]
        missed = mine.final - mine.prediction
        assert r.forecasts == len(mine) and r.coverage == pytest.approx(((missed >= r.low_offset) & (missed <= r.high_offset)).mean(), abs=2 / len(mine))
    states = spark.createDataFrame([(7.3, 150.0), (None, 150.0), (7.0, None)], "overs double, prediction double")
    ranges = lifecycle.with_range(states, spark.read.parquet(str(tmp_path / "offsets"))).collect()
    assert sorted(r.low for r in ranges if r.low) == [pytest.approx(150 + rows[7].low_offset)]


def test_refreshed_fits_equal_full_refits(spark, sf001, tmp_path):
    got = {r.trained_through: r for r in lifecycle.model_refresh_eval(spark, sf001, str(tmp_path)).collect()}
    new = live.archive_live_innings(spark, sf001, str(tmp_path / "again"))
    both = model_rows(clean_deliveries(deliveries(spark, sf001).join(new.select("mid").distinct(), "mid", "left_anti").unionByName(new)))
    test = model_rows(clean_deliveries(new)).where(F.year("date") == 2019)
    for year, r in got.items():
        model = fit_least_squares(both.where(F.year("date") <= year))
        error = test.agg(F.avg(F.abs(F.col("total") - model.prediction())), F.count("*")).first()
        assert (r.train_rows, r.test_rows) == (model.train_rows, error[1]) and r.mae == pytest.approx(error[0], rel=1e-9)
    assert [got[y].train_rows for y in (2016, 2017, 2018)] == sorted(r.train_rows for r in got.values())


def test_a_match_that_comes_again_replaces_its_sums(spark, sf001, tmp_path):
    store, rows = str(tmp_path / "sums"), deliveries(spark, sf001)
    some = [r.mid for r in rows.select("mid").distinct().orderBy("mid").limit(30).collect()]
    add_matches(store, rows)
    changed = rows.where(F.col("mid").isin(some[:20])).withColumn("total", F.col("total") + 9)
    add_matches(store, changed)
    add_matches(store, rows.where(F.col("mid").isin(some[20:])).withColumn("bat_team", F.lit("Nobody")))  # no row for the model
    expected = fit_least_squares(model_rows(clean_deliveries(rows.where(~F.col("mid").isin(some)).unionByName(changed))))
    total = None
    for equations in equations_by_season(spark, store).values():
        total = equations if total is None else total.__iadd__(equations)
    model = total.solve()
    assert model.train_rows == expected.train_rows
    assert np.allclose([c for _, c in model.terms()], [c for _, c in expected.terms()], rtol=1e-7, atol=1e-7)


def test_the_selected_model_is_saved_and_never_sees_the_test_seasons(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    rows = {r.model: r for r in lifecycle.select_model(spark, sf001, path, kinds=("linear", "decision_tree")).collect()}
    backtest = modeling.season_backtest(spark, sf001, 2016, 2016).first()
    linear, best = rows["linear"], min(rows.values(), key=lambda r: (r.validation_rmse, r.model))
    assert (linear.train_rows, linear.validation_rows, linear.validation_rmse) == (backtest.train_rows, backtest.test_rows, pytest.approx(backtest.rmse))
    assert [r.model for r in rows.values() if r.selected] == [best.model] == [r.model for r in rows.values() if r.test_rmse is not None]
    _, test = modelling_split(spark, sf001)
    again = Regressor.load(spark, path).score(test).agg(F.sqrt(F.avg(F.pow(F.col("total") - F.col("prediction"), 2)))).first()[0]
    assert best.test_rmse == pytest.approx(again, rel=1e-9)


@pytest.mark.parametrize("kind", KINDS)
def test_every_kind_scores_alike_after_loading(spark, tiny, tmp_path, monkeypatch, kind):
    from inningscast.models import trees
    monkeypatch.setattr(trees, "FOREST_TREES", 3)
    monkeypatch.setattr(trees, "TREE_DEPTH", 5)
    train, _ = modelling_split(spark, tiny)
    fitted = Regressor(kind, fit_adaboost(train, 3)) if kind == "adaboost" else fit_regressor(kind, train)
    fitted.save(spark, str(tmp_path / "model"))
    team, other = config.REGULAR_TEAMS[:2]
    states = spark.createDataFrame(
        [(1, team, other, 9.2, 70, 2, 40, 1, "x"), (2, "Nobody", other, 9.2, 70, 2, 40, 1, "x"), (3, team, other, float("nan"), 70, 2, 40, 1, "x"),
         (4, team, other, 9.2, None, 2, 40, 1, "x")],
        "id int, bat_team string, bowl_team string, overs double, runs int, wickets int, runs_last_5 int, wickets_last_5 int, features string")
    first, again = (m.score(states).orderBy("id").collect() for m in (fitted, Regressor.load(spark, str(tmp_path / "model"))))
    assert [r.prediction for r in first] == [r.prediction for r in again] and [r.prediction is None for r in first] == [False, True, True, True]
    assert first[0].runs == 70 and first[0].features == "x"
