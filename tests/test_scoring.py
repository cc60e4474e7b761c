"""Scoring reports against brute force over the held-out predictions and
the requests, which are themselves checked against NumPy elsewhere."""

import math

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import Observation
from pyspark.sql import functions as F

from inningscast import config
from inningscast.operators.profiling import corr_matrix
from inningscast.plans import modeling
from inningscast.plans.inputs import deliveries
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return modeling.heldout_predictions(spark, sf001).toPandas()


def test_error_by_over(spark, sf001, scored):
    s = scored.assign(over_no=scored.overs.astype(float).apply(math.floor), e=scored.total - scored.prediction)
    exp = s.groupby("over_no").agg(rows=("e", "size"), mae=("e", lambda x: x.abs().mean()),
                                   rmse=("e", lambda x: math.sqrt((x ** 2).mean())), bias=("e", "mean")).reset_index()
    assert_same_rows(modeling.error_by_over(spark, sf001).toPandas(), exp, rel=1e-9, abs_tol=1e-9)


def test_error_by_team(spark, sf001, scored):
    s = scored.assign(e=scored.total - scored.prediction)
    exp = s.groupby("bat_team").agg(rows=("e", "size"), matches=("mid", "nunique"),
                                     mae=("e", lambda x: x.abs().mean()),
                                     rmse=("e", lambda x: math.sqrt((x ** 2).mean())),
                                     bias=("e", "mean")).reset_index()
    got = modeling.error_by_team(spark, sf001).toPandas()
    assert set(got.bat_team) <= set(config.REGULAR_TEAMS)
    assert_same_rows(got, exp, rel=1e-9, abs_tol=1e-9)


def test_predicted_vs_actual(spark, sf001, scored):
    s = scored.assign(band_low=(np.floor(scored.prediction / 10) * 10).astype(int),
                      e=scored.total - scored.prediction)
    exp = s.groupby("band_low").agg(rows=("e", "size"), avg_prediction=("prediction", "mean"),
                                    avg_total=("total", "mean"), avg_error=("e", "mean")).reset_index()
    assert_same_rows(modeling.predicted_vs_actual(spark, sf001).toPandas(), exp, rel=1e-9, abs_tol=1e-9)


def test_score_ranges_columns(scored):
    assert (scored.score == np.trunc(scored.prediction).astype(int)).all()
    assert (scored.low == scored.score - 10).all() and (scored.high == scored.score + 5).all()


def test_match_states_scoring_and_backtest(spark, sf001):
    states = spark.read.parquet(f"{sf001}/match_states.parquet").toPandas()
    scored = modeling.score_match_states(spark, sf001).toPandas().set_index("state_id")
    regular = set(config.REGULAR_TEAMS)
    ok = (states.bat_team.isin(regular) & states.bowl_team.isin(regular)
          & states[list(config.NUMERIC_FEATURES)].notna().all(axis=1))
    assert len(scored) == len(states)
    assert scored.loc[states[~ok].state_id].prediction.isna().all()
    assert scored.loc[states[ok].state_id].prediction.notna().all()
    bt = modeling.backtest_ranges(spark, sf001).toPandas()
    expected_ids = set(states[ok & states.actual.notna()].state_id)
    assert set(bt.state_id) == expected_ids
    assert ((bt.low <= bt.actual) & (bt.actual <= bt.high)).eq(bt.hit).all()
    summary = modeling.backtest_summary(spark, sf001).first()
    assert summary.states == len(bt) and summary.hits == int(bt.hit.sum())
    assert summary.mean_abs_error == pytest.approx(bt.error.abs().mean())


def test_imputed_linear_eval_counts(spark, sf001):
    row = modeling.imputed_linear_eval(spark, sf001).first()
    filled = modeling.impute_missing_rows(spark, sf001).toPandas()
    filled = filled[filled.total.notna()]
    years = pd.to_datetime(filled.date).dt.year
    assert row.train_rows == int((years <= 2016).sum()) and row.test_rows == int((years >= 2017).sum())
    assert row.rmse >= row.mae > 0


def test_stage_and_split_agree(spark, sf001):
    stages = {r.stage: r.rows for r in modeling_stage_counts(spark, sf001)}
    from inningscast.plans import archive
    split = archive.split_by_year(spark, sf001).toPandas()
    assert stages["train"] == int((split.split == "train").sum())
    assert stages["test"] == int((split.split == "test").sum())


def modeling_stage_counts(spark, folder):
    from inningscast.plans import archive
    return archive.stage_counts(spark, folder).collect()


def test_preview_is_a_prefix_of_the_full_order(spark, odd):
    from inningscast.plans import archive
    top = archive.preview_rows(spark, odd).toPandas()
    assert list(top["rank"]) == [1, 2, 3, 4, 5]
    full = deliveries(spark, odd).where("mid IS NOT NULL").orderBy("mid").limit(1).first()
    assert top.iloc[0].mid == full.mid


def test_validated_scores_are_the_valid_subset(spark, sf001):
    from inningscast.plans.requests import match_states_validate
    every = modeling.score_match_states(spark, sf001).toPandas().set_index("state_id")
    valid = modeling.score_validated_states(spark, sf001).toPandas().set_index("state_id")
    failing = set(r.state_id for r in match_states_validate(spark, sf001).collect())
    states = spark.read.parquet(f"{sf001}/match_states.parquet").select("state_id").toPandas()
    assert set(valid.index) == set(states.state_id) - failing
    assert np.allclose(valid.prediction, every.loc[valid.index].prediction)


def test_unscorable_states_are_counted_on_the_way(spark, odd):
    report = Observation("counted")
    scored = modeling.score_match_states(spark, odd, report).collect()
    assert report.get["unscorable"] == sum(r.prediction is None for r in scored) > 0


def test_correlations_with_gaps_equal_pandas(spark):
    rows = [(1, 2.0, None), (2, 4.5, 1), (None, 5.0, 2), (4, 7.0, 2), (5, None, 9), (7, 8.25, 3), (None, None, None)]
    frame = spark.createDataFrame(rows, "a int, b double, c int").withColumn("same", F.lit(0.1))
    names = ["a", "b", "c", "same"]
    expected = frame.toPandas()[names].corr()
    for r in corr_matrix(frame, names).collect():
        if "same" in (r.col_a, r.col_b):
            assert r.r is None
        else:
            assert r.r == pytest.approx(expected.loc[r.col_a, r.col_b], rel=1e-12)
