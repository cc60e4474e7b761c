"""Least squares, walk-forward fits and boosting against NumPy versions
written here, and properties of the tree models."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from inningscast import config
from inningscast.models.boosting import ensemble_prediction, fit_adaboost
from inningscast.models.crossed import fit_crossed
from inningscast.models.levels import fit_with_levels
from inningscast.models.linear import fit_least_squares
from inningscast.operators.encoding import one_hot_fixed
from inningscast.plans import modeling
from inningscast.plans.inputs import modelling_split


def design(df, extra_blocks=()):
    """Rows as a dense NumPy matrix with every indicator level (21+ columns)."""
    enc = one_hot_fixed(one_hot_fixed(df, "bat_team"), "bowl_team")
    names = config.feature_names()
    for col, levels in extra_blocks:
        enc = one_hot_fixed(enc, col, levels)
        names = names + [f"{col}_{v}" for v in levels]
    pdf = enc.select(*[F.col(f"`{c}`").cast("double") for c in names],
                     F.col("total").cast("double").alias("_y")).toPandas()
    return np.c_[np.ones(len(pdf)), pdf[names].values], pdf["_y"].values


@pytest.fixture(scope="module")
def split(spark, sf001):
    train, test = modelling_split(spark, sf001)
    return train.cache(), test.cache()


def test_linear_predictions_match_lstsq_on_all_21_indicators(spark, split):
    train, test = split
    model = fit_least_squares(train)
    x, y = design(train)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    xt, _ = design(test)
    got = test.select(model.prediction().alias("p")).toPandas()["p"].values
    assert np.max(np.abs(got - xt @ beta)) < 1e-6


def test_linear_train_eval_errors(spark, split, sf001):
    train, test = split
    x, y = design(train)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    xt, yt = design(test)
    err = yt - xt @ beta
    row = modeling.linear_train_eval(spark, sf001).first()
    assert row.train_rows == len(y) and row.test_rows == len(yt)
    assert row.mae == pytest.approx(np.mean(np.abs(err)), rel=1e-9)
    assert row.mse == pytest.approx(np.mean(err ** 2), rel=1e-9)
    assert row.r2 == pytest.approx(1 - np.mean(err ** 2) / np.var(yt), rel=1e-9)


def test_coefficients_are_identifiable_and_reproduce_predictions(spark, split, sf001):
    train, test = split
    coefs = dict((r.term, r.coefficient) for r in modeling.linear_coefficients(spark, sf001).collect())
    assert len(coefs) == 20 and "bat_team_Amber Comets" not in coefs
    model = fit_least_squares(train)
    row = test.limit(1).collect()[0]
    manual = coefs["intercept"] + sum(coefs[c] * float(row[c]) for c in config.NUMERIC_FEATURES)
    manual += coefs.get(f"bat_team_{row.bat_team}", 0.0) + coefs.get(f"bowl_team_{row.bowl_team}", 0.0)
    got = test.limit(1).select(model.prediction().alias("p")).first().p
    assert manual == pytest.approx(got, abs=1e-6)


def test_rank_deficient_design_fails_when_full_rank_required(spark, split):
    train, _ = split
    no_amber = train.where(F.col("bat_team") != "Amber Comets")
    with pytest.raises(ValueError):
        fit_least_squares(no_amber, require_full_rank=True)


def test_season_backtest_equals_separate_refits(spark, split, sf001):
    from inningscast.operators.cleaning import model_rows
    from inningscast.plans.inputs import cleaned
    rows = model_rows(cleaned(spark, sf001)).withColumn("season", F.year("date")).cache()
    got = {r.season: r for r in modeling.season_backtest(spark, sf001).collect()}
    assert set(got) == {y for y in range(2010, 2018)
                        if rows.where(F.col("season") == y).limit(1).count()}
    for y in (2010, 2014, 2017):
        model = fit_least_squares(rows.where(F.col("season") < y))
        test = rows.where(F.col("season") == y).withColumn("prediction", model.prediction())
        mae = test.agg(F.avg(F.abs(F.col("total") - F.col("prediction")))).first()[0]
        assert got[y].mae == pytest.approx(mae, rel=1e-9)
        assert got[y].train_rows == model.train_rows


@pytest.mark.parametrize("without_venue", [False, True])
def test_venue_model_matches_smallest_lstsq(spark, sf001, tmp_path, without_venue):
    train, test = modelling_split(spark, sf001, keep=("venue",))
    if not without_venue:
        train = train.where(F.col("venue").isNotNull())
    else:  # made-up gaps: every seventh score has no venue
        train = train.withColumn("venue", F.when(F.col("runs") % 7 != 0, F.col("venue")))
    venues = sorted(r.venue for r in train.where(F.col("venue").isNotNull()).select("venue").distinct().collect())
    x, y = design(train, [("venue", venues)])
    # Centring leaves the intercept out of the norm that lstsq keeps small.
    beta, *_ = np.linalg.lstsq(x[:, 1:] - x[:, 1:].mean(0), y - y.mean(), rcond=1e-10)
    # A row without a venue counts too, also where training has none.
    test = test.withColumn("venue", F.when(F.col("runs") % 5 != 0, F.col("venue")))
    xt, yt = design(test, [("venue", venues)])
    expected = y.mean() + (xt[:, 1:] - x[:, 1:].mean(0)) @ beta
    scored = fit_with_levels(train, "venue", str(tmp_path / "means")).score(test)
    got = scored.agg(F.sum("prediction"), F.sum(F.col("prediction") * F.col("total")),
                     F.sum(F.col("prediction") * F.col("runs"))).first()
    runs = xt[:, 1 + config.feature_names().index("runs")]
    assert got[0] == pytest.approx(expected.sum(), rel=1e-9)
    assert got[1] == pytest.approx((expected * yt).sum(), rel=1e-9)
    assert got[2] == pytest.approx((expected * runs).sum(), rel=1e-9)


def test_venue_model_takes_many_venues(spark, sf001, tmp_path):
    train, test = modelling_split(spark, sf001, keep=("venue",))
    # Made-up venues: nearly every row has its own.
    train = train.withColumn("venue", F.concat(F.lit("Ground "), F.xxhash64("runs", "total", "overs") % 20_000))
    model = fit_with_levels(train, "venue", str(tmp_path / "means"))
    assert model.effects.count() > 1_000
    assert model.score(test).where(F.col("prediction").isNull() | F.isnan("prediction")).isEmpty()


def test_par_scores_differ_by_venue_alone(spark, sf001):
    rows = modeling.venue_par_scores(spark, sf001).toPandas()
    wide = rows.pivot(index=["over_no", "wickets"], columns="venue", values="par_score")
    assert not wide.isna().any().any()
    apart = wide.sub(wide.iloc[:, 0], axis=0)
    assert (apart.max() - apart.min()).max() < 1e-8
    train, _ = modelling_split(spark, sf001)
    assert rows.groupby("venue").states.sum().eq(train.count()).all()


def test_player_model_matches_ridge(spark, sf001):
    train, test = modelling_split(spark, sf001, keep=("batsman", "bowler"))
    levels = [(c, sorted(r[0] for r in train.where(F.col(c).isNotNull()).select(c).distinct().collect()))
              for c in ("batsman", "bowler")]

    def matrix(df):
        pdf = df.toPandas()
        teams = [(pdf[c] == t).to_numpy(float) for c in ("bat_team", "bowl_team") for t in config.REGULAR_TEAMS]
        players = [(pdf[c] == v).to_numpy(float) for c, vs in levels for v in vs]
        return np.stack([*teams, *pdf[list(config.NUMERIC_FEATURES)].to_numpy(float).T, *players], axis=1), pdf.total.to_numpy(float)

    x, y = matrix(train)
    xc = x - x.mean(0)
    beta = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ (y - y.mean()))
    xt, yt = matrix(test)
    error = yt - y.mean() - (xt - x.mean(0)) @ beta
    row = modeling.player_model_eval(spark, sf001).where("model = 'linear_players'").first()
    assert row.features == x.shape[1] and row.test_rows == len(yt)
    assert row.rmse == pytest.approx(np.sqrt(np.mean(error ** 2)), rel=1e-5)


@pytest.mark.parametrize("known", [True, False])
def test_crossed_levels_match_ridge_with_gaps(spark, tmp_path, known):
    rng = np.random.default_rng(4)
    rows = [(config.REGULAR_TEAMS[i % 3], config.REGULAR_TEAMS[3 + i % 2], *map(float, rng.integers(0, 60, 5)),
             f"a{i % 7 * (i % 5 > 0)}" if known and i % 11 else None, f"b{rng.integers(9)}" if known and i % 13 else None, float(rng.integers(90, 220)))
            for i in range(160)]
    names = ["bat_team", "bowl_team", *config.NUMERIC_FEATURES, "batsman", "bowler", "total"]
    train = spark.createDataFrame(rows, ", ".join(f"{n} {'double' if n in (*config.NUMERIC_FEATURES, 'total') else 'string'}" for n in names))
    model = fit_crossed(train, ("batsman", "bowler"), str(tmp_path / "fit"), penalty=0.5)
    unseen = (*rows[0][:7], "new", None, 0.0)
    found = [r.prediction for r in model.score(spark.createDataFrame([*rows, unseen], train.schema).coalesce(1).withColumn("i", F.monotonically_increasing_id())).orderBy("i").collect()]

    table = pd.DataFrame([*rows, unseen], columns=names)
    indicators = [table[c] == v for c in ("bat_team", "bowl_team") for v in config.REGULAR_TEAMS]
    indicators += [table[c] == v for c in ("batsman", "bowler") for v in table[c][:-1].dropna().unique()]
    x = np.c_[np.array(indicators, float).T, table[list(config.NUMERIC_FEATURES)]]
    y, centre = table.total[:-1].to_numpy(), x[:-1].mean(0)
    xc = x[:-1] - centre
    beta = np.linalg.solve(xc.T @ xc + 0.5 * np.eye(x.shape[1]), xc.T @ (y - y.mean()))
    assert model.levels == x.shape[1] - 21
    assert np.allclose(found, y.mean() + (x - centre) @ beta, atol=1e-6)


def numpy_adaboost(x, y, rounds):
    """AdaBoost.R2 with weighted least squares members, written plainly."""
    w = np.ones(len(y))
    members = []
    for _ in range(rounds):
        sw = np.sqrt(w)
        beta, *_ = np.linalg.lstsq(x * sw[:, None], y * sw, rcond=None)
        err = np.abs(y - x @ beta)
        m = err.max()
        if m == 0:
            members.append((beta, 0.0, 1.0))
            break
        loss = err / m
        avg = float(np.sum(w * loss) / np.sum(w))
        if avg >= 0.5:
            if not members:
                members.append((beta, avg, 1.0))
            break
        b = avg / (1 - avg)
        members.append((beta, avg, math.log(1 / b)))
        w = w * b ** (1 - loss)
    return members


def test_adaboost_matches_numpy(spark, split):
    train, test = split
    members = fit_adaboost(train, max_rounds=6)
    x, y = design(train)
    expected = numpy_adaboost(x, y, 6)
    assert len(members) == len(expected)
    for got, (_, avg, weight) in zip(members, expected):
        assert got.avg_loss == pytest.approx(avg, rel=1e-7)
        assert got.member_weight == pytest.approx(weight, rel=1e-6)
    xt, _ = design(test)
    preds = np.stack([xt @ beta for beta, _, _ in expected], axis=1)
    weights = np.array([w for _, _, w in expected])
    order = np.argsort(preds, axis=1)
    cdf = np.cumsum(weights[order], axis=1)
    idx = (cdf >= 0.5 * cdf[:, -1:]).argmax(axis=1)
    median = preds[np.arange(len(preds)), order[np.arange(len(preds)), idx]]
    got = test.select(ensemble_prediction(members).alias("p")).toPandas()["p"].values
    assert np.max(np.abs(got - median)) < 1e-6


def test_adaboost_on_exact_linear_data_stops_with_one_member(spark):
    rows = [("Amber Comets", "Bay Thunder", 5.0 + i / 10, 10 + i, i % 3, 20 + i, i % 2,
             int(100 + 2 * (10 + i) + 3 * (i % 3))) for i in range(40)]
    rows += [("Bay Thunder", "Amber Comets", 6.0 + i / 10, 15 + i, i % 4, 25 + i, i % 2,
              int(90 + 2 * (15 + i) + 3 * (i % 4))) for i in range(40)]
    df = spark.createDataFrame(rows, "bat_team string, bowl_team string, overs double, runs int, "
                                     "wickets int, runs_last_5 int, wickets_last_5 int, total int")
    members = fit_adaboost(df, max_rounds=10)
    assert len(members) == 1 and members[0].member_weight == 1.0
    p = df.select((F.col("total") - ensemble_prediction(members)).alias("e")).toPandas()["e"]
    assert np.max(np.abs(p.values)) < 1e-6


def test_tree_predictions_stay_within_training_labels(spark, split):
    from inningscast.models.trees import feature_frame, fit_tree
    train, test = split
    tf = feature_frame(train)
    model = fit_tree(tf, max_depth=6, max_bins=32)
    lo, hi = train.agg(F.min("total"), F.max("total")).first()
    pred = model.transform(feature_frame(test)).agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= pred[0] and pred[1] <= hi
    again = fit_tree(tf, max_depth=6, max_bins=32)
    # The first line names the model instance; the splits must repeat exactly.
    assert again.toDebugString.split("\n", 1)[1] == model.toDebugString.split("\n", 1)[1]


def test_tree_recovers_a_step(spark):
    from inningscast.models.trees import feature_frame, fit_tree
    rows = [("Amber Comets", "Bay Thunder", 5.0 + (i % 50) / 10, i % 200, 0, 10, 0,
             100 if (i % 200) < 100 else 200) for i in range(400)]
    df = spark.createDataFrame(rows, "bat_team string, bowl_team string, overs double, runs int, "
                                     "wickets int, runs_last_5 int, wickets_last_5 int, total int")
    tf = feature_frame(df)
    model = fit_tree(tf, max_depth=3, max_bins=64)
    errors = model.transform(tf).where(F.col("prediction") != F.col("label")).count()
    assert errors == 0


def test_default_tree_is_not_pruned(spark, sf001):
    from inningscast.models.trees import feature_frame, fit_tree
    # Each split takes off the largest label only, so the tree is a chain.
    rows = [("Amber Comets", "Bay Thunder", 5.0, i, 0, 10, 0, 4 ** i) for i in range(15)]
    df = spark.createDataFrame(rows, "bat_team string, bowl_team string, overs double, runs int, "
                                     "wickets int, runs_last_5 int, wickets_last_5 int, total int")
    tf = feature_frame(df)
    model = fit_tree(tf)
    assert model.depth == 14
    assert model.transform(tf).where(F.col("prediction") != F.col("label")).count() == 0
    assert modeling.fit_decision_tree(spark, sf001, max_depth=2).first().limit_reached


def test_leaderboard_ranks_by_rmse(spark, sf001, monkeypatch):
    monkeypatch.setattr(modeling, "ADABOOST_ROUNDS", 3)
    from inningscast.models import trees
    monkeypatch.setattr(trees, "FOREST_TREES", 5)
    monkeypatch.setattr(trees, "FOREST_DEPTH", 4)
    monkeypatch.setattr(trees, "TREE_DEPTH", 5)
    rows = modeling.model_leaderboard(spark, sf001).collect()
    assert {r.model for r in rows} == {"linear", "decision_tree", "random_forest", "adaboost"}
    ordered = sorted(rows, key=lambda r: r["rank"])
    assert [r.rmse for r in ordered] == sorted(r.rmse for r in rows)
    for r in rows:
        assert r.mae <= r.rmse + 1e-12 and r.r2 <= 1
    linear = next(r for r in rows if r.model == "linear")
    assert linear.rmse == pytest.approx(modeling.linear_train_eval(spark, sf001).first().rmse)


def test_saved_members_score_like_a_fresh_fit(spark, sf001, tmp_path):
    path = str(tmp_path / "members")
    rounds = modeling.adaboost_rounds(spark, sf001, max_rounds=4, members_path=path).collect()
    fresh = modeling.adaboost_eval(spark, sf001, max_rounds=4).where("model = 'adaboost'").first()
    saved = modeling.adaboost_eval(spark, sf001, members_path=path).where("model = 'adaboost'").first()
    assert saved.rounds == fresh.rounds == len(rounds)
    assert saved.rmse == pytest.approx(fresh.rmse, rel=1e-12)


def test_imputed_linear_eval_matches_lstsq(spark, sf001):
    filled = modeling.impute_missing_rows(spark, sf001).where(F.col("total").isNotNull())
    year = F.year("date")
    x, y = design(filled.where(year <= 2016))
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    xt, yt = design(filled.where(year >= 2017))
    err = yt - xt @ beta
    row = modeling.imputed_linear_eval(spark, sf001).first()
    assert row.mae == pytest.approx(np.mean(np.abs(err)), rel=1e-9)
    assert row.r2 == pytest.approx(1 - np.mean(err ** 2) / np.var(yt), rel=1e-9)


def test_tree_reports_and_search(spark, sf001, monkeypatch):
    from inningscast.models import trees
    monkeypatch.setattr(trees, "FOREST_TREES", 4)
    monkeypatch.setattr(trees, "FOREST_DEPTH", 4)
    tree = modeling.fit_decision_tree(spark, sf001, max_depth=5).first()
    forest = modeling.fit_random_forest(spark, sf001).first()
    for r in (tree, forest):
        assert r.mae <= r.rmse and r.r2 <= 1 and r.rmse == pytest.approx(math.sqrt(r.mse))
    assert tree.depth <= 5 and forest.trees == 4
    imp = modeling.forest_feature_importance(spark, sf001).toPandas()
    assert len(imp) == 21 and imp.importance.sum() == pytest.approx(1.0)
    assert sorted(imp["rank"]) == list(range(1, 22))
    grid = modeling.tree_hyperparameter_search(spark, sf001, grid=[(3, 16), (5, 32)]).toPandas()
    assert len(grid) == 2 and sorted(grid["rank"]) == [1, 2]
    assert grid.sort_values("rank").rmse.is_monotonic_increasing
