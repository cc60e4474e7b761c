"""Approximate reports against exact brute force, and the encoders."""

import math

import numpy as np
from pyspark.sql import functions as F

from inningscast.operators.encoding import ordinal_positions
from inningscast.plans import archive, modeling


def within_rank(values, q, got, slack):
    """``got`` occurs in ``values`` at a rank within ``slack`` of ceil(q * n)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= slack


def test_total_quantiles_within_bound(spark, odd):
    matches = archive.match_summary(spark, odd).where(F.col("total").isNotNull()).toPandas()
    for r in archive.total_quantiles_approx(spark, odd).collect():
        group = matches[matches.venue.isna()] if r.venue is None else matches[matches.venue == r.venue]
        vals = group.total.tolist()
        assert r.matches == len(vals)
        assert within_rank(vals, r.q, r.value, 0.01 * len(vals))


def test_error_quantiles_within_bound(spark, sf001):
    scored = modeling.heldout_score_ranges(spark, sf001).toPandas()
    errs = list(np.abs(scored.total - scored.prediction))
    for r in modeling.error_quantiles_approx(spark, sf001).collect():
        assert r.rows == len(errs)
        assert within_rank(errs, r.q, r.value, 0.01 * len(errs))


def test_distinct_players_within_five_percent(spark, odd):
    from inningscast.plans.inputs import deliveries
    pdf = deliveries(spark, odd).select("bat_team", "bowl_team", "batsman", "bowler").toPandas()
    teams = set(pdf.bat_team.dropna()) | set(pdf.bowl_team.dropna())
    got = {r.team: r for r in archive.distinct_players_approx(spark, odd).collect()}
    assert set(got) == teams
    for t in teams:
        bats = pdf[pdf.bat_team == t].batsman.dropna().nunique()
        bowls = pdf[pdf.bowl_team == t].bowler.dropna().nunique()
        assert abs(got[t].batsmen - bats) <= math.ceil(0.05 * bats)
        assert abs(got[t].bowlers - bowls) <= math.ceil(0.05 * bowls)


def test_ordinal_positions_across_many_partitions(spark):
    rows = [(g, f"v{i:05d}") for g in ("a", "b") for i in range(0, 3000, 3 if g == "a" else 7)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = ordinal_positions(df, "g", "v", partitions=13).toPandas()
    for g, part in got.groupby("g"):
        expected = {v: i for i, v in enumerate(sorted(part.v))}
        assert all(expected[v] == p for v, p in zip(part.v, part.position))


def test_context_features_levels_from_training_only(spark, sf001):
    out = archive.context_features(spark, sf001).toPandas()
    from inningscast.operators.cleaning import clean_deliveries
    from inningscast.plans.inputs import deliveries
    rows = clean_deliveries(deliveries(spark, sf001), extra=("venue", "batsman", "bowler")) \
        .where(F.col("date").isNotNull())
    train = rows.where(F.year("date") <= 2016).toPandas()
    for col in ("venue", "batsman", "bowler"):
        levels = sorted(train[col].dropna().unique())
        index = {v: i for i, v in enumerate(levels)}
        expected = [index.get(v, len(levels)) if isinstance(v, str) else len(levels) for v in out[col]]
        assert list(out[f"{col}_index"]) == expected


def test_impute_uses_training_means(spark, odd):
    out = modeling.impute_missing_rows(spark, odd).toPandas()
    from inningscast.plans.inputs import cleaned
    rows = cleaned(spark, odd).where(F.col("date").isNotNull()).toPandas()
    train = rows[rows.date.map(lambda d: d.year) <= 2016]
    assert len(out) == len(rows)
    for col in ("runs", "wickets", "runs_last_5", "wickets_last_5"):
        mean = train[col].dropna().astype(float).mean()
        filled = out[rows[col].isna().values][col]
        assert np.allclose(filled.values, mean)
    assert out.imputed.sum() == rows[["runs", "wickets", "overs", "runs_last_5", "wickets_last_5"]].isna().sum().sum()
