"""Players' records from earlier matches, and what they do to the forecast."""

from datetime import date

import numpy as np

from inningscast.operators.live import player_form
from inningscast.plans import live as live_jobs
from inningscast.plans.modeling import fit_linear


def test_only_earlier_days_count(spark):
    first, second = date(2018, 4, 1), date(2018, 4, 2)
    rows = [(1, first, "Ann", "Bo", 4, None, False), (1, second, "Ann", "Bo", 0, "wides", None), (1, first, "Ann", None, 1, "noballs", True),
            (2, first, "Ann", "Cy", 6, None, False), (3, second, "Ann", "Bo", 2, None, False), (4, None, "Ann", "Bo", 3, None, False)]
    feed = spark.createDataFrame(rows, "mid long, match_date date, batsman string, bowler string, runs_bat int, extra_type string, is_wicket boolean")
    got = {(r.mid, r.role, r.player): tuple(r)[3:] for r in player_form(feed).collect()}
    assert got == {
        (1, "bat", "Ann"): (first, 0, 0, 0, 0, None), (1, "bowl", "Bo"): (first, 0, 0, 0, 0, None),
        (2, "bat", "Ann"): (first, 0, 0, 0, 0, None), (2, "bowl", "Cy"): (first, 0, 0, 0, 0, None),
        (3, "bat", "Ann"): (second, 2, 3, 11, 1, 22.0), (3, "bowl", "Bo"): (second, 1, 1, 4, 0, 24.0),
        (4, "bat", "Ann"): (None, 0, 0, 0, 0, None), (4, "bowl", "Bo"): (None, 0, 0, 0, 0, None)}


def test_forecast_changes_are_credited_to_both_players(spark, sf001):
    got = live_jobs.player_forecast_impact(spark, sf001).toPandas()
    rows = live_jobs.live_forecasts(spark, sf001, fit_linear(spark, sf001)[0], players=True).where("prediction is not null").toPandas()
    rows = rows.sort_values(["mid", "event_time", "event_id"])
    rows["change"] = rows.prediction - rows.groupby("mid").prediction.shift()
    for role, name in (("bat", "batsman"), ("bowl", "bowler")):
        want = rows.dropna(subset=["change", name]).groupby(name).agg(matches=("mid", "nunique"), deliveries=("change", "size"), total=("change", "sum"))
        mine = got[got.role == role].set_index("player").loc[want.index]
        assert len(mine) == (got.role == role).sum() and (mine[["matches", "deliveries"]] == want[["matches", "deliveries"]]).all().all()
        assert np.allclose(mine.total_change, want.total) and np.allclose(mine.change_per_delivery, want.total / want.deliveries)
