"""The training table on hand-built rows (all made up for the test)."""

from inningscast.operators.cleaning import DELIVERY_COLUMNS, training_table
from inningscast.sources.tables import DELIVERIES_SCHEMA, struct_type


def test_rows_are_repaired_and_contradictory_matches_set_aside(spark):
    def row(mid, **changes):
        values = {"mid": mid, "date": "2016-4-1", "venue": "Ground", "bat_team": "Bay Thunder", "bowl_team": "Forest Owls", "batsman": "A", "bowler": "B",
                  "runs": 60, "wickets": 1, "overs": 7.2, "runs_last_5": 40, "wickets_last_5": 0, "striker": 1, "non_striker": 2, "total": 150}
        return tuple((values | changes)[c] for c in DELIVERY_COLUMNS)

    rows = [row(1), row(1), row(1, runs=61, date=None, total=None), row(1, overs=float("nan")), row(1, overs=float("nan")), row(1, overs=4.6), row(1, wickets=None),
            row(2, bat_team=" BAY thunder", date="2017-04-01"), row(2, bat_team="Elsewhere", date="2017-04-01"),
            row(3), row(3, date="2016-4-2", runs=70), row(4), row(4, total=151), row(5, total=59), row(6, date=None), row(7, total=None)]
    table, quarantine = training_table(spark.createDataFrame(rows, struct_type(DELIVERIES_SCHEMA)))
    got = sorted((r.mid, str(r.date), r.split, r.features[17], r.total) for r in table.collect())
    assert got == [(1, "2016-04-01", "train", 60.0, 150), (1, "2016-04-01", "train", 61.0, 150), (2, "2017-04-01", "test", 60.0, 150)]
    assert all([i for i, x in enumerate(r.features[:16]) if x] == [1, 13] and len(r.features) == 21 for r in table.collect())
    assert sorted(r.mid for r in quarantine.collect()) == [3, 3, 4, 4, 5]
