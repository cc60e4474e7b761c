"""Repeated rows of the archive."""

from inningscast.operators.cleaning import duplicate_rows_report
from inningscast.sources.tables import DELIVERIES_SCHEMA, struct_type


def test_rows_are_dealt_out_before_they_are_compared(spark):
    def row(mid, overs=1.1, batsman="A"):
        return (mid, "2016-01-01", "V", "T", "U", batsman, "B", 5, 0, overs, 5, 0, 1, None, 150)

    rows = [row(1), row(1), row(1, 1.2), row(2), row(2, None), row(2, None), row(2, None), row(3), row(3, batsman=None), row(4, float("nan")), row(4, float("nan"))]
    found = duplicate_rows_report(spark.createDataFrame(rows, struct_type(DELIVERIES_SCHEMA)))
    assert sorted(map(tuple, found.collect())) == [(1, 3, 2, 1), (2, 4, 2, 2), (4, 2, 1, 1)]
    # No task keeps the rows of a whole file split as keys.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.rindex("Exchange"):]
