"""Hard negatives against a full sort of all scores."""

import random

import pytest
from pyspark.sql import functions as F

from inningscast.llm import hard_negatives as module
from inningscast.llm.hard_negatives import hard_negatives, lower_limit

SCHEMA = "vec_id long, embedding array<long>, label int, row string, slot int"  # the last two clash with names used inside


def expected(rows, percent=80):
    usable = [(i, v, x) for i, v, x, *_ in rows if i is not None and v and None not in v and x is not None]
    out = []
    for at, (anchor, v, label) in enumerate(usable):
        if anchor % 4:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, x, n) for n, (i, w, x) in enumerate(usable) if len(w) == len(v))
        for p, i, _, _ in [s for s in scored if s[2] == label and s[3] != at][:5]:
            best = [s for s in scored if s[2] != label and -percent * p <= -100 * s[0] <= -100 * p][:5]
            out += [(anchor, i, n + 1, s[1], -p, -s[0]) for n, s in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(4096, 8192), (3, 10)])
def test_matches_a_full_sort(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "ANCHORS", blocks[0])
    monkeypatch.setattr(module, "ROWS", blocks[1])
    rng = random.Random(4)
    rows = [(i, [rng.randrange(-3, 6) for _ in range(4)], rng.randrange(3), "x", 1) for i in range(90)]
    rows += [(i, [5, 5, 5, 5], i % 2, "x", 1) for i in range(100, 130)]  # many ties
    rows += [(132, None, 1, "x", 1), (136, [1, None, 1, 1], 1, "x", 1), (140, [], 1, "x", 1), (144, [1, 2, 3, 4], None, "x", 1),
             (None, [9, 9, 9, 9], 1, "x", 1), (148, [3, 3], 1, "x", 1), (149, [3, 3], 1, "x", 1), (150, [2, 3], 2, "x", 1), (152, [4, 4, 4, 4], 7, "x", 1)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_large_numbers_and_empty_tables(spark):
    big = 1 << 31
    rows = [(0, [big, 1], 1, "", 1), (1, [big, 3], 1, "", 1), (2, [big, 2], 2, "", 1), (3, [big, 4], 2, "", 1)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, big * big + 3, big * big + 2)]
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_lower_limit_rounds_up():
    assert all(lower_limit(s, 80) == -(-80 * s // 100) for s in range(1000))
