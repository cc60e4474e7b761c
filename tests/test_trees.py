"""Trees and boosting on rows that are split among tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from inningscast.models import boosting, trees
from inningscast.plans.inputs import modelling_split


def test_branches_grown_apart_make_the_same_tree(spark, sf001, monkeypatch):
    train, test = map(trees.feature_frame, modelling_split(spark, sf001))
    found = []
    for rows in (1 << 16, 500):
        monkeypatch.setattr(trees, "BRANCH_ROWS", rows)
        model = trees.fit_tree(train)
        errors = model.transform(test).agg(F.count("prediction"), F.sum(F.abs(F.col("prediction") - F.col("label")))).first()
        found.append((model.depth, model.numNodes, *errors, *model.featureImportances))
    assert found[0] == pytest.approx(found[1], rel=1e-9)
    # Most nodes stay in a table.
    assert len(model.trees[0]) < model.numNodes / 10


def test_stored_weights_give_the_same_members(spark, sf001, monkeypatch):
    train, _ = modelling_split(spark, sf001)
    found = []
    for rounds in (100, 2):
        monkeypatch.setattr(boosting, "ROUNDS_UNTIL_STORED", rounds)
        found.append([(m.avg_loss, m.member_weight) for m in boosting.fit_adaboost(train, 7)])
    assert len(found[0]) == 7 and np.allclose(*found, rtol=1e-9)


@pytest.mark.parametrize("step", [1.0, 0.3])
def test_sums_per_node_and_bin_are_those_of_single_rows(step):
    rng, sizes = np.random.default_rng(4), [9, 9, 40, 64, 11, 30, 7]
    columns = np.stack([rng.integers(0, size, 3000) for size in sizes]).astype(np.uint8)
    label = rng.integers(0, 300, 3000) * step
    nodes = trees.grow_branch(np.ascontiguousarray(columns.T), label, 8)
    at = np.zeros(3000, int)
    for steps in range(9):
        assert (trees.reached(nodes, columns, steps) == at).all()
        node = nodes[at]
        at = node["child"] + (columns[node["column"], np.arange(3000)] - node["start"] < node["width"])
    weight, together = trees.drawn_rows([1, 2, 3], 3000), trees.paired_inputs(sizes)
    # Fewer sums than inputs, and no input left out.
    assert len(together) < len(sizes) and sorted(i for pair in together for i in pair if i is not None) == list(range(len(sizes)))
    keys = [columns[i] if j is None else columns[i] * np.uint8(sizes[j]) + columns[j] for i, j in together]
    sums, slot = [np.zeros((2, 5, size)) for size in sizes], at % 5
    trees.add_sums(sums, together, slot, keys, label, step == 1, weight)
    for found, column in zip(sums, columns):
        plain = np.zeros_like(found)
        np.add.at(plain[0], (slot, column), weight)
        np.add.at(plain[1], (slot, column), weight * label)
        assert np.allclose(found, plain, rtol=1e-12)


def test_boosting_keeps_few_bytes_per_row_and_no_digit_is_lost(spark):
    rows = [("Mumbai Indians" if i % 3 else "Delhi Daredevils", "Chennai Super Kings", i % 200, i % 10, 5 + i % 150 / 10, i % 60, i % 5, 100 + i % 190) for i in range(5000)]
    table = spark.createDataFrame([*rows, rows[0][:2] + (70000, 0, 5.5, -1, 0, 120)], "bat_team string, bowl_team string, runs int, wickets int, overs double, runs_last_5 int, wickets_last_5 int, total int")
    numeric = ("runs", "wickets", "overs", "runs_last_5", "wickets_last_5")
    stored, sums = boosting.packed_rows(table.where("runs < 70000"), numeric, "total").persist(), np.zeros(7)
    assert stored.agg(F.sum(F.expr("aggregate(numbers, 0L, (n, x) -> n + length(x))"))).first()[0] <= 5000 * (8 + 6)
    stored.unpersist()
    for batch in boosting.packed_rows(table, numeric, "total").toArrow().to_batches():
        for i in range(batch.num_rows):
            pairs, found, logs = boosting.unpacked(batch, i)
            assert pairs.sum() == len(logs)
            sums += found.sum(1)
    assert np.allclose(sums, table.agg(F.count("*"), *map(F.sum, (*numeric, "total"))).first(), rtol=1e-12)
