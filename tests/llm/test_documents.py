"""Line dedup, SimHash, decontamination and the pipeline's handling of odd rows."""


import numpy as np
import pytest

from inningscast.llm.decontamination import leaked_items, without_leaks
from inningscast.llm.line_dedup import drop_repeated_lines
from inningscast.llm.common import components
from inningscast.llm.simhash import Ring, fingerprint, near_duplicates, near_links

SCHEMA = "doc_id long, text string, fp string, _row int"  # the last two clash with names used inside


def table(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, None, None)], SCHEMA)


def test_repeated_lines_stay_in_the_newest_document_only(spark, prose):
    line = prose(1, 12)
    texts = [f"{i} own\n  {line.upper() if i % 2 else line}\t\nshort" for i in range(7)] + [None, "", "\n\n"]
    got = {r.doc_id: (r.text, r.gone) for r in drop_repeated_lines(table(spark, texts), dropped="gone").collect()}
    assert [got[i] for i in range(6)] == [(f"{i} own\nshort", 1) for i in range(6)]
    assert [got[i] for i in (6, 7, 8, 9, None)] == [(texts[6], 0), (None, 0), ("", 0), ("\n\n", 0), (None, 0)]
    four = drop_repeated_lines(table(spark, texts[:4]), dropped="gone")
    assert four.columns == ["doc_id", "text", "fp", "_row", "gone"] and four.agg({"gone": "sum"}).first()[0] == 0


@pytest.mark.parametrize("max_bits", [0, 1, 4, 7])
def test_every_near_pair_shares_a_key_and_passes_the_ring(max_bits):
    ring, rng = Ring(max_bits), np.random.default_rng(max_bits)
    for _ in range(300):
        a = int(rng.integers(0, 1 << 63))
        b = a ^ sum(1 << int(x) for x in rng.choice(64, rng.integers(0, max_bits + 1), replace=False))
        starts = [s for s, mask in ring.keys if a & mask == b & mask]
        assert any(ring.near(np.array([a ^ b], np.uint64), np.array([s]))[0] for s in starts)


def test_near_duplicates_match_brute_force(spark, prose):
    base = prose(5, 400)
    texts = [base, base + " end", base.replace("a", "a", 1).upper(), prose(6, 300), "", " \n", "one", "ONE", *[base + f" {i}" for i in range(20)]]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(table(spark, texts)).where("doc_id is not null").collect()}
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for p, g in zip(prints, group) if (p ^ q).bit_count() <= 4) for q in prints]
    assert [got[i] for i in range(len(texts))] == [(f"{p:016x}", g) for p, g in zip(prints, group)]


@pytest.mark.parametrize("piece", [4096, 7])
def test_links_of_a_large_key_are_all_found(spark, piece):
    # 60 fingerprints that agree in most bits, most of them out of reach of each other.
    rng = np.random.default_rng(8)
    prints = sorted({(5 << 50) ^ sum(1 << int(x) for x in rng.choice(40, 5, replace=False)) for _ in range(60)})
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(g for p, g in zip(prints, group) if (p ^ q).bit_count() <= 4) for q in prints]
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4, "fp", piece=piece)
    found = {r.node: r.component for r in components(links).collect()}
    assert 1 < len(found) < len(prints)
    assert [found.get(p, p) for p in prints] == [prints[g] for g in group]


def test_leaks_are_found_whole_or_nearly(spark, prose):
    item, other = prose(21, 30), prose(22, 40)
    items = spark.createDataFrame([(1, item), (1, item), (2, other), (3, "too short"), (4, None), (None, None)], "item_id long, text string")
    cut = " ".join(item.split()[:28])
    texts = [prose(23, 500) + " " + item.upper().replace(" ", ", ") + " " + prose(24, 900), cut, " ".join(item.split()[:15]), "too short", prose(25, 50), other]
    docs = table(spark, texts)
    assert sorted((r.doc_id, r.item_id, r.n_found) for r in leaked_items(docs, items).collect()) == [(0, 1, 26), (1, 1, 24), (5, 2, 36)]
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {2, 3, 4, None}


def test_leaks_in_scripts_without_spaces(spark):
    item = "小明有七个苹果他又买了三个请问他现在一共有几个苹果"
    items = spark.createDataFrame([(1, item), (2, "ひらがなとカタカナでかいたみじかいもんだいです")], "item_id long, text string")
    texts = [f"今天的作业是{item}明天交", item[:8] + "别的内容都不一样", "Cafés и слова между ними", f"numéro 5: {item[:12]}，{item[12:]}"]
    assert sorted((r.doc_id, r.item_id) for r in leaked_items(table(spark, texts), items).collect()) == [(0, 1), (3, 1)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert drop_repeated_lines(empty).count() == near_duplicates(empty).count() == leaked_items(empty, items).count() == 0
