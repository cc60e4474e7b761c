"""Aligned tokens against a plain walk over both tokenizations."""

import os
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from inningscast.llm import token_alignment as module
from inningscast.llm.token_alignment import Aligner, align_tokens, shared_ends

SCHEMA = "doc_id long, text string, row string, pair int"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


@pytest.mark.parametrize("piece", [1, 2, 7, 1000])
def test_pieces_of_the_merge_find_all_shared_ends(piece):
    rng = np.random.default_rng(piece)
    for size in (0, 1, 5, 60):
        a, b = (np.unique(rng.integers(0, 90, n)) for n in (size, 40))
        in_a, in_b = shared_ends(a, b, piece)
        assert (in_a == np.isin(a, b)).all() and (in_b == np.isin(b, a)).all()


def groups_of(align: Aligner, text: str | None):
    """Groups by a walk over the tokens of the whole text."""
    if not text:
        return []
    a, b = align.a.encode(" " + text, add_special_tokens=False).ids, align.b.encode(text)
    ends = [np.cumsum([len(table[t]) for t in ids]).tolist() for table, ids in ((align.bytes_a, a), (align.bytes_b, b))]
    if b"".join(align.bytes_b[t] for t in b) != (" " + text).encode():
        return []
    shared = sorted({*ends[0]} & {*ends[1]})
    found = [([], []) for _ in shared]
    for side, ids in enumerate((a, b)):
        for token, end in zip(ids, ends[side]):
            found[bisect_left(shared, end)][side].append(token)
    return found


@pytest.mark.parametrize("frequent", [1 << 20, 40, 0])
def test_matches_a_walk_over_all_tokens(spark, prose, tokenizers, monkeypatch, frequent):
    monkeypatch.setattr(module, "FREQUENT", frequent)
    texts = [prose(i, 30) for i in range(20)] + [prose(3, 30)] * 5 + [
        None, "", " ", "a", "  two  spaces   and more ", "line\n\n next\tone \n", "<|endoftext|> and <s> </s> <unk>", "▁ mark", "日本語のテキスト、空白なし", "naïve café 👩‍👩‍👧",
        "............ ......", "x" * 5000, prose(99, 30_000), "　wide\xa0space", "0x0A <0x0A>"]
    align = Aligner(*tokenizers)
    docs = spark.createDataFrame([(None if i == 3 else i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    groups = [groups_of(align, t) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    count = Counter(pair for found in links for pair in found)
    highest = Counter()
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    expected = [(None if i == 3 else i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()),
                 sum(n for pair, n in found.items() if count[pair] == highest[pair[0]]), sum(n * count[pair] for pair, n in found.items()),
                 ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g))
                for i, (g, found) in enumerate(zip(groups, links))]
    got = [tuple(r) for r in align_tokens(docs, *tokenizers, digest=False).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_an_empty_table(spark, tokenizers):
    assert align_tokens(spark.createDataFrame([], SCHEMA), *tokenizers).count() == 0


def test_forgotten_stretches_are_aligned_again(prose, tokenizers, monkeypatch):
    monkeypatch.setattr(module, "REMEMBERED", 10)
    align = Aligner(*tokenizers)
    for _ in range(2):
        codes, starts = align.read([prose(1, 9), prose(2, 9)])
        assert starts.tolist() == [0, 9, 18] and len(align.text) == len(set(codes.tolist()))
