import hashlib
from collections import Counter

import pytest

from inningscast.llm.repeated_text import without, without_repeats

SCHEMA = "doc_id long, text string"


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        out.append((len(d), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)),
                    bytes(b for b, g in zip(d, gone) if not g)))
    return out


def test_matches_brute_force(spark, prose):
    passage, other = prose(1, 90), prose(2, 60)
    texts = [prose(3, 80) + passage + prose(4, 50), passage, prose(5, 30) + passage[:230] + prose(6, 30),
             prose(7, 20) + passage[-260:] + other + other, "x" * 500, "x" * 200, "x" * 199, "ab " * 150, None, "", "é" * 150 + "ü" * 90,
             prose(8, 300), prose(8, 300)[3:], other[:150] + "!" + other[150:]]
    got = {r.doc_id: tuple(r)[1:4] + (bytes(r.kept),) for r in
           without_repeats(spark.createDataFrame(list(enumerate(texts)), SCHEMA), length=200).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 200)


@pytest.mark.parametrize("hash_bits", [64, 3])
def test_many_edits(spark, prose, hash_bits):
    base = prose(11, 400)
    texts = [base[:i * 37] + str(i) + base[i * 37 + i:] for i in range(25)]
    got = {r.doc_id: bytes(r.kept) for r in without_repeats(spark.createDataFrame(list(enumerate(texts)), SCHEMA), hash_bits=hash_bits).collect()}
    assert [got[i] for i in range(25)] == [x[3] for x in brute_force(texts, 200)]


def test_empty_table_and_short_length(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        without_repeats(spark.createDataFrame([], SCHEMA), length=50)


def test_without_joins_overlaps():
    assert without(b"0123456789", [(2, 4), (3, 6), (8, 9)]) == (b"0167" + b"9", 2)
    assert hashlib.sha256(without(b"", [])[0]).hexdigest().startswith("e3b0c442")
