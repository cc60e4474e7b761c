"""The language model's counts and base score against brute force."""

import math
import re
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

from inningscast.llm import language_model
from inningscast.llm.language_model import fit_language_model, pack_texts, score_texts


def test_counts_and_base_score(spark, prose):
    texts = [prose(i, 3 + 7 * i) for i in range(8)] + [prose(3, 24), None, "", " \t\n", "ONE one\x0bÉ é\xa0x", "unseen words only"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    held_out = F.col("doc_id") % 3 == 1

    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]

    count = Counter(t for i, text in enumerate(texts) if i % 3 != 1 for t in tokens(text))
    n, v = count.total(), len(count)
    model = fit_language_model(docs.where(~held_out), sweeps=2, burn_in=1)
    rows = {r.doc_id: r for r in score_texts(docs, model, held_out).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        mine, r = tokens(text), rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 3 == 1, len(mine), sum(count[t] > 0 for t in mine), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (n + v + 1)) for t in mine), rel=1e-9)
        assert r.score < 0


def test_texts_taken_apart_once_give_the_same_scores(spark, prose):
    texts = [prose(i // 2, 40) for i in range(30)] + [None, "", "words that nobody learned"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    held_out = F.col("doc_id") % 4 == 2
    apart = fit_language_model(docs.where(~held_out), sweeps=2, burn_in=1)
    together = pack_texts(docs, held_out)
    scores = [{r.doc_id: tuple(r) for r in df.collect()} for df in (
        score_texts(docs, apart, held_out), score_texts(together, fit_language_model(together, sweeps=2, burn_in=1)))]
    assert len(scores[0]) == len(texts) and scores[0].keys() == scores[1].keys()
    assert all(scores[0][i] == pytest.approx(scores[1][i], rel=1e-9) for i in scores[0])


def test_texts_that_were_read_are_not_kept_beside_their_piece(monkeypatch):
    monkeypatch.setattr(language_model, "PIECE_TOKENS", 200_000)
    batches = ({"doc_id": [i], "text": ["red old " * 25_000]} for i in range(5))
    tracemalloc.start()
    try:
        _, sizes, _, context, word = next(language_model.pieces(batches))
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert sizes.sum() == len(context) == len(word) >= 200_000
    assert held < 12 * len(word)
