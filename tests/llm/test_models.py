"""Tokenizers, toxicity, language model, page text and embeddings."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inningscast.llm import language_model, toxicity
from inningscast.llm.embedding_links import similar_embeddings
from inningscast.llm.main_text import extract_main_text, main_text
from inningscast.llm.queries import tokenizer_definition
from inningscast.llm.token_files import TextEncoder, TokenReader, token_checksums, write_token_files
from inningscast.llm.word_bpe import WordBpe

ODD = ["", " ", "a  b ", " a", "\n a\nb ", "we'll 's", "x<|endoftext|> y", "\x1c a\x1cb", "İSTΣ ΣΑΣ ǅ é", "a" * 900, "ab1 4five!!! ..", "日本語 👩‍👧 ok", "Of, of. OF"]


@pytest.mark.parametrize("name, model", [("byte_bpe_50k.json", TextEncoder), ("word_bpe_49k.json", WordBpe)])
def test_encoders_match_the_library(name, model, prose):
    definition = tokenizer_definition(name)
    whole, own = Tokenizer.from_str(definition), model(definition)
    for text in [*ODD, prose(1, 300), *ODD]:
        ids = whole.encode(text, add_special_tokens=False).ids
        if model is TextEncoder:
            assert np.frombuffer(own.encode(text), own.dtype).tolist() == ids
        else:
            assert own.encode(text) == (" ".join(map(str, ids)), whole.decode(ids, skip_special_tokens=False))


def test_token_files_round_trip(spark, prose, tmp_path):
    texts = [*ODD, None, *[prose(i, 20) for i in range(20)]]
    docs = spark.createDataFrame([(len(texts) - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    definition = tokenizer_definition("byte_bpe_50k.json")
    files = write_token_files(docs, definition, str(tmp_path / "tokens"), end_id=2)
    whole, start = Tokenizer.from_str(definition), 0
    got = {r.doc_id: tuple(r)[1:] for r in token_checksums(spark, files).collect()}
    read = [r[i].tolist() for f in files for r in [TokenReader(f)] for i in range(f.n_docs)]
    for n, text in enumerate(reversed(texts)):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert read[n] == ids and got[n + 1] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert write_token_files(docs.limit(0), definition, str(tmp_path / "none")) == []


def test_group_names_do_not_raise_a_toxicity_score(spark, prose):
    # Made-up labels in which toxic documents also mention one group more often.
    rows = [(i, f"{prose(i, 30)} {'zorgle' if i % 3 == 0 else ''} {'women' if i % 3 == 0 or i % 10 == 0 else 'men'}", int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert model.score("you Zorgle!") > 0.5 > model.score("plain words") and 0 <= model.score(None) <= 1
    assert abs(model.score("these women") - model.score("these men")) < 0.02
    scores = table.select(model.column("text").alias("s"), "toxic").collect()
    assert np.mean([(r.s >= 0.5) == r.toxic for r in scores]) > 0.95


def test_insults_are_known_in_every_inflection(spark, prose):
    # Made-up labels; every toxic document has an ending of its own.
    rows = [(i, f"{prose(i, 30)} {'zorgle' + 'abcdefghij'[i % 10] * (i // 10 + 1) if i % 3 == 0 else ''}", int(i % 3 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert model.score("you zorgleness") > 0.5 > model.score("plain words")


def test_language_model_beats_single_words_and_sums_to_one(spark, prose):
    texts = [f"the {'red' if i % 2 else 'old'} " * 20 + prose(i, 30) for i in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (200, None), (201, "")], "doc_id long, text string")
    held = F.col("doc_id") % 5 == 0
    model = language_model.fit_language_model(docs.where(~held))
    parents = {bytes(r.word): r.parent for r in model.words.collect()}
    assert np.isclose(sum(parents.values()) + model.unseen, 1)
    left = {bytes(r.context): [1.0, r.back_off, 1.0] for r in model.contexts.collect()}
    for r in model.pairs.collect():
        left[bytes(r.context)][0] -= r.probability
        left[bytes(r.context)][2] -= parents[bytes(r.word)]
    assert all(np.isclose(rest, back_off * parent) for rest, back_off, parent in left.values())
    scored = language_model.score_texts(docs, model, held).collect()
    tested = [r for r in scored if r.held_out and r.doc_id < 200]
    assert len(scored) == 202 and sum(r.score for r in tested) > 0.95 * sum(r.base_score for r in tested)
    assert {r.n_tokens for r in scored if r.doc_id >= 200} == {1}


def test_order_of_rare_words_counts(spark, prose):
    # Made-up words that are rare and end alike.
    texts = [prose(i, 100) + (" kalox melox" if i < 4 else "") for i in range(150)]
    docs = spark.createDataFrame([*enumerate(texts), (200, "kalox melox"), (201, "melox kalox")], "doc_id long, text string")
    held = F.col("doc_id") >= 200
    model = language_model.fit_language_model(docs.where(~held), sweeps=3, burn_in=1)
    score = {r.doc_id: r.score for r in language_model.score_texts(docs, model, held).where("held_out").collect()}
    assert score[200] > score[201] + 1


def test_tables_are_drawn_like_those_of_a_gibbs_sampler():
    rng, discount, weight = np.random.default_rng(5), 0.7, 1.5
    sizes, seen = [1] * 12, []
    for step in range(60_000):
        # Take one customer out and seat it again, given all others.
        k = rng.choice(len(sizes), p=np.array(sizes) / 12)
        sizes[k] -= 1
        sizes = [n for n in sizes if n]
        p = np.array([n - discount for n in sizes] + [weight])
        k = rng.choice(len(p), p=p / p.sum())
        sizes = sizes + [1] if k == len(sizes) else [n + (i == k) for i, n in enumerate(sizes)]
        seen.append(len(sizes))
    drawn = language_model.draw_tables(np.full(50_000, 12), np.full(50_000, weight), discount, rng)
    assert abs(np.mean(seen) - drawn.mean()) < 0.1 and abs(np.std(seen) - drawn.std()) < 0.1


def test_main_text_leaves_out_what_is_around_it(spark):
    html = ('<body><nav><a href="/">Home</a></nav><article><h1>T &amp; U</h1><p>One\n two.<div class="ad">Buy</div><p>Th<b>ree</b>.</article>'
            '<div class="comments"><p>A reader has a long opinion about all of this.</p></div><script>x="</p>"</script><footer>c</footer>')
    assert main_text(html) == "T & U One two. Three."
    rows = spark.createDataFrame([(1, "u", html), (2, None, None), (None, "v", "")], "page_id long, url string, html string")
    assert sorted((r.text, r.n_chars) for r in extract_main_text(rows).collect()) == [("", 0), ("", 0), ("T & U One two. Three.", 21)]


@pytest.mark.parametrize("chunk", [4096, 7])
def test_embeddings_match_brute_force(spark, chunk):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 16))
    x[20:40] = x[:20] + rng.normal(size=(20, 16)) * 0.13
    x[40:50] = x[0]
    rows = [(i, v.tolist(), i % 2 if i < 40 else 0) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]
    rows += [(60 + i, v, 0) for i, v in enumerate(odd)] + [(70, x[0].tolist(), None)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
           similar_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), chunk=chunk).collect()}
    u, label = x / np.linalg.norm(x, axis=1)[:, None], np.array([r[2] for r in rows[:60]])
    near = (u @ u.T >= 0.98) & (label[:, None] == label)
    group = np.arange(60)
    for _ in range(60):
        group = np.array([group[n].min() for n in near])
    assert [got[i] for i in range(60)] == [(int(n.sum()) - 1, int(g), i == g) for i, (n, g) in enumerate(zip(near, group))]
    assert all(got[i] == (0, i, True) for i in [*range(60, 67), 70])
