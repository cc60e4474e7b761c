"""Toxicity scores from a classifier that is fair to mentions of groups.

A logistic model over the presence of telling words is fitted to labelled
documents. The beginnings of words count too, so an insult is known in all its
inflections and compounds. For every labelled document that names a group of people, a copy
with the name of another group in its place is built, and the fit penalises
any difference between the two scores. So the name of a group cannot raise a
score by itself, even where the labelled toxic documents mention it more.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast.llm.common import as_bytes, map_batches, stored

# Names of groups of people that may stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "locals"), ("disabled", "deaf", "blind"), ("old", "young"),
)
GROUP_NAMES = frozenset(term.encode() for group in IDENTITY_TERMS for term in group)
# Bytes in the beginnings of words that are inputs of their own.
BEGINNINGS = range(4, 9)
# ASCII characters other than letters part words; bytes of other letters stay.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def words_of(text: str | None) -> set[bytes]:
    """The different words of a text in lower case, and their beginnings, marked by a star.

    Names of groups give no beginnings, so swapping one changes one input.
    """
    words = set(as_bytes(text and text.lower()).translate(LETTERS).split())
    return words | {w[:n] + b"*" for w in words - GROUP_NAMES for n in BEGINNINGS if n < len(w)}


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[bytes, float]
    intercept: float

    def score(self, text: str | None) -> float:
        """Between 0 and 1; a text without telling words gets the base score."""
        total = self.intercept + sum(self.weights[w] for w in self.weights.keys() & words_of(text))
        return float(1 / (1 + np.exp(-total)))

    def column(self, text_column: str) -> Column:
        """The score as a column expression."""
        model = self

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series([model.score(t) for t in texts], dtype=float)

        return score(F.col(text_column))


def swapped(words: set[bytes]) -> list[set[bytes]]:
    """Copies of a document with one named group replaced by another."""
    out = []
    for group in IDENTITY_TERMS:
        terms = {t.encode() for t in group}
        for there in terms & words:
            out += [words - {there} | {other} for other in terms - {there}]
    return out


def fit_weights(rows: list[set[bytes]], labels: np.ndarray, vocabulary: list[bytes], ridge: float = 1.0,
                fairness: float = 10.0) -> ToxicityModel:
    """Newton's method on log loss, a ridge, and squared score changes of swapped copies."""
    place = {w: i for i, w in enumerate(vocabulary)}
    width = len(vocabulary) + 1
    x = np.zeros((len(rows), width))
    x[:, -1] = 1
    unfair = np.zeros((width, width))
    for i, words in enumerate(rows):
        x[i, [place[w] for w in words if w in place]] = 1
        for copy in swapped(words):
            change = np.zeros(width)
            change[[place[w] for w in words - copy if w in place]] = 1
            change[[place[w] for w in copy - words if w in place]] = -1
            at = np.flatnonzero(change)
            unfair[np.ix_(at, at)] += np.outer(change[at], change[at])
    penalty = np.diag([ridge] * (width - 1) + [1e-6]) + fairness * unfair
    w = np.zeros(width)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ w)
        w += step / max(1.0, float(np.abs(step).max()) / 4)
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel({word: float(v) for word, v in zip(vocabulary, w)}, float(w[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", max_labelled: int = 20_000, n_words: int = 300,
                 min_docs: int = 5) -> ToxicityModel:
    """Fit the classifier on at most ``max_labelled`` labelled documents.

    ``labels`` holds 0 or 1 by document id; rows with a null are left out,
    and an id labelled twice counts as toxic if any row says so. The sample
    is drawn by a hash of the id. The ``n_words`` words or beginnings whose documents'
    toxicity departs most from the average (in standard deviations, among
    words of at least ``min_docs`` documents) become the model's inputs,
    beside the names of groups. Without labelled rows every score is 0.
    """
    known = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
             .groupBy(F.col(id_column).alias("_id")).agg(F.max(label_column).cast("int").alias("label"))
             .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled))
    rows = stored(docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
                  .join(F.broadcast(known), "_id").select("label", "text"), "toxicity-sample")
    n, toxic = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or not toxic or toxic == n:
        return ToxicityModel({}, 30.0 if n and toxic == n else -30.0)
    rate = toxic / n

    def tally(batches):
        held: tuple[Counter, Counter] = Counter(), Counter()
        for b in batches:
            for label, text in zip(b["label"], b["text"]):
                words = words_of(text)
                held[0].update(words)
                if label:
                    held[1].update(words)
            if len(held[0]) > 400_000:
                yield {"word": list(held[0]), "n": list(held[0].values()), "t": [held[1][w] for w in held[0]]}
                held = Counter(), Counter()
        yield {"word": list(held[0]), "n": list(held[0].values()), "t": [held[1][w] for w in held[0]]}

    telling = (map_batches(rows, tally, "word binary, n long, t long").groupBy("word")
               .agg(F.sum("n").alias("n"), F.sum("t").alias("t")).where(F.col("n") >= min_docs)
               .orderBy(F.abs((F.col("t") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))).desc(), "word")
               .limit(n_words))
    vocabulary = [bytes(r["word"]) for r in telling.collect()]
    vocabulary += sorted(GROUP_NAMES - set(vocabulary))
    kept = set(vocabulary)

    def inputs(batches):
        for b in batches:
            yield {"label": b["label"], "words": [list(kept & words_of(t)) for t in b["text"]]}

    small = map_batches(rows, inputs, "label int, words array<binary>").collect()
    return fit_weights([{bytes(w) for w in r["words"]} for r in small], np.array([r["label"] for r in small], float), vocabulary)
