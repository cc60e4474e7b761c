"""A hierarchical Pitman-Yor language model, and text scores from it.

Every word has a restaurant of its own, whose customers are the words that
follow it. The tables of these restaurants are the customers of one parent,
which falls back to all words alike. The numbers of tables are sampled by
Gibbs sweeps: given the parent's probabilities and one random weight per
context, the tables of every pair of words are independent, so a sweep draws
them in tasks of any size. Their means over the later sweeps give the
probabilities.

Words are known by 64-bit keys. All pairs of one context are packed together at
one place, and so is what is known about each word; both stay there. A sweep
only exchanges one number per word between the places where it is followed up.
Only sums over all words reach the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast.llm.common import as_bytes, map_batches, stored

# The end of a text, as a token, and the context of its first word; no word contains white space.
END = b"\n"
# Up to so many customers of a dish, the number of tables is drawn exactly.
EXACT = 1024
# Tokens whose pairs are counted together before they are sent on.
PIECE_TOKENS = 1 << 22
# Bytes of text whose pairs are kept at one place.
PLACE_BYTES = 1 << 26

MESSAGE = "place int, source long, kind string, data binary, sums array<double>"


def tokens(text: str | None) -> list[bytes]:
    """Words in ASCII lower case, then the end; a null text is empty."""
    return [*as_bytes(text).lower().split(), END]


def word_pairs(texts: list[list[bytes]]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, and for every token the numbers of its context and its word."""
    words = pa.array([END, *(w for t in texts for w in t)], pa.binary()).dictionary_encode()
    codes = words.indices.to_numpy()
    # Every text ends with END, which is thus the context of the next one's first word.
    return words.dictionary, codes[:-1], codes[1:]


@cache
def log_ways(discount: float) -> list[np.ndarray]:
    """For n customers, the log weight of sitting at 1 to n tables."""
    rows = [np.zeros(0), np.zeros(1)]
    for n in range(1, EXACT):
        joined = rows[-1] + np.log(n - discount * np.arange(1, n + 1))
        rows.append(np.logaddexp(np.r_[joined, -np.inf], np.r_[-np.inf, rows[-1]]))
    return rows


def draw_tables(customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draw the number of tables of each dish, given the weight of a new table.

    Customers after the first ``EXACT`` of a dish sit down one after another.
    """
    tables = np.ones(len(customers), np.int64)
    first = np.minimum(customers, EXACT)
    order = np.argsort(first, kind="stable")
    values, starts = np.unique(first[order], return_index=True)
    for n, group in zip(values, np.split(order, starts[1:])):
        for at in range(0, len(group) if n > 1 else 0, step := max(1, 2_000_000 // n)):
            rows = group[at:at + step]
            p = log_ways(discount)[n] + np.log(weight[rows])[:, None] * np.arange(1, n + 1)
            p = np.exp(p - p.max(1, keepdims=True)).cumsum(1)
            tables[rows] = 1 + (p < rng.random(len(rows))[:, None] * p[:, -1:]).sum(1)
    left, seated = np.flatnonzero(customers > EXACT), first.astype(float)
    while len(left):
        # Customers up to the next new table: geometric, with a chance that is beta distributed.
        chance = np.clip(rng.beta(weight[left], seated[left] - discount * tables[left]), 1e-300, 1 - 1e-16)
        seated[left] += np.maximum(1, np.ceil(np.log(1 - rng.random(len(left))) / np.log1p(-chance)))
        left = left[seated[left] <= customers[left]]
        tables[left] += 1
    return tables


def word_keys(words: pa.Array) -> np.ndarray:
    """A 64-bit key for each word."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def small(values: np.ndarray) -> np.ndarray:
    """Whole numbers in as few bytes as they need."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def shares(keys: np.ndarray, places: int) -> list[tuple[int, int]]:
    """Sorted keys are dealt out to places in their order: the first and last one of each."""
    place = (keys >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)
    edges = np.searchsorted(place, np.arange(places + 1, dtype=np.uint64))
    return list(zip(edges[:-1], edges[1:]))


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` are among sorted ``keys``, and whether they are there at all."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def joined(parts: list[dict], name: str) -> np.ndarray:
    return np.concatenate([p[name] for p in parts])


def flat(value):
    """Arrays as bytes, with the first byte of all numbers before the second of all, which takes less space compressed."""
    if isinstance(value, dict):
        return {k: flat(v) for k, v in value.items()}
    if isinstance(value, np.ndarray):
        return value.dtype, np.ascontiguousarray(value).view(np.uint8).reshape(len(value), value.itemsize).T.tobytes()
    return value


def unflat(value):
    if isinstance(value, dict):
        return {k: unflat(v) for k, v in value.items()}
    if isinstance(value, tuple):
        return np.ascontiguousarray(np.frombuffer(value[1], np.uint8).reshape(value[0].itemsize, -1).T).view(value[0]).ravel()
    return value


def message(place: int, source: int, kind: str, data: dict, sums: list[float] | None = None) -> dict:
    plain = pickle.dumps(flat(data), 5)
    return {"place": int(place), "source": int(source), "kind": kind, "sums": sums,
            "data": len(plain).to_bytes(8, "little") + pa.compress(plain, "zstd", asbytes=True)}


def contents(data: bytes) -> dict:
    return unflat(pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")))


MESSAGE_ARROW = pa.schema([("place", pa.int32()), ("source", pa.int64()), ("kind", pa.string()), ("data", pa.binary()), ("sums", pa.list_(pa.float64()))])


def received(table: pa.Table, kind: str) -> list[tuple[int, dict]]:
    """Senders and contents of all messages of a kind, by sender."""
    rows = zip(table["source"].to_pylist(), table["kind"].to_pylist(), table["data"])
    return sorted(((s, contents(d.as_py())) for s, k, d in rows if k == kind), key=lambda x: x[0])


def sending(function: Callable) -> Callable:
    """Let ``function`` yield messages for the rows of a place."""
    def run(key, table):
        return pa.Table.from_pylist(list(function(key[0].as_py(), table)), MESSAGE_ARROW)
    return run


def each_sending(function: Callable) -> Callable:
    """The same for the rows of a partition, each by itself."""
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                for m in function(batch["place"][i].as_py(), pa.Table.from_batches([batch.slice(i, 1)])):
                    yield pa.RecordBatch.from_pylist([m], MESSAGE_ARROW)
    return run


def meet(kept: DataFrame, sent: DataFrame, function: Callable) -> DataFrame:
    """What the places answer to the messages sent to them."""
    def run(key, own, messages):
        return pa.Table.from_pylist(list(function(key[0].as_py(), own, messages)), MESSAGE_ARROW)
    return kept.groupBy("place").cogroup(sent.groupBy("place")).applyInArrow(run, MESSAGE)


def in_place(df: DataFrame, places: int) -> DataFrame:
    return df.repartition(2 * places, "place").persist(StorageLevel.MEMORY_AND_DISK)


def held(df: DataFrame) -> DataFrame:
    """Keep messages in memory. Plans that read them don't contain the plans of all sweeps before."""
    return df.sparkSession.createDataFrame(df.rdd, MESSAGE, verifySchema=False).persist(StorageLevel.MEMORY_AND_DISK)


def pieces(batches):
    """Many texts at a time: their other columns and sizes, the sorted keys of their words, and each token's context and word among these."""
    read = []

    def piece():
        keys, at = np.unique(np.concatenate([h[2] for h in read]), return_inverse=True)
        at = np.split(at.astype(np.int32), np.cumsum([len(h[2]) for h in read])[:-1])
        columns = {k: [x for h in read for x in h[0][k]] for k in read[0][0]}
        found = columns, np.concatenate([h[1] for h in read]), keys, *(np.concatenate([a[h[i]] for a, h in zip(at, read)]) for i in (3, 4))
        # What was read isn't kept while the piece is worked on.
        read.clear()
        return found

    for b in batches:
        if b["text"]:
            texts = [tokens(t) for t in b.pop("text")]
            words, context, word = word_pairs(texts)
            read.append((b, np.array([len(t) for t in texts]), word_keys(words), context, word))
        if sum(len(h[4]) for h in read) >= PIECE_TOKENS:
            yield piece()
    if read:
        yield piece()


def packed(contexts: np.ndarray, words: np.ndarray, pair: np.ndarray) -> dict:
    """Sorted pairs (context times number of words, plus word) by context, with a list of their words."""
    context, sizes = np.unique(pair // len(words), return_counts=True)
    word, at = np.unique(pair % len(words), return_inverse=True)
    return {"contexts": contexts[context], "sizes": small(sizes), "words": words[word], "word": small(at)}


@dataclass
class PackedTexts:
    """Texts as pairs of words, dealt out by context, with the texts that hold each pair."""

    messages: DataFrame
    places: int


def pack_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text", places: int | None = None) -> PackedTexts:
    """Take all texts apart, once for learning from those that aren't ``held_out`` and for scoring them all."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), held_out.alias("held_out"))
    if places is None:
        length = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        places = max(2 * docs.sparkSession.sparkContext.defaultParallelism, length // PLACE_BYTES + 1)

    def ask(batches):
        source = TaskContext.get().partitionId() << 32
        for columns, sizes, keys, context, word in pieces(batches):
            pair = context.astype(np.int64)
            pair *= len(keys)
            pair += word
            del context, word
            order = np.argsort(pair, kind="stable")
            text, pair = np.repeat(small(np.arange(len(sizes))), sizes)[order], pair[order]
            del order
            starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
            pair, starts = pair[starts], np.r_[starts, len(text)]
            times = np.diff(starts)
            # Texts that are held out, or may be, don't count.
            learned = np.array([h is False for h in columns["held_out"]], np.uint8)
            n = np.add.reduceat(learned[text], starts[:-1], dtype=np.int64)
            # What else belongs to the texts waits for their scores.
            yield {k: [v] for k, v in message(source % places, source, "texts", columns | {"sizes": sizes}).items()}
            for place, edges in enumerate(shares(keys, places)):
                low, high = np.searchsorted(pair, np.array(edges) * len(keys))
                if low < high:
                    found = packed(keys, keys, pair[low:high]) | {"n": small(n[low:high]), "times": small(times[low:high]), "text": text[starts[low]:starts[high]], "n_texts": len(sizes)}
                    yield {k: [v] for k, v in message(place, source, "pairs", found).items()}
            source += 1

    return PackedTexts(in_place(map_batches(rows, ask, MESSAGE, batch_mb=4), places), places)


@dataclass
class Restaurants:
    """All pairs of the contexts at one place, by context and word."""

    contexts: np.ndarray
    words: np.ndarray
    pair: np.ndarray
    n: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Restaurants:
        found = received(table, "restaurants")
        if not found:
            return cls(*[np.zeros(0, np.uint64)] * 2, *[np.zeros(0, np.int64)] * 2)
        d = found[0][1]
        context = np.repeat(np.arange(len(d["contexts"])), d["sizes"])
        return cls(d["contexts"], d["words"], context * len(d["words"]) + d["word"], d["n"].astype(np.int64))

    @property
    def context(self) -> np.ndarray:
        return self.pair // max(1, len(self.words))

    @property
    def word(self) -> np.ndarray:
        return self.pair % max(1, len(self.words))

    def tell_tables(self, place: int, places: int, tables: np.ndarray):
        """Tell the words of repeated pairs how many tables these have."""
        sums = np.bincount(self.word[self.n > 1], tables, len(self.words)).astype(np.int64)
        for to, (low, high) in enumerate(shares(self.words, places)):
            if sums[low:high].any():
                yield message(to, place, "tables", {"tables": small(sums[low:high][sums[low:high] > 0])})


@dataclass
class LanguageModel:
    """``restaurants`` and ``dictionary`` hold the counts of pairs and of words,
    packed by place, and ``sampled`` the tables of the later sweeps.
    ``contexts_of`` and ``words_of`` turn both into the probabilities of a place.

    ``unseen`` is the parent's probability of a word that never occurred. Words
    are given by their keys (see ``word_keys``), as eight bytes.
    """

    restaurants: DataFrame
    dictionary: DataFrame
    sampled: DataFrame
    contexts_of: Callable
    words_of: Callable
    texts: PackedTexts
    made: list[DataFrame]
    n_tokens: int
    n_words: int
    unseen: float

    def release(self) -> None:
        """Free the memory that the model takes; it can't be used after that."""
        for df in [*self.made, self.texts.messages]:
            df.unpersist()

    def _rows(self, packed_rows: DataFrame, function: Callable, schema: str) -> DataFrame:
        def run(key, own, sent):
            columns = function(own, sent)
            return pa.table({k: pa.array([x.tobytes() for x in c], pa.binary()) if c.dtype == np.uint64 else c for k, c in columns.items()})
        return packed_rows.groupBy("place").cogroup(self.sampled.join(packed_rows.select("place").distinct(), "place", "left_semi").groupBy("place")).applyInArrow(run, schema)

    @property
    def pairs(self) -> DataFrame:
        """The part ``own`` of each word's probability after a context that it followed; ``back_off`` times ``parent`` is the rest."""
        contexts_of = self.contexts_of

        def run(own, sent):
            r = Restaurants.of(own)
            return {"context": r.contexts[r.context], "word": r.words[r.word], "own": contexts_of(own, sent)["own"]}
        return (self._rows(self.restaurants, run, "context binary, word binary, own double").join(self.contexts, "context").join(self.words, "word")
                .select("context", "word", (F.col("own") + F.col("back_off") * F.col("parent")).alias("probability")))

    @property
    def contexts(self) -> DataFrame:
        """The share ``back_off`` of the parent after each context."""
        contexts_of = self.contexts_of
        return self._rows(self.restaurants, lambda own, sent: {"context": Restaurants.of(own).contexts, "back_off": contexts_of(own, sent)["back_off"]},
                          "context binary, back_off double")

    @property
    def words(self) -> DataFrame:
        """How often each word occurred, and its probability ``parent`` by the parent."""
        words_of = self.words_of

        def run(own, sent):
            d = received(own, "dictionary")[0][1]
            return {"word": d["words"], "n": d["n"].astype(np.int64), "parent": words_of(own, sent)["parent"]}
        return self._rows(self.dictionary, run, "word binary, n long, parent double")


def fit_language_model(docs: DataFrame | PackedTexts, text_column: str = "text", sweeps: int = 12, burn_in: int = 4,
                       discount: float = 0.7, strength: float = 5.0, seed: int = 3) -> LanguageModel:
    """Learn from all texts of ``docs``, or from the packed ones that aren't held out."""
    texts = docs if isinstance(docs, PackedTexts) else pack_texts(docs.withColumn("_id", F.lit(None)), F.lit(False), "_id", text_column)
    places = texts.places

    def open_restaurants(place, table):
        found = [d for _, d in received(table, "pairs")]
        contexts, context = np.unique(joined(found, "contexts"), return_inverse=True)
        words, word = np.unique(joined(found, "words"), return_inverse=True)
        starts = np.cumsum([0, *(len(d["words"]) for d in found)])
        pair = np.repeat(context, joined(found, "sizes")) * len(words) + word[np.concatenate([s + d["word"].astype(np.int64) for s, d in zip(starts, found)])]
        order = np.argsort(pair, kind="stable")
        pair, starts = np.unique(pair[order], return_index=True)
        n = np.add.reduceat(joined(found, "n").astype(np.int64)[order], starts)
        pair, n = pair[n > 0], n[n > 0]
        if not len(n):
            return
        yield message(place, place, "restaurants", packed(contexts, words, pair) | {"n": small(n)})

    def introduce(place, table):
        """Tell all words how often they occur here, alone and in repeated pairs."""
        r = Restaurants.of(table)
        n, once = (np.bincount(r.word, x, len(r.words)).astype(np.int64) for x in (r.n, r.n == 1))
        for to, (low, high) in enumerate(shares(r.words, places)):
            if low < high:
                yield message(to, place, "words", {"words": r.words[low:high], "n": small(n[low:high]), "once": small(once[low:high])})

    def open_dictionary(place, table):
        found = received(table, "words")
        words, at = np.unique(joined([d for _, d in found], "words"), return_inverse=True)
        n, once = (np.bincount(at, joined([d for _, d in found], k), len(words)).astype(np.int64) for k in ("n", "once"))
        at = np.split(at, np.cumsum([len(d["words"]) for _, d in found])[:-1])
        asks = {s: small(a[d["n"] > d["once"]]) for a, (s, d) in zip(at, found)}
        yield message(place, place, "dictionary", {"words": words, "n": small(n), "once": small(once), "asks": asks}, [len(words), n.sum()])

    def first_tables(place, table):
        r = Restaurants.of(table)
        yield message(place, -1, "seats", {"tables": np.ones((r.n > 1).sum(), np.uint8)})
        yield from r.tell_tables(place, places, np.ones((r.n > 1).sum()))

    restaurants = in_place(texts.messages.where("kind = 'pairs'").groupBy("place").applyInArrow(sending(open_restaurants), MESSAGE), places)
    dictionary = in_place(restaurants.mapInArrow(each_sending(introduce), MESSAGE).groupBy("place").applyInArrow(sending(open_dictionary), MESSAGE), places)
    n_words, n_tokens = (int(x or 0) for x in dictionary.agg(*[F.sum(F.col("sums")[i]) for i in range(2)]).first())
    size, rng, parent_tables, unseen = n_words + 1, np.random.default_rng(seed), n_words, 0.0
    told, kept, scales = held(restaurants.mapInArrow(each_sending(first_tables), MESSAGE)), [], {}
    made = [restaurants, dictionary, told]
    for sweep in range(sweeps):
        new_table = discount * rng.gamma(strength / discount + parent_tables) / size

        def seat_parent(place, own, sent, sweep=sweep, new_table=new_table):
            d, draw = received(own, "dictionary")[0][1], np.random.default_rng([seed, sweep, 0, place])
            customers = d["once"].astype(np.int64)
            for source, m in received(sent, "tables"):
                customers[d["asks"][source]] += m["tables"]
            tables = draw_tables(customers, np.full(len(customers), new_table), discount, draw)
            mass = draw.gamma(customers - discount * tables)
            yield message(place, sweep, "parent", {"customers": small(customers), "tables": small(tables)}, [tables.sum(), customers.sum(), mass.sum()])
            for source, at in d["asks"].items():
                if len(at):
                    yield message(source, place, "mass", {"mass": mass[at].astype(np.float32)})

        parent = held(meet(dictionary, told.where("kind = 'tables'"), seat_parent))
        parent_tables, customers, mass = (x or 0 for x in parent.agg(*[F.sum(F.col("sums")[i]) for i in range(3)]).first())
        rest = rng.gamma(strength + discount * parent_tables)

        def seat(place, own, sent, sweep=sweep, rest=rest, total=mass):
            r, draw = Restaurants.of(own), np.random.default_rng([seed, sweep, 1, place])
            again, context = r.n > 1, r.context
            before = received(sent, "seats")[0][1]["tables"]
            seated = np.bincount(context[~again], minlength=len(r.contexts)) + np.bincount(context[again], before, len(r.contexts))
            weight = discount * draw.gamma(strength / discount + seated)
            asked, word = np.unique(r.word[again], return_inverse=True)
            mass = np.concatenate([np.zeros(0), *(m["mass"] for _, m in received(sent, "mass"))])
            tables = draw_tables(r.n[again], weight[context[again]] * ((mass[word] + rest / size) / (total + rest)), discount, draw)
            yield message(place, sweep, "seats", {"tables": small(tables)})
            yield from r.tell_tables(place, places, tables)

        told = held(meet(restaurants, parent.where("kind = 'mass'").union(told.where("kind = 'seats'")), seat))
        made += [parent, told]
        if sweep >= burn_in:
            base = (strength + discount * parent_tables) / size
            scales[sweep] = base, strength + customers
            unseen += base / (strength + customers) / (sweeps - burn_in)
            kept.append(parent.where("kind = 'parent'").union(told.where("kind = 'seats'")))

    def contexts_of(own, sent):
        found = received(own, "restaurants")
        if not found:
            return {}
        r, tables = Restaurants.of(own), np.ones(len(found[0][1]["n"]))
        tables[r.n > 1] = sum(m["tables"].astype(float) for _, m in received(sent, "seats")) / (sweeps - burn_in)
        customers = np.bincount(r.context, r.n)
        return {"own": (r.n - discount * tables) / (strength + customers[r.context]), "customers": customers,
                "back_off": (strength + discount * np.bincount(r.context, tables)) / (strength + customers)}

    def words_of(own, sent):
        return {"parent": sum((m["customers"] - discount * m["tables"] + scales[s][0]) / scales[s][1] for s, m in received(sent, "parent")) / (sweeps - burn_in)}

    sampled = kept[0]
    for k in kept[1:]:
        sampled = sampled.union(k)
    return LanguageModel(restaurants, dictionary, sampled, contexts_of, words_of, texts, made, n_tokens, n_words, unseen)


def score_texts(docs: DataFrame | PackedTexts, model: LanguageModel, held_out: Column | None = None, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text and ``base_score``
    that of a model of single words with one added to every count. ``n_known``
    counts tokens seen in training. Every row is scored by itself, so repeated
    and null ids need no rule. A pair of words is looked up once for many texts.
    """
    places, unseen, contexts_of, words_of = model.texts.places, model.unseen or 1.0, model.contexts_of, model.words_of
    texts = docs if isinstance(docs, PackedTexts) else pack_texts(docs, held_out, id_column, text_column, places)
    n_tokens, per_token = model.n_tokens, float(np.log10(model.n_tokens + model.n_words + 1))

    def look_up(place, table):
        found = [d for _, d in received(table, "pairs")]
        words = np.unique(joined(found, "words"))
        for to, (low, high) in enumerate(shares(words, places)):
            if low < high:
                yield message(to, place, "words", {"words": words[low:high]})

    def explain(place, own, sent):
        known = received(own, "dictionary")
        parents = words_of(own, sent)["parent"] if known else None
        for source, m in received(sent, "words"):
            n, parent = np.zeros(len(m["words"]), np.int64), np.full(len(m["words"]), unseen)
            if known:
                at, there = find(known[0][1]["words"], m["words"])
                n[there], parent[there] = known[0][1]["n"][at[there]], parents[at[there]]
            yield message(source, place, "words", {"n": small(n), "parent": parent.astype(np.float32)})

    def answer(place, own, sent):
        asked, explained = received(sent, "pairs"), [d for _, d in received(sent, "words")]
        if not asked:
            return
        # The answers are in the order of the words.
        words, n, parent = np.unique(joined([a for _, a in asked], "words")), joined(explained, "n"), joined(explained, "parent").astype(float)
        r, more = Restaurants.of(own), contexts_of(own, sent)
        for source, a in asked:
            context, word = np.repeat(np.arange(len(a["contexts"])), a["sizes"]), a["word"]
            c, c_there = find(r.contexts, a["contexts"])
            w, w_there = find(r.words, a["words"])
            at, there = find(r.pair, c[context] * len(r.words) + w[word])
            there &= c_there[context] & w_there[word]
            at, back_off, own_share = at[there], np.ones(len(c)), np.zeros(len(context))
            if c_there.any():
                back_off[c_there] = more["back_off"][c[c_there]]
                own_share[there] = more["own"][at]
            e = np.searchsorted(words, a["words"])
            score = np.log10(own_share + back_off[context] * parent[e][word])
            counts = n[e].astype(float)[word]
            yield message(place, source, "scores", {k: np.bincount(a["text"], np.repeat(x, a["times"]), a["n_texts"]) for k, x in (
                ("score", score), ("base", np.log10(counts + 1)), ("known", counts > 0))})

    def add_up(key, table):
        _, texts = received(table, "texts")[0]
        order = np.argsort(table["place"].to_numpy(), kind="stable")
        scores = [d for _, d in received(table.take(pa.array(order)), "scores")]
        score, base, known = (sum(d[k] for d in scores) for k in ("score", "base", "known"))
        return pa.table({"doc_id": pa.array(texts["doc_id"], pa.int64()), "held_out": pa.array(texts["held_out"], pa.bool_()), "n_tokens": texts["sizes"],
                         "n_known": np.rint(known).astype(np.int64), "train_tokens": np.full(len(score), n_tokens),
                         "base_score": base - texts["sizes"] * per_token, "score": score})

    pairs = texts.messages.where("kind = 'pairs'")
    asks = pairs.groupBy("place").applyInArrow(sending(look_up), MESSAGE)
    words = meet(model.dictionary, asks.union(model.sampled.where("kind = 'parent'")), explain)
    scores = stored(meet(model.restaurants, pairs.union(words).union(model.sampled.where("kind = 'seats'")), answer).union(texts.messages.where("kind = 'texts'")), "scores")
    if texts is not docs:
        texts.messages.unpersist()
    return scores.groupBy("source").applyInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
