"""How the tokens of two tokenizers line up in a corpus.

Both cut the same bytes into tokens. Where two tokens end at the same byte a
group ends, and the tokens of a group are linked with each other. To find the
groups, the two sorted lists of ends are merged along a merge path: a binary
search on each diagonal cuts the merge into pieces of equal length, which
don't depend on each other. Equal ends that a border parts are put together
again, and running counts over all pieces number the groups.

No token of either tokenizer reaches across a single space between two words,
so texts are cut there, and a task aligns each distinct stretch of text once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.llm.common import map_batches, stored
from inningscast.llm.token_files import CUT

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores

# An id has so many bits in a pair of ids.
BITS = 20
LOW = (1 << BITS) - 1
PIECE = 1 << 16
# A task forgets the stretches it knows at so many.
REMEMBERED = 400_000
# Stretches that are encoded in one call.
TOGETHER = 512
# Pairs of ids whose counts are sent to all tasks; others are joined.
FREQUENT = 1 << 20


def split_point(a: np.ndarray, b: np.ndarray, diagonal: int) -> int:
    """How many of the first ``diagonal`` numbers of sorted ``a`` and ``b`` merged are from ``a``, which goes first in ties."""
    low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[diagonal - middle - 1]:
            low = middle + 1
        else:
            high = middle
    return low


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Which numbers of ``a`` are in ``b``, and the reverse; both ascend without repeats."""
    in_a, in_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    borders = [*range(0, len(a) + len(b), piece), len(a) + len(b)]
    cuts = [split_point(a, b, d) for d in borders]
    for (i, end_i), (j, end_j) in zip(zip(cuts, cuts[1:]), ((d - c, e - f) for d, e, c, f in zip(borders, borders[1:], cuts, cuts[1:]))):
        _, x, y = np.intersect1d(a[i:end_i], b[j:end_j], assume_unique=True, return_indices=True)
        in_a[i + x] = in_b[j + y] = True
        if i and j < len(b) and a[i - 1] == b[j]:
            in_a[i - 1] = in_b[j] = True
    return in_a, in_b


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The distinct numbers, in order; sorting is faster here than ``np.unique``."""
    numbers = np.sort(numbers)
    return numbers[np.diff(numbers, prepend=numbers[:1] - 1) != 0]


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes of every entry of a byte-level tokenizer.

    It writes printable bytes as the characters of the same numbers, and the
    others, in order, as characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    code = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(definition)["model"]["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for text, i in vocabulary.items():
        tokens[i] = bytes(code[c] for c in text)
    return tokens


class Numbers(dict):
    """Numbers new keys in order."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class Aligner:
    """Aligns texts and remembers every stretch it has seen.

    ``sizes`` has its numbers of A tokens, B tokens, groups and links, and 1
    if the tokens don't give back its bytes. ``first`` says where its linked
    pairs begin in ``pair`` (A id in the upper bits, B id in the lower 20) and
    ``times``.
    """

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = byte_level_tokens(byte_tokenizer)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.length_a, self.length_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        # Every id as text, first with a comma and then with the mark that ends its side of a group.
        self.words_a, self.words_b = (np.array([f"{i}{mark}" for mark in marks for i in range(len(table))], object)
                                      for marks, table in ((",|", self.bytes_a), (",;", self.bytes_b)))
        # A piece with a space after another character could reach across a cut.
        self.cut = not any("▁" in p.lstrip("▁") for p in pieces)
        self.forget()

    def forget(self) -> None:
        self.codes = Numbers()
        self.text: list[str] = []
        self.sizes, self.first = np.zeros((0, 5), np.int64), np.zeros(1, np.int64)
        self.pair, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The stretches of all texts, and where those of each text begin."""
        if len(self.codes) > REMEMBERED:
            self.forget()
        known, found, starts = self.codes, [], [0]
        for text in texts:
            found += map(known.__getitem__, (CUT.split(text) if self.cut else [text]) if text else [])
            starts.append(len(found))
        fresh = list(islice(known, len(self.text), None))
        for at in range(0, len(fresh), 50_000):
            self._learn(fresh[at:at + 50_000])
        return np.array(found, np.int64), np.array(starts)

    def _encode(self, fresh: list[str], together: int) -> tuple[list[int], list[int], list[bool]]:
        """The ids of A and of B for all stretches, and which ones have none because the bytes differ."""
        # White space before a cut would join the space after it, so it may only end a call.
        borders = sorted({*range(0, len(fresh), together), *(i + 1 for i, t in enumerate(fresh) if t[-1].isspace()), len(fresh)})
        calls = [fresh[i:j] for i, j in zip(borders, borders[1:])]
        texts = [" ".join(c) for c in calls]
        ids_a, ids_b, lost = [], [], []
        for call, text, a, b in zip(calls, texts, self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False),
                                    self.b.encode(texts, num_threads=1)):
            a, whole = a.ids, b" " + text.encode()
            same = whole == b"".join([self.bytes_a[t] for t in a]) == b"".join([self.bytes_b[t] for t in b])
            if not same:
                a, b, differ = self._encode(call, 1) if len(call) > 1 else ([], [], [True])
            ids_a += a
            ids_b += b
            lost += [False] * len(call) if same else differ
        return ids_a, ids_b, lost

    def _learn(self, fresh: list[str]) -> None:
        ids_a, ids_b, lost = self._encode(fresh, TOGETHER if self.cut else 1)
        a, b, lost = np.array(ids_a, np.int64), np.array(ids_b, np.int64), np.array(lost)
        ends = np.cumsum(np.where(lost, 0, [len(t.encode()) + 1 for t in fresh]))
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        n_a, n_b = (np.diff(np.searchsorted(e, ends, "right"), prepend=0) for e in (ends_a, ends_b))
        in_a, in_b = shared_ends(ends_a, ends_b)
        group_a, group_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        n = int(in_a.sum())
        size_a, size_b = np.bincount(group_a, minlength=n), np.bincount(group_b, minlength=n)
        owner = np.repeat(np.arange(len(fresh)), n_a)[in_a]  # the stretch of each group

        # The tokens of a group in order, those of A first.
        words = np.empty(len(a) + len(b), object)
        before_a, before_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
        words[np.arange(len(a)) + before_b[group_a]] = self.words_a[a + in_a * len(self.bytes_a)]
        words[np.arange(len(b)) + (before_a + size_a)[group_b]] = self.words_b[b + in_b * len(self.bytes_b)]
        words, ends = words.tolist(), np.cumsum(n_a + n_b).tolist()
        self.text += ["".join(words[i:j])[:-1] for i, j in zip([0, *ends], ends)]

        # Every A id of a group with every B id of it, each id once with its number of times.
        (left, times_a), (right, times_b) = (np.unique(g << BITS | t, return_counts=True) for g, t in ((group_a, a), (group_b, b)))
        ids, first = np.bincount(right >> BITS, minlength=n), np.searchsorted(right >> BITS, np.arange(n))
        group = left >> BITS
        other = spread(first[group], ids[group])
        pair = np.repeat(left & LOW, ids[group]) << BITS | right[other] & LOW
        times, unit = np.repeat(times_a, ids[group]) * times_b[other], np.repeat(owner[group], ids[group])
        order = np.lexsort((pair, unit))
        pair, times, unit = pair[order], times[order], unit[order]
        new = np.flatnonzero(np.r_[True, (np.diff(unit) != 0) | (np.diff(pair) != 0)]) if len(pair) else np.zeros(0, np.int64)
        self.first = np.r_[self.first, self.first[-1] + np.cumsum(np.bincount(unit[new], minlength=len(fresh)))]
        self.pair, self.times = np.r_[self.pair, pair[new]], np.r_[self.times, np.add.reduceat(times, new) if len(new) else times]
        groups = np.bincount(owner, minlength=len(fresh))
        links = np.bincount(owner, size_a * size_b, len(fresh)).astype(np.int64)
        self.sizes = np.r_[self.sizes, np.stack([n_a, n_b, groups, links, lost], 1)]


_aligners: dict[int, Aligner] = {}


def aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """One aligner per pair of tokenizers and Python worker."""
    key = hash((byte_tokenizer, piece_model))
    if key not in _aligners:
        _aligners[key] = Aligner(byte_tokenizer, piece_model)
    return _aligners[key]


def totals(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` between each start and the next."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, 0)])
    return sums[starts[1:]] - sums[starts[:-1]]


def linked_pairs(docs: DataFrame, tokenizers) -> DataFrame:
    """``pair`` and ``n``, the number of documents that hold it linked."""
    def count(batches: Iterator[dict]) -> Iterator[dict]:
        align = aligner(*tokenizers.value)
        for b in batches:
            codes, starts = align.read(b["text"])
            lost = totals(align.sizes[codes, 4], starts) > 0
            doc = np.repeat(np.arange(len(lost)), np.diff(starts))
            held = distinct((doc << 32 | codes)[~lost[doc]])
            doc, codes = held >> 32, held & 0xFFFFFFFF
            sizes = align.first[codes + 1] - align.first[codes]
            once = distinct(np.repeat(doc, sizes) << 2 * BITS | align.pair[spread(align.first[codes], sizes)])
            pairs, n = np.unique(once & (1 << 2 * BITS) - 1, return_counts=True)
            yield {"pair": pairs, "n": n}

    return map_batches(docs, count, "pair long, n long", batch_mb=8).groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_column: str = "doc_id",
                 text_column: str = "text", digest: bool = True) -> DataFrame:
    """The alignment of a byte-level tokenizer (A) with a sentencepiece model (B).

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count a document's tokens,
    groups and linked pairs of tokens. The count of a pair of ids is the number
    of documents that hold it linked; ``count_sum`` adds it up over the links,
    and ``n_best`` counts the links whose count is the highest of their A id.
    ``groups`` has the ids of every group, like ``a1,a2|b1;a3|b2,b3``, or with
    ``digest`` ``groups_sha256`` has its hash.

    Both read the text after a space. A text that is null, empty or not given
    back by the bytes of the tokens has zeros and an empty last column. Every
    row is a document of its own, so repeated and null ids need no rule.
    """
    spark = docs.sparkSession
    tokenizers = spark.sparkContext.broadcast((byte_tokenizer, piece_model))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    counts = stored(linked_pairs(texts.select("text"), tokenizers), "token-pairs")
    a = F.shiftright("pair", BITS)
    highest = counts.groupBy(a.alias("a")).agg(F.max("n").alias("highest"))
    counts = stored(counts.withColumn("a", a).join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best")), "token-pairs")

    # The lowest power of two from which on there are few enough pairs.
    power, least, held = F.floor(F.log2("n")).cast("int").alias("power"), 62, 0
    for row in sorted(counts.groupBy(power).count().collect(), reverse=True):
        held += row["count"]
        if held > FREQUENT:
            break
        least = row["power"]
    often = counts.where(F.col("n") >= 1 << least).toArrow().sort_by("pair")
    frequent = spark.sparkContext.broadcast(tuple(often[c].to_numpy() for c in ("pair", "n", "best")))
    name = "groups_sha256" if digest else "groups"

    def measure(batches: Iterator[dict]) -> Iterator[dict]:
        align, (pairs, n, best) = aligner(*tokenizers.value), frequent.value
        row = TaskContext.get().partitionId() << 36
        for b in batches:
            codes, starts = align.read(b["text"])
            place = np.searchsorted(pairs, align.pair).clip(max=max(len(pairs) - 1, 0))
            found = pairs[place] == align.pair if len(pairs) else np.zeros(len(align.pair), bool)
            worth = np.stack([n[place], best[place]], 1) * (align.times * found)[:, None] if len(pairs) else np.zeros((len(found), 2), np.int64)
            worth = np.c_[align.sizes, totals(worth, align.first), totals((~found).astype(np.int64), align.first)]
            sums = totals(worth[codes], starts)
            good, listed = sums[:, 4] == 0, codes.tolist()
            sums *= good[:, None]
            groups, rare, times = [], [], []
            for i, (start, end) in enumerate(zip(starts.tolist(), starts[1:].tolist())):
                text = ";".join([align.text[c] for c in listed[start:end]]) if good[i] else ""
                groups.append(hashlib.sha256(text.encode()).hexdigest() if digest and text else text)
                own = codes[start:end][worth[codes[start:end], 7] > 0] if sums[i, 7] else codes[:0]
                at = spread(align.first[own], align.first[own + 1] - align.first[own])
                at = at[~found[at]]
                rare.append(align.pair[at])
                times.append(align.times[at])
            yield {"row": row + np.arange(len(groups)), "doc_id": b["doc_id"], "n_a": sums[:, 0], "n_b": sums[:, 1], "n_groups": sums[:, 2],
                   "n_links": sums[:, 3], "n_best": sums[:, 6], "count_sum": sums[:, 5], name: groups, "rare": rare, "times": times}
            row += len(groups)

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    rows = stored(map_batches(texts, measure, f"row long, doc_id long, {', '.join(f'{c} long' for c in numbers)}, {name} string, "
                                              "rare array<long>, times array<long>", batch_mb=8), "token-alignment")
    rest = (rows.select("row", F.inline(F.arrays_zip(F.col("rare").alias("pair"), F.col("times").alias("times"))))
            .join(counts, "pair").groupBy("row").agg(*[F.sum(F.col("times") * F.col(c)).alias(f"rare_{c}") for c in ("n", "best")]))
    more = {"count_sum": "rare_n", "n_best": "rare_best"}
    return rows.join(rest, "row", "left").select(
        "doc_id", *[(F.col(c) + F.coalesce(more[c], F.lit(0))).alias(c) if c in more else c for c in numbers], name)
