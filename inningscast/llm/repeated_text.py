"""Removal of long strings that occur more than once in a corpus.

Every suffix of every document is a candidate start of a repeated string,
but sorting them all would move many times the corpus. Instead, each string
of the wanted length is represented by its anchor: the run of ``ANCHOR_BYTES``
bytes in it with the smallest hash, which is the same wherever the string
occurs. Neighbouring strings share anchors, so few of them are sorted:

1. Anchors that occur once cannot lie in a repeated string.
2. If the whole stretch that an anchor stands for occurs again, all of it
   repeats.
3. For the rest, at the edges of repeated passages, the suffixes are sorted
   by the hash of their first bytes. Equal neighbours repeat if a second hash,
   of another base and other values for the bytes, is equal as well.

All hashes are differences of prefix polynomials, so the hash of any
stretch, however long, takes the same time.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inningscast.llm.common import as_bytes, map_batches, stored

ANCHOR_BYTES = 110
# Documents are read in stretches of this many bytes that overlap by one string.
STRETCH = 1 << 20
# One base for the hash that finds repeats, one for the hash that verifies them.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
U = np.uint64


@cache
def _tables(which: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values for bytes, and the powers of a base and of its inverse modulo 2**64."""
    values = np.random.default_rng(5 + which).integers(1, 1 << 63, 256, np.uint64)

    def powers(base: int) -> np.ndarray:
        p = np.full(STRETCH + 1, base, U)
        p[0] = 1
        return np.multiply.accumulate(p)

    return values, powers(BASES[which]), powers(pow(BASES[which], -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(29))) * U(0xBF58476D1CE4E5B9)
    return x ^ (x >> U(32))


class Stretch:
    """Prefix hashes of up to ``STRETCH`` bytes, by one of the two bases."""

    def __init__(self, data: np.ndarray, which: int = 0):
        values, self.powers, inverse = _tables(which)
        self.sums = np.zeros(len(data) + 1, U)
        np.cumsum(values[data] * inverse[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice, at: np.ndarray | slice) -> np.ndarray:
        """Hashes of the bytes from ``starts`` to ``ends``."""
        return _mix((self.sums[ends] - self.sums[starts]) * self.powers[at])


def stretches(data: np.ndarray, length: int):
    """(offset, bytes) of the parts of a document; each string lies whole in one part."""
    for at in range(0, max(len(data) - length + 1, 0), STRETCH - length + 1):
        yield at, data[at:at + STRETCH]


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts, anchor hash and stretch hash, by anchor."""
    s, n, width = Stretch(data), len(data), length - ANCHOR_BYTES + 1
    h = s.hashes(slice(None, n - ANCHOR_BYTES + 1), slice(ANCHOR_BYTES, None), slice(None, n - ANCHOR_BYTES + 1))
    # The place in the low bits makes every value unique: of equal runs, the first counts.
    ranked = h & ~U(STRETCH - 1) | np.arange(len(h), dtype=U)
    blocks = np.concatenate([ranked, np.full(-len(h) % width, ~U(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - length + 1
    lowest = np.minimum(behind[:count], ahead[width - 1:width - 1 + count])
    first = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    last = np.r_[first[1:], count]
    place = (lowest[first] & U(STRETCH - 1)).astype(np.int64)
    whole = _mix(s.hashes(first, last - 1 + length, first) + (place - first).astype(U) * U(BASES[0]) + (last - first).astype(U))
    return first, last - first, h[place], whole


def _lists(rows: dict[str, list[np.ndarray]]) -> dict[str, np.ndarray]:
    return {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in rows.items()}


def without(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the given spans, and how many runs that takes out."""
    kept, runs, at = [], 0, 0
    end = -1
    for a, b in sorted(spans):
        if a > end:
            runs += 1
            kept.append(data[at:a])
        end = max(end, b)
        at = end
    kept.append(data[at:])
    return b"".join(kept), runs


def repeated_spans(rows: DataFrame, length: int, hash_bits: int = 64) -> DataFrame:
    """``row``, ``spans`` (start, end) of all strings of ``length`` bytes that occur again.

    ``rows`` holds ``row`` (a 64-bit key) and ``packed`` (the text's bytes, compressed).
    Suffixes are sorted by ``hash_bits`` bits of the first hash. Fewer bits make
    different strings meet more often, which the second hash has to tell apart.
    """
    def find(batches):
        unpack = zstandard.ZstdDecompressor()
        for b in batches:
            out = {k: [] for k in ("row", "start", "n", "anchor", "whole")}
            for row, packed in zip(b["row"], b["packed"]):
                for at, part in stretches(np.frombuffer(unpack.decompress(packed), np.uint8), length):
                    first, n, anchor, whole = anchors(part, length)
                    for k, v in zip(out, (np.full(len(n), row), first + at, n, anchor.view(np.int64), whole.view(np.int64))):
                        out[k].append(v)
            yield _lists(out)

    found = map_batches(rows, find, "row long, start int, n int, anchor long, whole long", batch_mb=3)
    by_anchor, by_whole = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    known = stored(
        found.withColumn("seen", F.count("*").over(by_anchor)).where("seen > 1")
        .withColumns({"same": F.count("*").over(by_whole), "rank": F.row_number().over(by_whole.orderBy("row", "start"))})
        .withColumn("open", F.min("same").over(by_anchor) == 1)
        .select("row", "start", "n", (F.col("same") > 1).alias("again"), (F.col("open") & (F.col("rank") == 1)).alias("look"))
        .where("again or look"), "repeated-anchors")

    def suffixes(batches):
        unpack = zstandard.ZstdDecompressor()
        for b in batches:
            out = {k: [] for k in ("suffix", "check", "row", "start", "ask")}
            for row, packed, look in zip(b["row"], b["packed"], b["look"]):
                look = sorted((x["start"], x["n"], x["ask"]) for x in look)
                for at, part in stretches(np.frombuffer(unpack.decompress(packed), np.uint8), length):
                    mine = [x for x in look if at <= x[0] and x[0] + x[1] - 1 + length <= at + len(part)]
                    if mine:
                        starts = np.concatenate([np.arange(a, a + n) for a, n, _ in mine]) - at
                        ask = np.repeat([x[2] for x in mine], [x[1] for x in mine])
                        values, other = (Stretch(part, i).hashes(starts, starts + length, starts) for i in (0, 1))
                        for k, v in zip(out, ((values >> U(64 - hash_bits)).view(np.int64), (other >> U(32)).astype(np.uint32).view(np.int32), np.full(len(starts), row), starts + at, ask)):
                            out[k].append(v)
            yield _lists(out) | ({} if out["ask"] else {"ask": np.zeros(0, bool)})

    looks = known.where("look").groupBy("row").agg(F.collect_list(F.struct("start", "n", (~F.col("again")).alias("ask"))).alias("look"))
    sorted_suffixes = map_batches(rows.join(looks, "row"), suffixes, "suffix long, check int, row long, start int, ask boolean", batch_mb=1)
    edges = (sorted_suffixes.withColumn("seen", F.count("*").over(Window.partitionBy("suffix", "check"))).where("ask and seen > 1")
             .groupBy("row").agg(F.sort_array(F.collect_list("start")).alias("starts"))
             .select("row", F.transform("starts", lambda s: F.struct(s.alias("a"), (s + length).alias("b"))).alias("spans")))
    passages = known.where("again").groupBy("row").agg(
        F.collect_list(F.struct(F.col("start").alias("a"), (F.col("start") + F.col("n") - 1 + length).alias("b"))).alias("spans"))
    return edges.union(passages).groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200,
                    hash_bits: int = 64) -> DataFrame:
    """What is left of every document when repeated strings are taken out.

    Texts are UTF-8 bytes, null counts as empty. Every byte covered by a
    string of ``length`` bytes that also starts elsewhere, in this document or
    another, is removed; overlaps count, and strings never cross documents.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept`` (the remaining bytes). Repeated rows are documents of their own
    and so repeat each other. For ``hash_bits`` see ``repeated_spans``.
    """
    if length <= ANCHOR_BYTES:
        raise ValueError(f"length must be over {ANCHOR_BYTES}")

    def pack(batches):
        squeeze = zstandard.ZstdCompressor(1)
        for b in batches:
            yield {"row": b["row"], "doc_id": b["doc_id"], "packed": [squeeze.compress(as_bytes(t)) for t in b["text"]]}

    texts = docs.select(F.xxhash64(id_column, text_column).alias("row"), F.col(id_column).cast("long").alias("doc_id"),
                        F.col(text_column).alias("text"))
    packed = map_batches(texts, pack, "row long, doc_id long, packed binary")
    spans = repeated_spans(packed.select("row", "packed"), length, hash_bits)

    def cut(batches):
        unpack = zstandard.ZstdDecompressor()
        for b in batches:
            out = {k: [] for k in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")}
            for doc, data, found in zip(b["doc_id"], b["packed"], b["spans"]):
                data = unpack.decompress(data)
                kept, runs = without(data, [(s["a"], s["b"]) for s in found or ()])
                for k, v in zip(out, (doc, len(data), len(data) - len(kept), runs, kept)):
                    out[k].append(v)
            yield out

    return map_batches(packed.join(spans, "row", "left"), cut,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", batch_mb=3)
