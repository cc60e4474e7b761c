"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by a ring filter. The 64 bits
form a ring of segments; if two fingerprints differ in at most ``max_bits``
bits, then from some segment on, every chain of consecutive segments stays
within its share of the budget. The first segment of such a chain is equal
and the second differs in at most one bit, so half of the second segment is
equal too: these bits are the join key. Pairs that share a key are held
against the rest of the chain, and the full distance is taken last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.llm.common import as_bytes, components, map_batches, spanning_edges, stored

# A chunk of shingle hashes whose bits are counted at once.
CHUNK = 1 << 16
# A key with more fingerprints than this is split, and each pair of its pieces is compared by itself.
PIECE = 4096


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text.

    ASCII letters are lower-cased; words are split at ASCII white space. Each
    run of ``shingle_words`` words, joined by spaces and repeats included, is
    hashed with XXH64. A bit is set if it is set in more than half of the
    hashes. A shorter text is one shingle; a text without words gives zero.
    """
    words = as_bytes(text).lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), seed)
    counts, n = np.zeros(64, np.int64), len(words) - shingle_words + 1
    for at in range(0, n, CHUNK):
        end = min(n, at + CHUNK)
        columns = [words[at + i:end + i] for i in range(shingle_words)]
        hashes = np.array([digest(b" ".join(s), seed) for s in zip(*columns)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


class Ring:
    """Segments of a 64-bit ring for distances up to ``max_bits``."""

    def __init__(self, max_bits: int):
        if not 0 <= max_bits <= 15:
            raise ValueError("max_bits must be between 0 and 15")
        self.max_bits = max_bits
        self.size = max_bits + 1
        edges = [64 * i // self.size for i in range(self.size + 1)]
        self.masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
        self.keys = []  # (start segment, mask of the bits that must be equal)
        for i in range(self.size):
            lo, hi = edges[(i + 1) % self.size], edges[(i + 1) % self.size + 1]
            halves = [(lo, (lo + hi) // 2), ((lo + hi) // 2, hi)] if self.size > 1 else []
            self.keys += [(i, self.masks[i] | sum(1 << b for b in range(*h))) for h in halves] or [(i, self.masks[i])]

    def near(self, difference: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether the chains from ``start`` stay in budget, and the whole distance too."""
        masks, spent, good = np.array(self.masks, np.uint64), np.zeros(len(difference), np.int64), np.ones(len(difference), bool)
        for length in range(1, self.size + 1):
            spent += np.bitwise_count(difference & masks[(start + length - 1) % self.size])
            good &= spent * self.size <= length * self.max_bits
            if not good.any():
                break
        return good


def near_links(fingerprints: DataFrame, max_bits: int, column: str = "fingerprint", piece: int = PIECE) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` bits.

    Expects distinct fingerprints as signed longs. Every pair in reach is
    compared, but a task returns only as many links as hold its groups
    together, never all pairs of a group. The fingerprints of a key that more
    than ``piece`` share are dealt into pieces of about that size, and every
    pair of pieces is a group of its own, so no task holds a whole large key.
    """
    ring = Ring(max_bits)
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(start).alias("start"),
                              F.col(column).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("key"))
                     for i, (start, mask) in enumerate(ring.keys)])

    def links_of(part, start, key, pair, value) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        run = np.cumsum(np.r_[True, (part[1:] != part[:-1]) | (key[1:] != key[:-1]) | (pair[1:] != pair[:-1])])
        left, right, held, here, shift = [], [], 0, np.arange(len(value)), 1
        while True:
            here = here[here + shift < len(value)]
            here = here[run[here] == run[here + shift]]
            if not len(here):
                break
            good = here[ring.near(value[here] ^ value[here + shift], start[here])]
            left.append(value[good])
            right.append(value[good + shift])
            held, shift = held + len(good), shift + 1
            if held > 1_000_000:
                a, b = spanning_edges(np.concatenate(left), np.concatenate(right))
                left, right, held = [a], [b], 0
        if left:
            yield spanning_edges(np.concatenate(left), np.concatenate(right))

    def search(batches):
        rest = None
        for b in batches:
            new = [np.array(b["part"], np.int32), np.array(b["start"], np.int32), np.array(b["key"], np.int64),
                   np.array(b["pair"], np.int64), np.array(b["value"], np.int64).view(np.uint64)]
            rest = new if rest is None else [np.concatenate(x) for x in zip(rest, new)]
            # The last key may go on in the next batch.
            same = (rest[0] == rest[0][-1]) & (rest[2] == rest[2][-1]) & (rest[3] == rest[3][-1])
            cut = int(np.argmax(same))
            if cut:
                for x, y in links_of(*(c[:cut] for c in rest)):
                    yield {"a": x.view(np.int64), "b": y.view(np.int64)}
                rest = [c[cut:] for c in rest]
        if rest is not None:
            for x, y in links_of(*rest):
                yield {"a": x.view(np.int64), "b": y.view(np.int64)}

    spread = fingerprints.select(F.col(column).alias("value"), F.inline(keys))
    large = stored(spread.groupBy("part", "key").count().where(F.col("count") > piece)
                   .select("part", "key", F.ceil(F.col("count") / piece).cast("int").alias("pieces")), "large-keys")
    own = F.pmod(F.xxhash64("value"), "pieces")
    paired = F.when(F.col("pieces").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda other: F.least(own, other) * F.col("pieces") + F.greatest(own, other)))
    grouped = spread.join(large, ["part", "key"], "left").select("part", "start", "key", "value", F.explode(paired).alias("pair"))
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = grouped.repartition(parts, "part", "key", "pair").sortWithinPartitions("part", "key", "pair")
    return map_batches(ordered, search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable over such
    links. Null, empty and blank texts share fingerprint zero. A row with a
    null id gets its component too, and names it only if no other row does.
    """
    def prints(batches):
        for b in batches:
            values = np.array([fingerprint(t, shingle_words) for t in b["text"]], np.uint64)
            yield {"doc_id": b["doc_id"], "fp": values.view(np.int64)}

    rows = stored(map_batches(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")),
                              prints, "doc_id long, fp long"), "simhash")
    classes = rows.groupBy("fp").agg(F.min("doc_id").alias("smallest"))
    joined = components(near_links(classes, max_bits, "fp"))
    grouped = (classes.join(joined, classes["fp"] == joined["node"], "left")
               .select("fp", "smallest", F.coalesce("component", "fp").alias("component")))
    ids = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = grouped.join(ids, "component").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
