"""Removal of lines that repeat across documents.

Line keys are hashed to 128 bits and range-partitioned by hash and document,
newest document first, so that even a line found in a third of all documents
is spread over many tasks. Each task streams its sorted rows and settles a
key as soon as it has seen enough documents; only the keys cut by a partition
border are settled afterwards, from one summary row per border. The result is
a compressed bitmap of kept lines per document; no text is shuffled for it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast.llm.common import WHITE_SPACE, as_bytes, map_batches, stored

SURE, OPEN, SUMMARY = 0, 1, 2
KEYS = "hi long, lo long, doc long, version long, n_lines int, lines array<int>"


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def line_keys(text: str | None, min_chars: int) -> tuple[int, dict[tuple[int, int], list[int]]]:
    """The number of lines, and the positions of each key of ``min_chars`` or more."""
    lines = as_bytes(text).lower().split(b"\n")
    found: dict[tuple[int, int], list[int]] = {}
    for at, line in enumerate(lines):
        key = line.strip(WHITE_SPACE)
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "surrogatepass")) >= min_chars):
            h = xxhash.xxh3_128_intdigest(key)
            found.setdefault((_signed(h >> 64), _signed(h & (1 << 64) - 1)), []).append(at)
    return len(lines), found


def _settle(rows: Iterator[tuple], min_docs: int) -> Iterator[tuple]:
    """Stream rows sorted by key and falling document; yield (kind, row, documents).

    The first document of a key keeps its lines. Later ones wait until
    ``min_docs`` documents are seen, which bounds what is held. The first key
    of the partition may have begun in the one before, and the last may go on
    in the next, so their rows stay open unless already settled.
    """
    key, run, waiting, docs, newest = None, -1, [], 0, None
    for row in rows:
        if row[:2] != key:
            if run == 0:
                yield SUMMARY, newest, docs
            key, run, waiting, docs, newest = row[:2], run + 1, [], 0, row
        if docs == 0 or row[2] != last:
            docs, last = docs + 1, row[2]
        if run == 0:
            yield OPEN, row, 0
        elif docs < min_docs:
            waiting.append(row)
        else:
            for held in (*waiting, row):
                if held[2] != newest[2]:
                    yield SURE, held, 0
            waiting = []
    if key is not None:
        for held in waiting:
            yield OPEN, held, 0
        yield SUMMARY, newest, docs


def keep_bitmaps(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """One row per document that loses lines: ``doc``, ``version``, ``n_dropped``, ``keep``.

    A line's key is the line without white space at its ends, ASCII letters in
    lower case. Keys of at least ``min_chars`` characters found in at least
    ``min_docs`` documents lose all their lines except in the document with
    the largest id. ``keep`` holds one bit per line, packed and deflated.
    ``version`` is a hash of the text: rows that share an id but not a text
    get a bitmap each, and count as one document. A null id is the smallest.
    """
    def extract(batches):
        for b in batches:
            out = {k: [] for k in ("hi", "lo", "doc", "version", "n_lines", "lines")}
            for doc, text in zip(b["doc"], b["text"]):
                n, keys = line_keys(text, min_chars)
                version = _signed(xxhash.xxh64_intdigest(as_bytes(text), 42))
                for (hi, lo), lines in keys.items():
                    for name, value in zip(out, (hi, lo, doc, version, n, lines)):
                        out[name].append(value)
            yield out

    def settle(batches):
        rows = (r for b in batches for r in zip(*(b[k] for k in ("hi", "lo", "doc", "version", "n_lines", "lines"))))
        names = ("kind", "hi", "lo", "doc", "version", "n_lines", "lines", "docs")
        out = {k: [] for k in names}
        for kind, row, n in _settle(rows, min_docs):
            for name, value in zip(names, (kind, *row, n)):
                out[name].append(value)
            if len(out["kind"]) >= 20_000:
                yield out
                out = {k: [] for k in names}
        yield out

    keys = map_batches(docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")), extract, KEYS)
    order = [F.col("hi"), F.col("lo"), F.col("doc").desc_nulls_last()]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keys.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    found = stored(map_batches(ranged, settle, f"kind int, {KEYS}, docs long"), "line-dedup")
    cut = (found.where(f"kind = {SUMMARY}").groupBy("hi", "lo")
           .agg(F.sum("docs").alias("docs"), F.max("doc").alias("newest")).where(F.col("docs") >= min_docs))
    # Few lines are cut by the borders of the parts: two for each at most.
    late = found.where(f"kind = {OPEN}").drop("docs").join(F.broadcast(cut), ["hi", "lo"]).where("not (doc <=> newest)")
    dropped = found.where(f"kind = {SURE}").select("doc", "version", "n_lines", "lines").union(
        late.select("doc", "version", "n_lines", "lines"))

    def pack(batches):
        for b in batches:
            kept, gone = [], []
            for n, lines in zip(b["n_lines"], b["lines"]):
                bits = np.ones(n, bool)
                bits[[x for part in lines for x in part]] = False
                kept.append(zlib.compress(np.packbits(bits).tobytes(), 1))
                gone.append(int(n - bits.sum()))
            yield {"doc": b["doc"], "version": b["version"], "n_dropped": gone, "keep": kept}

    lists = dropped.groupBy("doc", "version").agg(F.first("n_lines").alias("n_lines"), F.collect_list("lines").alias("lines"))
    return map_batches(lists, pack, "doc long, version long, n_dropped long, keep binary")


def kept_text(text: str | None, keep: bytes | None) -> str | None:
    """The text without the lines whose bit is 0; all of it where ``keep`` is null."""
    if keep is None or text is None:
        return text
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return "\n".join([line for line, bit in zip(lines, bits) if bit])


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_chars: int = 40, min_docs: int = 5,
                        dropped: str | None = None) -> DataFrame:
    """``docs`` with repeated lines taken out of the text (see ``keep_bitmaps``).

    All rows and columns stay. ``dropped`` names a column for the number of
    lines taken out. A null text stays null.
    """
    marks = keep_bitmaps(docs, id_column, text_column, min_chars, min_docs).select(
        F.struct("doc", "version").alias("_row"), F.struct("n_dropped", "keep").alias("_mark"))
    version: Column = F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))
    names = docs.columns
    left = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_doc"),
                       F.struct(F.col(id_column).cast("long").alias("doc"), version.alias("version")).alias("_row"))
    joined = left.join(marks, left["_row"].eqNullSafe(marks["_row"]), "left")

    @F.pandas_udf("string")
    def kept(texts: pd.Series, keeps: pd.Series) -> pd.Series:
        return pd.Series([kept_text(t, k) for t, k in zip(texts, keeps)], dtype=object)

    text = kept(F.col(f"_doc.`{text_column}`"), F.col("_mark.keep"))
    out = [text.alias(c) if c == text_column else F.col(f"_doc.`{c}`").alias(c) for c in names]
    if dropped:
        out.append(F.coalesce(F.col("_mark.n_dropped"), F.lit(0)).cast("long").alias(dropped))
    return joined.select(*out)
