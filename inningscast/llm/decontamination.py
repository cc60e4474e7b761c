"""Search of a corpus for leaked benchmark items, with DataFrame functions only.

A short item inside a long document has a tiny Jaccard similarity to it, so
the search asks for containment instead. Items are sketched by their smallest
shingle hashes, and the length of a sketch follows the item's size: if a share
``threshold`` of an item's ``n`` shingles is in a document, then at least one
of its ``n - ceil(threshold * n) + 1`` smallest hashes is. Every document that
holds a sketched hash is a candidate, and none is missed. Candidates are then
checked by the share of the item's shingles, as text, that they contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inningscast.llm.common import stored

# Anything that is neither a letter nor a digit parts words.
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
# Scripts written without spaces; each of their letters is a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
# Sketches of up to this many hashes (16 bytes each) are sent to all tasks.
MAX_BROADCAST_ROWS = 1_000_000


def shingled(df: DataFrame, text_column: str, words: int, columns: list[str], as_text: bool) -> DataFrame:
    """One row per run of ``words`` words, as text or as a 64-bit hash, repeats included."""
    text = F.lower(F.col(text_column))
    # Texts of single-byte characters have no such letters and are not searched for them.
    apart = F.when(F.octet_length(text) > F.length(text), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    split = F.array_remove(F.split(apart, BETWEEN_WORDS), "")
    starts = df.select(*columns, split.alias("_words")).where(F.size("_words") >= words).select(
        *columns, "_words", F.explode(F.sequence(F.lit(0), F.size("_words") - words)).alias("_at"))
    run = [F.get("_words", F.col("_at") + i) for i in range(words)]
    return starts.select(*columns, (F.concat_ws(" ", *run) if as_text else F.xxhash64(*run)).alias("shingle"))


def small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has few rows; else it is shuffled."""
    return F.broadcast(df) if df.count() <= max_rows else df


def leaked_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text: str = "text", words: int = 5,
                 threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shingles``, ``n_found``, ``containment`` of every leak.

    A leak is a document that contains at least ``threshold`` of the distinct
    ``words``-word shingles of an item; case and punctuation do not count, and
    in scripts without spaces every letter is a word.
    Items with fewer words cannot be told from ordinary text and match
    nothing, nor do null texts. Repeated items count once; of different texts
    under one item id, the best match is given. Rows with one document id
    count as one document.
    """
    rows = items.select(F.col(item_column).alias("item_id"), F.col(item_text).alias("text")).distinct()
    texts = stored(shingled(rows.withColumn("item", F.xxhash64("item_id", "text")), "text", words, ["item", "item_id"], True)
                   .distinct(), "benchmark-shingles")
    sizes = Window.partitionBy("item")
    hashed = texts.select("item", "item_id", F.xxhash64(*[F.split("shingle", " ")[i] for i in range(words)]).alias("shingle"))
    sketch = stored(hashed.withColumns({"n": F.count("*").over(sizes), "rank": F.row_number().over(sizes.orderBy("shingle"))})
                    .where(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1)
                    .select("shingle", "item"), "benchmark-sketch")
    documents = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    candidates = stored(shingled(documents, "text", words, ["doc_id"], False)
                        .join(small(sketch), "shingle").select("doc_id", "item").distinct(), "leak-candidates")
    wanted = candidates.select("doc_id").distinct()
    counts = texts.groupBy("item").agg(F.count("*").alias("n_shingles"))
    found = (shingled(documents.join(wanted, "doc_id", "left_semi"), "text", words, ["doc_id"], True)
             .join(small(texts), "shingle").groupBy("doc_id", "item", "item_id")
             .agg(F.count_distinct("shingle").alias("n_found")))
    exact = (found.join(candidates, ["doc_id", "item"], "left_semi").join(counts, "item")
             .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
             .where(F.col("containment") >= threshold - 1e-9))
    return (exact.groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("containment", "n_shingles", "n_found")).alias("best"))
            .select("doc_id", "item_id", "best.n_shingles", "best.n_found", "best.containment"))


def without_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; see ``leaked_items``."""
    leaks = leaked_items(docs, items, id_column, **settings).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaks, docs[id_column] == leaks["_leaked"], "left_anti")
