"""The corpus operators, each applied to the tables of a data folder.

``documents`` holds ``doc_id`` and ``text``, ``labels`` marks some of them as
toxic, ``benchmark`` holds test items, ``embeddings`` vectors and ``pages``
raw HTML. Tokenizer files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast.llm import (decontamination, embedding_links, hard_negatives, language_model, line_dedup, main_text, repeated_text, shards,
                             simhash, token_alignment, token_files, toxicity, word_bpe)
from inningscast.llm.common import id_fold, work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_definition(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back where each document lies."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json"),
                                          work_dir(spark, "token-files"), end_id=2)
    return token_files.token_checksums(spark, files)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with SimHash fingerprints within four bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return embedding_links.similar_embeddings(_table(spark, folder, "embeddings"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without strings of 200 bytes that occur again, as digests."""
    return repeated_text.without_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids are kept out of training."""
    documents, held_out = _table(spark, folder, "documents"), id_fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), model.column("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of the ids are kept out of training."""
    documents, held_out = _table(spark, folder, "documents"), id_fold("doc_id", 7) == 2
    texts = language_model.pack_texts(documents, held_out)
    model = language_model.fit_language_model(texts)
    scores = language_model.score_texts(texts, model)
    model.release()
    return scores


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that are found in five documents or more, as digests."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long")
    return (line_dedup.drop_repeated_lines(documents.withColumn("n_lines", lines), dropped="n_dropped")
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with a word-end BPE tokenizer, as digests."""
    return word_bpe.encode_and_decode(_table(spark, folder, "documents"), tokenizer_definition("word_bpe_49k.json"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt out to 24 shards of nearly equal size, equal texts together."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    dealt = shards.deal_documents(_table(spark, folder, "documents"), shards=24, keep=("doc_id", checksum))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Scores are inner products of components in steps of 1/256, so they are the
    same on every machine. A seventh of the rows moves to the next of ten
    labels, which makes their best matches hard negatives. Vectors with an
    infinite component, or one that is not a number, take no part.
    """
    vectors = _table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.where(finite).select("vec_id", steps.alias("embedding"), label.alias("label")), F.col("vec_id") % 100 == 0)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return token_alignment.align_tokens(_table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json"), model)
