"""From raw documents to token counts, in stages.

Each stage takes the session, the documents its predecessor kept and the data
folder, and returns documents with the same columns; the last one returns the
encoded texts. Between stages the documents are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast.llm.common import id_fold, stored
from inningscast.llm.decontamination import without_leaks
from inningscast.llm.line_dedup import drop_repeated_lines
from inningscast.llm.queries import tokenizer_definition
from inningscast.llm.simhash import near_duplicates
from inningscast.llm.toxicity import fit_toxicity
from inningscast.llm.word_bpe import encode_and_decode

KEY = "_pipeline_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity of 0.5 or more."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(id_fold("doc_id", 5) != 0)
    return docs.where(fit_toxicity(docs, labels).column("text") < 0.5)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that are found in five documents or more; ``n_chars``, if there, follows the text."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def with_key(docs: DataFrame) -> DataFrame:
    """``docs``, written with a key of its own for every row, as ids can be missing or shared."""
    return stored(docs.withColumn(KEY, F.monotonically_increasing_id()), "pipeline")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    A document without an id stays only where the whole group has none. Texts
    without words are no duplicates of each other, and all stay.
    """
    rows = with_key(docs)
    has_words = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    groups = near_duplicates(rows.where(has_words), id_column=KEY).select(F.col("doc_id").alias(KEY), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", KEY))[KEY].alias(KEY)
    kept = rows.select("doc_id", KEY).join(groups, KEY).groupBy("component_id").agg(first)
    return rows.join(groups.join(kept, KEY, "left_anti"), KEY, "left_anti").drop(KEY)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(with_key(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=KEY).drop(KEY)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode what is left."""
    return encode_and_decode(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
