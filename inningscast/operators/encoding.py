"""Encoding categories and filling gaps: one-hot indicators, alphabetical
codes, context indices learned on training seasons, and mean imputation."""

from __future__ import annotations

from collections import defaultdict

from pyspark.ml.feature import Imputer, ImputerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inningscast import config
from inningscast.operators.common import literal_map


def one_hot_fixed(df: DataFrame, column: str, vocabulary=config.REGULAR_TEAMS,
                  prefix: str | None = None) -> DataFrame:
    """Add one 0/1 column per vocabulary value, in vocabulary order.

    A value outside the vocabulary, or null, gives zeros everywhere.
    """
    prefix = prefix or column
    return df.withColumns({
        f"{prefix}_{v}": F.col(column).eqNullSafe(F.lit(v)).cast("double") for v in vocabulary
    })


def assemble_features(df: DataFrame, teams=config.REGULAR_TEAMS,
                      output: str = "features") -> DataFrame:
    """The 21-value feature vector: batting block, bowling block, numerics."""
    encoded = one_hot_fixed(one_hot_fixed(df, "bat_team", teams), "bowl_team", teams)
    names = config.feature_names(teams)
    assembler = VectorAssembler(inputCols=names, outputCol=output, handleInvalid="error")
    indicators = names[: 2 * len(teams)]
    return assembler.transform(encoded).drop(*indicators)


def ordinal_positions(levels: DataFrame, group: str, value: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``position``: the 0-based rank of ``value`` within ``group``.

    ``levels`` must hold each (group, value) once. The values are range
    partitioned and numbered inside each partition; per-partition counts (at
    most partitions x groups rows) give each partition's offset. No group is
    ever sorted by a single task, however many values it has.
    """
    spark = levels.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (levels.repartitionByRange(n, F.col(group), F.col(value))
              .withColumn("_part", F.spark_partition_id()))
    # Fix the partition ids for the two passes below.
    from inningscast.session import shared_dir
    shared_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part", group).count().collect()
    per_group = defaultdict(list)
    for r in sizes:
        per_group[r[group]].append((r["_part"], r["count"]))
    offsets = {}
    for g, parts in per_group.items():
        acc = 0
        for part, count in sorted(parts):
            offsets[f"{part}|{g}"] = acc
            acc += count
    lookup = literal_map(list(offsets.items())) if offsets else None
    local = F.row_number().over(Window.partitionBy("_part", group).orderBy(value)) - 1
    key = F.concat_ws("|", F.col("_part").cast("string"), F.col(group))
    offset = F.element_at(lookup, key) if lookup is not None else F.lit(0)
    return ranged.withColumn("position", (local + offset).cast("int")).drop("_part")


def one_hot_discovered(clean: DataFrame, columns=("bat_team", "bowl_team")) -> DataFrame:
    """Levels of each column learned from the data, as dummy encoding does.

    One row per (source_column, level): position, indicator column name and
    row count. Levels sort by code point; none is dropped.
    """
    pairs = clean.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("source_column"), F.col(c).alias("level")) for c in columns])))
    counts = (pairs.where(F.col("level").isNotNull())
              .groupBy("source_column", "level").agg(F.count(F.lit(1)).alias("rows")))
    ranked = ordinal_positions(counts, "source_column", "level")
    return ranked.select("source_column", "level", "position",
                         F.concat(F.col("source_column"), F.lit("_"), F.col("level")).alias("column_name"),
                         "rows")


def label_encode(df: DataFrame, columns=("bat_team", "bowl_team", "venue", "batsman", "bowler")) -> DataFrame:
    """Alphabetical integer codes for every distinct value of each column.

    One row per (column_name, value) with its 0-based code and row count;
    nulls get no code. Codes come from a distributed ranking.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    counts = (pairs.where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    ranked = ordinal_positions(counts, "column_name", "value")
    return ranked.select("column_name", "value", F.col("position").alias("code"), "rows")


def learn_levels(train: DataFrame, columns=("venue", "batsman", "bowler")) -> DataFrame:
    """Distinct non-null training values per column with their positions."""
    pairs = train.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    distinct = pairs.where(F.col("value").isNotNull()).distinct()
    return ordinal_positions(distinct, "column_name", "value").select("column_name", "value", "position")


def apply_levels(df: DataFrame, levels: DataFrame, columns=("venue", "batsman", "bowler")) -> DataFrame:
    """Add ``<column>_index``: the level position, or the level count when
    the value is null or unseen (one shared bucket)."""
    sizes = {r["column_name"]: r["n"] for r in
             levels.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    for c in columns:
        lv = levels.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_{c}_value"), F.col("position").alias(f"_{c}_pos"))
        out = (out.join(lv, out[c] == lv[f"_{c}_value"], "left")
               .withColumn(f"{c}_index",
                           F.coalesce(F.col(f"_{c}_pos"), F.lit(int(sizes.get(c, 0)))).cast("int"))
               .drop(f"_{c}_value", f"_{c}_pos"))
    return out


IMPUTED_FEATURES = ("runs", "wickets", "overs", "runs_last_5", "wickets_last_5")


def fit_imputer(train: DataFrame, columns=IMPUTED_FEATURES) -> ImputerModel:
    """Mean of each column over the non-null training values."""
    cols = list(columns)
    prepared = train.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return Imputer(strategy="mean", inputCols=cols, outputCols=cols).fit(prepared)


def impute(df: DataFrame, model: ImputerModel, columns=IMPUTED_FEATURES) -> DataFrame:
    """Fill nulls with the fitted means; ``imputed`` counts the filled values."""
    cols = list(columns)
    missing = sum((F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).cast("int") for c in cols)
    prepared = df.withColumn("imputed", missing.cast("int")).withColumns(
        {c: F.col(c).cast("double") for c in cols})
    return model.transform(prepared)
