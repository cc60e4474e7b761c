"""Profiling the archive: shape, schema, first rows, missing values, stage
counts, distinct teams and correlations. Each report is one aggregate over
the table (plus, for ``preview_rows``, a bounded top-n)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast import config
from inningscast.functions import (
    clean_row_predicate,
    is_regular_team,
    min_progress_predicate,
    parse_match_date,
)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, column_name, data_type, row and column counts."""
    fields = df.schema.fields
    schema_rows = F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(fields)
    ])
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.inline(schema_rows), "row_count",
                    F.lit(len(fields)).alias("column_count")))


def preview_rows(df: DataFrame, n: int = 5, leading=("mid", "overs", "runs")) -> DataFrame:
    """The first ``n`` rows under a total order, with their rank.

    Order: the ``leading`` columns, then every other column in table order,
    ascending with nulls first (Spark puts NaN after every number and compares
    text by code point). Spark plans this as a per-partition top-n, not a
    full sort.
    """
    cols = list(leading) + [c for c in df.columns if c not in leading]
    order = [F.col(c).asc_nulls_first() for c in cols]
    top = df.orderBy(*order).limit(n)
    from pyspark.sql import Window
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *df.columns)


def missing_value_report(df: DataFrame) -> DataFrame:
    """Nulls and NaN per column before cleaning; blank text is not missing."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if f.dataType.typeName() in ("double", "float"):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x{i}"))
    per_col = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"x{i}").alias("nans"))
        for i, f in enumerate(df.schema.fields)
    ])
    return (df.agg(*aggs).select("rows", F.inline(per_col))
            .select("column_name", "rows", "nulls", "nans",
                    (F.col("nulls") + F.col("nans")).alias("missing")))


def stage_counts(df: DataFrame, teams=config.REGULAR_TEAMS,
                 min_overs: float = config.MIN_OVERS,
                 last_train_year: int = config.LAST_TRAIN_YEAR) -> DataFrame:
    """Rows and columns after each cleaning step and in each split.

    All six counts come from one pass with conditional counts.
    """
    regular = is_regular_team("bat_team", teams) & is_regular_team("bowl_team", teams)
    progressed = regular & min_progress_predicate("overs", min_overs)
    year = F.year(parse_match_date("date"))
    n_raw = len(df.columns)
    n_kept = len(config.CLEAN_COLUMNS)
    n_features = len(config.feature_names(teams))
    counts = df.agg(
        F.count(F.lit(1)).alias("c1"),
        F.count(F.lit(1)).alias("c2"),
        F.count_if(regular).alias("c3"),
        F.count_if(progressed).alias("c4"),
        F.count_if(progressed & (year <= last_train_year)).alias("c5"),
        F.count_if(progressed & (year > last_train_year)).alias("c6"),
    )
    stages = [("raw", n_raw), ("dropped_columns", n_kept), ("regular_teams", n_kept),
              ("min_overs", n_kept), ("train", n_features), ("test", n_features)]
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("stage"),
                 F.col(f"c{i + 1}").alias("rows"), F.lit(ncols).alias("columns"))
        for i, (name, ncols) in enumerate(stages)
    ])
    return counts.select(F.inline(rows))


def distinct_teams(df: DataFrame, teams=config.REGULAR_TEAMS,
                   min_overs: float = config.MIN_OVERS) -> DataFrame:
    """Distinct bat_team values with row counts, raw and after cleaning.

    One grouped pass counts both stages; the clean stage keeps teams with
    at least one clean row.
    """
    per = df.groupBy(F.col("bat_team").alias("team")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean_row_predicate(teams, min_overs)).alias("clean_rows"))
    stages = F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw_rows").alias("rows")),
        F.struct(F.lit("clean").alias("stage"), F.col("clean_rows").alias("rows")))
    return (per.select("team", F.inline(stages)).where(F.col("rows") > 0)
            .select("stage", "team", "rows"))


CORRELATED_COLUMNS = ("runs", "wickets", "overs", "runs_last_5", "wickets_last_5", "total")


def corr_matrix(clean: DataFrame, columns=CORRELATED_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both are present.

    Rows with the same gaps share their pairs, so one grouped aggregate (at
    most two to the number of columns groups) sums the products of every pair.
    Only these sums are then dealt to the pairs that they count for. A constant
    variable gives null.
    """
    cols = list(columns)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    x = [F.col(c).cast("double") for c in cols]
    there = F.concat(*[F.when(v.isNull(), "0").otherwise("1") for v in x])
    sums = clean.groupBy(there.alias("there")).agg(
        F.count("*").alias("n"), *[F.sum(v).alias(f"s{i}") for i, v in enumerate(x)],
        *[F.sum(x[i] * x[j]).alias(f"q{i}_{j}") for i, j in pairs],
        *[f(v).alias(f"{f.__name__}{i}") for i, v in enumerate(x) for f in (F.min, F.max)])
    long = sums.select("there", F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), "n", F.col(f"s{i}").alias("sx"), F.col(f"s{j}").alias("sy"),
                 F.col(f"q{i}_{i}").alias("qx"), F.col(f"q{j}_{j}").alias("qy"), F.col(f"q{i}_{j}").alias("q"),
                 F.col(f"min{i}").alias("low_x"), F.col(f"max{i}").alias("high_x"), F.col(f"min{j}").alias("low_y"), F.col(f"max{j}").alias("high_y"))
        for i, j in pairs])))
    both_there = (F.expr("substr(there, i + 1, 1)") == "1") & (F.expr("substr(there, j + 1, 1)") == "1")
    held = {c: F.when(both_there, F.col(c)) for c in ("n", "sx", "sy", "qx", "qy", "q", "low_x", "high_x", "low_y", "high_y")}
    stats = long.groupBy("i", "j").agg(*[{"low": F.min, "hig": F.max}.get(c[:3], F.sum)(v).alias(c) for c, v in held.items()])
    sxx, syy = (F.col(f"q{v}") - F.col(f"s{v}") * F.col(f"s{v}") / F.col("n") for v in "xy")
    ok = (F.col("n") >= 2) & (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y"))
    raw = F.try_divide(F.col("q") - F.col("sx") * F.col("sy") / F.col("n"), F.sqrt(sxx * syy))
    r = F.when(ok, F.when(F.col("i") == F.col("j"), F.lit(1.0))
               .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))).cast("double")
    names = F.array(*[F.lit(c) for c in cols])
    a = F.element_at(names, F.col("i") + 1)
    b = F.element_at(names, F.col("j") + 1)
    forward = F.struct(a.alias("col_a"), b.alias("col_b"), r.alias("r"))
    backward = F.struct(b.alias("col_a"), a.alias("col_b"), r.alias("r"))
    both = F.when(F.col("i") == F.col("j"), F.array(forward)).otherwise(F.array(forward, backward))
    return stats.select(F.inline(both))
