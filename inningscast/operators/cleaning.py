"""Loading, de-duplicating, cleaning and splitting the ball-by-ball archive,
plus the checks that decide which rows may train a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast import config
from inningscast.functions import (
    clean_row_predicate,
    is_regular_team,
    parse_match_date,
)
from inningscast.operators.common import (
    MAX_LITERAL_LOOKUP_ROWS,
    bounded_collect,
    literal_map,
    roles_exploded,
)
from inningscast.sources.tables import DELIVERIES_SCHEMA, bind_by_name

DELIVERY_COLUMNS = [n for n, _ in DELIVERIES_SCHEMA]


def load_deliveries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bind the archive by column name and parse dates.

    Returns ``(typed, quarantine)``. ``typed`` has the fifteen columns with
    ``date`` as a date; a null date stays null. Rows whose date text is not a
    valid year-month-day date go to ``quarantine`` with their original text.
    """
    bound = bind_by_name(raw, DELIVERIES_SCHEMA)
    parsed = parse_match_date("date")
    readable = F.col("date").isNull() | parsed.isNotNull()
    typed = bound.where(readable).withColumn("date", parsed)
    quarantine = bound.where(~readable).withColumn("reason", F.lit("unreadable_date"))
    return typed, quarantine


def write_by_season(typed: DataFrame, path: str) -> None:
    """Write the typed archive partitioned by season year.

    Season partitions let a training job read only the seasons it needs.
    The rebalance hint lets adaptive execution split a large season over
    several tasks (and files) instead of funnelling it through one.
    """
    (typed.withColumn("season", F.year("date"))
     .hint("rebalance", "season")
     .write.mode("overwrite").partitionBy("season").parquet(path))


def dedupe_deliveries(df: DataFrame) -> DataFrame:
    """Exact repeated rows appear once; null equals null and NaN equals NaN."""
    return df.select(*DELIVERY_COLUMNS).distinct()


def clean_deliveries(df: DataFrame, teams=config.REGULAR_TEAMS,
                     min_overs: float = config.MIN_OVERS, extra=()) -> DataFrame:
    """Keep regular-team rows from ``min_overs`` on and drop identity columns.

    Output columns are ``config.CLEAN_COLUMNS`` with ``date`` parsed. Jobs
    that report per match or per venue keep those columns through ``extra``.
    """
    kept = df.where(clean_row_predicate(teams, min_overs))
    date = (parse_match_date("date") if dict(df.dtypes)["date"] == "string"
            else F.col("date")).alias("date")
    return kept.select(*extra, date, *config.CLEAN_COLUMNS[1:])


def split_by_year(clean: DataFrame, last_train_year: int = config.LAST_TRAIN_YEAR) -> DataFrame:
    """Tag cleaned rows 'train' (year <= cutoff) or 'test'; null dates drop out."""
    year = F.year("date")
    return (clean.where(F.col("date").isNotNull())
            .withColumn("split", F.when(year <= last_train_year, "train").otherwise("test")))


def model_rows(clean: DataFrame, features=config.NUMERIC_FEATURES,
               label: str = config.LABEL) -> DataFrame:
    """Cleaned rows with no null in date, label or numeric features."""
    cond = F.col("date").isNotNull() & F.col(label).isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return clean.where(cond)


def train_rows(rows: DataFrame, last_train_year: int = config.LAST_TRAIN_YEAR) -> DataFrame:
    """Rows of seasons up to and including ``last_train_year``."""
    return rows.where(F.year("date") <= last_train_year)


def test_rows(rows: DataFrame, last_train_year: int = config.LAST_TRAIN_YEAR) -> DataFrame:
    """Rows of seasons after ``last_train_year``."""
    return rows.where(F.year("date") > last_train_year)


def team_key(c):
    """A team name without white space of any kind at its ends, in lower case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def normalize_team_names(df: DataFrame, teams_ref: DataFrame,
                         max_literal_rows: int = MAX_LITERAL_LOOKUP_ROWS) -> DataFrame:
    """Replace case and spacing variants of a team name with its reference name.

    Matching trims leading and trailing white space and ignores case. Of
    reference names that match alike, the last in alphabetical order counts. A bounded
    reference becomes a map literal (no join); a larger one is joined.
    Output: mid, overs, bat_team, bowl_team, bat_fixed, bowl_fixed.
    """
    names = (teams_ref.groupBy(team_key(F.col("team_name")).alias("key"))
             .agg(F.max("team_name").alias("team_name")))
    rows = bounded_collect(names, max_literal_rows)
    if rows is not None:
        lookup = literal_map([(r["key"], r["team_name"]) for r in rows])
        bat = F.coalesce(F.element_at(lookup, team_key(F.col("bat_team"))), F.col("bat_team"))
        bowl = F.coalesce(F.element_at(lookup, team_key(F.col("bowl_team"))), F.col("bowl_team"))
        out = df.select("mid", "overs", bat.alias("new_bat"), bowl.alias("new_bowl"),
                        F.col("bat_team").alias("old_bat"), F.col("bowl_team").alias("old_bowl"))
    else:
        b = names.select(F.col("key").alias("bkey"), F.col("team_name").alias("bname"))
        o = names.select(F.col("key").alias("okey"), F.col("team_name").alias("oname"))
        out = (df.join(b, team_key(df["bat_team"]) == b["bkey"], "left")
               .join(o, team_key(df["bowl_team"]) == o["okey"], "left")
               .select("mid", "overs",
                       F.coalesce("bname", "bat_team").alias("new_bat"),
                       F.coalesce("oname", "bowl_team").alias("new_bowl"),
                       F.col("bat_team").alias("old_bat"), F.col("bowl_team").alias("old_bowl")))
    return out.select(
        "mid", "overs", F.col("new_bat").alias("bat_team"), F.col("new_bowl").alias("bowl_team"),
        F.coalesce(F.col("new_bat") != F.col("old_bat"), F.lit(False)).alias("bat_fixed"),
        F.coalesce(F.col("new_bowl") != F.col("old_bowl"), F.lit(False)).alias("bowl_fixed"),
    )


def unknown_team_report(df: DataFrame, teams=config.REGULAR_TEAMS) -> DataFrame:
    """Team values the exact filter removes, per role, with a likely repair."""
    near = literal_map([(t.lower(), t) for t in teams])
    roles = roles_exploded(df, ["mid"]).where(~is_regular_team("team", teams))
    return (roles.groupBy("role", "team")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("mid").alias("matches"))
            .withColumn("near_regular", F.element_at(near, team_key(F.col("team")))))


# Into so many parts the rows of one file split are dealt out to be compared.
PARTS_OF_A_SPLIT = 16


def duplicate_rows_report(df: DataFrame) -> DataFrame:
    """Matches carrying exact repeated rows and how many extra copies each has.

    Rows are dealt out before they are compared. A part of a well packed file
    holds many millions of rows, and one task would keep all of them as keys.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, PARTS_OF_A_SPLIT * df.rdd.getNumPartitions())
    copies = df.repartition(parts, "mid", "overs", "runs", "batsman").groupBy(*DELIVERY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_match = copies.groupBy("mid").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return (per_match.withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))
            .where(F.col("extra_copies") > 0))


def label_consistency_check(df: DataFrame) -> DataFrame:
    """Matches whose label is missing, mixed, or disagrees with the runs."""
    per = df.groupBy("mid").agg(
        F.countDistinct("total").alias("totals"),
        F.min("total").alias("total"),
        F.max("runs").alias("max_runs"),
        F.count_if(F.col("total").isNull()).alias("null_totals"),
    )
    issue = (F.when(F.col("null_totals") > 0, "null_total")
             .when(F.col("totals") > 1, "mixed_total")
             .when(F.col("total") < F.col("max_runs"), "total_below_runs")
             .when(F.col("total") > F.col("max_runs"), "total_above_runs"))
    return (per.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("mid", "totals", "total", "max_runs", "issue"))


def quarantine_matches(df: DataFrame, flagged: DataFrame) -> DataFrame:
    """Rows of matches that are not flagged (anti join on mid)."""
    return df.join(flagged.select("mid"), "mid", "left_anti")


def training_table(df: DataFrame, teams=config.REGULAR_TEAMS, min_overs: float = config.MIN_OVERS,
                   last_train_year: int = config.LAST_TRAIN_YEAR) -> tuple[DataFrame, DataFrame]:
    """The model's training table from the raw archive, and the rows of matches in quarantine.

    Copies of a row count once. Team names lose case and spacing variants, and
    a missing date or total is taken from the match's other rows. A match with
    two dates or totals, or with a total below its runs, goes to quarantine.
    """
    known = literal_map([(t.lower(), t) for t in teams])
    rows = (df.select(*DELIVERY_COLUMNS).distinct().withColumn("date", parse_match_date("date"))
            .withColumns({c: F.coalesce(F.element_at(known, team_key(F.col(c))), F.col(c)) for c in ("bat_team", "bowl_team")}))
    match = rows.groupBy("mid").agg(*[f(c).alias(f"_{f.__name__}_{c}") for c in ("date", "total") for f in (F.min, F.max)], F.max("runs").alias("_runs"))
    wrong = F.coalesce((F.col("_min_date") != F.col("_max_date")), F.lit(False)) | F.coalesce((F.col("_min_total") != F.col("_max_total")), F.lit(False)) \
        | F.coalesce(F.col("_min_total") < F.col("_runs"), F.lit(False))
    joined = rows.join(match.withColumn("_wrong", wrong), "mid")
    filled = joined.where(~F.col("_wrong")).withColumns({"date": F.col("_min_date"), "total": F.col("_min_total")})
    kept = model_rows(filled.where(clean_row_predicate(teams, min_overs)))
    indicators = [(F.col(c) == t).cast("double") for c in ("bat_team", "bowl_team") for t in teams]
    numbers = [F.col(c).cast("double") for c in ("overs", "runs", "wickets", "runs_last_5", "wickets_last_5")]
    table = kept.select("mid", "date", F.when(F.year("date") <= last_train_year, "train").otherwise("test").alias("split"),
                        F.array(*indicators, *numbers).alias("features"), "total")
    return table, joined.where("_wrong").select(*DELIVERY_COLUMNS)
