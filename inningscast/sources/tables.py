"""Table readers.

Tables are Parquet files named ``<table>.parquet`` inside a data folder. The
readers never assume a column order: every job selects its columns by name,
so Parquet column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names and Spark types of the ball-by-ball archive, in file order.
DELIVERIES_SCHEMA: list[tuple[str, str]] = [
    ("mid", "bigint"), ("date", "string"), ("venue", "string"),
    ("bat_team", "string"), ("bowl_team", "string"),
    ("batsman", "string"), ("bowler", "string"),
    ("runs", "int"), ("wickets", "int"), ("overs", "double"),
    ("runs_last_5", "int"), ("wickets_last_5", "int"),
    ("striker", "int"), ("non_striker", "int"), ("total", "int"),
]

# The live feed: one row per message about a delivery.
BALL_EVENTS_SCHEMA: list[tuple[str, str]] = [
    ("event_id", "bigint"), ("seq", "int"), ("mid", "bigint"),
    ("match_date", "date"), ("venue", "string"), ("innings", "int"),
    ("over_no", "int"), ("ball_no", "int"), ("bat_team", "string"),
    ("bowl_team", "string"), ("batsman", "string"), ("bowler", "string"),
    ("runs_bat", "int"), ("extras", "int"), ("extra_type", "string"),
    ("is_wicket", "boolean"), ("event_time", "timestamp"), ("sent_at", "timestamp"),
]

# Hand-entered forecast requests.
MATCH_STATES_SCHEMA: list[tuple[str, str]] = [
    ("state_id", "bigint"), ("requested_at", "timestamp"), ("match_date", "string"),
    ("bat_team", "string"), ("bowl_team", "string"), ("overs", "double"),
    ("runs", "int"), ("wickets", "int"), ("runs_last_5", "int"),
    ("wickets_last_5", "int"), ("actual", "int"),
]

# Tokens that a text file uses for a missing value.
MISSING_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a data folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def struct_type(schema: list[tuple[str, str]]) -> T.StructType:
    """A Spark schema from (name, type) pairs."""
    return T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in schema))


def bind_by_name(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Select and cast the named columns, in schema order.

    A missing column raises ``ValueError`` instead of being silently filled,
    and extra columns are dropped. Binding never depends on column position.
    """
    present = set(df.columns)
    missing = [n for n, _ in schema if n not in present]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f"`{n}`").cast(t).alias(n) for n, t in schema])


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether quoted text in a CSV file may hold a line break.

    A line that ends inside of quotes has an odd number of them.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: list[tuple[str, str]],
             missing_tokens=MISSING_TOKENS, quarantine: str | None = None) -> DataFrame:
    """Read a CSV with a header, binding columns by name.

    Every field is read as text first, so the header decides which value
    lands in which column; ``non-striker`` in a header also names the column
    ``non_striker``. Missing-value tokens become null, then each column is cast
    to its type. A whole number may be written ``79.0``, as tools do when a
    column has gaps. Quoted text may hold commas, line breaks and doubled
    quotes; if no text holds a line break, a large file is read by many tasks. Rows with a number that cannot be read are left out, and written
    as text to the folder ``quarantine`` if one is given.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False).option("multiLine", spans_lines(spark, path))
           .option("escape", '"').option("quote", '"').csv(path))
    given = {c.replace("-", "_"): c for c in raw.columns} | {c: c for c in raw.columns}
    missing = [n for n, _ in schema if n not in given]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    values, unread = [], F.lit(False)
    for name, dtype in schema:
        text = F.col(f"`{given[name]}`")
        if dtype == "string":
            values.append(F.when(~text.isin(*missing_tokens), text).alias(name))
            continue
        text = F.trim(text)
        value = text.try_cast(dtype)
        if dtype in ("int", "bigint"):
            # Most numbers end in a plain ".0" or have no point; the pattern takes longer.
            plain = F.when(F.endswith(text, F.lit(".0")), F.left(text, F.length(text) - 2)).otherwise(text)
            value = F.coalesce(plain.try_cast(dtype), F.regexp_replace(text, r"\.0*$", "").try_cast(dtype))
        value = F.when(~text.isin(*missing_tokens), value)
        unread = unread | (text.isNotNull() & ~text.isin(*missing_tokens) & value.isNull())
        values.append(value.alias(name))
    if quarantine:
        raw.where(unread).write.parquet(quarantine)
    return raw.where(~unread).select(*values)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def _single_file_glob(path: str) -> str:
    """A glob that matches exactly one file.

    The streaming file source takes directories or globs; a path to one file
    is turned into a glob by bracketing its last character.
    """
    return path[:-1] + "[" + path[-1] + "]"


def stream_table(spark: SparkSession, path: str, schema: list[tuple[str, str]],
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet file or folder as a stream in file order."""
    reader = spark.readStream.schema(struct_type(schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        path = _single_file_glob(path)
    return reader.parquet(path)
