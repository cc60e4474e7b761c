"""Whole jobs: each takes a SparkSession and the folder holding the tables,
and returns its result as a DataFrame. Jobs that must leave a table behind
(a cleaned archive, a saved model, a quarantine) write it under the shared
folder named by ``spark.checkpoint.dir``."""

from pathlib import Path


def reference_sql(name: str) -> str | None:
    """The DuckDB statement that states what the job ``name`` returns, if
    one exists (``<name>.sql`` beside these modules). Tests compare the job's
    output with it over the same tables, registered under their names."""
    path = Path(__file__).with_name(f"{name}.sql")
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    """Names of the jobs that have an expected-result SQL file."""
    return sorted(p.stem for p in Path(__file__).parent.glob("*.sql"))
