"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Above this many rows a lookup table is joined, not turned into a literal.
MAX_LITERAL_LOOKUP_ROWS = 10_000


def bounded_collect(df: DataFrame, max_rows: int) -> list | None:
    """Collect ``df`` if it has at most ``max_rows`` rows, else None.

    Reads at most ``max_rows + 1`` rows, so the check itself is bounded.
    """
    rows = df.limit(max_rows + 1).collect()
    return None if len(rows) > max_rows else rows


def literal_map(pairs: list[tuple]) -> Column:
    """A map literal from (key, value) pairs; later keys win."""
    if not pairs:
        return F.create_map().cast("map<string,string>")
    flat = []
    for k, v in dict(pairs).items():
        flat += [F.lit(k), F.lit(v)]
    return F.create_map(*flat)


def rows_of(*structs: Column) -> Column:
    """An array of structs for ``inline``: turns one row into many."""
    return F.array(*structs)


def roles_exploded(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (role, team): 'bat' from bat_team and 'bowl' from bowl_team."""
    extra = extra or []
    return df.select(
        *extra,
        F.inline(F.array(
            F.struct(F.lit("bat").alias("role"), F.col("bat_team").alias("team")),
            F.struct(F.lit("bowl").alias("role"), F.col("bowl_team").alias("team")),
        )),
    )
