"""Cricket-specific column expressions.

Everything here returns a ``Column`` so that it runs inside whole-stage
code generation; none of it calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inningscast import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_match_date(c="date", pattern: str = config.DATE_PATTERN) -> Column:
    """Read year-month-day text, zero padding optional, as a date.

    Impossible dates such as 2011-02-30 and unreadable text become null, as
    does null; callers that must tell the two apart compare with the input.
    """
    return F.try_to_date(_col(c), pattern)


def is_regular_team(c, teams=config.REGULAR_TEAMS) -> Column:
    """Exact membership in the team list: case and spaces count, null fails."""
    return F.coalesce(_col(c).isin(list(teams)), F.lit(False))


def min_progress_predicate(c="overs", threshold: float = config.MIN_OVERS) -> Column:
    """``overs >= threshold``, with null and NaN failing.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    col = _col(c)
    return F.coalesce((col >= F.lit(threshold)) & ~F.isnan(col), F.lit(False))


def clean_row_predicate(teams=config.REGULAR_TEAMS,
                        threshold: float = config.MIN_OVERS) -> Column:
    """Both sides regular and at least ``threshold`` overs done.

    Written without ``coalesce`` so that the team lists and the overs bound
    reach the Parquet scan as pushed filters; a null makes the predicate
    null, which a filter or a conditional count treats as false. Do not
    negate it: use ``is_regular_team`` and ``min_progress_predicate`` for
    that.
    """
    overs = F.col("overs")
    return (F.col("bat_team").isin(list(teams)) & F.col("bowl_team").isin(list(teams))
            & (overs >= F.lit(threshold)) & ~F.isnan(overs))


def balls_from_overs(c="overs") -> Column:
    """Legal balls bowled from overs.balls notation: 9.2 -> 56.

    Null and NaN give null.
    """
    col = _col(c)
    whole = F.floor(col)
    balls = 6 * whole + F.round(10 * (col - whole))
    return F.when(col.isNull() | F.isnan(col), F.lit(None)).otherwise(balls).cast("int")


def overs_from_balls(c) -> Column:
    """overs.balls notation from a count of legal balls: 56 -> 9.2."""
    col = _col(c)
    return (F.floor(col / 6) + F.pmod(col, F.lit(6)) / 10.0).cast("double")


def truncate_toward_zero(c) -> Column:
    """Drop the fraction toward zero (169.9 -> 169, -1.9 -> -1); NaN -> null."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None)).otherwise(
        F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col))).cast("int")


def range_low(score, below: int = config.RANGE_BELOW) -> Column:
    """Bottom of the reported range: score minus ``below``."""
    return (_col(score) - F.lit(below)).cast("int")


def range_high(score, above: int = config.RANGE_ABOVE) -> Column:
    """Top of the reported range: score plus ``above``."""
    return (_col(score) + F.lit(above)).cast("int")
