"""Column expressions shared by the jobs; all are native Spark expressions."""

from inningscast.functions.cricket import (
    balls_from_overs,
    clean_row_predicate,
    is_regular_team,
    min_progress_predicate,
    overs_from_balls,
    parse_match_date,
    range_high,
    range_low,
    truncate_toward_zero,
)
