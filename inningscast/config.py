"""Cricket preset: team vocabulary, thresholds and the model's feature layout."""

from __future__ import annotations

# The eight franchises that play every season, in alphabetical order. This
# order is the order of the one-hot indicator blocks in the feature vector.
REGULAR_TEAMS: tuple[str, ...] = (
    "Amber Comets",
    "Bay Thunder",
    "Capital Strikers",
    "Delta Rangers",
    "Eastern Lynx",
    "Forest Owls",
    "Granite Kings",
    "Harbour Gulls",
)

# Columns that identify a match or a player and are not model inputs.
DROPPED_COLUMNS: tuple[str, ...] = (
    "mid", "venue", "batsman", "bowler", "striker", "non_striker",
)

# Columns of the cleaned table, in order.
CLEAN_COLUMNS: tuple[str, ...] = (
    "date", "bat_team", "bowl_team", "runs", "wickets", "overs",
    "runs_last_5", "wickets_last_5", "total",
)

# Numeric state-of-play inputs, in feature order after the team blocks.
NUMERIC_FEATURES: tuple[str, ...] = (
    "overs", "runs", "wickets", "runs_last_5", "wickets_last_5",
)

LABEL = "total"

# Rows from the first five overs are dropped; the bound is inclusive.
MIN_OVERS = 5.0

# Seasons up to and including this year train the model; later ones test it.
LAST_TRAIN_YEAR = 2016

# The reported range around a truncated prediction is lopsided by design.
RANGE_BELOW = 10
RANGE_ABOVE = 5

# A twenty-over innings has 120 legal balls.
INNINGS_BALLS = 120

# Date text is year-month-day, with or without zero padding.
DATE_PATTERN = "yyyy-M-d"


def indicator_names(prefix: str, teams=REGULAR_TEAMS) -> list[str]:
    """Indicator column names such as ``bat_team_Amber Comets``."""
    return [f"{prefix}_{t}" for t in teams]


def feature_names(teams=REGULAR_TEAMS) -> list[str]:
    """The 21 model inputs: 8 batting, 8 bowling indicators, 5 numerics."""
    return (indicator_names("bat_team", teams) + indicator_names("bowl_team", teams)
            + list(NUMERIC_FEATURES))
