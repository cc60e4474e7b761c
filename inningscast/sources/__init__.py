"""Reading the project's tables and binding their columns by name."""

from inningscast.sources.tables import (
    BALL_EVENTS_SCHEMA,
    DELIVERIES_SCHEMA,
    MATCH_STATES_SCHEMA,
    bind_by_name,
    read_csv,
    read_table,
    stream_table,
)

__all__ = [
    "BALL_EVENTS_SCHEMA", "DELIVERIES_SCHEMA", "MATCH_STATES_SCHEMA",
    "bind_by_name", "read_csv", "read_table", "stream_table",
]
