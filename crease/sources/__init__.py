"""Readers and writers of the stored tables, and ingestion of raw export files."""

from crease.sources.conform import conform_deliveries, conform_matches, read_delimited
from crease.sources.tables import (
    BALL_FEED,
    BALL_KEY,
    DELIVERIES,
    DELIVERY_COLUMNS,
    DELIVERY_TYPES,
    FEED_COLUMNS,
    FEED_SCHEMA,
    MATCH_COLUMNS,
    MATCH_TYPES,
    MATCHES,
    SOURCE_LINES,
    TEAM_ALIASES,
    load_tables,
    read_aliases,
    read_deliveries,
    read_feed,
    read_matches,
    read_source_lines,
    read_table,
    table_path,
    write_table,
    write_tables,
)

__all__ = [
    "BALL_FEED",
    "BALL_KEY",
    "DELIVERIES",
    "DELIVERY_COLUMNS",
    "DELIVERY_TYPES",
    "FEED_COLUMNS",
    "FEED_SCHEMA",
    "MATCHES",
    "MATCH_COLUMNS",
    "MATCH_TYPES",
    "SOURCE_LINES",
    "TEAM_ALIASES",
    "conform_deliveries",
    "conform_matches",
    "load_tables",
    "read_delimited",
    "read_aliases",
    "read_deliveries",
    "read_feed",
    "read_matches",
    "read_source_lines",
    "read_table",
    "table_path",
    "write_table",
    "write_tables",
]
