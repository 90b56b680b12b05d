"""The stored tables: names, column orders and readers.

A *location* is a folder that holds one Parquet dataset per table, ``<location>/<name>.parquet``
(a file or a folder of part files). Readers return lazy DataFrames, so filters and column
selections of the reports reach the Parquet scan.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources import versions

MATCHES = "matches"
DELIVERIES = "deliveries"
BALL_FEED = "ball_feed"
SOURCE_LINES = "source_lines"
TEAM_ALIASES = "team_aliases"

MATCH_COLUMNS = (
    "id", "season", "city", "date", "match_type", "player_of_match", "venue", "team1", "team2",
    "toss_winner", "toss_decision", "winner", "result", "result_margin", "target_runs",
    "target_overs", "super_over", "method", "umpire1", "umpire2",
)

MATCH_TYPES = {
    "id": "bigint", "season": "string", "city": "string", "date": "date", "match_type": "string",
    "player_of_match": "string", "venue": "string", "team1": "string", "team2": "string",
    "toss_winner": "string", "toss_decision": "string", "winner": "string", "result": "string",
    "result_margin": "double", "target_runs": "int", "target_overs": "double",
    "super_over": "string", "method": "string", "umpire1": "string", "umpire2": "string",
}

DELIVERY_COLUMNS = (
    "match_id", "inning", "batting_team", "bowling_team", "over_number", "ball", "batter", "bowler",
    "non_striker", "batsman_runs", "extra_runs", "total_runs", "extras_type", "is_wicket",
    "player_dismissed", "dismissal_kind", "fielder",
)

DELIVERY_TYPES = {
    "match_id": "bigint", "inning": "int", "batting_team": "string", "bowling_team": "string",
    "over_number": "int", "ball": "int", "batter": "string", "bowler": "string",
    "non_striker": "string", "batsman_runs": "int", "extra_runs": "int", "total_runs": "int",
    "extras_type": "string", "is_wicket": "int", "player_dismissed": "string",
    "dismissal_kind": "string", "fielder": "string",
}

FEED_COLUMNS = (
    "event_id", "change", "match_id", "inning", "over_number", "ball", "batter", "non_striker",
    "bowler", "batsman_runs", "extra_runs", "total_runs", "extras_type", "is_wicket",
    "player_dismissed", "dismissal_kind", "event_time", "received_at",
)

FEED_SCHEMA = (
    "event_id bigint, change string, match_id bigint, inning int, over_number int, ball int, "
    "batter string, non_striker string, bowler string, batsman_runs int, extra_runs int, "
    "total_runs int, extras_type string, is_wicket int, player_dismissed string, "
    "dismissal_kind string, event_time timestamp, received_at timestamp"
)

# A ball of a match is identified by these columns.
BALL_KEY = ("match_id", "inning", "over_number", "ball")

# Balls that a task holds at a time where matches are brought together: below 200 MB with all columns.
# In tables of more than 100 million balls the shares grow, as UNSORTED_PARTITIONS bounds their number.
BALLS_PER_TASK = 500_000

# Up to as many partitions as this setting says (200 by default) Spark writes a row straight to its partition.
# For more, a task first holds all that it has read, to sort it by partition, and balls take many times their
# stored size in memory.
UNSORTED_PARTITIONS = "spark.shuffle.sort.bypassMergeThreshold"


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one stored table of ``location``.

    Of a table that is kept in versions only the current rows are read, without quarantined lines.
    """
    path = table_path(location, name)
    table = spark.read.parquet(path)
    if versions.is_versioned(table):
        table = versions.current_rows(spark, path)
        if "reason" in table.columns:
            table = table.filter(F.col("reason").isNull())
    return table


def read_matches(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, MATCHES).select(*MATCH_COLUMNS)


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, DELIVERIES).select(*DELIVERY_COLUMNS)


def by_match(balls: DataFrame, rows: int) -> DataFrame:
    """``balls`` with those of each match in one task.

    The number of tasks grows with ``rows``, the number of balls, so that a task sorts its share in memory.
    It is asked for by name and at least the session's, as Spark would otherwise merge partitions by their
    compressed size, which is small for balls. It stops where the balls would have to be sorted before they
    are moved, too, even if the session asks for more.
    """
    session = balls.sparkSession.conf
    partitions = max(int(session.get("spark.sql.shuffle.partitions")), ceil(rows / BALLS_PER_TASK))
    return balls.repartition(min(partitions, int(session.get(UNSORTED_PARTITIONS, "200"))), "match_id")


def read_aliases(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, TEAM_ALIASES)


def read_feed(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, BALL_FEED).select(*FEED_COLUMNS)


def read_source_lines(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, SOURCE_LINES)


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` at ``path``, where nothing may be stored yet."""
    df.write.parquet(path)


def load_tables(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """The stored match and ball tables of ``location``."""
    return read_matches(spark, location), read_deliveries(spark, location)


def write_tables(matches: DataFrame, deliveries: DataFrame, location: str, append: bool = False) -> None:
    """Store typed match and ball tables at ``location``, where ``load_tables`` finds them.

    A table already stored there is an error, unless ``append`` asks to add to it.
    """
    mode = "append" if append else "errorifexists"
    matches.select(*MATCH_COLUMNS).write.mode(mode).parquet(table_path(location, MATCHES))
    deliveries.select(*DELIVERY_COLUMNS).write.mode(mode).parquet(table_path(location, DELIVERIES))
