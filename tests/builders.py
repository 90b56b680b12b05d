"""Small hand-built tables for rule tests. Names of players and teams are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crease.sources.tables import DELIVERY_COLUMNS, DELIVERY_TYPES, MATCH_COLUMNS, MATCH_TYPES

_DELIVERY_DEFAULTS = {
    "match_id": 1, "inning": 1, "batting_team": "T1", "bowling_team": "T2", "over_number": 1, "ball": 1,
    "batter": "A", "bowler": "X", "non_striker": "B", "batsman_runs": 0, "extra_runs": 0, "total_runs": None,
    "extras_type": "NA", "is_wicket": 0, "player_dismissed": "NA", "dismissal_kind": "NA", "fielder": "NA",
}

_MATCH_DEFAULTS = {
    "id": 1, "season": "2020", "city": "C", "date": dt.date(2020, 4, 1), "match_type": "League",
    "player_of_match": "P", "venue": "G", "team1": "A", "team2": "B", "toss_winner": "A", "toss_decision": "bat",
    "winner": "A", "result": "runs", "result_margin": 1.0, "target_runs": 150, "target_overs": 20.0,
    "super_over": "N", "method": "NA", "umpire1": "U1", "umpire2": "U2",
}


def _schema(columns, types) -> str:
    return ", ".join(f"{c} {types[c]}" for c in columns)


def deliveries(spark: SparkSession, *rows: dict) -> DataFrame:
    """Ball rows from partial dicts; ``total_runs`` defaults to batsman_runs + extra_runs."""
    full = []
    for row in rows:
        values = {**_DELIVERY_DEFAULTS, **row}
        if values["total_runs"] is None:
            values["total_runs"] = values["batsman_runs"] + values["extra_runs"]
        full.append(tuple(values[c] for c in DELIVERY_COLUMNS))
    return spark.createDataFrame(full, _schema(DELIVERY_COLUMNS, DELIVERY_TYPES))


def matches(spark: SparkSession, *rows: dict) -> DataFrame:
    full = [tuple({**_MATCH_DEFAULTS, **row}[c] for c in MATCH_COLUMNS) for row in rows]
    return spark.createDataFrame(full, _schema(MATCH_COLUMNS, MATCH_TYPES))


def aliases(spark: SparkSession, *pairs: tuple[str, str]) -> DataFrame:
    return spark.createDataFrame(
        [(a, t, "2020", "renamed") for a, t in pairs], "alias string, team string, first_season string, note string"
    )
