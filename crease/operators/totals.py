"""Ball-level totals: the aggregates the batting, bowling and scoring reports are built on.

All of them are a single ``groupBy().agg()``: Spark aggregates each partition before the
shuffle, so a player who faces a large share of all balls costs one partial row per task, not
a hot partition. ``count(DISTINCT match_id)`` is planned as a (key, match_id) aggregate
followed by a (key) aggregate, both partial, which keeps the same property.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import (
    credited_wicket,
    game_phase,
    is_boundary,
    is_four,
    is_six,
    legal_ball,
    out_on_strike,
)


def _keys(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def batting_aggregates() -> list[Column]:
    """matches, runs, balls, fours, sixes and outs of the rows in a group."""
    return [
        F.countDistinct("match_id").alias("matches"),
        F.sum("batsman_runs").cast("bigint").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
        F.count_if(is_four()).alias("fours"),
        F.count_if(is_six()).alias("sixes"),
        F.count_if(out_on_strike()).alias("outs"),
    ]


def batting_totals(deliveries: DataFrame, by: str | Sequence[str] = "batter") -> DataFrame:
    """Raw batting totals per key: matches, runs, balls, fours, sixes, outs.

    ``outs`` counts wickets on the batter's own rows, so a batter run out as non-striker is not
    counted. Every row counts, repeated rows included.
    """
    return deliveries.groupBy(*_keys(by)).agg(*batting_aggregates())


def bowling_aggregates() -> list[Column]:
    """matches, balls, runs conceded (extras included) and credited wickets of a group."""
    return [
        F.countDistinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("balls"),
        F.sum("total_runs").cast("bigint").alias("runs_conceded"),
        F.count_if(credited_wicket()).alias("wickets"),
    ]


def bowling_totals(deliveries: DataFrame, by: str | Sequence[str] = "bowler") -> DataFrame:
    """Raw bowling totals per key, every over kept: matches, balls, runs_conceded, wickets."""
    return deliveries.groupBy(*_keys(by)).agg(*bowling_aggregates())


def deliveries_with_phase(deliveries: DataFrame) -> DataFrame:
    """Rows of overs 1 to 20, labelled ``Powerplay``, ``Middle Overs`` or ``Death Overs``.

    The over filter is a plain range predicate on a stored column, so it reaches the Parquet
    scan as a pushed filter.
    """
    return deliveries.filter(F.col("over_number").between(1, 20)).withColumn("game_phase", game_phase())


def partnership_innings(deliveries: DataFrame) -> DataFrame:
    """Runs and balls per (match, innings, striker, non-striker), order within the pair kept."""
    return deliveries.groupBy("match_id", "inning", "batter", "non_striker").agg(
        F.sum("batsman_runs").cast("bigint").alias("runs_contributed"),
        F.count(F.lit(1)).alias("balls_together"),
    )


def innings_scorecard(deliveries: DataFrame) -> DataFrame:
    """Totals per match innings: runs, extras, wickets, balls, legal balls, fours and sixes."""
    return deliveries.groupBy("match_id", "inning").agg(
        F.sum("total_runs").cast("bigint").alias("runs"),
        F.sum("extra_runs").cast("bigint").alias("extras"),
        F.count_if(F.col("is_wicket") == 1).alias("wickets"),
        F.count(F.lit(1)).alias("balls"),
        F.count_if(legal_ball()).alias("legal_balls"),
        F.count_if(is_four()).alias("fours"),
        F.count_if(is_six()).alias("sixes"),
    )


def batter_match_scores(deliveries: DataFrame) -> DataFrame:
    """Each batter's score in each match, with balls faced and whether they were dismissed.

    A batter is out in a match when any wicket row of that match names them, also as the
    non-striker. A wicket row therefore gives two rows, the batter's ball and a zero-ball row of
    the dismissed player, and one aggregate per (match, player) does both: one scan, one shuffle.
    """
    batting = F.struct(
        F.col("batter"),
        F.col("batsman_runs").cast("bigint").alias("runs"),
        F.lit(1).alias("ball"),
        is_four().cast("int").alias("four"),
        is_six().cast("int").alias("six"),
        F.lit(0).alias("dismissed"),
    )
    dismissal = F.struct(
        F.col("player_dismissed").alias("batter"),
        F.lit(None).cast("bigint").alias("runs"),
        F.lit(0).alias("ball"),
        F.lit(0).alias("four"),
        F.lit(0).alias("six"),
        F.lit(1).alias("dismissed"),
    )
    wicket = (F.col("is_wicket") == 1) & F.col("player_dismissed").isNotNull()
    entries = F.when(wicket, F.array(batting, dismissal)).otherwise(F.array(batting))
    return (
        deliveries.select("match_id", F.inline(entries))
        .groupBy("match_id", "batter")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("ball").cast("bigint").alias("balls"),
            F.sum("four").cast("bigint").alias("fours"),
            F.sum("six").cast("bigint").alias("sixes"),
            F.max("dismissed").alias("out"),
        )
        .filter(F.col("balls") > 0)
    )


def per_match_scoring(deliveries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Scoring per match (and optional extra keys), to be joined to ``matches`` afterwards.

    Spark does not push an aggregate below a join. The reports that group balls by a match
    attribute (season, city, venue) therefore sum the balls per match first: the join then
    sees one row per match instead of one per ball, and sums over a duplicated match row still
    count its balls once per copy, exactly as a ball-level join would.
    """
    return deliveries.groupBy("match_id", *by).agg(
        F.count(F.lit(1)).alias("balls"),
        F.count("total_runs").alias("scored_balls"),
        F.sum("total_runs").cast("bigint").alias("runs"),
        F.count_if(is_six()).alias("sixes"),
        F.count_if(is_four()).alias("fours"),
        F.count_if(is_boundary()).alias("boundaries"),
        F.count_if(F.col("is_wicket") == 1).alias("wickets"),
    )


# The same totals in DuckDB SQL, as an independent statement of them.
_CREDITED_SQL = (
    "is_wicket = 1 AND dismissal_kind IS NOT NULL"
    " AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field')"
)

BATTING_TOTALS_SQL = """
SELECT batter, COUNT(DISTINCT match_id) AS matches, CAST(SUM(batsman_runs) AS BIGINT) AS runs, COUNT(*) AS balls,
       COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours, COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes,
       COUNT(*) FILTER (WHERE is_wicket = 1 AND player_dismissed = batter) AS outs
FROM deliveries GROUP BY batter
"""

BOWLING_TOTALS_SQL = f"""
SELECT bowler, COUNT(DISTINCT match_id) AS matches, COUNT(*) AS balls, CAST(SUM(total_runs) AS BIGINT) AS runs_conceded,
       COUNT(*) FILTER (WHERE {_CREDITED_SQL}) AS wickets
FROM deliveries GROUP BY bowler
"""

DELIVERIES_WITH_PHASE_SQL = """
SELECT *, CASE WHEN over_number BETWEEN 1 AND 6 THEN 'Powerplay'
               WHEN over_number BETWEEN 7 AND 15 THEN 'Middle Overs' ELSE 'Death Overs' END AS game_phase
FROM deliveries WHERE over_number BETWEEN 1 AND 20
"""

PARTNERSHIP_INNINGS_SQL = """
SELECT match_id, inning, batter, non_striker, CAST(SUM(batsman_runs) AS BIGINT) AS runs_contributed,
       COUNT(*) AS balls_together
FROM deliveries GROUP BY match_id, inning, batter, non_striker
"""

INNINGS_SCORECARD_SQL = """
SELECT match_id, inning, CAST(SUM(total_runs) AS BIGINT) AS runs, CAST(SUM(extra_runs) AS BIGINT) AS extras,
       COUNT(*) FILTER (WHERE is_wicket = 1) AS wickets, COUNT(*) AS balls,
       COUNT(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs')) AS legal_balls,
       COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours, COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes
FROM deliveries GROUP BY match_id, inning
"""

BATTER_MATCH_SCORES_SQL = """
SELECT b.match_id, b.batter, b.runs, b.balls, b.fours, b.sixes,
       CAST(CASE WHEN o.player IS NULL THEN 0 ELSE 1 END AS INTEGER) AS out
FROM (SELECT match_id, batter, CAST(SUM(batsman_runs) AS BIGINT) AS runs, COUNT(*) AS balls,
             COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours, COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes
      FROM deliveries GROUP BY match_id, batter) b
LEFT JOIN (SELECT DISTINCT match_id, player_dismissed AS player FROM deliveries
           WHERE is_wicket = 1 AND player_dismissed IS NOT NULL) o
  ON b.match_id = o.match_id AND b.batter = o.player
"""
