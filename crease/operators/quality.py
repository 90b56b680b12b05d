"""Load checks: balls without a match, matches without balls, reloaded rows and id conflicts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.tables import DELIVERY_COLUMNS, MATCH_COLUMNS, by_match

log = logging.getLogger(__name__)


def orphan_deliveries(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Balls whose match id is missing from ``matches``: balls and runs per such match id.

    The balls are summed per match first, so the anti join compares one row per match on each
    side rather than one row per ball.
    """
    per_match = deliveries.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("balls"), F.sum("total_runs").cast("bigint").alias("runs")
    )
    known = matches.select(F.col("id").alias("match_id")).filter(F.col("match_id").isNotNull())
    return per_match.join(known, "match_id", "left_anti")


def warn_on_orphans(orphans: DataFrame, fail: bool = False) -> int:
    """Warn (or raise, with ``fail``) when a load has balls of unknown matches; returns their count."""
    found = orphans.count()
    if found:
        message = f"{found} match ids in deliveries are missing from matches"
        if fail:
            raise ValueError(message)
        log.warning(message)
    return found


def matches_without_balls(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Match ids with no ball rows: number of copies, and season and result of the smallest copy."""
    per_id = matches.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(*matches.columns)).alias("first"),
    )
    # One row per match id with balls: the distinct is combined in each task before the
    # shuffle, so the anti join moves one row per match, not one per ball.
    with_balls = deliveries.select(F.col("match_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    return per_id.join(with_balls, "id", "left_anti").select(
        "id", "copies", F.col("first.season").alias("season"), F.col("first.result").alias("result")
    )


def duplicate_ball_rows(deliveries: DataFrame) -> DataFrame:
    """Groups of identical ball rows (all columns equal, NULL equal to NULL) with more than one row.

    One scan and one shuffle. It moves whole matches, whose balls are much alike and compress well, and
    no task has to hold the distinct rows of a whole file before it.
    """
    return (
        by_match(deliveries, deliveries.count())
        .groupBy(*DELIVERY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("match_id", "inning", "over_number", "ball", "batter", "bowler", "copies")
    )


def match_id_conflicts(matches: DataFrame) -> DataFrame:
    """Match ids held by several rows: copies, and variants (distinct rows among them).

    Two aggregates instead of ``count(DISTINCT ...)``: grouping by the whole row treats NULL
    as equal to NULL, where a multi-column distinct count would skip rows with a NULL.
    """
    rows = matches.groupBy(*matches.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        rows.groupBy("id")
        .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .filter(F.col("copies") >= 2)
    )


# The same checks in DuckDB SQL, as an independent statement of them.
ORPHAN_DELIVERIES_SQL = """
SELECT match_id, COUNT(*) AS balls, CAST(SUM(total_runs) AS BIGINT) AS runs
FROM deliveries WHERE match_id NOT IN (SELECT id FROM matches WHERE id IS NOT NULL)
GROUP BY match_id
"""

MATCHES_WITHOUT_BALLS_SQL = f"""
SELECT id, copies, season, result
FROM (SELECT *, COUNT(*) OVER (PARTITION BY id) AS copies,
             ROW_NUMBER() OVER (PARTITION BY id ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in MATCH_COLUMNS)}) AS r
      FROM matches)
WHERE r = 1 AND id NOT IN (SELECT match_id FROM deliveries WHERE match_id IS NOT NULL)
"""

DUPLICATE_BALL_ROWS_SQL = f"""
SELECT match_id, inning, over_number, ball, batter, bowler, copies
FROM (SELECT {', '.join(DELIVERY_COLUMNS)}, COUNT(*) AS copies FROM deliveries GROUP BY {', '.join(DELIVERY_COLUMNS)})
WHERE copies > 1
"""

MATCH_ID_CONFLICTS_SQL = f"""
SELECT id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS variants
FROM (SELECT {', '.join(MATCH_COLUMNS)}, COUNT(*) AS n FROM matches GROUP BY {', '.join(MATCH_COLUMNS)})
GROUP BY id HAVING SUM(n) >= 2
"""
