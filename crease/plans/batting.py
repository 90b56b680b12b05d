"""Batting reports: leading scorers, career and season profiles, the performance index,
partnerships and dismissal patterns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import is_credited, r2, r2_decimal, to_double
from crease.operators.cleaning import CLEAN_MATCH_TABLE_SQL
from crease.operators.totals import batting_totals
from crease import oracle as sql
from crease.workspace import checkpointed


def top_run_scorers(deliveries: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` batters with the most runs off the bat, with matches played and runs per match.

    Ties at the cut are broken by name. ``orderBy`` directly before ``limit`` is planned as a
    per-task top-n (``TakeOrderedAndProject``), not a full sort.
    """
    totals = batting_totals(deliveries).withColumnsRenamed({"runs": "total_runs", "matches": "matches_played"})
    return (
        totals.select(
            "batter", "total_runs", "matches_played", r2("total_runs", "matches_played").alias("avg_runs_per_match")
        )
        .orderBy(F.desc("total_runs"), F.asc("batter"))
        .limit(n)
    )


TOP_RUN_SCORERS_SQL = f"""
SELECT batter, total_runs, matches_played, {sql.r2('total_runs', 'matches_played')} AS avg_runs_per_match
FROM (SELECT batter, CAST(SUM(batsman_runs) AS BIGINT) AS total_runs,
             COUNT(DISTINCT match_id) AS matches_played
      FROM deliveries GROUP BY batter)
ORDER BY total_runs DESC, batter ASC NULLS FIRST
LIMIT 10
"""


def batter_profiles(deliveries: DataFrame, min_matches: int = 20) -> DataFrame:
    """Career profile of batters with at least ``min_matches`` matches, most runs first.

    Average divides by dismissals on the batter's own balls (a non-striker run out is not
    counted); strike rate and boundary share divide by every ball faced, extras included.
    """
    totals = batting_totals(deliveries).filter(F.col("matches") >= min_matches)
    return totals.select(
        "batter",
        "matches",
        F.col("runs").alias("total_runs"),
        F.col("balls").alias("balls_faced"),
        F.col("outs").alias("dismissals"),
        r2("runs", "outs").alias("batting_avg"),
        r2("runs", "balls", 100).alias("strike_rate"),
        "fours",
        "sixes",
        r2(F.col("fours") + F.col("sixes"), "balls", 100).alias("boundary_pct"),
    ).orderBy(F.desc("total_runs"), F.asc("batter"))


_BATTING_TOTALS_SQL = """
SELECT batter, COUNT(DISTINCT match_id) AS matches, CAST(SUM(batsman_runs) AS BIGINT) AS runs,
       COUNT(*) AS balls, COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours,
       COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes,
       COUNT(*) FILTER (WHERE is_wicket = 1 AND player_dismissed = batter) AS outs
FROM deliveries GROUP BY batter
"""

BATTER_PROFILES_SQL = f"""
SELECT batter, matches, runs AS total_runs, balls AS balls_faced, outs AS dismissals,
       {sql.r2('runs', 'outs')} AS batting_avg, {sql.r2('runs', 'balls', 100)} AS strike_rate,
       fours, sixes, {sql.r2('fours + sixes', 'balls', 100)} AS boundary_pct
FROM ({_BATTING_TOTALS_SQL}) WHERE matches >= 20
"""

# Weights of the performance index: batting average, strike rate, boundary impact.
INDEX_WEIGHTS = (Decimal("0.35"), Decimal("0.40"), Decimal("0.25"))


def _ntile(position, rows, tiles: int):
    """NTILE(tiles) of a 1-based position among ``rows`` ordered rows; earlier tiles take the remainder."""
    base = F.floor(rows / tiles)
    extra = rows % tiles
    big = extra * (base + 1)
    return F.when(position <= big, F.floor((position - 1) / (base + 1)) + 1).otherwise(
        extra + F.floor((position - big - 1) / base) + 1
    )


def batter_performance_index(
    deliveries: DataFrame,
    min_matches: int = 20,
    n: int = 20,
    tiers: int = 4,
    weights: tuple[Decimal, Decimal, Decimal] = INDEX_WEIGHTS,
) -> DataFrame:
    """Weighted index of average, strike rate and boundary impact, with rank and quartile tier.

    Each term is rounded before weighting and the sum is rounded again, all in decimals.
    A batter never out has a NULL index, which ranks after every value.

    Only the ``n`` best rows are output, so the plan takes a top-n of the qualifiers first and
    ranks those few rows: a batter's rank among the top rows equals their rank among all,
    because every better batter is in the top rows too. The tier needs the number of
    qualifiers. The rows of all qualifiers are stored first, so that counting them does not
    add up all balls a second time.
    """
    w_avg, w_rate, w_impact = (F.lit(Decimal(str(w))) for w in weights)
    qualified = batting_totals(deliveries).filter(F.col("matches") >= min_matches)
    avg = r2_decimal("runs", "outs")
    rate = r2_decimal("runs", "balls", 100)
    impact = r2_decimal(F.col("sixes") * 6 + F.col("fours") * 4, "balls", 100)
    scored = qualified.select(
        "batter",
        "matches",
        F.col("runs").alias("total_runs"),
        avg.alias("avg_dec"),
        rate.alias("rate_dec"),
        "fours",
        "sixes",
        F.round(w_avg * avg + w_rate * rate + w_impact * impact, 2).alias("index_dec"),
    )
    scored = checkpointed(scored)
    qualifiers = scored.select(F.count(F.lit(1))).scalar()
    order = [F.desc_nulls_last("index_dec"), F.asc("batter")]
    top = scored.orderBy(*order).limit(n)
    by_index = Window.orderBy(F.desc_nulls_last("index_dec"))
    by_position = Window.orderBy(*order)
    return top.select(
        "batter",
        "matches",
        "total_runs",
        to_double(F.col("avg_dec")).alias("batting_avg"),
        to_double(F.col("rate_dec")).alias("strike_rate"),
        "fours",
        "sixes",
        to_double(F.col("index_dec")).alias("performance_index"),
        F.rank().over(by_index).cast("int").alias("pi_rank"),
        _ntile(F.row_number().over(by_position), qualifiers, tiers).cast("int").alias("performance_tier"),
    ).orderBy("pi_rank", "batter")


_INDEX_TERMS_SQL = f"""
SELECT batter, matches, runs, fours, sixes,
       {sql.hundredths('runs', 'outs')} AS a, {sql.hundredths('runs', 'balls', 100)} AS s,
       {sql.hundredths('6 * sixes + 4 * fours', 'balls', 100)} AS i
FROM ({_BATTING_TOTALS_SQL}) WHERE matches >= 20
"""

BATTER_PERFORMANCE_INDEX_SQL = f"""
SELECT batter, matches, total_runs, batting_avg, strike_rate, fours, sixes, performance_index,
       pi_rank, performance_tier
FROM (
  SELECT batter, matches, runs AS total_runs, CAST(a AS DOUBLE) / 100 AS batting_avg,
         CAST(s AS DOUBLE) / 100 AS strike_rate, fours, sixes,
         CAST(idx AS DOUBLE) / 100 AS performance_index,
         CAST(RANK() OVER (ORDER BY idx DESC NULLS LAST) AS INTEGER) AS pi_rank,
         CAST(NTILE(4) OVER (ORDER BY idx DESC NULLS LAST, batter) AS INTEGER) AS performance_tier
  FROM (SELECT *, (35 * a + 40 * s + 25 * i + 50) // 100 AS idx FROM ({_INDEX_TERMS_SQL}))
)
ORDER BY pi_rank, batter
LIMIT 20
"""


def pair_columns():
    """(player1, player2): the two batters in code point order; a NULL partner comes first."""
    batter, partner = F.col("batter"), F.col("non_striker")
    first = batter < partner
    return (
        F.when(first, batter).otherwise(partner).alias("player1"),
        F.when(first, partner).otherwise(batter).alias("player2"),
    )


def batting_partnerships(deliveries: DataFrame, min_matches: int = 10, n: int = 20) -> DataFrame:
    """The ``n`` most productive batting pairs by runs off the bat scored together.

    Pairs are grouped straight from the balls; ``partnership_rank`` is computed over the top
    rows only, which equals the rank among all kept pairs.
    """
    pairs = (
        deliveries.select(*pair_columns(), "match_id", "batsman_runs")
        .groupBy("player1", "player2")
        .agg(
            F.countDistinct("match_id").alias("matches_together"),
            F.sum("batsman_runs").cast("bigint").alias("total_runs"),
        )
        .filter(F.col("matches_together") >= min_matches)
    )
    top = pairs.orderBy(F.desc("total_runs"), F.asc("player1"), F.asc("player2")).limit(n)
    return top.select(
        "player1",
        "player2",
        "matches_together",
        "total_runs",
        r2("total_runs", "matches_together").alias("avg_per_match"),
        F.rank().over(Window.orderBy(F.desc("total_runs"))).cast("int").alias("partnership_rank"),
    ).orderBy(F.desc("total_runs"), F.asc("player1"), F.asc("player2"))


BATTING_PARTNERSHIPS_SQL = f"""
WITH pairs AS (
  SELECT CASE WHEN batter < non_striker THEN batter ELSE non_striker END AS player1,
         CASE WHEN batter < non_striker THEN non_striker ELSE batter END AS player2,
         match_id, batsman_runs
  FROM deliveries
), kept AS (
  SELECT player1, player2, COUNT(DISTINCT match_id) AS matches_together,
         CAST(SUM(batsman_runs) AS BIGINT) AS total_runs
  FROM pairs GROUP BY player1, player2 HAVING COUNT(DISTINCT match_id) >= 10
)
SELECT player1, player2, matches_together, total_runs,
       {sql.r2('total_runs', 'matches_together')} AS avg_per_match,
       CAST(RANK() OVER (ORDER BY total_runs DESC) AS INTEGER) AS partnership_rank
FROM kept
ORDER BY total_runs DESC, player1 ASC NULLS FIRST, player2 ASC NULLS FIRST
LIMIT 20
"""


def dismissal_patterns(deliveries: DataFrame, n: int = 20) -> DataFrame:
    """How the ``n`` leading run scorers get out: share of each credited dismissal kind.

    The leaders are a top-n list, so at most ``n`` names are broadcast for the semi join.
    """
    leaders = (
        batting_totals(deliveries)
        .orderBy(F.desc("runs"), F.asc("batter"))
        .limit(n)
        .select(F.col("batter").alias("player_dismissed"))
    )
    kinds = (
        deliveries.filter(is_credited())
        .join(F.broadcast(leaders), "player_dismissed", "left_semi")
        .groupBy("player_dismissed", "dismissal_kind")
        .agg(F.count(F.lit(1)).alias("times_dismissed"))
    )
    player_total = F.sum("times_dismissed").over(Window.partitionBy("player_dismissed"))
    return kinds.select(
        "player_dismissed",
        "dismissal_kind",
        "times_dismissed",
        r2("times_dismissed", player_total, 100).alias("dismissal_pct"),
    ).orderBy(F.asc("player_dismissed"), F.desc("times_dismissed"), F.asc("dismissal_kind"))


DISMISSAL_PATTERNS_SQL = f"""
WITH leaders AS (
  SELECT batter FROM deliveries GROUP BY batter
  ORDER BY SUM(batsman_runs) DESC, batter ASC NULLS FIRST LIMIT 20
), kinds AS (
  SELECT player_dismissed, dismissal_kind, COUNT(*) AS times_dismissed
  FROM deliveries
  WHERE is_wicket = 1 AND dismissal_kind IS NOT NULL
    AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field')
    AND player_dismissed IN (SELECT batter FROM leaders)
  GROUP BY player_dismissed, dismissal_kind
)
SELECT player_dismissed, dismissal_kind, times_dismissed,
       {sql.r2('times_dismissed', 'SUM(times_dismissed) OVER (PARTITION BY player_dismissed)', 100)} AS dismissal_pct
FROM kinds
ORDER BY player_dismissed, times_dismissed DESC, dismissal_kind
"""


def batter_season_profiles(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Batting profile per batter and season, over a table with one row per match id.

    ``matches`` should be the cleaned table. Balls are summed per (match, batter) before the
    join, so the join carries one row per batter innings rather than one per ball, and the
    match count is then a plain row count.
    """
    per_match = batting_totals(deliveries, ["match_id", "batter"]).drop("matches")
    seasons = matches.select(F.col("id").alias("match_id"), "season")
    return (
        per_match.join(seasons, "match_id")
        .groupBy("batter", "season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("runs").cast("bigint").alias("runs"),
            F.sum("balls").cast("bigint").alias("balls"),
            F.sum("outs").cast("bigint").alias("outs"),
            F.sum("fours").cast("bigint").alias("fours"),
            F.sum("sixes").cast("bigint").alias("sixes"),
        )
        .withColumns(
            {
                "batting_avg": r2("runs", "outs"),
                "strike_rate": r2("runs", "balls", 100),
                "boundary_pct": r2(F.col("fours") + F.col("sixes"), "balls", 100),
            }
        )
    )


BATTER_SEASON_PROFILES_SQL = f"""
WITH c AS ({CLEAN_MATCH_TABLE_SQL})
SELECT batter, season, matches, runs, balls, outs, fours, sixes, {sql.r2('runs', 'outs')} AS batting_avg,
       {sql.r2('runs', 'balls', 100)} AS strike_rate, {sql.r2('fours + sixes', 'balls', 100)} AS boundary_pct
FROM (
  SELECT d.batter, c.season, COUNT(DISTINCT d.match_id) AS matches, CAST(SUM(d.batsman_runs) AS BIGINT) AS runs,
         COUNT(*) AS balls, COUNT(*) FILTER (WHERE d.is_wicket = 1 AND d.player_dismissed = d.batter) AS outs,
         COUNT(*) FILTER (WHERE d.batsman_runs = 4) AS fours, COUNT(*) FILTER (WHERE d.batsman_runs = 6) AS sixes
  FROM c JOIN deliveries d ON c.id = d.match_id
  GROUP BY d.batter, c.season
)
"""


def batter_milestones(cleaned: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fifties and hundreds per batter and season, with innings, runs and highest score.

    A batter's score in a match is their runs off the bat there; 50 to 99 is a fifty, 100 or
    more a hundred. Super overs do not count; every other row does, so pass distinct balls. Balls are
    summed per (match, batter) before the join, so the join to the cleaned match table (one row per match id, for the season) carries one row per innings.
    """
    played = deliveries.filter(F.col("inning") <= 2)
    scores = played.groupBy("match_id", "batter").agg(F.sum("batsman_runs").cast("bigint").alias("score"))
    seasons = cleaned.select(F.col("id").alias("match_id"), "season")
    score = F.col("score")
    return (
        scores.join(seasons, "match_id")
        .groupBy("batter", "season")
        .agg(
            F.count(F.lit(1)).alias("innings"),
            F.sum(score).cast("bigint").alias("runs"),
            F.max(score).alias("highest"),
            F.count_if((score >= 50) & (score < 100)).alias("fifties"),
            F.count_if(score >= 100).alias("hundreds"),
        )
    )


BATTER_MILESTONES_SQL = f"""
WITH c AS ({CLEAN_MATCH_TABLE_SQL}),
s AS (SELECT match_id, batter, CAST(SUM(batsman_runs) AS BIGINT) AS score
      FROM (SELECT DISTINCT match_id, inning, over_number, ball, batter, batsman_runs FROM deliveries WHERE inning <= 2) GROUP BY match_id, batter)
SELECT s.batter, c.season, COUNT(*) AS innings, CAST(SUM(s.score) AS BIGINT) AS runs, MAX(s.score) AS highest,
       COUNT(*) FILTER (WHERE s.score >= 50 AND s.score < 100) AS fifties, COUNT(*) FILTER (WHERE s.score >= 100) AS hundreds
FROM s JOIN c ON c.id = s.match_id
GROUP BY s.batter, c.season
"""
