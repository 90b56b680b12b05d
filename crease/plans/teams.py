"""Team reports: wins, appearances, toss impact, momentum, standings and head-to-head records.

The raw reports keep the match table's dirt on purpose (they show what the stored data says);
the ``cleaned_*`` and ``team_head_to_head`` reports take the cleaned, deduplicated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import r2, valid_winner
from crease.operators.appearances import form_runs, sides
from crease.operators.cleaning import CLEAN_MATCH_TABLE_SQL, GROUND_FRAGMENTS, TOSS_DECISIONS
from crease import oracle as sql

# Values of the team columns that name no team and are left out of the appearance counts.
NON_TEAM_VALUES = ("bat", "field", "NA", *GROUND_FRAGMENTS)

# Former franchise spelling that the raw appearance count leaves out, so that the franchise is
# not split in two under its canonical spelling.
DROPPED_FORMER_SPELLINGS = ("Eastern Tygers",)


def team_wins(matches: DataFrame) -> DataFrame:
    """Wins per valid winner and their share of all match rows with a non-NULL winner.

    The denominator counts leaked ``bat``/``field``/``NA`` winners too, so shares may sum to less
    than 100. It is a scalar subquery over the same scan.
    """
    decided = matches.filter(F.col("winner").isNotNull()).select(F.count(F.lit(1))).scalar()
    return (
        matches.filter(valid_winner())
        .groupBy("winner")
        .agg(F.count(F.lit(1)).alias("total_wins"))
        .withColumn("win_percentage", r2("total_wins", decided, 100))
        .orderBy(F.desc("total_wins"), F.asc("winner"))
    )


TEAM_WINS_SQL = f"""
SELECT winner, total_wins, {sql.r2('total_wins', '(SELECT COUNT(*) FROM matches WHERE winner IS NOT NULL)', 100)}
         AS win_percentage
FROM (SELECT winner, COUNT(*) AS total_wins FROM matches
      WHERE winner IS NOT NULL AND winner NOT IN ('bat', 'field', 'NA') GROUP BY winner)
ORDER BY total_wins DESC, winner
"""


def team_matches_played(matches: DataFrame) -> DataFrame:
    """Appearances per team value as stored, leaving out obvious non-team values.

    A value is dropped when it is NULL, holds a ``"``, or is a non-team value once U+0020
    spaces are trimmed. The kept value is not trimmed, so padded spellings stay separate.
    """
    dropped = (*NON_TEAM_VALUES, *DROPPED_FORMER_SPELLINGS)
    team = F.col("team")
    keep = team.isNotNull() & ~team.contains('"') & ~F.trim(team).isin(*dropped)
    return (
        sides(matches.select("team1", "team2"))
        .filter(keep)
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("matches_played"))
        .orderBy(F.desc("matches_played"), F.asc("team"))
    )


TEAM_MATCHES_PLAYED_SQL = """
WITH appearance AS (SELECT unnest([team1, team2]) AS team FROM matches),
dropped AS (SELECT unnest(['bat', 'field', 'NA', 'Kesari Park', 'Marigold', 'Tamarind', 'Eastern Tygers']) AS value)
SELECT team, COUNT(team) AS matches_played
FROM appearance ANTI JOIN dropped ON value = trim(team, ' ')
GROUP BY team HAVING position('"' IN team) = 0
"""


def _toss_rows(matches: DataFrame) -> DataFrame:
    return matches.filter(valid_winner() & F.col("toss_decision").isin(*TOSS_DECISIONS))


def _toss_aggregates():
    won = F.count_if(F.coalesce(F.col("toss_winner") == F.col("winner"), F.lit(False)))
    return [F.count(F.lit(1)).alias("total_matches"), won.alias("toss_winner_won")]


def toss_impact(matches: DataFrame) -> DataFrame:
    """How often the toss winner wins, by the decision taken at the toss."""
    return (
        _toss_rows(matches)
        .groupBy("toss_decision")
        .agg(*_toss_aggregates())
        .withColumn("win_pct_after_toss", r2("toss_winner_won", "total_matches", 100))
    )


_TOSS_ROWS_SQL = """
FROM matches WHERE winner IS NOT NULL AND winner NOT IN ('bat', 'field', 'NA')
  AND toss_decision IN ('bat', 'field')
"""

TOSS_IMPACT_SQL = f"""
SELECT toss_decision, total_matches, toss_winner_won,
       {sql.r2('toss_winner_won', 'total_matches', 100)} AS win_pct_after_toss
FROM (SELECT toss_decision, COUNT(*) AS total_matches,
             COUNT(*) FILTER (WHERE toss_winner = winner) AS toss_winner_won
      {_TOSS_ROWS_SQL} GROUP BY toss_decision)
"""


def toss_impact_by_season(matches: DataFrame) -> DataFrame:
    """Toss winner's win rate per season and toss decision; sums over seasons give toss_impact."""
    return (
        _toss_rows(matches)
        .groupBy("season", "toss_decision")
        .agg(*_toss_aggregates())
        .withColumn("win_pct_after_toss", r2("toss_winner_won", "total_matches", 100))
    )


TOSS_IMPACT_BY_SEASON_SQL = f"""
SELECT season, toss_decision, total_matches, toss_winner_won,
       {sql.r2('toss_winner_won', 'total_matches', 100)} AS win_pct_after_toss
FROM (SELECT season, toss_decision, COUNT(*) AS total_matches,
             COUNT(*) FILTER (WHERE toss_winner = winner) AS toss_winner_won
      {_TOSS_ROWS_SQL} GROUP BY season, toss_decision)
"""


def team_momentum(matches: DataFrame) -> DataFrame:
    """Per team and season: wins, win rate, best five-match run and matches in top form."""
    copies = F.col("copies")
    return (
        form_runs(matches)
        .groupBy("team", "season")
        .agg(
            F.sum(F.col("won") * copies).cast("bigint").alias("total_wins"),
            F.sum(copies).cast("bigint").alias("total_matches"),
            F.max("wins_last_5").alias("best_5match_run"),
            F.sum(F.when(F.col("wins_last_5") >= 4, copies).otherwise(F.lit(0))).cast("bigint").alias("matches_in_top_form"),
        )
        .select(
            "team",
            "season",
            "total_wins",
            "total_matches",
            r2("total_wins", "total_matches", 100).alias("win_pct"),
            "best_5match_run",
            "matches_in_top_form",
        )
        .orderBy(F.asc("season"), F.desc("total_wins"), F.asc("team"))
    )


TEAM_MOMENTUM_SQL = f"""
WITH apps AS (
  SELECT id AS match_id, season, date, team, CASE WHEN team = winner THEN 1 ELSE 0 END AS won
  FROM (SELECT id, season, date, team1 AS team, winner FROM matches
        UNION ALL SELECT id, season, date, team2, winner FROM matches)
), form AS (
  SELECT *, SUM(won) OVER (PARTITION BY team, season ORDER BY date, match_id, won
                           ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS wins_last_5
  FROM apps
)
SELECT team, season, CAST(SUM(won) AS BIGINT) AS total_wins, COUNT(*) AS total_matches,
       {sql.r2('SUM(won)', 'COUNT(*)', 100)} AS win_pct, CAST(MAX(wins_last_5) AS BIGINT) AS best_5match_run,
       COUNT(*) FILTER (WHERE wins_last_5 >= 4) AS matches_in_top_form
FROM form GROUP BY team, season
ORDER BY season, total_wins DESC, team ASC NULLS FIRST
"""


def team_performance(matches: DataFrame) -> DataFrame:
    """Team standings per season over match rows with a non-NULL winner.

    A leaked ``NA``/``bat``/``field`` winner is a loss for both sides; a NULL team is neither a
    win nor a loss but still a match played.
    """
    team, winner = F.col("team"), F.col("winner")
    return (
        sides(matches.filter(winner.isNotNull()).select("season", "winner", "team1", "team2"), "season", "winner")
        .groupBy("team", "season")
        .agg(
            F.count(F.lit(1)).alias("matches_played"),
            F.count_if(team == winner).alias("wins"),
            F.count_if(team != winner).alias("losses"),
        )
        .withColumn("win_percentage", r2("wins", "matches_played", 100))
    )


TEAM_PERFORMANCE_SQL = f"""
WITH outcome AS (
  SELECT season, unnest([{{'team': team1, 'won': team1 = winner}}, {{'team': team2, 'won': team2 = winner}}], recursive := true)
  FROM matches WHERE winner IS NOT NULL
), record AS (
  SELECT team, season, COUNT(*) AS played, COUNT(CASE WHEN won THEN 1 END) AS won,
         COUNT(CASE WHEN NOT won THEN 1 END) AS lost
  FROM outcome GROUP BY ALL
)
SELECT team, season, played AS matches_played, won AS wins, lost AS losses,
       {sql.r2('won', 'played', 100)} AS win_percentage
FROM record
"""


def with_standing(performance: DataFrame) -> DataFrame:
    """Add ``standing``: 1 + the number of distinct larger win counts in the season (no gaps).

    The window is partitioned by season, so each partition holds one row per team of a season.
    """
    standing = F.dense_rank().over(Window.partitionBy("season").orderBy(F.desc("wins")))
    return performance.withColumn("standing", standing.cast("int"))


def team_standings(matches: DataFrame) -> DataFrame:
    """team_performance with a gapless standing by wins within each season."""
    return with_standing(team_performance(matches)).orderBy("season", "standing", "team")


TEAM_STANDINGS_SQL = f"""
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY season ORDER BY wins DESC) AS INTEGER) AS standing
FROM ({TEAM_PERFORMANCE_SQL})
ORDER BY season, standing, team ASC NULLS FIRST
"""


# Reports over the cleaned table (one cleaned row per match id).


def cleaned_team_wins(cleaned: DataFrame) -> DataFrame:
    """Wins per canonical team; the share is of cleaned matches with a non-NULL winner."""
    decided = cleaned.filter(F.col("winner").isNotNull()).select(F.count(F.lit(1))).scalar()
    return (
        cleaned.filter(valid_winner(reject_empty=True))
        .groupBy("winner")
        .agg(F.count(F.lit(1)).alias("total_wins"))
        .withColumn("win_percentage", r2("total_wins", decided, 100))
        .orderBy(F.desc("total_wins"), F.asc("winner"))
    )


def cleaned_team_matches_played(cleaned: DataFrame) -> DataFrame:
    """Matches played per canonical team, leaving out empty and non-team values."""
    team = F.col("team")
    keep = team.isNotNull() & (team != "") & ~team.isin(*NON_TEAM_VALUES)
    return (
        sides(cleaned.select("team1", "team2"))
        .filter(keep)
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("matches_played"))
        .orderBy(F.desc("matches_played"), F.asc("team"))
    )


def cleaned_team_standings(cleaned: DataFrame) -> DataFrame:
    """Season standings over cleaned matches whose valid winner is one of the two sides."""
    winner = F.col("winner")
    decided = cleaned.filter(
        valid_winner(reject_empty=True) & ((winner == F.col("team1")) | (winner == F.col("team2")))
    )
    team = F.col("team")
    performance = (
        sides(decided.select("season", "winner", "team1", "team2"), "season", "winner")
        .groupBy("team", "season")
        .agg(
            F.count(F.lit(1)).alias("matches_played"),
            F.count_if(team == winner).alias("wins"),
            F.count_if(team != winner).alias("losses"),
        )
        .withColumn("win_percentage", r2("wins", "matches_played", 100))
    )
    return with_standing(performance).orderBy("season", "standing", "team")


def team_head_to_head(cleaned: DataFrame) -> DataFrame:
    """Record of each pair of teams: matches, wins for each side and other results."""
    t1, t2, winner = F.col("team1"), F.col("team2"), F.col("winner")
    played = cleaned.filter(t1.isNotNull() & t2.isNotNull() & (t1 != "") & (t2 != "") & (t1 != t2))
    pairs = played.select(
        F.least(t1, t2).alias("team_a"), F.greatest(t1, t2).alias("team_b"), "winner"
    )
    return (
        pairs.groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(winner == F.col("team_a")).alias("wins_a"),
            F.count_if(winner == F.col("team_b")).alias("wins_b"),
        )
        .withColumn("other_results", F.col("matches") - F.col("wins_a") - F.col("wins_b"))
    )


CLEANED_TEAM_WINS_SQL = f"""
WITH c AS ({CLEAN_MATCH_TABLE_SQL})
SELECT winner, total_wins, {sql.r2('total_wins', '(SELECT COUNT(*) FROM c WHERE winner IS NOT NULL)', 100)}
         AS win_percentage
FROM (SELECT winner, COUNT(*) AS total_wins FROM c
      WHERE winner IS NOT NULL AND winner <> '' AND winner NOT IN ('bat', 'field', 'NA') GROUP BY winner)
"""

CLEANED_TEAM_MATCHES_PLAYED_SQL = f"""
WITH c AS ({CLEAN_MATCH_TABLE_SQL})
SELECT team, COUNT(*) AS matches_played
FROM (SELECT team1 AS team FROM c UNION ALL SELECT team2 FROM c)
WHERE team IS NOT NULL AND team <> ''
  AND team NOT IN ('bat', 'field', 'NA', 'Kesari Park', 'Marigold', 'Tamarind')
GROUP BY team
"""

CLEANED_TEAM_STANDINGS_SQL = f"""
WITH c AS ({CLEAN_MATCH_TABLE_SQL}),
d AS (SELECT * FROM c WHERE winner IS NOT NULL AND winner <> '' AND winner NOT IN ('bat', 'field', 'NA')
        AND (winner = team1 OR winner = team2)),
p AS (
  SELECT team, season, COUNT(*) AS matches_played, COUNT(*) FILTER (WHERE team = winner) AS wins,
         COUNT(*) FILTER (WHERE team <> winner) AS losses
  FROM (SELECT team1 AS team, winner, season FROM d UNION ALL SELECT team2, winner, season FROM d)
  GROUP BY team, season
)
SELECT team, season, matches_played, wins, losses, {sql.r2('wins', 'matches_played', 100)} AS win_percentage,
       CAST(DENSE_RANK() OVER (PARTITION BY season ORDER BY wins DESC) AS INTEGER) AS standing
FROM p
"""

TEAM_HEAD_TO_HEAD_SQL = f"""
WITH c AS ({CLEAN_MATCH_TABLE_SQL})
SELECT team_a, team_b, COUNT(*) AS matches, COUNT(*) FILTER (WHERE winner = team_a) AS wins_a,
       COUNT(*) FILTER (WHERE winner = team_b) AS wins_b,
       COUNT(*) - COUNT(*) FILTER (WHERE winner = team_a) - COUNT(*) FILTER (WHERE winner = team_b) AS other_results
FROM (SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, winner FROM c
      WHERE team1 IS NOT NULL AND team2 IS NOT NULL AND team1 <> '' AND team2 <> '' AND team1 <> team2)
GROUP BY team_a, team_b
"""



# Result text of a match abandoned without a decision.
NO_RESULT = "no result"
# Qualifiers, eliminators and finals earn no league points.
LEAGUE_MATCH = "League"


def season_points_table(cleaned: DataFrame) -> DataFrame:
    """League table per canonical team and season: two points a win, one a no result.

    Over the cleaned, deduplicated match table; sides that name no team are left out. A match
    whose valid winner is the other side is a loss; a ``no result`` match earns both sides a
    point; other results (a tie without a winner) count as played only. Ordered by season,
    then points, win rate and team. One partial aggregate per (team, season).
    """
    team, winner = F.col("team"), F.col("winner")
    keep = team.isNotNull() & (team != "") & ~team.isin(*NON_TEAM_VALUES)
    no_result = F.coalesce(F.col("result") == F.lit(NO_RESULT), F.lit(False))
    lost = valid_winner(reject_empty=True) & (team != winner) & ~no_result
    league = cleaned.filter(F.col("match_type") == F.lit(LEAGUE_MATCH))
    return (
        sides(league.select("season", "winner", "result", "team1", "team2"), "season", "winner", "result")
        .filter(keep)
        .groupBy("team", "season")
        .agg(
            F.count(F.lit(1)).alias("played"),
            F.count_if(team == winner).alias("wins"),
            F.count_if(lost).alias("losses"),
            F.count_if(no_result).alias("no_results"),
        )
        .withColumn("points", F.col("wins") * 2 + F.col("no_results"))
        .withColumn("win_pct", r2("wins", "played", 100))
        .orderBy(F.asc("season"), F.desc("points"), F.desc("win_pct"), F.asc("team"))
    )


SEASON_POINTS_TABLE_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_MATCH_TABLE_SQL}) WHERE match_type = 'League'),
s AS (SELECT team1 AS team, season, winner, result FROM c UNION ALL SELECT team2, season, winner, result FROM c),
p AS (
  SELECT team, season, COUNT(*) AS played, COUNT(*) FILTER (WHERE team = winner) AS wins,
         COUNT(*) FILTER (WHERE winner IS NOT NULL AND winner <> '' AND winner NOT IN ('bat', 'field', 'NA')
                            AND team <> winner AND coalesce(result = 'no result', false) = false) AS losses,
         COUNT(*) FILTER (WHERE result = 'no result') AS no_results
  FROM s
  WHERE team IS NOT NULL AND team <> '' AND team NOT IN ('bat', 'field', 'NA', 'Kesari Park', 'Marigold', 'Tamarind')
  GROUP BY team, season
)
SELECT team, season, played, wins, losses, no_results, 2 * wins + no_results AS points,
       {sql.r2('wins', 'played', 100)} AS win_pct
FROM p
ORDER BY season, points DESC, win_pct DESC, team
"""


def venue_toss_advantage(cleaned: DataFrame) -> DataFrame:
    """Toss winner's win rate per ground and toss decision, over the cleaned match table.

    Ground names are those of the cleaned table (quotes and padding removed), so one ground is
    not split by spelling. Matches count when the winner names a team and the decision is
    ``bat`` or ``field``.
    """
    return (
        _toss_rows(cleaned)
        .filter(F.col("winner") != F.lit(""))
        .groupBy("venue", "toss_decision")
        .agg(*_toss_aggregates())
        .withColumn("win_pct_after_toss", r2("toss_winner_won", "total_matches", 100))
    )


VENUE_TOSS_ADVANTAGE_SQL = f"""
WITH c AS ({CLEAN_MATCH_TABLE_SQL})
SELECT venue, toss_decision, total_matches, toss_winner_won,
       {sql.r2('toss_winner_won', 'total_matches', 100)} AS win_pct_after_toss
FROM (SELECT venue, toss_decision, COUNT(*) AS total_matches,
             COUNT(*) FILTER (WHERE toss_winner = winner) AS toss_winner_won
      FROM c WHERE winner IS NOT NULL AND winner <> '' AND winner NOT IN ('bat', 'field', 'NA')
        AND toss_decision IN ('bat', 'field')
      GROUP BY venue, toss_decision)
"""


def chase_success_by_venue(cleaned: DataFrame) -> DataFrame:
    """Share of decided matches won by the side batting second, per ground and season.

    The side batting second follows from the toss: the toss winner if it chose to field, else
    the other side. Matches count when the winner and the toss winner are both one of the two
    sides and the decision is ``bat`` or ``field``; names are those of the cleaned table.
    """
    t1, t2, toss, winner = F.col("team1"), F.col("team2"), F.col("toss_winner"), F.col("winner")
    decided = cleaned.filter(
        valid_winner(reject_empty=True)
        & ((winner == t1) | (winner == t2))
        & F.col("toss_decision").isin(*TOSS_DECISIONS)
        & ((toss == t1) | (toss == t2))
    )
    chaser = F.when(F.col("toss_decision") == F.lit("field"), toss).when(toss == t1, t2).otherwise(t1)
    return (
        decided.select("venue", "season", "winner", chaser.alias("chaser"))
        .groupBy("venue", "season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(winner == F.col("chaser")).alias("chases_won"),
        )
        .withColumn("chase_win_pct", r2("chases_won", "matches", 100))
    )


CHASE_SUCCESS_BY_VENUE_SQL = f"""
WITH c AS ({CLEAN_MATCH_TABLE_SQL}),
d AS (
  SELECT venue, season, winner,
         CASE WHEN toss_decision = 'field' THEN toss_winner WHEN toss_winner = team1 THEN team2 ELSE team1 END AS chaser
  FROM c
  WHERE winner IS NOT NULL AND winner <> '' AND winner NOT IN ('bat', 'field', 'NA')
    AND (winner = team1 OR winner = team2) AND toss_decision IN ('bat', 'field')
    AND (toss_winner = team1 OR toss_winner = team2)
)
SELECT venue, season, matches, chases_won, {sql.r2('chases_won', 'matches', 100)} AS chase_win_pct
FROM (SELECT venue, season, COUNT(*) AS matches, COUNT(*) FILTER (WHERE winner = chaser) AS chases_won
      FROM d GROUP BY venue, season)
"""
