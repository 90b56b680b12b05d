"""Players over their careers: the teams they played for, and the runs they were worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import legal_ball
from crease.operators.cleaning import CLEAN_BALL_TABLE_SQL, CLEAN_MATCH_TABLE_SQL

NOBODY = ("", "NA")


def player_team_history(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """The spells of every player: runs of matches for one team, with none for another team in between.

    A player is known by name, and plays for the batting team as batter or non-striker and for the
    bowling team as bowler. ``matches`` and ``balls`` are the cleaned tables. The balls are reduced to one
    row per player, match and team before anything is joined or put in order.
    """
    roles = F.array(*[F.struct(F.col(p).alias("player"), F.col(t).alias("team")) for p, t in (("batter", "batting_team"), ("non_striker", "batting_team"), ("bowler", "bowling_team"))])
    named = F.col("player").isNotNull() & ~F.col("player").isin(*NOBODY) & F.col("team").isNotNull() & ~F.col("team").isin(*NOBODY)
    sides = balls.select("match_id", "batting_team", "bowling_team", "batter", "non_striker", "bowler").distinct()
    played = sides.select("match_id", F.inline(roles)).where(named).distinct()
    dated = played.join(matches.select(F.col("id").alias("match_id"), "date"), "match_id")
    order = Window.partitionBy("player").orderBy("date", "match_id", "team")
    moved = F.coalesce((F.lag("team").over(order) != F.col("team")).cast("int"), F.lit(1))
    spell = F.sum("moved").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    return (
        dated.withColumn("moved", moved)
        .withColumn("spell", spell)
        .groupBy("player", "spell", "team")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("matches"))
    )


PLAYER_TEAM_HISTORY_SQL = f"""
WITH b AS ({CLEAN_BALL_TABLE_SQL}), m AS ({CLEAN_MATCH_TABLE_SQL}),
p AS (
  SELECT match_id, batter AS player, batting_team AS team FROM b
  UNION SELECT match_id, non_striker, batting_team FROM b
  UNION SELECT match_id, bowler, bowling_team FROM b
), o AS (
  SELECT player, team, date,
         ROW_NUMBER() OVER (PARTITION BY player ORDER BY date, match_id, team)
           - ROW_NUMBER() OVER (PARTITION BY player, team ORDER BY date, match_id) AS run,
         ROW_NUMBER() OVER (PARTITION BY player ORDER BY date, match_id, team) AS place
  FROM p JOIN m ON m.id = p.match_id
  WHERE player NOT IN ('', 'NA') AND team NOT IN ('', 'NA')
)
SELECT player, CAST(ROW_NUMBER() OVER (PARTITION BY player ORDER BY MIN(place)) AS INTEGER) AS spell, team,
       MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS matches
FROM o GROUP BY player, team, run
"""


def player_run_values(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """The runs that each player added with the bat and saved with the ball.

    A situation is a season, an innings, and the legal balls and wickets so far. It is worth the runs that
    were scored from there to the end on average. A ball is worth its runs and what it made of the
    situation; the batter gets that, and the bowler the opposite. All values add up to 0.

    The table of situations is short however many matches there are: a season has two innings, and these
    some hundred balls and ten wickets. So it is sent to every task, and the balls stay where they are.
    """
    innings = Window.partitionBy("match_id", "inning").orderBy("over_number", "ball")
    earlier, rest = innings.rowsBetween(Window.unboundedPreceding, -1), innings.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    legal, wicket = legal_ball().cast("int"), F.when(F.col("is_wicket") == 1, 1).otherwise(0)
    placed = balls.where(F.col("inning").isin(1, 2)).select(
        "match_id",
        "inning",
        "batter",
        "bowler",
        "total_runs",
        F.coalesce(F.sum(legal).over(earlier), F.lit(0)).alias("legal"),
        F.coalesce(F.sum(wicket).over(earlier), F.lit(0)).alias("wickets"),
        F.sum("total_runs").over(rest).alias("to_come"),
        F.lead(F.lit(True), 1, False).over(innings).alias("goes_on"),
        (legal + F.coalesce(F.sum(legal).over(earlier), F.lit(0))).alias("next_legal"),
        (wicket + F.coalesce(F.sum(wicket).over(earlier), F.lit(0))).alias("next_wickets"),
    )
    seasons = matches.select(F.col("id").alias("match_id"), F.coalesce("season", F.lit("")).alias("season"))
    placed = placed.join(seasons, "match_id")
    worth = placed.groupBy("season", "inning", "legal", "wickets").agg(F.avg("to_come").alias("worth"))
    after = worth.select("season", "inning", F.col("legal").alias("next_legal"), F.col("wickets").alias("next_wickets"), F.col("worth").alias("next_worth"))
    valued = placed.join(F.broadcast(worth), ["season", "inning", "legal", "wickets"])
    valued = valued.join(F.broadcast(after), ["season", "inning", "next_legal", "next_wickets"], "left")
    value = F.col("total_runs") + F.when(F.col("goes_on"), F.col("next_worth")).otherwise(0.0) - F.col("worth")
    parts = F.array(
        F.struct(F.col("batter").alias("player"), F.lit(1).alias("faced"), value.alias("batting"), F.lit(0).alias("bowled"), F.lit(0.0).alias("bowling")),
        F.struct(F.col("bowler").alias("player"), F.lit(0).alias("faced"), F.lit(0.0).alias("batting"), F.lit(1).alias("bowled"), (-value).alias("bowling")),
    )
    return (
        valued.select(F.inline(parts))
        .groupBy("player")
        .agg(
            F.sum("faced").alias("balls_faced"),
            F.sum("batting").alias("batting_value"),
            F.sum("bowled").alias("balls_bowled"),
            F.sum("bowling").alias("bowling_value"),
        )
        .withColumn("total_value", F.col("batting_value") + F.col("bowling_value"))
    )
