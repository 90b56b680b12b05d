"""Match values that were lost or overwritten, worked out from the balls of the match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.cleaning import CLEAN_BALL_TABLE_SQL, CLEAN_MATCH_TABLE_SQL, TOSS_DECISIONS
from crease.sources.tables import MATCH_COLUMNS

REPAIRED = ("team1", "team2", "toss_decision", "winner")


def repair_matches(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Cleaned ``matches`` with team names, toss decisions and winners restored, and the number ``repaired``.

    The balls tell which two sides played and which of them batted first. A match is left as it is
    unless they are clear: exactly two sides, at least one of them named in the match, and one side
    batting in the first innings. Then

    * a team column that names neither side takes the missing one;
    * a lost toss decision is ``bat`` if the toss winner batted first, else ``field``;
    * a lost winner is the side that batted first after a win by runs, the other after a win by wickets.

    The balls are reduced to the line-ups of each innings, and these to one row per match, before the join.
    """
    sides = F.array_sort(F.array_distinct(F.concat(F.collect_set("batting_team"), F.collect_set("bowling_team"))))
    opening = F.collect_set(F.when(F.col("inning") == 1, F.col("batting_team")))
    lineups = balls.select("match_id", "inning", "batting_team", "bowling_team").distinct()
    played = lineups.groupBy(F.col("match_id").alias("id")).agg(sides.alias("sides"), opening.alias("opening"))
    played = played.where((F.size("sides") == 2) & (F.size("opening") == 1))
    played = played.select("id", "sides", F.get("opening", F.lit(0)).alias("first_side"))

    def plays(column: str) -> Column:
        return F.coalesce(F.array_contains("sides", F.col(column)), F.lit(False))

    def other(column: str) -> Column:
        return F.get(F.array_remove("sides", F.col(column)), F.lit(0))

    joined = matches.join(played, "id", "left").withColumn("clear", F.col("sides").isNotNull() & (plays("team1") | plays("team2")))
    no_decision = F.col("toss_decision").isNull() | ~F.col("toss_decision").isin(*TOSS_DECISIONS)
    no_winner = F.col("winner").isNull() | F.col("winner").isin(*TOSS_DECISIONS)
    of_result = F.when(F.col("result") == "runs", F.col("first_side")).when(F.col("result") == "wickets", other("first_side"))
    restored = {
        "team1": F.when(~plays("team1"), other("team2")),
        "team2": F.when(~plays("team2"), other("team1")),
        "toss_decision": F.when(no_decision & plays("toss_winner"), F.when(F.col("toss_winner") == F.col("first_side"), "bat").otherwise("field")),
        "winner": F.when(no_winner, of_result),
    }
    found = joined.withColumns({f"new_{c}": F.when(F.col("clear"), value) for c, value in restored.items()})
    changed = sum((F.col(f"new_{c}").isNotNull().cast("int") for c in REPAIRED), F.lit(0))
    columns = [F.coalesce(f"new_{c}", c).alias(c) if c in REPAIRED else F.col(c) for c in MATCH_COLUMNS]
    return found.select(*columns, changed.alias("repaired"))


REPAIRED_MATCH_TABLE_SQL = f"""
WITH m AS ({CLEAN_MATCH_TABLE_SQL}), b AS ({CLEAN_BALL_TABLE_SQL}),
names AS (
  SELECT match_id, batting_team AS side FROM b WHERE batting_team IS NOT NULL
  UNION SELECT match_id, bowling_team FROM b WHERE bowling_team IS NOT NULL
), openers AS (
  SELECT match_id, MIN(batting_team) AS opener FROM b WHERE inning = 1
  GROUP BY match_id HAVING COUNT(DISTINCT batting_team) = 1
), clear AS (
  SELECT n.match_id, MIN(side) AS a, MAX(side) AS z, ANY_VALUE(opener) AS opener
  FROM names n JOIN openers o ON n.match_id = o.match_id
  GROUP BY n.match_id HAVING COUNT(*) = 2
), j AS (
  SELECT m.*, a, z, opener, CASE WHEN opener = a THEN z ELSE a END AS chaser,
         coalesce(team1 IN (a, z), false) AS one, coalesce(team2 IN (a, z), false) AS two
  FROM m LEFT JOIN clear ON clear.match_id = m.id
), r AS (
  SELECT *,
    CASE WHEN two AND NOT one THEN CASE WHEN team2 = a THEN z ELSE a END END AS t1,
    CASE WHEN one AND NOT two THEN CASE WHEN team1 = a THEN z ELSE a END END AS t2,
    CASE WHEN (one OR two) AND coalesce(toss_decision NOT IN ('bat', 'field'), true) AND toss_winner IN (a, z)
         THEN CASE WHEN toss_winner = opener THEN 'bat' ELSE 'field' END END AS t3,
    CASE WHEN (one OR two) AND coalesce(winner IN ('bat', 'field'), true)
         THEN CASE result WHEN 'runs' THEN opener WHEN 'wickets' THEN chaser END END AS t4
  FROM j
)
SELECT {', '.join({'team1': 'coalesce(t1, team1) AS team1', 'team2': 'coalesce(t2, team2) AS team2',
                   'toss_decision': 'coalesce(t3, toss_decision) AS toss_decision',
                   'winner': 'coalesce(t4, winner) AS winner'}.get(c, c) for c in MATCH_COLUMNS)},
       CAST((t1 IS NOT NULL)::INT + (t2 IS NOT NULL)::INT + (t3 IS NOT NULL)::INT + (t4 IS NOT NULL)::INT AS INTEGER) AS repaired
FROM r
"""
