"""SQL access to the reports: two views and three table functions in the session catalog.

After ``register_report_views`` a SQL user can write::

    SELECT * FROM season_summary ORDER BY season;
    SELECT * FROM team_performance ORDER BY season, win_percentage DESC;
    SELECT * FROM head_to_head(p_batter => 'A Batter', p_bowler => 'A Bowler');
    SELECT * FROM player_batting_profile(p_player => 'A Batter');
    SELECT * FROM player_bowling_profile(p_player => 'A Bowler');

The views are the DataFrame reports, registered unmaterialised. Within a head-to-head call
every row's batter is the given one, so a dismissal of ``player_dismissed = batter`` is a
dismissal of the given batter. The functions are SQL table
functions whose arguments are bound as values at call time; nothing is spliced into SQL text.
Parameter names carry a ``p_`` prefix so that no column of the same name hides them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.plans.scoring import season_summary
from crease.plans.teams import team_performance

# Name of the temporary view of the ball table that the table functions read.
DELIVERIES_VIEW = "crease_report_deliveries"


def _r2(numerator: str, denominator: str, times: int = 1) -> str:
    """Spark SQL for the exact two-place ratio (decimal division, HALF_UP rounding, DOUBLE out)."""
    scaled = f"CAST({numerator} AS DECIMAL(20,0))" + (f" * {times}" if times != 1 else "")
    return f"CAST(round(try_divide({scaled}, CAST({denominator} AS DECIMAL(20,0))), 2) AS DOUBLE)"


_CREDITED = (
    "is_wicket = 1 AND dismissal_kind IS NOT NULL"
    " AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field')"
)

HEAD_TO_HEAD_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION head_to_head(p_batter STRING, p_bowler STRING)
RETURNS TABLE (batter STRING, bowler STRING, balls_faced BIGINT, runs_scored BIGINT, fours BIGINT,
               sixes BIGINT, dismissals BIGINT, strike_rate DOUBLE, batting_avg DOUBLE)
RETURN
  SELECT batter, bowler, balls_faced, runs_scored, fours, sixes, dismissals,
         {_r2('runs_scored', 'balls_faced', 100)} AS strike_rate, {_r2('runs_scored', 'dismissals')} AS batting_avg
  FROM (SELECT batter, bowler, count(1) AS balls_faced, CAST(sum(batsman_runs) AS BIGINT) AS runs_scored,
               count_if(batsman_runs = 4) AS fours, count_if(batsman_runs = 6) AS sixes,
               count_if(coalesce(player_dismissed = batter, false)) AS dismissals
        FROM {DELIVERIES_VIEW}
        WHERE batter = p_batter AND bowler = p_bowler
        GROUP BY batter, bowler)
"""

PLAYER_BATTING_PROFILE_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION player_batting_profile(p_player STRING)
RETURNS TABLE (stat_type STRING, player_name STRING, matches BIGINT, total_runs BIGINT, strike_rate DOUBLE,
               fours BIGINT, sixes BIGINT)
RETURN
  SELECT 'BATTING' AS stat_type, batter AS player_name, count(DISTINCT match_id) AS matches,
         CAST(sum(batsman_runs) AS BIGINT) AS total_runs, {_r2('sum(batsman_runs)', 'count(1)', 100)} AS strike_rate,
         count_if(batsman_runs = 4) AS fours, count_if(batsman_runs = 6) AS sixes
  FROM {DELIVERIES_VIEW} WHERE batter = p_player GROUP BY batter
"""

PLAYER_BOWLING_PROFILE_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION player_bowling_profile(p_player STRING)
RETURNS TABLE (stat_type STRING, player_name STRING, matches BIGINT, balls_bowled BIGINT, runs_conceded BIGINT,
               wickets BIGINT, economy DOUBLE)
RETURN
  SELECT 'BOWLING' AS stat_type, bowler AS player_name, count(DISTINCT match_id) AS matches,
         count(1) AS balls_bowled, CAST(sum(total_runs) AS BIGINT) AS runs_conceded,
         count_if(coalesce({_CREDITED}, false)) AS wickets, {_r2('sum(total_runs)', 'count(1)', 6)} AS economy
  FROM {DELIVERIES_VIEW} WHERE bowler = p_player GROUP BY bowler
"""

VIEWS = ("season_summary", "team_performance")
FUNCTIONS = ("head_to_head", "player_batting_profile", "player_bowling_profile")


def register_report_views(spark: SparkSession, matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Register the views and table functions; return one row per registered object.

    The functions read the ball table through a temporary view whose name is the library's own, so
    that a user's table ``deliveries`` stays visible.
    """
    season_summary(matches, deliveries).createOrReplaceTempView("season_summary")
    team_performance(matches).createOrReplaceTempView("team_performance")
    deliveries.createOrReplaceTempView(DELIVERIES_VIEW)
    for statement in (HEAD_TO_HEAD_FUNCTION, PLAYER_BATTING_PROFILE_FUNCTION, PLAYER_BOWLING_PROFILE_FUNCTION):
        spark.sql(statement)
    registered = [(name, "view") for name in VIEWS if spark.catalog.tableExists(name)]
    registered += [(name, "function") for name in FUNCTIONS if spark.catalog.functionExists(name)]
    return spark.createDataFrame(registered, "object_name string, object_kind string")
