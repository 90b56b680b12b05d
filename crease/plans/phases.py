"""Batters and bowlers by game phase, over the cleaned ball table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import r2
from crease.functions.cricket import game_phase, out_on_strike


def batter_phase_rates(balls: DataFrame) -> DataFrame:
    """Strike rate and dismissal rate (both per hundred balls) of every batter in every phase they faced."""
    return (
        balls.withColumn("game_phase", game_phase())
        .filter(F.col("game_phase").isNotNull())
        .groupBy("batter", "game_phase")
        .agg(
            F.count(F.lit(1)).alias("balls_faced"),
            F.sum("batsman_runs").cast("bigint").alias("runs"),
            F.count_if(out_on_strike()).alias("dismissals"),
        )
        .withColumn("strike_rate", r2("runs", "balls_faced", 100))
        .withColumn("dismissal_rate", r2("dismissals", "balls_faced", 100))
    )


def death_over_specialists(balls: DataFrame, min_balls: int = 60) -> DataFrame:
    """Bowlers with at least ``min_balls`` in overs 16 to 20, by economy and then share of dot balls.

    The ranking window runs over one row per listed bowler.
    """
    figures = (
        balls.filter(F.col("over_number").between(16, 20))
        .groupBy("bowler")
        .agg(
            F.count(F.lit(1)).alias("balls"),
            F.sum("total_runs").cast("bigint").alias("runs_conceded"),
            F.count_if(F.col("total_runs") == 0).alias("dot_balls"),
        )
        .filter(F.col("balls") >= min_balls)
        .withColumn("economy", r2("runs_conceded", "balls", 6))
        .withColumn("dot_ball_pct", r2("dot_balls", "balls", 100))
    )
    rank = F.rank().over(Window.orderBy(F.asc("economy"), F.desc("dot_ball_pct"))).alias("death_rank")
    return figures.select(rank, "*").orderBy("death_rank")
