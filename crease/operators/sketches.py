"""Approximate aggregates with mergeable sketches.

Distinct counts reduce the balls to the distinct players of each match before these meet the match
table, and then build one HyperLogLog sketch per season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets gives a relative standard error of about 0.8%.
HLL_LG_K = 14

# Rank accuracy of the quantile sketch: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def match_seasons(matches: DataFrame) -> DataFrame:
    """Distinct (id, season) pairs: a reloaded match contributes each of its seasons once."""
    return matches.select(F.col("id").alias("match_id"), "season").distinct()


def approx_batters_per_season(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Approximate distinct batters and bowlers per season."""
    pairs = deliveries.select("match_id", "batter", "bowler").distinct()
    return (
        pairs.join(match_seasons(matches), "match_id")
        .groupBy("season")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("batter", HLL_LG_K)).alias("batters"),
            F.hll_sketch_estimate(F.hll_sketch_agg("bowler", HLL_LG_K)).alias("bowlers"),
        )
    )


def approx_innings_total_quantiles(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of first and second innings totals per season."""
    innings = (
        deliveries.filter(F.col("inning").isin(1, 2))
        .groupBy("match_id", "inning")
        .agg(F.sum("total_runs").cast("bigint").alias("total"))
    )
    quantiles = F.percentile_approx("total", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        innings.join(match_seasons(matches), "match_id")
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("innings"), quantiles.alias("q"))
        .select(
            "season",
            "innings",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
        )
    )


def approx_top_batters_by_balls(deliveries: DataFrame, share: float = 0.01) -> DataFrame:
    """Batters who face at least ``share`` of all balls, with their ball counts.

    Counting per batter is an aggregate that Spark combines in each task before the shuffle, so
    its cost is one row per (task, batter) and the counts come out exact, which is tighter than
    a frequency sketch would give at the same cost. The total is a scalar subquery.
    """
    total = deliveries.select(F.count(F.lit(1))).scalar()
    return (
        deliveries.groupBy("batter")
        .agg(F.count(F.lit(1)).alias("balls"))
        .filter(F.col("balls") >= F.lit(share) * total)
    )
