"""Publish every parameter-free report over the stored tables, each to its own folder.

Many reports start from the same sums over all balls. These sums are kept for the length of the run:
Spark finds them in the plans of the reports, which then don't read the balls again. They have one row
per player, per bowler and phase, or per match, and are worked out anew where an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from crease.operators.totals import batting_totals, per_match_scoring
from crease.plans import batting, bowling, scoring, teams

# Reports that are worked out side by side, so that the last tasks of one leave no executor idle.
AT_ONCE = 4

# The reports that take no parameter beyond their defaults, by published name.
REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "team_wins": lambda m, d: teams.team_wins(m),
    "team_matches_played": lambda m, d: teams.team_matches_played(m),
    "toss_impact": lambda m, d: teams.toss_impact(m),
    "top_run_scorers": lambda m, d: batting.top_run_scorers(d),
    "top_wicket_takers": lambda m, d: bowling.top_wicket_takers(d),
    "season_match_counts": lambda m, d: scoring.season_match_counts(m),
    "batter_profiles": lambda m, d: batting.batter_profiles(d),
    "bowler_phase_economy": lambda m, d: bowling.bowler_phase_economy(d),
    "city_scoring": lambda m, d: scoring.city_scoring(m, d),
    "season_scoring_trend": lambda m, d: scoring.season_scoring_trend(m, d),
    "batter_performance_index": lambda m, d: batting.batter_performance_index(d),
    "team_momentum": lambda m, d: teams.team_momentum(m),
    "bowler_phase_effectiveness": lambda m, d: bowling.bowler_phase_effectiveness(d),
    "batting_partnerships": lambda m, d: batting.batting_partnerships(d),
    "dismissal_patterns": lambda m, d: batting.dismissal_patterns(d),
    "season_summary": lambda m, d: scoring.season_summary(m, d),
    "team_performance": lambda m, d: teams.team_performance(m),
}


def shared_totals(deliveries: DataFrame) -> list[DataFrame]:
    """The sums over all balls that more than one report starts from."""
    return [batting_totals(deliveries), bowling.phase_totals(deliveries), per_match_scoring(deliveries)]


def publish_reports(spark: SparkSession, matches: DataFrame, deliveries: DataFrame, folder: str) -> DataFrame:
    """Write each report to ``<folder>/<report>`` and list them; ``folder`` must be new.

    Returns one row per report: its name, the number of rows written and the folder. The row
    count is read back from the written files, so it is what a reader of the folder will see.
    """

    def publish(name: str) -> tuple[str, int, str]:
        target = f"{folder.rstrip('/')}/{name}"
        REPORTS[name](matches, deliveries).write.parquet(target)
        return name, spark.read.parquet(target).count(), target

    totals = [total.persist() for total in shared_totals(deliveries)]
    try:
        with ThreadPoolExecutor(AT_ONCE) as pool:
            published = list(pool.map(inheritable_thread_target(spark)(publish), REPORTS))
    finally:
        for total in totals:
            total.unpersist()
    return spark.createDataFrame(published, "report string, rows bigint, folder string")
