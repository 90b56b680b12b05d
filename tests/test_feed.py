"""The live feed streams: exactly once across restarts and arrivals in several parts."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from compare import assert_same_rows
from crease import jobs
from crease.sources.tables import FEED_SCHEMA, TEAM_ALIASES
from crease.streaming import feed


def _split_feed(spark, data_dir) -> tuple[Path, object, object]:
    """A location whose feed arrives in two parts; the other tables are linked copies."""
    source = data_dir / "sf0.001"
    location = Path(tempfile.mkdtemp(prefix="crease-feed-"))
    for name in ("matches", "deliveries", TEAM_ALIASES):
        shutil.copy(source / f"{name}.parquet", location / f"{name}.parquet")
    events = spark.read.parquet(str(source / "ball_feed.parquet"))
    cut = events.approxQuantile("event_id", [0.5], 0.0)[0]
    return location, events.filter(F.col("event_id") <= cut), events.filter(F.col("event_id") > cut)


def test_streams_converge_when_the_feed_arrives_in_parts(spark, data_dir, out_dir):
    location, first, second = _split_feed(spark, data_dir)
    first.write.parquet(str(location / "ball_feed.parquet"))
    jobs.live_innings_scores(spark, str(location), out=out_dir)
    jobs.live_ball_dedup(spark, str(location), out=out_dir)
    second.write.mode("append").parquet(str(location / "ball_feed.parquet"))
    scores = jobs.live_innings_scores(spark, str(location), out=out_dir)
    assert_same_rows(scores, location, feed.LIVE_INNINGS_SCORES_SQL)
    assert_same_rows(jobs.live_ball_dedup(spark, str(location), out=out_dir), location, feed.LIVE_BALL_DEDUP_SQL)


def test_rerun_counts_nothing_twice(spark, data_dir, out_dir):
    location = str(data_dir / "sf0.001")
    first = sorted(jobs.live_bowler_figures(spark, location, out=out_dir).collect())
    again = sorted(jobs.live_bowler_figures(spark, location, out=out_dir).collect())
    assert first == again
    windows = jobs.live_run_rate_windows(spark, location, out=out_dir).count()
    assert jobs.live_run_rate_windows(spark, location, out=out_dir).count() == windows
    assert_same_rows(
        jobs.live_run_rate_windows(spark, location, out=out_dir), data_dir / "sf0.001", feed.LIVE_RUN_RATE_WINDOWS_SQL
    )


def test_windows_are_complete_when_the_feed_arrives_in_parts(spark, data_dir, out_dir):
    location, first, second = _split_feed(spark, data_dir)
    first.write.parquet(str(location / "ball_feed.parquet"))
    assert_same_rows(jobs.live_run_rate_windows(spark, str(location), out=out_dir), location, feed.LIVE_RUN_RATE_WINDOWS_SQL)
    second.write.mode("append").parquet(str(location / "ball_feed.parquet"))
    assert_same_rows(jobs.live_run_rate_windows(spark, str(location), out=out_dir), location, feed.LIVE_RUN_RATE_WINDOWS_SQL)


def test_merge_rewrites_only_matches_with_new_events(spark, data_dir, out_dir):
    location, first, second = _split_feed(spark, data_dir)
    first.write.parquet(str(location / "ball_feed.parquet"))
    jobs.feed_merge_into_deliveries(spark, str(location), out=out_dir)
    one_match = second.filter(F.col("match_id") == second.agg(F.min("match_id")).first()[0])
    one_match.write.mode("append").parquet(str(location / "ball_feed.parquet"))
    merged = jobs.feed_merge_into_deliveries(spark, str(location), out=out_dir)
    assert_same_rows(merged, location, feed.FEED_MERGE_INTO_DELIVERIES_SQL)
    assert_same_rows(jobs.live_season_summary(spark, str(location), out=out_dir), location, feed.LIVE_SEASON_SUMMARY_SQL)
    stored = spark.read.parquet(f"{feed.feed_state(spark, str(location), out_dir)}/deliveries.parquet")
    written = stored.groupBy("version").agg(F.countDistinct("part").alias("n")).orderBy("version").collect()
    assert [r["n"] > 1 for r in written] == [True, False]


def test_a_compacted_log_gives_the_same_state(spark, data_dir, out_dir):
    location, first, second = _split_feed(spark, data_dir)
    first.write.parquet(str(location / "ball_feed.parquet"))
    jobs.live_innings_scores(spark, str(location), out=out_dir)
    log = f"{feed.feed_state(spark, str(location), out_dir)}/versions"
    feed.compact(spark, log, FEED_SCHEMA, feed.ball_versions_stream, after=0)
    second.write.mode("append").parquet(str(location / "ball_feed.parquet"))
    scores = jobs.live_innings_scores(spark, str(location), out=out_dir)
    assert spark.read.parquet(f"{log}/base").count() > 0
    assert_same_rows(scores, location, feed.LIVE_INNINGS_SCORES_SQL)
