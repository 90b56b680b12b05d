"""The cleaned ball table and the phase reports, against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter

from crease import jobs
from crease.operators.cleaning import clean_ball_table
from crease.sources.tables import BALL_KEY, read_aliases, read_deliveries


def test_each_ball_once_and_cleaning_is_final(spark, data_dir, out_dir):
    location = str(data_dir / "odd")
    raw = read_deliveries(spark, location)
    cleaned = jobs.clean_ball_table(spark, location, out_dir)
    assert cleaned.columns == raw.columns
    assert cleaned.count() == raw.select(*BALL_KEY).distinct().count()
    assert clean_ball_table(cleaned.unionByName(cleaned), read_aliases(spark, location)).exceptAll(cleaned).isEmpty()


def test_phase_reports(spark, data_dir, out_dir):
    location = str(data_dir / "sf0.001")
    balls = jobs.clean_ball_table(spark, location, out_dir).collect()
    faced = Counter(b.batter for b in balls if 16 <= b.over_number <= 20)
    rows = jobs.batter_vs_phase_strike_rate(spark, location).where("game_phase = 'Death Overs'").collect()
    assert {r.batter: r.balls_faced for r in rows} == faced
    bowled = Counter(b.bowler for b in balls if 16 <= b.over_number <= 20)
    ranked = jobs.death_over_specialists(spark, location).collect()
    assert {r.bowler: r.balls for r in ranked} == {b: n for b, n in bowled.items() if n >= 60}
    keys = [(r.economy, -r.dot_ball_pct) for r in ranked]
    assert [r.death_rank for r in ranked] == [1 + sum(k < own for k in keys) for own in keys]
