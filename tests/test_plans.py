"""What reaches the scans: pushed filters, columns, and how often the balls are read."""

from __future__ import annotations

import re
from math import ceil

import pytest

from crease import jobs
from crease.operators.cleaning import clean_ball_table
from crease.plans import models, publish
from crease.sources import read_delimited, tables, versions
from crease.sources.tables import load_tables, read_aliases


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.top_wicket_takers, jobs.dismissal_patterns])
def test_wicket_filters_reach_the_scan(spark, data_dir, job):
    assert "EqualTo(is_wicket,1)" in _plan(job(spark, str(data_dir / "sf0.001")))


def test_batting_index_adds_up_the_balls_once(spark, data_dir):
    plan = _plan(jobs.batter_performance_index(spark, str(data_dir / "sf0.001")))
    assert "FileScan" not in plan and "Scan ExistingRDD" in plan


def test_published_reports_share_their_sums_over_the_balls(spark, data_dir):
    matches, balls = load_tables(spark, str(data_dir / "sf0.001"))
    totals = [total.persist() for total in publish.shared_totals(balls)]
    try:
        for name in ("top_run_scorers", "batter_profiles", "bowler_phase_economy", "bowler_phase_effectiveness", "season_summary", "city_scoring"):
            plan = _plan(publish.REPORTS[name](matches, balls))
            assert "InMemoryTableScan" in plan, name
    finally:
        for total in totals:
            total.unpersist()


def test_dashboard_reads_the_balls_once(spark, data_dir):
    plan = _plan(jobs.dashboard_cube(spark, str(data_dir / "sf0.001")))
    assert len(re.findall(r"FileScan parquet \[match_id", plan)) == 1


def test_bowling_figures_read_no_spare_columns(spark, data_dir):
    plan = _plan(jobs.bowler_match_figures(spark, str(data_dir / "sf0.001")))
    assert "fielder" not in plan and "batting_team" not in plan


def test_replaced_versions_are_not_read(spark, out_dir):
    table = f"{out_dir}/t"
    for digest in ("a", "b", "c"):
        parts = spark.createDataFrame([("p", digest)], "part string, digest string")
        versions.replace_parts(parts, lambda changed, d=digest: changed.selectExpr("part", f"'{d}' AS value"), table)
    current = versions.current_rows(spark, table)
    assert [r.value for r in current.collect()] == ["c"]
    assert re.search(r"PartitionFilters: \[[^\]]*version", _plan(current))


def test_files_with_other_column_orders_raise(spark, out_dir):
    # Made-up export files; the second has its columns swapped.
    spark.createDataFrame([("id|season\n1|2020",)], "t string").coalesce(1).write.text(f"{out_dir}/files")
    spark.createDataFrame([("season|id\n2021|2",)], "t string").coalesce(1).write.mode("append").text(f"{out_dir}/files")
    with pytest.raises(Exception, match="CSV header"):
        read_delimited(spark, f"{out_dir}/files").collect()


def _moves(df) -> list[str]:
    """The columns by which rows are moved between tasks, per shuffle."""
    return [re.sub(r"#\d+L?", "", by) for by in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", _plan(df))]


@pytest.mark.parametrize(
    "job",
    [
        jobs.player_run_values,
        jobs.player_team_history,
        jobs.wicket_partnerships,
        jobs.team_strength,
        jobs.best_bowling_figures,
        jobs.chase_win_chance,
        jobs.bowler_match_figures,
        jobs.batter_vs_phase_strike_rate,
        jobs.duplicate_ball_rows,
        jobs.batting_average_ranges,
        jobs.dashboard_cube,
    ],
)
def test_balls_are_moved_by_match_only(spark, data_dir, job):
    moves = _moves(job(spark, str(data_dir / "sf0.001")))
    assert "match_id" in moves
    assert not any("match_id, inning" in by or by in ("match_id, bowler", "batter, match_id") for by in moves)


def test_run_values_leave_the_balls_in_place(spark, data_dir):
    plan = _plan(jobs.player_run_values(spark, str(data_dir / "sf0.001")))
    assert "SortMergeJoin [season" not in plan


def test_balls_are_cleaned_without_regular_expressions(spark, data_dir):
    plan = _plan(jobs.team_strength(spark, str(data_dir / "sf0.001")))
    assert "regexp_replace" not in plan


def test_death_overs_are_filtered_in_the_scan(spark, data_dir):
    plan = _plan(jobs.death_over_specialists(spark, str(data_dir / "sf0.001")))
    assert "GreaterThanOrEqual(over_number,16)" in plan


def test_added_balls_are_cleaned_with_one_shuffle(spark, data_dir):
    location = str(data_dir / "sf0.001")
    balls = load_tables(spark, location)[1]
    assert _moves(clean_ball_table(balls.unionByName(balls), read_aliases(spark, location))) == ["match_id"]


def test_innings_of_cleaned_balls_need_no_further_shuffle(spark, data_dir):
    location = str(data_dir / "sf0.001")
    cleaned = clean_ball_table(load_tables(spark, location)[1], read_aliases(spark, location))
    assert _moves(cleaned.groupBy("match_id", "inning").count()) == ["match_id"]


def test_chases_are_followed_where_the_match_stands(spark, data_dir):
    location = str(data_dir / "sf0.001")
    cleaned = clean_ball_table(load_tables(spark, location)[1], read_aliases(spark, location))
    assert _moves(models.chase_positions(cleaned)) == ["match_id"]


def test_balls_are_sorted_once_for_cleaning(spark, data_dir):
    location = str(data_dir / "sf0.001")
    plan = _plan(clean_ball_table(load_tables(spark, location)[1], read_aliases(spark, location)))
    assert plan.count("- Sort [") == 1


def test_shares_of_matches_are_not_merged(spark, data_dir):
    figures = jobs.bowler_match_figures(spark, str(data_dir / "sf0.001"))
    assert figures.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize(
    "job",
    [
        jobs.player_team_history,
        jobs.death_over_specialists,
        jobs.chase_win_chance,
        jobs.dashboard_cube,
        jobs.batting_average_ranges,
        jobs.batter_vs_phase_strike_rate,
        jobs.bowler_match_figures,
    ],
)
def test_more_balls_are_shared_by_more_tasks(spark, data_dir, monkeypatch, job):
    monkeypatch.setattr(tables, "BALLS_PER_TASK", 100)
    location = str(data_dir / "sf0.001")
    shares = ceil(load_tables(spark, location)[1].count() / 100)
    assert shares > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert re.search(rf"Exchange hashpartitioning\(match_id#\d+L, {shares}\)", _plan(job(spark, location)))


def test_more_cleaned_balls_are_stored_by_more_tasks(spark, data_dir, out_dir, monkeypatch):
    monkeypatch.setattr(tables, "BALLS_PER_TASK", 100)
    stored = jobs.clean_ball_table(spark, str(data_dir / "sf0.001"), out_dir)
    assert len(stored.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_more_imported_balls_are_stored_by_more_tasks(spark, data_dir, out_dir, monkeypatch):
    monkeypatch.setattr(tables, "BALLS_PER_TASK", 100)
    folder = jobs.import_tables(spark, str(data_dir / "sf0.001"), out_dir)
    stored = load_tables(spark, folder)[1]
    assert len(stored.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def _shares(plan: str) -> set[int]:
    """The numbers of partitions that balls are moved to by match."""
    return {int(n) for n in re.findall(r"Exchange hashpartitioning\(match_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)}


def test_imported_balls_are_moved_without_sorting_them_first(spark, data_dir, out_dir, monkeypatch):
    monkeypatch.setattr(tables, "BALLS_PER_TASK", 10)
    stored, write = [], jobs.write_tables
    monkeypatch.setattr(jobs, "write_tables", lambda matches, balls, folder: (stored.append(_plan(balls)), write(matches, balls, folder)))
    jobs.import_to_season_report(spark, str(data_dir / "sf0.001"), out_dir)
    assert [_shares(plan) for plan in stored] == [{200}]


def test_cleaned_balls_are_moved_without_sorting_them_first(spark, data_dir, out_dir, monkeypatch):
    monkeypatch.setattr(tables, "BALLS_PER_TASK", 10)
    stored, write = [], jobs.write_table
    monkeypatch.setattr(jobs, "write_table", lambda balls, target: (stored.append(_plan(balls)), write(balls, target)))
    jobs.clean_ball_table(spark, str(data_dir / "sf0.001"), out_dir)
    assert [_shares(plan) for plan in stored] == [{200}]


@pytest.mark.parametrize(
    "job",
    [
        jobs.chase_win_chance,
        jobs.dashboard_cube,
        jobs.batting_average_ranges,
        jobs.bowler_match_figures,
        jobs.batter_vs_phase_strike_rate,
    ],
)
def test_balls_of_reports_are_moved_without_sorting_them_first(spark, data_dir, monkeypatch, job):
    monkeypatch.setattr(tables, "BALLS_PER_TASK", 10)
    assert _shares(_plan(job(spark, str(data_dir / "sf0.001")))) == {200}


@pytest.fixture()
def many_partitions(spark):
    """The session asks for more partitions than rows are written to without a sort."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "600")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("job", [jobs.batter_vs_phase_strike_rate, jobs.bowler_match_figures, jobs.chase_win_chance, jobs.dashboard_cube, jobs.batting_average_ranges])
def test_balls_are_moved_unsorted_in_sessions_with_many_partitions(spark, data_dir, many_partitions, job):
    assert _shares(_plan(job(spark, str(data_dir / "sf0.001")))) == {200}


def test_cleaned_balls_are_moved_unsorted_in_sessions_with_many_partitions(spark, data_dir, out_dir, many_partitions, monkeypatch):
    stored, write = [], jobs.write_table
    monkeypatch.setattr(jobs, "write_table", lambda balls, target: (stored.append(_plan(balls)), write(balls, target)))
    jobs.clean_ball_table(spark, str(data_dir / "sf0.001"), out_dir)
    assert [_shares(plan) for plan in stored] == [{200}]
