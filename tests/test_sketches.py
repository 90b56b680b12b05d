"""Approximate aggregates against exact brute-force answers computed by DuckDB."""

from __future__ import annotations

import pytest

from builders import deliveries, matches
from compare import duckdb_rows
from crease.operators import sketches
from crease.sources import read_deliveries, read_matches

EXACT_DISTINCT = """
SELECT season, COUNT(DISTINCT d.batter) AS batters, COUNT(DISTINCT d.bowler) AS bowlers
FROM matches m JOIN deliveries d ON m.id = d.match_id
GROUP BY season
"""

INNINGS_TOTALS = """
WITH innings AS (
  SELECT match_id, inning, SUM(total_runs) AS total FROM deliveries WHERE inning IN (1, 2)
  GROUP BY match_id, inning
), seasons AS (SELECT DISTINCT id, season FROM matches)
SELECT season, total FROM innings JOIN seasons ON seasons.id = innings.match_id
"""

BALLS_PER_BATTER = "SELECT batter, COUNT(*) AS balls FROM deliveries GROUP BY batter"


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return data_dir / request.param


def test_distinct_batters_within_five_percent(spark, folder):
    got = {
        r["season"]: (r["batters"], r["bowlers"])
        for r in sketches.approx_batters_per_season(
            read_matches(spark, str(folder)), read_deliveries(spark, str(folder))
        ).collect()
    }
    _, exact = duckdb_rows(folder, EXACT_DISTINCT)
    assert set(got) == {season for season, _, _ in exact}
    for season, batters, bowlers in exact:
        assert abs(got[season][0] - batters) <= 0.05 * batters
        assert abs(got[season][1] - bowlers) <= 0.05 * bowlers


def _rank_band(totals: list[int], value: int) -> tuple[int, int]:
    """Ranks (0-based) that ``value`` occupies among the sorted totals."""
    below = sum(t < value for t in totals)
    equal = sum(t == value for t in totals)
    return below, below + equal - 1


def test_innings_quantiles_within_one_percent_of_rank(spark, folder):
    result = sketches.approx_innings_total_quantiles(
        read_matches(spark, str(folder)), read_deliveries(spark, str(folder))
    ).collect()
    _, rows = duckdb_rows(folder, INNINGS_TOTALS)
    per_season: dict[str, list[int]] = {}
    for season, total in rows:
        per_season.setdefault(season, []).append(total)
    assert {r["season"] for r in result} == set(per_season)
    for r in result:
        totals = sorted(per_season[r["season"]])
        n = len(totals)
        assert r["innings"] == n
        for q, column in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            low, high = _rank_band(totals, r[column])
            assert high >= q * n - 0.01 * n - 1 and low <= q * n + 0.01 * n, (r["season"], column)


def test_heavy_hitters_match_exact_counts(spark, folder):
    got = {
        r["batter"]: r["balls"]
        for r in sketches.approx_top_batters_by_balls(read_deliveries(spark, str(folder))).collect()
    }
    _, exact = duckdb_rows(folder, BALLS_PER_BATTER)
    n = sum(balls for _, balls in exact)
    for batter, balls in exact:
        if balls >= 0.01 * n:
            assert batter in got
        if batter in got:
            assert balls >= 0.009 * n
            assert abs(got[batter] - balls) <= 0.001 * n
    assert "ZQ Varnholt" in got


def test_sketches_on_hand_built_rows(spark):
    # one reloaded match with two seasons, a NULL batter, an innings 3 (super over) and an orphan ball
    m = matches(spark, {"id": 1, "season": "2020"}, {"id": 1, "season": "2020/21"}, {"id": 2, "season": "2021"})
    d = deliveries(
        spark,
        {"match_id": 1, "batter": "A", "bowler": "X", "batsman_runs": 4},
        {"match_id": 1, "batter": None, "bowler": "Y", "batsman_runs": 1},
        {"match_id": 1, "inning": 3, "batter": "C", "bowler": "Z", "batsman_runs": 6},
        {"match_id": 2, "batter": "A", "bowler": "X", "batsman_runs": 2},
        {"match_id": 9, "batter": "D", "bowler": "W", "batsman_runs": 3},
    )
    distinct = {r["season"]: (r["batters"], r["bowlers"]) for r in sketches.approx_batters_per_season(m, d).collect()}
    assert distinct == {"2020": (2, 3), "2020/21": (2, 3), "2021": (1, 1)}
    quantiles = {r["season"]: (r["innings"], r["p50"]) for r in sketches.approx_innings_total_quantiles(m, d).collect()}
    assert quantiles == {"2020": (1, 5), "2020/21": (1, 5), "2021": (1, 2)}
    heavy = {r["batter"]: r["balls"] for r in sketches.approx_top_batters_by_balls(d, share=0.3).collect()}
    assert heavy == {"A": 2}
