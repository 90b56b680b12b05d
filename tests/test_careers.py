"""Run values and live chances against plain Python over the same balls."""

from __future__ import annotations

from collections import defaultdict

import pytest

from crease import jobs
from crease.streaming import feed

STATE = ("balls_bowled", "wickets", "runs_needed")


def _innings(balls):
    found = defaultdict(list)
    for ball in sorted(balls, key=lambda b: (b.match_id, b.inning, b.over_number, b.ball)):
        found[ball.match_id, ball.inning].append(ball)
    return found


def _legal(ball) -> bool:
    return ball.extras_type not in ("wides", "noballs")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_run_values(spark, data_dir, scale):
    location = str(data_dir / scale)
    seasons = {m.id: m.season for m in jobs.clean_match_table(spark, location).collect()}
    placed = []
    worth = defaultdict(list)
    for (match, inning), balls in _innings(jobs.clean_ball_table(spark, location).collect()).items():
        if inning > 2 or match not in seasons:
            continue
        legal = wickets = 0
        left = sum(b.total_runs for b in balls)
        states = []
        for ball in balls:
            states.append((seasons[match], inning, legal, wickets))
            worth[states[-1]].append(left)
            legal, wickets, left = legal + _legal(ball), wickets + (ball.is_wicket == 1), left - ball.total_runs
        placed += zip(balls, states, [*states[1:], None], strict=True)
    mean = {state: sum(v) / len(v) for state, v in worth.items()} | {None: 0}
    batting, bowling = defaultdict(float), defaultdict(float)
    for ball, state, following in placed:
        value = ball.total_runs + mean[following] - mean[state]
        batting[ball.batter] += value
        bowling[ball.bowler] -= value
    rows = jobs.player_run_values(spark, location).collect()
    assert {r.player for r in rows} == set(batting) | set(bowling)
    for r in rows:
        assert (r.batting_value, r.bowling_value) == pytest.approx((batting.get(r.player, 0), bowling.get(r.player, 0)), abs=1e-6)
    assert sum(r.total_value for r in rows) == pytest.approx(0, abs=1e-5)


def test_live_chances(spark, data_dir, out_dir):
    location = str(data_dir / "sf0.01")
    rows = {(r.match_id, r.over_number, r.ball): r for r in jobs.live_chase_chances(spark, location, out_dir).collect()}
    known = defaultdict(dict)
    for r in jobs.chase_win_chance(spark, location).collect():
        known[r.balls_bowled, r.wickets][r.runs_needed] = r.chance
    innings = _innings(feed.present_balls(spark, feed.feed_state(spark, location, out_dir)).collect())
    seen = 0
    for (match, inning), balls in innings.items():
        if inning != 2 or (match, 1) not in innings:
            continue
        bowled, wickets, needed = 0, 0, 1 + sum(b.total_runs for b in innings[match, 1])
        for ball in balls:
            if needed >= 1:
                row, options = rows[match, ball.over_number, ball.ball], known[bowled, wickets]
                nearest = min(options, key=lambda n: (abs(n - needed), n), default=None)
                assert tuple(row)[3:] == (bowled, wickets, needed, options.get(nearest))
                seen += 1
            bowled, wickets, needed = bowled + _legal(ball), wickets + (ball.is_wicket == 1), needed - ball.total_runs
    assert seen == len(rows) > 0
