"""Fitted figures against their definitions. Teams and players are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np

import builders
from crease import jobs
from crease.plans import models


def test_strengths_make_chances_add_up_to_wins(spark):
    rng = random.Random(1)
    teams = ["T1", "T2", "T3", "T4", "T5", "Ünited"]
    rows = []
    for n in range(200):
        one, two = rng.sample(teams[: 5 if n % 2 else 6], 2)
        rows.append({"id": n, "season": str(2020 + n % 2), "team1": one, "team2": two, "winner": rng.choice([one, one, two])})
    odd = [{"team1": "T1", "team2": "T1", "winner": "T1"}, {"team1": None, "winner": "B"}, {"team1": "NA", "winner": "NA"}, {"winner": None}, {"season": None}]
    rated = models.team_strength(builders.matches(spark, *rows, *odd)).collect()
    strength = {(r.season, r.team): r.strength for r in rated}
    assert {(r.season, r.team) for r in rated if r.season is None} == {(None, "A"), (None, "B")}
    assert len(strength) == len(rated) == 5 + 6 + 2
    for r in rated:
        played = [m for m in [*rows, {"season": None, "team1": "A", "team2": "B", "winner": "A"}] if m["season"] == r.season and r.team in (m["team1"], m["team2"])]
        assert (r.matches, r.wins) == (len(played), sum(m["winner"] == r.team for m in played))
        chances = 2 * r.strength / (r.strength + 1)
        for match in played:
            other = match["team2"] if match["team1"] == r.team else match["team1"]
            chances += r.strength / (r.strength + strength[r.season, other])
        assert math.isclose(chances, r.wins + 1, rel_tol=1e-9)


def test_pooled_chances_are_the_closest_falling_ones():
    rng = np.random.default_rng(2)
    for size in (1, 2, 5, 30):
        values, weights = rng.random(size), rng.integers(1, 9, size)
        # The closest falling values, by their known formula over all runs of neighbours.
        means = {(a, b): np.average(values[a : b + 1], weights=weights[a : b + 1]) for a in range(size) for b in range(a, size)}
        want = [min(max(means[a, b] for b in range(i, size)) for a in range(i + 1)) for i in range(size)]
        assert np.allclose(models.falling_means(values, weights), want)


def test_chances_by_plain_python(spark, data_dir):
    location = str(data_dir / "sf0.001")
    matches = {m.id: m for m in jobs.clean_match_table(spark, location).collect()}
    balls = jobs.clean_ball_table(spark, location).orderBy("match_id", "inning", "over_number", "ball").collect()
    totals, states = {}, {}
    for ball in balls:
        totals[ball.match_id, ball.inning] = totals.get((ball.match_id, ball.inning), 0) + ball.total_runs
    bowled = wickets = scored = match = 0
    for ball in (b for b in balls if b.inning == 2):
        if ball.match_id != match:
            match, bowled, wickets, scored = ball.match_id, 0, 0, 0
        first, second, played = totals.get((match, 1)), totals[match, 2], matches.get(match)
        if first is not None and played and played.result != "no result" and played.method != "D/L" and first + 1 > scored:
            state = states.setdefault((bowled, wickets, first + 1 - scored), [0, 0])
            state[0] += 1
            state[1] += second > first
        bowled += ball.extras_type not in ("wides", "noballs")
        wickets += ball.is_wicket == 1
        scored += ball.total_runs
    found = jobs.chase_win_chance(spark, location).collect()
    assert {(r.balls_bowled, r.wickets, r.runs_needed): [r.balls, r.won] for r in found} == states
    last = {}
    for r in sorted(found):
        assert 0 <= r.chance <= last.get((r.balls_bowled, r.wickets), 1)
        last[r.balls_bowled, r.wickets] = r.chance


def test_ranges_hold_the_percentiles_of_all_draws(spark):
    # Two matches, 10 runs and 30 runs with one out each: the average of a draw is 10, 20 or 30.
    low, high = models.drawn_range(np.array([10, 30]), np.array([1, 1]), np.array([1, 1]), seed=1)
    assert (low, high) == (10, 30)
    assert models.drawn_range(np.array([10, 30]), np.array([0, 1]), np.array([1, 1]), seed=1) == (30, None)

    rng = random.Random(7)
    scores = [(rng.randint(0, 80), rng.random() < 0.8) for _ in range(40)]
    rows = [
        {"match_id": n, "batsman_runs": runs, "is_wicket": int(out), "player_dismissed": "A" if out else "NA"}
        for n, (runs, out) in enumerate(scores)
    ] + [{"match_id": n, "batter": "B"} for n in range(19)]
    frame = builders.deliveries(spark, *rows)
    (row,) = models.batting_average_ranges(frame).collect()
    assert row == models.batting_average_ranges(frame.repartition(5)).first()
    assert (row.matches, row.runs, row.outs) == (40, sum(r for r, _ in scores), sum(o for _, o in scores))
    draws = []
    for _ in range(20_000):
        drawn = rng.choices(scores, k=40)
        draws.append(sum(r for r, _ in drawn) / max(sum(o for _, o in drawn), 1))
    assert 0.03 < np.mean(np.array(draws) <= row.avg_low) < 0.07 and 0.93 < np.mean(np.array(draws) <= row.avg_high) < 0.97
