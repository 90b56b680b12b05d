"""Team form, computed in range blocks, against a plain per-team-season loop in Python.

The tables are made up for the test: one team-season far larger than a block, same-day
matches, a NULL team, copies that differ only in the winner, and one match loaded thousands of
times, so the carries between blocks and the chunked copies are all exercised.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from builders import matches
from crease.operators import appearances, team_form
from crease.operators.appearances import COPY_CHUNK
from crease.plans import teams


def _rows():
    rng = random.Random(7)
    rows = []
    day = dt.date(2020, 4, 1)
    for i in range(400):
        day += dt.timedelta(days=rng.choice([0, 0, 1, 2]))
        rival = rng.choice(["B", "C", None])
        winner = rng.choice(["A", rival, None, "NA"])
        rows.append({"id": i, "date": day, "team1": "A", "team2": rival, "winner": winner})
    # copies of one match that differ only in the winner
    rows += [{"id": 1000, "date": day, "team1": "A", "team2": "B", "winner": w} for w in ("B", "C", None, "A")]
    # one match loaded many times over
    rows += [{"id": 2000, "date": day, "team1": "A", "team2": "C", "winner": "A"}] * (2 * COPY_CHUNK + 5)
    rows += [{"id": 3000 + i, "season": "2021", "date": dt.date(2021, 4, 1), "team1": None, "team2": None, "winner": None} for i in range(6)]
    return rows


def _brute_force(rows):
    groups = defaultdict(list)
    for r in rows:
        season = r.get("season", "2020")
        for team in (r["team1"], r["team2"]):
            won = int(team is not None and team == r["winner"])
            groups[(team, season)].append((r["date"], r["id"], won, r["winner"]))
    out = []
    for (team, season), apps in groups.items():
        apps.sort(key=lambda a: (a[0], a[1], a[2], a[3] is not None, a[3] or ""))
        wins_by_date = Counter()
        for date, _, won, _ in apps:
            wins_by_date[date] += won
        for i, (date, match_id, won, winner) in enumerate(apps):
            last5 = sum(a[2] for a in apps[max(0, i - 4): i + 1])
            running = sum(w for d, w in wins_by_date.items() if d <= date)
            out.append((match_id, season, date, team, winner, won, last5, running))
    return out


def test_form_in_blocks_matches_a_plain_loop(spark):
    rows = _rows()
    got = team_form(matches(spark, *rows)).select(
        "match_id", "season", "date", "team", "winner", "won", "wins_last_5", "cumulative_wins"
    )
    assert Counter(tuple(r) for r in got.collect()) == Counter(_brute_force(rows))


def test_form_without_a_checkpoint_folder_matches_a_plain_loop(spark, monkeypatch):
    # without a checkpoint folder the blocks are read through one reused range exchange
    monkeypatch.setattr(appearances, "checkpointed", lambda df: df)
    rows = _rows()
    got = team_form(matches(spark, *rows)).select(
        "match_id", "season", "date", "team", "winner", "won", "wins_last_5", "cumulative_wins"
    )
    assert Counter(tuple(r) for r in got.collect()) == Counter(_brute_force(rows))


def test_momentum_from_weighted_runs_matches_a_plain_loop(spark):
    rows = _rows()
    want = defaultdict(lambda: [0, 0, 0, 0])
    for _, season, _, team, _, won, last5, _ in _brute_force(rows):
        acc = want[(team, season)]
        acc[0] += won
        acc[1] += 1
        acc[2] = max(acc[2], last5)
        acc[3] += int(last5 >= 4)
    got = teams.team_momentum(matches(spark, *rows)).select(
        "team", "season", "total_wins", "total_matches", "best_5match_run", "matches_in_top_form"
    )
    assert {(r[0], r[1]): list(r[2:]) for r in got.collect()} == dict(want)


def test_form_labels(spark):
    form = team_form(matches(spark, *_rows())).select("wins_last_5", "current_form").distinct()
    labels = {r["wins_last_5"]: r["current_form"] for r in form.collect()}
    assert labels[5] == labels[4] == "Excellent Form"
    assert labels[0] == "Poor Form"
    assert form.filter(F.col("wins_last_5") == 3).first()["current_form"] == "Good Form"
