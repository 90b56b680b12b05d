"""Figures that are fitted rather than counted: team strength, chances of a chase, ranges of averages.

Spark counts first. What is left per season, per stage of a chase or per batter is a short table,
however many balls there were, and a small numpy function finishes it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import legal_ball, out_on_strike, r2
from crease.operators.cleaning import GROUND_FRAGMENTS

NO_TEAM = ("", "bat", "field", "NA", *GROUND_FRAGMENTS)
# Draws behind each range. The share of draws below a bound is off by half a percent at most, as a rule.
DRAWS = 4_000
LOW, HIGH = 0.05, 0.95
# What a chase is known by.
STATE = ("balls_bowled", "wickets", "runs_needed")


def fit_strengths(winner: np.ndarray, loser: np.ndarray, times: np.ndarray, teams: int) -> np.ndarray:
    """The strengths at which every team's chances add up to its wins.

    Each team also has one win and one loss against a side of strength 1, so every strength is finite.
    Every step sets a team's strength from those of its opponents, which always leads to the solution.
    """
    wins = np.bincount(winner, times, teams) + 1
    strength = np.ones(teams)
    while True:
        shares = times / (strength[winner] + strength[loser])
        met = np.bincount(winner, shares, teams) + np.bincount(loser, shares, teams) + 2 / (strength + 1)
        before, strength = strength, wins / met
        if np.abs(np.log(strength / before)).max(initial=0) < 1e-13:
            return strength


def team_strength(matches: DataFrame) -> DataFrame:
    """Strength of every team in every season: A beats B with the chance A / (A + B).

    ``matches`` is the repaired match table. Only matches between two teams of which one won count.
    """
    teams = F.col("team1").isNotNull() & F.col("team2").isNotNull() & ~F.col("team1").isin(*NO_TEAM) & ~F.col("team2").isin(*NO_TEAM)
    won = teams & (F.col("team1") != F.col("team2")) & F.col("winner").isin(F.col("team1"), F.col("team2"))
    loser = F.when(F.col("winner") == F.col("team1"), F.col("team2")).otherwise(F.col("team1"))
    pairs = matches.where(won).groupBy("season", "winner", loser.alias("loser")).agg(F.count(F.lit(1)).alias("times"))

    def rate(season: pd.DataFrame) -> pd.DataFrame:
        season = season.sort_values(["winner", "loser"])
        names, places = np.unique(np.concatenate((season["winner"], season["loser"])).astype(str), return_inverse=True)
        winner, loser, times = places[: len(season)], places[len(season) :], season["times"].to_numpy()
        wins = np.bincount(winner, times, len(names)).astype(np.int64)
        played = wins + np.bincount(loser, times, len(names)).astype(np.int64)
        strength = fit_strengths(winner, loser, times, len(names))
        return pd.DataFrame({"season": season["season"].iloc[0], "team": names, "matches": played, "wins": wins, "strength": strength})

    return pairs.groupBy("season").applyInPandas(rate, "season string, team string, matches long, wins long, strength double")


def falling_means(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The values closest to ``values`` by weighted squares that never rise from one to the next."""
    blocks: list[list[float]] = []  # sum, weight, length
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value * weight, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] < blocks[-1][0] * blocks[-2][1]:
            total, weight, length = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + weight, blocks[-1][2] + length]
    return np.repeat([total / weight for total, weight, _ in blocks], [length for *_, length in blocks])


def chase_positions(balls: DataFrame) -> DataFrame:
    """Every ball of a chase with the state before it.

    ``match_id``, ``over_number`` and ``ball``; ``balls_bowled`` (legal ones), ``wickets`` and
    ``runs_needed`` just before the ball; ``target`` and ``reply``, the totals of both innings. Balls after
    the chase was won are left out, and so are matches without a first innings. ``balls`` has each ball once,
    and is gone through once: both totals are summed where the balls of the match stand together.
    """
    match = Window.partitionBy("match_id")
    earlier = Window.partitionBy("match_id", "inning").orderBy("over_number", "ball").rowsBetween(Window.unboundedPreceding, -1)

    def total(inning: int) -> Column:
        return F.sum(F.when(F.col("inning") == inning, F.col("total_runs"))).over(match)

    def before(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(earlier), F.lit(0))

    placed = balls.where(F.col("match_id").isNotNull() & F.col("inning").isin(1, 2)).select(
        "match_id",
        "inning",
        "over_number",
        "ball",
        before(legal_ball().cast("int")).cast("int").alias("balls_bowled"),
        before(F.when(F.col("is_wicket") == 1, 1).otherwise(0)).cast("int").alias("wickets"),
        before(F.col("total_runs")).alias("scored"),
        total(1).alias("target"),
        total(2).alias("reply"),
    )
    needed = (F.col("target") + 1 - F.col("scored")).cast("bigint")
    return placed.where("inning = 2 AND target IS NOT NULL").drop("inning").withColumn("runs_needed", needed).where("runs_needed >= 1")


def chase_states(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """The states of all finished chases, with the ``balls`` bowled there and those ``won`` in the end."""
    played = ~F.coalesce(F.col("result") == "no result", F.lit(False)) & ~F.coalesce(F.col("method") == "D/L", F.lit(False))
    finished = matches.where(played).select(F.col("id").alias("match_id"))
    return (
        chase_positions(balls)
        .join(finished, "match_id", "left_semi")
        .groupBy(*STATE)
        .agg(F.count(F.lit(1)).alias("balls"), F.count_if(F.col("reply") > F.col("target")).alias("won"))
    )


def chase_win_chance(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """The chance to win a chase from every state that occurred, pooled where few matches stood there.

    With equal balls bowled and wickets lost, the chance never rises with the runs still needed.
    ``matches`` and ``balls`` are the cleaned tables.
    """

    def pool(stage: pd.DataFrame) -> pd.DataFrame:
        stage = stage.sort_values(["wickets", "runs_needed"])
        parts = [falling_means((part["won"] / part["balls"]).to_numpy(), part["balls"].to_numpy()) for _, part in stage.groupby("wickets")]
        return stage.assign(chance=np.concatenate(parts))

    schema = "balls_bowled int, wickets int, runs_needed long, balls long, won long, chance double"
    return chase_states(matches, balls).groupBy("balls_bowled").applyInPandas(pool, schema)


def live_chase_chances(live_balls: DataFrame, chances: DataFrame) -> DataFrame:
    """The chance of every live chase before each of its balls, by the state nearest to it in ``chances``.

    Balls bowled and wickets must agree; of two states equally near in runs the one with fewer counts.
    Without such a state the chance is NULL. The search runs over distinct states, whose number is
    bounded however many balls there are.
    """
    positions = chase_positions(live_balls).select("match_id", "over_number", "ball", *STATE)
    known = F.when(F.col("chance").isNotNull(), F.struct("runs_needed", "chance"))
    states = positions.select(*STATE).distinct().join(chances.select(*STATE, "chance"), list(STATE), "full_outer")
    order = Window.partitionBy("balls_bowled", "wickets").orderBy("runs_needed")
    down = F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    up = F.first(known, ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sides = states.select(*STATE, down.alias("down"), up.alias("up"))
    needed = F.col("runs_needed")
    nearer = F.when(F.col("up").isNull() | (needed - F.col("down.runs_needed") <= F.col("up.runs_needed") - needed), F.col("down.chance"))
    nearest = sides.select(*STATE, F.coalesce(nearer, "up.chance").alias("chance"))
    return positions.join(nearest, list(STATE), "left").select("match_id", "over_number", "ball", *STATE, "chance")


def drawn_range(runs: np.ndarray, outs: np.ndarray, times: np.ndarray, seed: int, draws: int = DRAWS) -> tuple[float | None, float | None]:
    """The 5th and 95th percentile of runs per out over random draws of as many matches, with repetition."""
    matches = int(times.sum())
    drawn = np.random.default_rng(seed).multinomial(matches, times / matches, draws)
    fallen = drawn @ outs
    average = np.sort(np.where(fallen > 0, (drawn @ runs) / np.maximum(fallen, 1), np.inf))
    low, high = (float(average[int(share * draws)]) for share in (LOW, HIGH))
    return (low if np.isfinite(low) else None, high if np.isfinite(high) else None)


def batting_average_ranges(balls: DataFrame, min_matches: int = 20) -> DataFrame:
    """Batting averages with the range that chance alone could explain.

    ``avg_low`` and ``avg_high`` are the 5th and 95th percentile of the averages over draws of the
    batter's own matches; NULL where the batter would not have been out at all. The draws depend on
    the batter's name and figures alone, so every run gives the same ranges.

    Matches with equal runs and outs are counted together: the table per batter stays short.
    """
    scores = balls.groupBy("batter", "match_id").agg(F.sum("batsman_runs").alias("runs"), F.count_if(out_on_strike()).alias("outs"))
    figures = scores.groupBy("batter", "runs", "outs").agg(F.count(F.lit(1)).alias("times"))

    def add_range(batter: pd.DataFrame) -> pd.DataFrame:
        batter = batter.sort_values(["runs", "outs"])
        runs, outs, times = (batter[c].to_numpy(np.int64) for c in ("runs", "outs", "times"))
        name, matches = batter["batter"].iloc[0], int(times.sum())
        low, high = drawn_range(runs, outs, times, zlib.crc32((name or "").encode())) if matches >= min_matches else (None, None)
        row = (name, matches, int(runs @ times), int(outs @ times), low, high)
        return pd.DataFrame([row] * (matches >= min_matches), columns=["batter", "matches", "runs", "outs", "avg_low", "avg_high"])

    schema = "batter string, matches long, runs long, outs long, avg_low double, avg_high double"
    ranges = figures.groupBy("batter").applyInPandas(add_range, schema)
    return ranges.select("batter", "matches", "runs", "outs", r2("runs", "outs").alias("batting_avg"), "avg_low", "avg_high")
