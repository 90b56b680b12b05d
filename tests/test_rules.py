"""Hand-sized cases for the rules of the reports, worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import aliases, deliveries, matches
from crease.functions import r2, strip_quotes_and_space
from crease.operators import clean_match_table, flag_match_issues, normalize_match_text, normalize_text, team_form
from crease.plans import batting, bowling, players, scoring, teams


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_exact_rounding(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (5, 0), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(r2("n", "d")).collect()]
    assert got == [1.01, 0.13, None, 0.67]


def test_win_share_counts_leaked_winners_in_the_denominator(spark):
    m = matches(spark, *[{"id": i, "winner": w} for i, w in enumerate(["A", "A", "B", "NA", "bat", None])])
    assert rows(teams.team_wins(m), "winner", "total_wins", "win_percentage") == [("A", 2, 40.0), ("B", 1, 20.0)]


def test_team_appearances_drop_non_team_values_but_keep_padding(spark):
    # made-up team values with the kinds of dirt found in loads
    values = ["A", " A", " Marigold", 'X"', "Eastern Tygers", None]
    m = matches(spark, *[{"id": i, "team1": v, "team2": None} for i, v in enumerate(values)])
    assert rows(teams.team_matches_played(m), "team", "matches_played") == [(" A", 1), ("A", 1)]


def test_toss_impact(spark):
    m = matches(
        spark,
        {"id": 1, "toss_decision": "bat", "toss_winner": "A", "winner": "A"},
        {"id": 2, "toss_decision": "bat", "toss_winner": "A", "winner": "B"},
        {"id": 3, "toss_decision": "bat", "toss_winner": None, "winner": "B"},
        {"id": 4, "toss_decision": "field", "toss_winner": "A", "winner": "NA"},
    )
    assert rows(teams.toss_impact(m), "toss_decision", "total_matches", "toss_winner_won", "win_pct_after_toss") == [
        ("bat", 3, 1, 33.33)
    ]


def test_wicketless_matches(spark):
    d = deliveries(
        spark,
        {"match_id": 1, "is_wicket": 1, "dismissal_kind": "caught", "player_dismissed": "A"},
        {"match_id": 1, "is_wicket": 1, "dismissal_kind": "caught", "player_dismissed": "B"},
        {"match_id": 2, "is_wicket": 1, "dismissal_kind": "run out", "player_dismissed": "A"},
        {"match_id": 3, "is_wicket": 1, "dismissal_kind": None, "player_dismissed": "A"},
    )
    assert rows(bowling.top_wicket_takers(d), "bowler", "total_wickets", "matches_played", "wickets_per_match") == [
        ("X", 2, 1, 2.0)
    ]
    assert rows(players.player_bowling_profile(d, "X"), "matches", "wickets") == [(3, 2)]
    m = matches(spark, {"id": 1}, {"id": 2}, {"id": 3})
    assert rows(scoring.season_summary(m, d), "total_wickets") == [(4,)]


def test_non_striker_run_out_is_not_the_batters_dismissal(spark):
    d = deliveries(
        spark,
        {"batter": "B", "non_striker": "A", "batsman_runs": 1},
        {"batter": "A", "batsman_runs": 4},
        {"batter": "A", "batsman_runs": 6},
        {"batter": "A", "batsman_runs": 0, "is_wicket": 1, "dismissal_kind": "run out", "player_dismissed": "B"},
    )
    got = rows(
        batting.batter_profiles(d, min_matches=1),
        "batter", "total_runs", "dismissals", "batting_avg", "strike_rate", "boundary_pct",
    )
    assert got == [("A", 10, 0, None, 333.33, 66.67), ("B", 1, 0, None, 100.0, 0.0)]


def test_phase_edges(spark):
    d = deliveries(spark, *[{"over_number": o} for o in (0, 1, 6, 7, 15, 16, 20, 21)])
    got = rows(bowling.bowler_phase_economy(d, min_balls=1), "game_phase", "balls_bowled")
    assert got == [("Death Overs", 2), ("Middle Overs", 2), ("Powerplay", 2)]


def test_rank_basis_rounded_and_exact(spark):
    d = deliveries(
        spark,
        *([{"bowler": "X", "batsman_runs": 1}] * 1000),
        *([{"bowler": "Y", "batsman_runs": 1}] * 1999),
        {"bowler": "Y", "batsman_runs": 2},
    )
    rounded = rows(bowling.bowler_phase_economy(d), "bowler", "economy", "economy_rank")
    exact = rows(bowling.bowler_phase_effectiveness(d), "bowler", "economy", "economy_rank")
    assert rounded == [("X", 6.0, 1), ("Y", 6.0, 1)]
    assert exact == [("X", 6.0, 1), ("Y", 6.0, 2)]


def test_duplicate_match_row_doubles_its_balls_until_deduplicated(spark):
    m = matches(spark, {"id": 1}, {"id": 1})
    d = deliveries(spark, {"batsman_runs": 4}, {"batsman_runs": 6})
    assert rows(scoring.season_match_counts(m), "total_matches") == [(2,)]
    assert rows(scoring.season_scoring_trend(m, d), "total_matches", "season_total_runs") == [(1, 20)]
    cleaned = clean_match_table(m, aliases(spark))
    assert rows(scoring.deduped_season_summary(cleaned, d), "total_matches", "total_runs") == [(1, 10)]


def test_performance_index_weights_rounded_terms(spark):
    d = deliveries(
        spark,
        {"batsman_runs": 4},
        {"batsman_runs": 6},
        {"batsman_runs": 1},
        {"batsman_runs": 0, "is_wicket": 1, "dismissal_kind": "bowled", "player_dismissed": "A"},
    )
    got = rows(batting.batter_performance_index(d, min_matches=1), "batter", "performance_index", "pi_rank")
    assert got == [("A", 176.35, 1)]


def test_never_out_batter_ranks_last_and_takes_a_tier(spark):
    # batter k of A..E scores 6 - k singles and is out once; F scores one single and is never out
    balls = []
    for i, name in enumerate("ABCDEF"):
        balls += [{"match_id": i, "batter": name, "batsman_runs": 1}] * (6 - i if name != "F" else 1)
        if name != "F":
            balls.append({"match_id": i, "batter": name, "is_wicket": 1, "dismissal_kind": "bowled", "player_dismissed": name})
    got = rows(batting.batter_performance_index(deliveries(spark, *balls), min_matches=1), "batter", "pi_rank", "performance_tier")
    assert got == [("A", 1, 1), ("B", 2, 1), ("C", 3, 2), ("D", 4, 2), ("E", 5, 3), ("F", 6, 4)]


def test_rolling_form(spark):
    results = ["A", "A", "A", "A", "B", "B"]
    m = matches(spark, *[{"id": i, "date": dt.date(2020, 4, i + 1), "winner": w} for i, w in enumerate(results)])
    form = team_form(m).filter(F.col("team") == "A").orderBy("date")
    assert [r["wins_last_5"] for r in form.collect()] == [1, 2, 3, 4, 4, 3]
    got = rows(teams.team_momentum(m).filter(F.col("team") == "A"), "total_wins", "total_matches", "win_pct", "best_5match_run", "matches_in_top_form")
    assert got == [(4, 6, 66.67, 4, 2)]


def test_same_day_matches_share_the_running_total(spark):
    m = matches(spark, {"id": 1}, {"id": 2})
    form = team_form(m).filter(F.col("team") == "A").orderBy("match_id")
    assert [(r["wins_last_5"], r["cumulative_wins"]) for r in form.collect()] == [(1, 2), (2, 2)]


def test_pair_order_and_null_partner(spark):
    d = deliveries(
        spark,
        {"batter": "A", "non_striker": "B", "batsman_runs": 4},
        {"batter": "B", "non_striker": "A", "batsman_runs": 6},
        {"batter": "A", "non_striker": None, "batsman_runs": 1},
    )
    got = rows(batting.batting_partnerships(d, min_matches=1), "player1", "player2", "total_runs")
    assert got == sorted([("A", "B", 10), (None, "A", 1)], key=repr)


def test_dismissal_shares(spark):
    kinds = ["caught", "caught", "bowled", "run out"]
    d = deliveries(spark, *[{"is_wicket": 1, "dismissal_kind": k, "player_dismissed": "A", "batsman_runs": 1} for k in kinds])
    got = rows(batting.dismissal_patterns(d), "player_dismissed", "dismissal_kind", "dismissal_pct")
    assert got == [("A", "bowled", 33.33), ("A", "caught", 66.67)]


def test_head_to_head_counts_run_outs_and_gives_no_row_for_strangers(spark):
    d = deliveries(spark, {"batter": "A", "bowler": "X", "is_wicket": 1, "dismissal_kind": "run out", "player_dismissed": "A"})
    assert rows(players.head_to_head(d, "A", "X"), "dismissals") == [(1,)]
    assert players.head_to_head(d, "A", "Y").count() == 0


def test_no_result_matches_in_standings(spark):
    m = matches(spark, {"id": 1, "winner": "A"}, {"id": 2, "winner": "NA"}, {"id": 3, "winner": None})
    got = rows(teams.team_performance(m).filter(F.col("team") == "A"), "matches_played", "wins", "losses", "win_percentage")
    assert got == [(2, 1, 1, 50.0)]
    got = rows(teams.team_momentum(m).filter(F.col("team") == "A"), "total_matches", "win_pct")
    assert got == [(3, 33.33)]


def test_cleaning_flags_normalises_merges_and_keeps_the_cleanest_copy(spark):
    # made-up dirty copies of one match: padding with a no-break space, a stray quote, a former name
    m = matches(
        spark,
        {"id": 7, "team1": "Old Name ", "winner": 'Old Name"', "venue": "G"},
        {"id": 7, "team1": "New Name", "winner": "New Name", "venue": "G"},
    )
    al = aliases(spark, ("Old Name", "New Name"))
    flags = rows(flag_match_issues(m, al), "team1", "padding", "stray_quote", "former_name", "issue_count")
    assert flags == [("New Name", False, False, False, 0), ("Old Name ", True, True, False, 2)]
    assert rows(normalize_match_text(m), "team1", "winner") == [("New Name", "New Name"), ("Old Name", "Old Name")]
    cleaned = clean_match_table(m, al)
    assert rows(cleaned, "id", "team1", "winner", "issue_count") == [(7, "New Name", "New Name", 0)]
    again = clean_match_table(cleaned.drop("issue_count"), al).drop("issue_count")
    assert sorted(again.collect()) == sorted(cleaned.drop("issue_count").collect())


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from crease.sources import read_deliveries

    d = read_deliveries(spark, str(data_dir / "sf0.001"))
    one = batting.batter_profiles(d.coalesce(1), min_matches=1).collect()
    many = batting.batter_profiles(d.repartition(7, "batter"), min_matches=1).collect()
    assert sorted(one) == sorted(many)


def test_points_table_counts_wins_losses_and_no_results(spark):
    m = matches(
        spark,
        {"id": 1, "team1": "A", "team2": "B", "winner": "A"},
        {"id": 2, "team1": "A", "team2": "B", "winner": "B"},
        {"id": 3, "team1": "A", "team2": "B", "winner": "NA", "result": "no result"},
        {"id": 4, "team1": "A", "team2": "B", "winner": None, "result": "tie"},
        {"id": 5, "team1": "A", "team2": "bat", "winner": "A"},
    )
    got = rows(teams.season_points_table(m), "team", "played", "wins", "losses", "no_results", "points", "win_pct")
    assert got == [("A", 5, 2, 1, 1, 5, 40.0), ("B", 4, 1, 1, 1, 3, 25.0)]


def test_bowler_match_figures_split_by_match(spark):
    d = deliveries(
        spark,
        {"match_id": 1, "bowler": "X", "batsman_runs": 4},
        {"match_id": 1, "bowler": "X", "is_wicket": 1, "dismissal_kind": "bowled", "player_dismissed": "A"},
        {"match_id": 1, "bowler": "X", "is_wicket": 1, "dismissal_kind": "run out", "player_dismissed": "B"},
        {"match_id": 2, "bowler": "X", "extra_runs": 1, "extras_type": "wides"},
    )
    got = rows(bowling.bowler_match_figures(d), "match_id", "balls", "runs_conceded", "wickets", "economy")
    assert got == [(1, 3, 4, 1, 8.0), (2, 1, 1, 0, 6.0)]


def test_chasing_side_follows_the_toss(spark):
    m = matches(
        spark,
        {"id": 1, "toss_winner": "A", "toss_decision": "field", "winner": "A"},
        {"id": 2, "toss_winner": "A", "toss_decision": "bat", "winner": "B"},
        {"id": 3, "toss_winner": "B", "toss_decision": "bat", "winner": "B"},
        {"id": 4, "toss_winner": "A", "toss_decision": "field", "winner": "NA", "result": "no result"},
    )
    got = rows(teams.chase_success_by_venue(m), "venue", "matches", "chases_won", "chase_win_pct")
    assert got == [("G", 3, 2, 66.67)]


def test_milestones_split_fifties_and_hundreds(spark):
    m = matches(spark, {"id": 1}, {"id": 2}, {"id": 3, "season": "2021"})
    d = deliveries(
        spark,
        *[{"match_id": 1, "batter": "A", "batsman_runs": 5}] * 10,
        *[{"match_id": 2, "batter": "A", "batsman_runs": 4}] * 25,
        *[{"match_id": 3, "batter": "A", "batsman_runs": 1}] * 49,
    )
    got = rows(batting.batter_milestones(m, d), "season", "innings", "runs", "highest", "fifties", "hundreds")
    assert got == [("2020", 2, 150, 100, 1, 1), ("2021", 1, 49, 49, 0, 0)]


def test_normalize_text_on_any_columns(spark):
    df = spark.createDataFrame([(' "A"\t', "\u00a0B ", None)], "x string, y string, z string")
    got = normalize_text(df, ["x", "z"]).collect()[0]
    assert (got["x"], got["y"], got["z"]) == ("A", "\u00a0B ", None)


def test_white_space_is_stripped_from_the_ends_only(spark):
    # Made-up names with every kind of white space around and inside them.
    spaces = [chr(c) for c in (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
    padded = [(f'{s}"{s}A{s}é"{s}{s}', f"A{s}é") for s in spaces] + [("".join(spaces), ""), ("\u200bA", "\u200bA"), ("", ""), (None, None)]
    names = spark.createDataFrame(padded, "value string, expected string")
    assert names.where(~strip_quotes_and_space(F.col("value")).eqNullSafe(F.col("expected"))).count() == 0
