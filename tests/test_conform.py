"""Export files read from storage and typed. The file content is made up for the test."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crease.sources import conform_deliveries, conform_matches, load_tables, read_delimited, write_tables

_HEADER = "match_id|inning|batting_team|bowling_team|over_number|ball|batter|bowler|non_striker|batsman_runs|extra_runs|total_runs|extras_type|is_wicket|player_dismissed|dismissal_kind|fielder"
_LINES = [
    "1|1|T1|T2|0|1|A|X|B|4|0|4|NA|0|NA|NA|NA",
    "1|1|T1|T2|19|6|A|X|B|NA|0|0|NA|0|NA|NA|NA",
    '1|1|"T1| the club"|T2|5|2|A|X|B|1|0|1|NA|0|NA|NA|NA',
    "1|1|T1|T2|5|3|A",
]


@pytest.fixture()
def ball_file():
    folder = Path(tempfile.mkdtemp(prefix="crease-psv-"))
    (folder / "deliveries_2030.psv").write_text("\n".join([_HEADER, *_LINES]) + "\n")
    return str(folder)


def test_read_delimited_keeps_quoted_separators_and_marks_bad_lines(spark, ball_file):
    raw = read_delimited(spark, ball_file)
    assert raw.columns[-1] == "_corrupt_record"
    rows = raw.collect()
    assert len(rows) == 4
    assert rows[2]["batting_team"] == "T1| the club"
    assert [r["_corrupt_record"] is not None for r in rows] == [False, False, False, True]


def test_strict_conform_fails_on_text_in_a_number_column(spark, ball_file):
    raw = read_delimited(spark, ball_file).filter(F.col("_corrupt_record").isNull())
    with pytest.raises(Exception, match="CAST"):
        conform_deliveries(raw).collect()


def test_lenient_conform_nulls_text_and_renumbers_overs(spark, ball_file):
    raw = read_delimited(spark, ball_file).filter(F.col("_corrupt_record").isNull())
    typed = conform_deliveries(raw, lenient=True, first_over=0)
    got = [(r["over_number"], r["batsman_runs"]) for r in typed.orderBy("over_number").collect()]
    assert got == [(1, 4), (6, 1), (20, None)]
    assert dict(typed.dtypes)["match_id"] == "bigint"


def test_conform_matches_fills_missing_columns_with_null(spark):
    raw = spark.createDataFrame([("7", "2030", "2030-04-01")], "id string, season string, date string")
    typed = conform_matches(raw).collect()[0]
    assert (typed["id"], typed["season"], str(typed["date"]), typed["venue"]) == (7, "2030", "2030-04-01", None)


def test_conformed_tables_round_trip_through_storage(spark, ball_file):
    raw = read_delimited(spark, ball_file).filter(F.col("_corrupt_record").isNull())
    balls = conform_deliveries(raw, lenient=True)
    games = conform_matches(spark.createDataFrame([("1", "2030")], "id string, season string"))
    location = tempfile.mkdtemp(prefix="crease-tables-")
    write_tables(games, balls, location)
    stored_games, stored_balls = load_tables(spark, location)
    assert sorted(stored_balls.collect()) == sorted(balls.collect())
    assert stored_games.collect() == games.collect()
    with pytest.raises(Exception, match="already exists"):
        write_tables(games, balls, location)
