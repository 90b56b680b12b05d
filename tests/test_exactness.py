"""Rates with large divisors, long quoted fields, repeated innings and the SQL objects."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease import jobs
from crease.functions import r2
from crease.plans import bowling
from crease.sources import delimited, versions
from crease.sources.tables import read_deliveries, read_table


def test_rates_are_exact_beyond_ten_thousand(spark):
    row = spark.range(1).select(
        r2(F.lit(1), F.lit(20001), 100).alias("a"),
        r2(F.lit(20002), F.lit(20001), 100).alias("b"),
        r2(F.lit(1), F.lit(12001), 6).alias("c"),
    )
    assert tuple(row.first()) == (0.0, 100.0, 0.0)


def test_long_quoted_fields_are_parsed(spark):
    # Made-up export lines: one very long quoted field, one that is closed only before two returns.
    long = "x," * 50_000
    lines = [("f/matches_1", 1, "id|venue"), ("f/matches_1", 2, f'1|"{long}"'), ("f/matches_1", 3, '2|"Ground"\r\r')]
    rows = delimited.classify_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"), "/matches_").collect()
    assert {r.line_no: (r.reason, r.fields) for r in rows} == {2: (None, ["1", long]), 3: (delimited.REASON_UNCLOSED, None)}


def test_a_file_delivered_again_replaces_all_its_lines(spark, out_dir):
    schema = "file_name string, line_no long, line string"
    for line, accepted, rejected in (("7|Pune", 1, 0), ("7|Pune|x", 0, 1)):
        lines = spark.createDataFrame([("f/matches_1", 1, "id|venue"), ("f/matches_1", 2, line)], schema)
        delimited.load_files(lines, "/matches_", {"id": "bigint", "venue": "string"}, f"{out_dir}/matches.parquet")
        assert read_table(spark, out_dir, "matches").count() == accepted
        assert versions.current_rows(spark, f"{out_dir}/matches.parquet").where("reason IS NOT NULL").count() == rejected


def test_an_innings_loaded_twice_counts_once(spark, data_dir, out_dir):
    location = str(data_dir / "sf0.001")
    once = read_deliveries(spark, location).distinct()
    once.unionByName(once).write.parquet(f"{out_dir}/deliveries.parquet")
    figures = jobs.bowler_match_figures(spark, out_dir).collect()
    assert sorted(figures) == sorted(bowling.bowler_match_figures(once).collect())


def test_sql_objects_answer_by_name(spark, data_dir):
    spark.range(3).createOrReplaceTempView("deliveries")
    jobs.register_report_views(spark, str(data_dir / "sf0.001"))
    assert spark.table("deliveries").count() == 3
    assert spark.table("season_summary").count() > 0 and spark.table("team_performance").count() > 0
    batter = read_deliveries(spark, str(data_dir / "sf0.001")).first()["batter"]
    assert spark.sql("SELECT * FROM player_batting_profile(:who)", {"who": batter}).count() == 1
    assert spark.sql("SELECT * FROM player_batting_profile(\"O'Nobody\")").count() == 0
    spark.catalog.dropTempView("deliveries")
