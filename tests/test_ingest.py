"""Parsing of raw export lines: header handling, quoting, rejection and typing."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease import jobs
from crease.sources import load_tables
from crease.sources.delimited import parse_match_files, rejected_source_lines

# Made-up export lines with the kinds of damage seen in real exports.
LINES = [
    (1, "﻿id|season|venue|team1|notes\r"),
    (2, '1|2030|"Ground, Town"|A|\r'),
    (3, ""),
    (4, "id|season|venue|team1|notes"),
    (5, '2|2030|"Ground| Town|B|'),
    (6, "3|2030|x|"),
    (7, "4| 2030 |NA||"),
    (8, ' 5 |2031|a"b|C|n'),
    (9, "x|2031|v|D|"),
    (10, '6|2031|"a"b"|E|'),
    (11, '7|2031|"Ground| Town"|F|'),
]


def _lines(spark):
    rows = [("load_1/matches_2030.psv", n, text) for n, text in LINES]
    rows.append(("load_1/other_2030.psv", 1, "ignored|file"))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_accepted_lines_are_typed_by_header_name(spark):
    typed, _ = parse_match_files(_lines(spark))
    got = sorted((r["line_no"], r["id"], r["season"], r["venue"], r["team1"], r["city"]) for r in typed.collect())
    assert got == [
        (2, 1, "2030", "Ground, Town", "A", None),
        (7, 4, " 2030 ", "NA", None, None),
        (8, 5, "2031", 'a"b', "C", None),
        (9, None, "2031", "v", "D", None),
        (10, 6, "2031", 'a"b', "E", None),
        (11, 7, "2031", "Ground| Town", "F", None),
    ]


def test_rejected_lines_keep_their_text_and_reason(spark):
    got = sorted((r["line_no"], r["line"], r["reason"]) for r in rejected_source_lines(_lines(spark)).collect())
    assert got == [(5, '2|2030|"Ground| Town|B|', "unclosed quote"), (6, "3|2030|x|", "field count")]


def test_ingest_rerun_adds_no_file_twice(spark, data_dir, out_dir):
    location = str(data_dir / "sf0.001")
    first = jobs.ingest_delivery_files(spark, location, out=out_dir).count()
    second = jobs.ingest_delivery_files(spark, location, out=out_dir).count()
    jobs.ingest_match_files(spark, location, out=out_dir)
    folder = jobs.loaded_tables(spark, location, out_dir)
    matches, deliveries = load_tables(spark, folder)
    assert first == second == deliveries.count() > 0 and matches.count() > 0
    stored = spark.read.parquet(f"{folder}/deliveries.parquet")
    # the second run found nothing new to parse; only quarantined lines keep their text
    assert stored.select("version").distinct().count() == 1
    assert stored.filter(F.col("reason").isNull() != F.col("line").isNull()).count() == 0


def test_a_line_is_listed_once_and_files_without_a_header_are_rejected(spark):
    rows = [("a/matches_1/deliveries_2.psv", 1, "id|season"), ("a/matches_1/deliveries_2.psv", 2, "1"), ("b/matches_3.psv", 2, "1|2030")]
    found = rejected_source_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string")).collect()
    assert sorted((r["file_name"], r["line_no"], r["reason"]) for r in found) == [(r[0], 2, "field count") for r in rows[1:]]
