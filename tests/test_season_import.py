"""The whole way from raw export files to the season report, against SQL over the same rows."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from crease import jobs
from crease.plans import scoring
from crease.sources import load_tables
from crease.sources.tables import BALL_KEY, read_aliases, write_tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_over_old_and_imported_matches(spark, data_dir, out_dir, scale):
    location = str(data_dir / scale)
    report = jobs.import_to_season_report(spark, location, out_dir)
    imported = jobs.ingest_match_files(spark, location, out_dir)
    balls = jobs.ingest_delivery_files(spark, location, out_dir).dropna(subset=list(BALL_KEY))
    matches, deliveries = load_tables(spark, location)
    write_tables(matches, deliveries, f"{out_dir}/all")
    write_tables(imported, balls, f"{out_dir}/all", append=True)
    read_aliases(spark, location).write.parquet(f"{out_dir}/all/team_aliases.parquet")
    imported.write.parquet(f"{out_dir}/imported")
    query = scoring.SEASON_REPORT_SQL.replace("FROM imported", f"FROM '{out_dir}/imported/*.parquet'")
    assert_same_rows(report, data_dir / out_dir / "all", query)
    assert report.agg({"imported_matches": "sum"}).first()[0] > 0

    again = jobs.import_to_season_report(spark, location, out_dir)
    assert sorted(map(str, again.collect())) == sorted(map(str, report.collect()))
