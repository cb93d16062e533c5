"""Cleaned raw tables, and late editions in the raw layout. All rows are made up."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import assert_same_rows, data_dir, spark_rows

from podium import jobs
from podium.plans.raw_tables import CLEANED, IDS, cleaned_source, source_with_late_editions
from podium.sources import schemas
from podium.sources.sinks import read_table
from podium.sources.tables import SourceTables

EARLY, LATE = datetime(2001, 1, 1), datetime(2002, 1, 1)
ROWS = {
    "results": [(1, 1, 2, 1, 7, 20, " g", LATE), (1, 1, 1, 1, 5, 20, "G", EARLY), (1, 1, 1, 1, 5, 21, "G", LATE),
                (1, 1, 1, 1, 6, None, "NA", LATE), (1, 1, 1, 1, 6, None, None, EARLY), (9, 1, 1, 1, 5, 20, "G", EARLY)],
    "athletes": [(1, "Ann", "F", None, 60.0), (1, "Ann", "F", 170, 60.0)],
    "games": [(1, 1996, "Summer", 1)],
    "cities": [(1, "Town", "Land")],
    "sports": [(1, "Rowing"), (2, "ROWING ")],
    "teams": [(1, "Team", "AAA"), (2, "Team-2", "AAA")],
    "competitions": [(5, "Éights"), (6, None), (7, " éights")],
    "late_entries": [("Bo", "G", "Lima", "AAA", 2020, "Rowing", "Éights", "M", "180.5", "72,5"),
                     ("Bo", "G", "lima ", "AAA", 2020, "Rowing", "Éights", "M", "180", None),
                     ("Bo", None, "Lima", "ZZZ", 2020, "Chess", None, "M", "180", "NA"),
                     (None, "S", None, None, 2024, None, "New", None, None, "70")],
}


@pytest.fixture(scope="module")
def source(spark):
    return SourceTables(spark, "/none", frames={
        name: spark.createDataFrame(rows, schemas.SOURCES[name]) for name, rows in ROWS.items()})


def test_cleaned_tables(spark, source, tmp_path):
    cleaned = jobs.clean_raw_tables(spark, source, str(tmp_path / "a"))
    assert_same_rows(spark_rows(cleaned), [
        (1, 1, 1, 1, 5, 20, "G", EARLY), (1, 1, 1, 1, 5, 21, "G", LATE), (1, 1, 1, 1, 6, None, None, EARLY)])
    again = cleaned_source(source, str(tmp_path / "a"))
    assert spark_rows(again.athletes) == [(1, "Ann", "F", 170, 60.0)]
    assert spark_rows(again.sports) == [(1, "Rowing")]
    assert sorted(spark_rows(again.competitions)) == [(5, "Éights"), (6, None)]
    assert [(row["athlete_id"], row["missing"]) for row in read_table(spark, str(tmp_path / "a/quarantine")).collect()
            ] == [(9, "athlete")]


def test_cleaning_twice_or_repeated_rows_changes_nothing(spark, tmp_path):
    raw = SourceTables(spark, data_dir("sf0.001"))
    jobs.clean_raw_tables(spark, raw, str(tmp_path / "a"))
    once = cleaned_source(raw, str(tmp_path / "a"))
    jobs.clean_raw_tables(spark, once, str(tmp_path / "b"))
    jobs.clean_raw_tables(spark, raw.with_frames({
        name: raw.table(name).unionAll(raw.table(name)) for name in ("results", "athletes")}), str(tmp_path / "c"))
    for name in CLEANED:
        for other in "bc":
            found = read_table(spark, str(tmp_path / other / name))
            assert_same_rows(spark_rows(found), spark_rows(once.table(name)), name)


def test_late_editions_become_raw_tables(spark, source, tmp_path):
    expected = [("Bo", "G", "Lima", "AAA", 2020, "Rowing", "Éights", "M", 180, None)] * 2 + [
        ("Bo", None, "Lima", "ZZZ", 2020, "Chess", None, "M", 180, None),
        (None, "S", None, None, 2024, None, "New", None, None, 70.0)]
    for _ in range(2):
        assert_same_rows(spark_rows(jobs.late_editions_to_raw(spark, source, str(tmp_path))), expected)
    added = {name: read_table(spark, str(tmp_path / name)) for name in IDS}
    assert {name: rows.count() for name, rows in added.items()} == {
        "results": 4, "athletes": 2, "games": 2, "cities": 2, "sports": 2, "teams": 2, "competitions": 1}
    joined = source_with_late_editions(source, str(tmp_path))
    known = spark_rows(jobs.publish_entries(spark, source, str(tmp_path / "known")))
    assert_same_rows(spark_rows(jobs.append_late_editions(spark, joined)), known + expected)
