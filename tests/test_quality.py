"""Data-quality jobs on small tables built in the test, with their boundary cases."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from podium.plans import ingest, quality
from podium.sources import schemas
from podium.sources.tables import SourceTables

T0 = dt.datetime(2000, 9, 15, 12, 0, 0)


def results_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RESULTS)


@pytest.fixture(scope="module")
def lookups(spark):
    # Made-up lookups: game 2 points at a city that does not exist.
    return {
        "athletes": spark.createDataFrame([(1, "Ann", "F", 170, 60.0), (1, "Ann", "F", 171, 61.0),
                                           (2, "Bob", "M", None, None)], schemas.ATHLETES),
        "games": spark.createDataFrame([(1, 2000, "Summer", 10), (2, 2004, "Summer", 99)],
                                       schemas.GAMES),
        "cities": spark.createDataFrame([(10, "Alpha", "Land")], schemas.CITIES),
        "sports": spark.createDataFrame([(1, "Rowing")], schemas.SPORTS),
        "teams": spark.createDataFrame([(1, "Team A", "GER")], schemas.TEAMS),
        "competitions": spark.createDataFrame([(1, "Pair")], schemas.COMPETITIONS),
    }


def run(fn, results, lk):
    return fn(results, lk["athletes"], lk["games"], lk["cities"], lk["sports"], lk["teams"],
              lk["competitions"])


def test_orphans_name_every_failed_lookup(spark, lookups):
    rows = [
        (1, 1, 1, 1, 1, 20, "G", T0),      # complete
        (3, 1, 1, 1, 1, 20, "G", T0),      # unknown athlete
        (2, 2, 1, 1, 1, 20, None, T0),     # game whose city is missing
        (2, 7, 9, 9, 9, None, "NA", T0),   # unknown game, sport, team and event
    ]
    got = {(r["athlete_id"], r["game_id"]): r["missing"]
           for r in run(quality.orphan_results, results_df(spark, rows), lookups).collect()}
    assert got == {(3, 1): "athlete", (2, 2): "city", (2, 7): "game,sport,team,event"}


def test_orphans_and_published_rows_partition_the_results(spark):
    t = SourceTables(spark, data_dir("odd"))
    orphans = quality.orphan_results(t.results, t.athletes, t.games, t.cities, t.sports,
                                     t.teams, t.competitions)
    kept = t.results.count() - orphans.count()
    # An athlete id listed twice doubles its published rows; count results rows instead.
    joined = ingest.star_join(t.results, t.athletes.dropDuplicates(["id"]), t.games, t.cities,
                              t.sports, t.teams, t.competitions)
    assert kept == joined.count()


def test_validate_counts_repeats_and_unknown_medals(spark, lookups):
    rows = [(1, 1, 1, 1, 1, 20, "G", T0)] * 3 + [(1, 1, 1, 1, 1, 20, "g", T0),
                                                (3, 1, 1, 1, 1, 20, "X", T0)]
    got = dict(run(quality.validate_results, results_df(spark, rows), lookups).collect())
    assert got == {"total": 5, "missing_athlete": 1, "missing_game": 0, "missing_city": 0,
                   "missing_sport": 0, "missing_team": 0, "missing_event": 0,
                   "repeated": 2, "unknown_medal": 2}


def test_validate_on_no_rows_gives_all_nine_checks(spark, lookups):
    got = dict(run(quality.validate_results, results_df(spark, []), lookups).collect())
    assert len(got) == 9 and set(got.values()) == {0}


def test_late_rows_are_strictly_after_thirty_days(spark, lookups):
    rows = [(1, 1, 1, 1, 1, 20, "G", T0),
            (1, 1, 1, 1, 1, 21, "G", T0 + dt.timedelta(days=30)),
            (1, 1, 1, 1, 1, 22, "G", T0 + dt.timedelta(days=30, microseconds=1)),
            (1, 5, 1, 1, 1, 22, "G", T0)]
    got = {r["game_id"]: (r["year"], r["rows"], r["late_rows"])
           for r in quality.late_recorded_results(results_df(spark, rows),
                                                  lookups["games"]).collect()}
    assert got == {1: (2000, 3, 1), 5: (None, 1, 0)}


def test_quarantine_rules_in_order(spark):
    # Made-up late rows with broken names and measurements.
    rows = [(" ", "G", "C", "GER", 2020, "S", "E", "F", "180", "72"),
            ("Ann", "G", "C", "GER", 2020, "S", "E", "F", "NA", "72,5"),
            (None, None, "C", "GER", 2024, "S", "E", "M", "1.8m", "x"),
            ("Bob", None, "C", "GER", 2024, "S", "E", "M", " 175", None)]
    df = spark.createDataFrame(rows, schemas.LATE_ENTRIES)
    got = [(r["name"], r["reason"]) for r in quality.quarantine_late_rows(df).collect()]
    assert got == [(" ", "name"), ("Ann", "weight"), (None, "name,height,weight")]


def test_code_conflicts_and_unmapped_codes(spark):
    entries = spark.createDataFrame(
        [("A", "G", "C", "GER", 2020, "S", "E", "F", None, None),
         ("B", "G", "C", "DEU", 2000, "S", "E", "F", None, None),
         ("C", "G", "C", "DEU", 2000, "S", "E", "F", None, None),
         ("D", "G", "C", "XYZ", 2000, "S", "E", "F", None, None)], schemas.ENTRIES)
    assert [tuple(r) for r in quality.noc_code_conflicts(entries).collect()] == [
        ("GER", "DEU", 1, 2)]
    nocs = spark.createDataFrame([("DEU", "Land", None), ("GER", "Land", None)],
                                 schemas.NOC_REGIONS)
    assert [tuple(r) for r in quality.unmapped_codes(entries, nocs).collect()] == [("XYZ", 1)]
