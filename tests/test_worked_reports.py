"""Reports checked against answers worked out by hand on a few made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from podium.plans import bundle, careers, medals, participation, programme, quality
from podium.sources.schemas import ENTRIES
from podium.sources.sinks import read_table

#: Two golds of one committee in a team, a tie in 2000, a repeated row, NULLs and an unknown medal marker.
ROWS = [
    ("Ada", "G", "Alpha", "GBR", 2000, "Rowing", "Pair", "F", 180, 72.0),
    ("Ada", "G", "Alpha", "GBR", 2000, "Rowing", "Pair", "F", 180, 72.0),
    ("Bea", "G", "Alpha", "GBR", 2000, "Rowing", "Pair", "F", 178, 70.5),
    ("Cal", "G", "Alpha", "DEU", 2000, "Running", "Sprint", "M", 185, 80.0),
    ("Kai", "G", "Alpha", "FRA", 2000, "Running", "Sprint", "M", 181, 75.0),
    ("Dov", "S", "Alpha", "DEU", 2000, "Running", "Sprint", "M", None, None),
    ("Eli", "B", "Alpha", "GBR", 2000, "Running", "Sprint", None, 176, 68.0),
    (None, "null", "Alpha", None, 2000, "Running", "Mile", "M", 171, 60.0),
    ("Hal", "G", "Gamma", "GBR", 1996, "Running", "Sprint", "M", 182, 77.0),
    ("Ivy", "S", "Delta", "GBR", 2004, "Rowing", "Pair", "F", 175, 69.0),
    ("Joy", "NA", "Delta", "GER", 2004, "Rowing", "Pair", "F", 174, 66.5),
    ("Lou", "G", None, "GBR", None, None, None, "F", 170, 60.0),
]
RESULTS = "athlete_id long, game_id long, sport_id long, team_id long, event_id long, age int, medal string, recorded_at timestamp"


@pytest.fixture(scope="module")
def entries(spark):
    return spark.createDataFrame(ROWS, ENTRIES)


@pytest.fixture(scope="module")
def results(spark):
    """Athlete 1 has a repeated row and an unknown Games; 2 and 4 tie; 3 has a lower-case medal."""
    rows = [(1, 10, 1, "G", 20), (1, 10, 1, "G", 20), (1, 11, 2, "S", 24), (1, 99, 3, None, None),
            (2, 10, 1, "G", 31), (2, 11, 1, "null", 35), (3, 10, 3, "g", 18), (4, 11, 9, "B", 40)]
    return spark.createDataFrame([(a, g, s, 1, 1, age, medal, None) for a, g, s, medal, age in rows], RESULTS)


@pytest.fixture(scope="module")
def games(spark):
    return spark.createDataFrame([(10, 1996), (11, 2000)], "game_id long, year int")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_medals_over_the_years(entries):
    table = {(1996, "GBR", 1), (2000, "GBR", 2), (2000, "DEU", 2), (2000, "FRA", 1), (2004, "GBR", 1), (2004, "GER", 1)}
    running = {(1996, "GBR"): 1, (2000, "GBR"): 3, (2004, "GBR"): 4, (2000, "DEU"): 2, (2000, "FRA"): 1, (2004, "GER"): 1}
    ranks = {t: 3 if t[1] == "FRA" else 1 for t in table}
    shares = {1996: 100.0, 2000: 20.0, 2004: 50.0}
    assert rows(medals.cumulative_medals_by_noc(entries)) == {(*t, running[t[:2]]) for t in table}
    assert rows(medals.medal_rank_by_edition(entries)) == {(*t, ranks[t]) for t in table}
    assert rows(medals.top_nocs_per_edition(entries, k=1)) == {(*t, 1) for t in table if ranks[t] == 1}
    assert {(y, n, m, round(s, 9)) for y, n, m, s in rows(medals.medal_share_by_noc(entries))} == {
        (*t, t[2] * shares[t[0]]) for t in table}


def test_medals_by_sport_and_odd_podiums(entries):
    assert rows(medals.medals_by_sport_noc(entries)) == {
        ("Rowing", "GBR", 1, 1, 0, 2), ("Running", "GBR", 1, 0, 1, 2),
        ("Running", "DEU", 1, 1, 0, 2), ("Running", "FRA", 1, 0, 0, 1)}
    assert rows(medals.podium_anomalies(entries)) == {(2000, "Alpha", "Sprint", 2, 1, 1)}


def test_committees_editions_and_teams(entries):
    assert ("GBR", 7, 3, 1996, 2004, 7) in rows(participation.noc_summary(entries))
    assert {r for r in rows(participation.team_sizes(entries)) if r[0] == 2000} == {
        (2000, "Pair", "GBR", 3, 2), (2000, "Sprint", "DEU", 2, 2), (2000, "Sprint", "FRA", 1, 1),
        (2000, "Sprint", "GBR", 1, 1)}
    assert rows(participation.edition_summary(entries)) == {
        ("1996-Gamma", 1, 1, 1, 1, 1, 0, 1), ("2000-Alpha", 8, 3, 2, 3, 4, 3, 7),
        ("2004-Delta", 2, 2, 1, 1, 0, 2, 2), (None, 1, 1, 0, 0, 0, 1, 1)}


def test_programme_over_the_years(entries):
    assert rows(programme.sport_debuts(entries)) == {("Rowing", 2000, 2004, 2, 1), ("Running", 1996, 2000, 2, 2)}
    assert rows(programme.event_programme_changes(entries.withColumn("season", F.lit("Summer")))) == {
        ("Summer", 2000, "Pair", "added"), ("Summer", 2000, "Mile", "added"),
        ("Summer", 2004, "Sprint", "dropped"), ("Summer", 2004, "Mile", "dropped")}


def test_athletes(spark, results, games):
    assert rows(careers.athlete_careers(results, games)) == {
        (1, 3, 3, 1996, 2000, 2, 1), (2, 2, 2, 1996, 2000, 1, 1), (3, 1, 1, 1996, 1996, 0, 0), (4, 1, 1, 2000, 2000, 1, 0)}
    athletes = spark.createDataFrame([(1, "Zoe"), (1, "Abe"), (2, None), (3, "Cy")], "id long, name string")
    assert rows(careers.top_medal_athletes(results, games, athletes, k=2)) == {
        (1, "Abe", 2, 1, 1), (2, None, 1, 1, 2), (4, None, 1, 0, 2)}
    assert rows(careers.athlete_medal_spans(results, games)) == {(1, 2, 1996, 2000, 4)}
    sports = spark.createDataFrame([(1, "Rowing"), (2, "Rowing"), (3, "Running")], "sport_id long, sport string")
    assert rows(careers.age_profile_by_sport(results, sports)) == {
        ("Rowing", 5, 5, 20, 35, 26.0), ("Running", 2, 1, 18, 18, 18.0)}


def test_late_names_that_match_athletes(spark):
    late = spark.createDataFrame([("Ann  Lee ",), ("ann lee",), ("New One",), (None,)], "name string")
    athletes = spark.createDataFrame([(1, "Ann LEE"), (1, " ann lee"), (2, "Ann Lee"), (3, None)], "id long, name string")
    assert rows(quality.late_entries_athlete_match(late, athletes)) == {("ann lee", 2, 2), ("new one", 1, 0)}


def test_a_bundle_leaves_no_winners_of_another_medal(spark, entries, tmp_path):
    bundle.report_bundle(spark, entries, str(tmp_path), 2000, "Any", "GBR")
    assert read_table(spark, f"{tmp_path}/event_podiums").count() > 0
    written = {r["report"] for r in bundle.report_bundle(spark, entries, str(tmp_path), 2000, "G", "GBR").collect()}
    assert "event_winners" in written and "event_podiums" not in written
    assert read_table(spark, f"{tmp_path}/event_podiums").count() == 0
