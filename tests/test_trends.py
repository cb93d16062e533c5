"""Developments over the Games, against rows worked out by hand, and refreshes that run again."""

from __future__ import annotations

import shutil

from conftest import assert_same_rows, data_dir, spark_rows
from podium import jobs
from podium.plans import trends


def test_committee_changes_count_old_and_new_codes_as_one(spark):
    games = spark.createDataFrame([(1, 1988), (2, 1992), (3, 1996)], "game_id long, year int")
    teams = spark.createDataFrame([(1, "URS"), (2, "RUS"), (3, "USA"), (4, None)], "team_id long, noc string")
    results = spark.createDataFrame(
        [(1, 1, 1), (1, 2, 2), (2, 1, 3), (2, 2, 1), (2, 3, 3), (2, 3, 3), (3, 1, 3), (3, 2, 4), (4, 1, 1), (4, 1, 3)],
        "athlete_id long, game_id long, team_id long")
    found = trends.athlete_committee_changes(results, games, teams)
    assert sorted(map(tuple, found.collect())) == [(2, 2, "USA>RUS"), (4, 2, "RUS>USA")]


def test_turnover_leaves_out_who_missed_the_previous_games(spark):
    games = spark.createDataFrame([(1, "Summer", 1988), (2, "Summer", 1992), (3, "Summer", 1996), (4, "Winter", 1992)],
                                  "game_id long, season string, year int")
    results = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (1, 2), (3, 2), (2, 3), (3, 3), (4, 3), (1, 4), (9, 7)],
                                    "athlete_id long, game_id long")
    assert sorted(map(tuple, trends.athlete_turnover(results, games).collect())) == [
        ("Summer", 1988, 2, 2, 0), ("Summer", 1992, 2, 1, 1), ("Summer", 1996, 3, 1, 1), ("Winter", 1992, 1, 1, 0)]


def test_streaks_skip_years_without_the_event_and_prefer_the_earliest(spark):
    entries = spark.createDataFrame(
        [("Row", 1900, "A", "G"), ("Row", 1900, "A", "G"), ("Row", 1908, "A", "G"), ("Row", 1912, "B", "G"),
         ("Row", 1912, None, "G"), ("Row", 1920, "A", "G"), ("Row", 1924, "A", "G"), ("Row", 1924, "B", "G"),
         ("Row", 1928, "B", "g"), (None, 1904, "A", "G"), ("Box", 1904, "A", "S")],
        "event string, year int, noc string, medal string")
    assert sorted(map(tuple, trends.event_title_streaks(entries).collect())) == [
        ("Row", "A", 2, 1900, 1908), ("Row", "B", 1, 1912, 1912)]


ENTRY = "season string, year int, noc string, sport string, event string, medal string"


def test_hosts_at_home_and_elsewhere(spark):
    entries = spark.createDataFrame(
        [("Summer", 2000, "A", "x", "e", "G"), ("Summer", 2000, "A", "x", "e", "G"), ("Summer", 2000, "A", None, "e", "G"),
         ("Summer", 2004, "A", "x", "e", "S"), ("Summer", 2008, "A", "x", "e", None), ("Winter", 2002, "A", "x", "e", "G"),
         ("Summer", 2004, "B", "x", None, "G")], ENTRY)
    hosts = spark.createDataFrame([(2000, "Summer", "A"), (2000, "Summer", "A"), (2004, "Summer", "B"),
                                   (2008, "Summer", "C"), (2002, "Winter", None)], "year int, season string, noc string")
    assert sorted(map(tuple, trends.host_nation_medals(entries, hosts).select(
        "season", "year", "noc", "medals", "other_games", "other_average").collect())) == [
        ("Summer", 2000, "A", 2, 2, 0.5), ("Summer", 2004, "B", 0, 0, None), ("Summer", 2008, "C", 0, 0, None)]


def test_forecast_beats_the_mean_and_looks_only_back(spark):
    found = jobs.medal_forecast(spark, data_dir("sf0.01")).collect()
    mean = sum(row["medals"] for row in found) / len(found)
    assert (sum(abs(row["expected"] - row["medals"]) for row in found)
            <= sum(abs(mean - row["medals"]) for row in found))
    counted = [("Summer", 2000, "A", 4), ("Summer", 2004, "A", 1), ("Summer", 2004, "B", 2), ("Winter", 2006, "A", 9)]
    columns = "season string, year int, noc string, medals long"
    first = trends.medal_forecast(spark.createDataFrame(counted, columns)).collect()
    assert sorted(map(tuple, first)) == [("A", 1, 4.0, 2.0), ("B", 2, 0.0, 2 / 1.5)]
    assert trends.medal_forecast(spark.createDataFrame([], columns)).collect() == []


def test_refresh_adds_new_results_once(spark, tmp_path):
    folder, out = data_dir("sf0.001"), str(tmp_path / "out")
    first = spark_rows(jobs.refresh_published_entries(spark, folder, out_dir=out))
    assert first
    assert spark_rows(jobs.refresh_published_entries(spark, folder, out_dir=out)) == first
    stored = spark.read.parquet(f"{out}/entries")
    every = jobs.publish_entries(spark, folder, str(tmp_path / "all"))
    assert_same_rows(spark_rows(stored.select(every.columns)), spark_rows(every))


def test_reports_need_only_published_tables_and_late_editions(spark, tmp_path):
    raw, published = data_dir("sf0.001"), str(tmp_path / "published")
    jobs.publish_tables(spark, raw, published)
    late = tmp_path / "late"
    late.mkdir()
    shutil.copy(f"{raw}/late_entries.parquet", late)
    tables = jobs.SourceTables(spark, str(late), published_entries=f"{published}/entries",
                               published_games=f"{published}/games", published_nocs=f"{published}/nocs")
    for job in (jobs.host_city, jobs.noc_choices, jobs.medal_table):
        assert_same_rows(spark_rows(job(spark, tables)), spark_rows(job(spark, raw)), job.__name__)
