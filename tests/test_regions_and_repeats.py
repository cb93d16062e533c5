"""Medal tables by region and repeated athletes, against rows worked out by hand."""

from __future__ import annotations

from podium.plans.medals import medal_table_by_region
from podium.plans.quality import repeated_athletes


def test_each_committee_counts_in_its_first_region(spark):
    entries = spark.createDataFrame([
        (2000, "AAA", "Row", "Pairs", "G"), (2000, "AAA", "Row", "Pairs", "G"), (2000, "BBB", "Row", "Pairs", "G"),
        (2000, "AAA", None, "Pairs", "B"), (2000, "CCC", "Row", "Pairs", "S"), (2000, "CCC", "Row", None, "S"),
        (2000, None, "Row", "Pairs", "S"), (2000, "AAA", "Row", "Fours", "g"), (2004, "DDD", "Row", "Pairs", "S"),
    ], "year int, noc string, sport string, event string, medal string")
    nocs = spark.createDataFrame([("AAA", "North"), ("AAA", "South"), ("AAA", "North"), ("BBB", "North"),
                                  ("CCC", None)], "noc string, region string")
    assert sorted(map(tuple, medal_table_by_region(entries, nocs).collect()), key=str) == sorted([
        (2000, "North", 2, 0, 1, 3), (2000, None, 0, 1, 0, 1), (2004, None, 0, 1, 0, 1)], key=str)


def test_repeated_athletes_and_their_extra_rows(spark):
    athletes = spark.createDataFrame([(1, "A", "F", 170, 60.0), (1, "A", "F", 170, 60.0), (1, "A", "F", None, 60.0),
                                      (2, "B", "M", 1, 1.0), (3, None, None, None, None), (3, None, None, None, None)],
                                     "id long, name string, gender string, height int, weight double")
    results = spark.createDataFrame([(1, 1, 1, 1, 1), (1, 1, 1, 1, 1), (1, 9, 1, 1, 1), (2, 1, 1, 1, 1)],
                                    "athlete_id long, game_id long, sport_id long, team_id long, event_id long")
    games = spark.createDataFrame([(1, 1)], "game_id long, city_id long")
    one = {name: spark.createDataFrame([(1,)], f"{name} long") for name in ("city_id", "sport_id", "team_id", "event_id")}
    found = repeated_athletes(results, athletes, games, one["city_id"], one["sport_id"], one["team_id"], one["event_id"])
    assert sorted(map(tuple, found.collect())) == [(1, 3, 2, 2, 4), (3, 2, 1, 0, 0)]
