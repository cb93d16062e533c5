"""Committee strengths, events entered together and name sketches, against what defines them."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from conftest import assert_same_rows, data_dir, spark_rows
from pyspark.sql import functions as F

from podium import jobs
from podium.plans import name_sketches, ratings, timetable


def test_ratings_solve_their_equations(spark):
    entries = jobs.append_late_editions_recoded(spark, data_dir("sf0.001"))
    best = defaultdict(dict)
    for row in entries.where("noc IS NOT NULL AND event IS NOT NULL").collect():
        place = {"G": 3, "S": 2, "B": 1}.get(row["medal"], 0)
        contest = best[row["year"], row["event"]]
        contest[row["noc"]] = max(place, contest.get(row["noc"], 0))
    wins, losses, met = Counter(), Counter(), defaultdict(Counter)
    for contest in best.values():
        for one, other in combinations(contest, 2):
            if contest[one] != contest[other]:
                winner, loser = (one, other) if contest[one] > contest[other] else (other, one)
                wins[winner] += 1
                losses[loser] += 1
                met[one][other] += 1
                met[other][one] += 1
    found = {row["noc"]: row for row in jobs.committee_ratings(spark, data_dir("sf0.001")).collect()}
    assert found.keys() == {noc for contest in best.values() for noc in contest}
    for noc, row in found.items():
        s = row["rating"]
        expected = sum(n * s / (s + found[other]["rating"]) for other, n in met[noc].items()) + 2 * s / (s + 1)
        assert (row["wins"], row["losses"]) == (wins[noc], losses[noc])
        assert expected == pytest.approx(wins[noc] + 1, abs=1e-8)


def test_ratings_without_meetings_and_without_entries(spark):
    columns = "year int, event string, noc string, medal string"
    alone = ratings.contest_results(spark.createDataFrame([(2000, "e", "A", "G"), (2000, "f", "B", None)], columns))
    assert sorted(map(tuple, ratings.committee_ratings(alone).collect())) == [("A", 0, 0, 1.0), ("B", 0, 0, 1.0)]
    assert ratings.committee_ratings(alone.limit(0)).collect() == []


def test_sets_of_events_equal_brute_force(spark):
    programmes = [["a", "b", "c"], ["a", "b", "c"], ["a", "b"], ["d"], ["d", "é"], ["a", "d"], ["b", "c", "é"]]
    single = Counter(event for events in programmes for event in events)
    counted = Counter(one for events in programmes for size in (2, 3) for one in combinations(sorted(events), size))
    expected = []
    for events, n in counted.items():
        by_chance = 1.0
        for event in events:
            by_chance *= single[event] / 7
        if n >= 2:
            expected.append((" + ".join(events), len(events), n, n / 7 / by_chance))
    table = spark.createDataFrame([(events,) for events in programmes], "events array<string>")
    assert_same_rows(spark_rows(timetable.events_entered_together(table)), expected)
    assert_same_rows(spark_rows(timetable.events_entered_together(table, 2)), [])
    assert timetable.events_entered_together(table.limit(0)).collect() == []


def test_programmes_join_all_games_of_a_season_and_year(spark):
    games = spark.createDataFrame([(1, "Summer", 1956), (2, "Summer", 1956), (3, "Winter", 1956)],
                                  "game_id long, season string, year int")
    events = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None)], "event_id long, event string")
    results = spark.createDataFrame([(9, 1, 1), (9, 2, 2), (9, 2, 3), (9, 3, 1), (9, 3, 4), (9, 8, 1), (9, 1, 1)],
                                    "athlete_id long, game_id long, event_id long")
    found = timetable.athlete_programmes(results, games, events).collect()
    assert sorted(sorted(row["events"]) for row in found) == [["a"], ["a", "b"]]


def test_sketches_stay_close_and_are_only_added(spark, tmp_path):
    store = str(tmp_path / "sketches")
    entries = jobs.append_late_editions(spark, data_dir("sf0.01"))
    name_sketches.add_new_years(entries.where("year < 2000"), store)
    first = {row["year"]: bytes(row["names"]) for row in name_sketches.stored_sketches(spark, store).collect()}
    # Years that are stored are not read again, so their rows may even fail.
    fails = F.when(F.col("year") < 2000, F.raise_error(F.lit("read again"))).otherwise(F.col("name"))
    name_sketches.add_new_years(entries.withColumn("name", fails), store)
    stored = {row["year"]: bytes(row["names"]) for row in name_sketches.stored_sketches(spark, store).collect()}
    assert len(stored) > len(first) and all(stored[year] == names for year, names in first.items())
    names = defaultdict(set)
    for year, name in entries.select("year", "name").distinct().collect():
        names[year] |= {name} - {None}
    spans = name_sketches.names_by_span(name_sketches.stored_sketches(spark, store)).collect()
    assert len(spans) == len(names) * (len(names) + 1) // 2
    for first_year, last_year, estimate in spans:
        exact = len(set().union(*(names[year] for year in names if first_year <= year <= last_year)))
        assert abs(estimate - exact) <= 0.05 * exact


def test_programmes_are_searched_in_even_parts(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(timetable, "in_even_parts", lambda df, rows: asked.append(rows) or df)
    programmes = spark.createDataFrame([(["a", "b"],), (["a", "b"],), (["c"],)], "events array<string>")
    found = timetable.events_entered_together(programmes).collect()
    assert asked == [3] and [(r["events"], r["programmes"]) for r in found] == [("a + b", 2)]


def test_only_programmes_of_several_events_are_searched_for_sets(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(timetable, "in_even_parts", lambda df, rows: searched.append((df, rows)) or df)
    programmes = spark.createDataFrame([(["a", "b"],), (["b", "a"],), (["a"],), (["c"],), (["c"],)], "events array<string>")
    found = timetable.events_entered_together(programmes).collect()
    (df, rows), = searched
    assert rows == 5 and sorted(sorted(row["events"]) for row in df.collect()) == [["a", "b"], ["a", "b"]]
    assert [tuple(row) for row in found] == [("a + b", 2, 2, pytest.approx(2 / 5 / (3 / 5 * 2 / 5)))]


def test_programmes_without_a_repeated_set_give_none(spark):
    for programmes in ([["a", "b"], ["a"], ["b"]], [["a"], ["a"]]):
        table = spark.createDataFrame([(events,) for events in programmes], "events array<string>")
        assert timetable.events_entered_together(table).collect() == []
