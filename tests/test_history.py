"""As-of joins, medal tables of past dates, and changes between publications. All rows are made up."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta

import pytest
from conftest import data_dir, spark_rows
from pyspark.sql import functions as F

from podium import jobs
from podium.operators.as_of import as_of_join
from podium.plans.history import differing_years, entries_changes, medal_table_as_of
from podium.sources.schemas import ENTRIES, ENTRY_COLUMNS


@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_join_equals_brute_force(spark, inclusive):
    chance, start = random.Random(4), datetime(2000, 1, 1)
    def moment():
        return None if chance.random() < 0.1 else start + timedelta(days=chance.randrange(40))
    def key():
        return chance.choice(["a", "b", None])
    asked = [(k, key(), moment()) for k in range(60)]
    states = list({(key, at): (key, at, chance.randrange(100)) for key, at in ((key(), moment()) for _ in range(50))}.values())
    found = as_of_join(spark.createDataFrame(asked, "id int, key string, at timestamp"),
                       spark.createDataFrame(states, "key string, since timestamp, value int"),
                       ["key"], "at", "since", inclusive)
    expected = []
    for number, name, at in asked:
        known = [(since, value) for other, since, value in states if other == name and since is not None
                 and at is not None and (since < at or inclusive and since == at)]
        expected.append((number, name, at, max(known)[1] if known else None))
    assert found.columns == ["id", "key", "at", "value"]
    assert sorted(map(tuple, found.collect()), key=lambda row: row[0]) == expected


def test_a_table_counts_what_was_recorded_before_the_date(spark):
    changes = spark.createDataFrame(
        [(1996, "A", datetime(2000, 1, 1), 1, 0, 0), (1996, "A", datetime(2001, 1, 1), 0, 2, 0),
         (1996, "B", datetime(2003, 5, 1), 0, 0, 1)],
        "year int, noc string, known_at timestamp, gold bigint, silver bigint, bronze bigint")
    dates = [date(2000, 1, 1), date(2001, 1, 1), date(2002, 1, 1), date(2004, 1, 1), date(2002, 1, 1)]
    assert sorted(map(tuple, medal_table_as_of(changes, dates).collect())) == [
        (date(2001, 1, 1), 1996, "A", 1, 0, 0, 1), (date(2002, 1, 1), 1996, "A", 1, 2, 0, 3),
        (date(2004, 1, 1), 1996, "A", 1, 2, 0, 3), (date(2004, 1, 1), 1996, "B", 0, 0, 1, 1)]
    assert medal_table_as_of(changes, []).collect() == []


def test_more_dates_leave_the_others_as_they_are(spark):
    few = jobs.medal_table_as_of(spark, data_dir("sf0.001"), [date(2005, 1, 1)])
    many = jobs.medal_table_as_of(spark, data_dir("sf0.001"), [date(2005, 1, 1), date(1990, 6, 1), date(2030, 1, 1)])
    assert sorted(spark_rows(many.where("as_of = '2005-01-01'"))) == sorted(spark_rows(few))
    latest = {(row["year"], row["noc"]): row["total"] for row in many.where("as_of = '2030-01-01'").collect()}
    assert all(row["total"] <= latest[row["year"], row["noc"]] for row in few.collect())


def test_changes_between_publications(spark):
    def entry(name, year, height=180, noc="A"):
        return (name, None, "City", noc, year, "Sport", "Event", "F", height, None)
    earlier = [entry("kept", 1996), entry("twice", 1996), entry("twice", 1996), entry("gone", 2000), entry("same", 2004),
               entry("grown", 2000), entry("no year", None), entry(None, 1992, noc="x"), entry("x", 1992, noc=None)]
    later = [entry("kept", 1996), entry("twice", 1996), entry("new", 2008), entry("same", 2004), entry("grown", 2000, None),
             entry(None, 1992, noc="x"), entry("x", 1992, noc=None)]
    tables = [spark.createDataFrame(rows, ENTRIES) for rows in (earlier, later)]
    found = entries_changes(*tables)
    assert found.columns == [*ENTRY_COLUMNS, "before", "after"]
    assert {(row["name"], row["height"], row["before"], row["after"]) for row in found.collect()} == {
        ("twice", 180, 2, 1), ("gone", 180, 1, 0), ("new", 180, 0, 1), ("grown", 180, 1, 0), ("grown", None, 0, 1),
        ("no year", 180, 1, 0)}
    assert {(row["name"], row["after"], row["before"]) for row in entries_changes(*reversed(tables)).collect()} == {
        (row["name"], row["before"], row["after"]) for row in found.collect()}
    assert entries_changes(tables[0], tables[0]).collect() == []


def test_compared_entries_keep_odd_values_and_cross_the_network_as_one_text(spark):
    odd = [('a"b', "", "x,y", None, 1996, "[", "null", "\\", None, 0.1), (None, "null", "\u001f", "", 1996, "]", "é\n", " ", -1, 1e-7)]
    zero = [("z", None, "c", "n", 1996, "s", "e", "F", 1, weight) for weight in (0.0, -0.0)]
    earlier, later = (spark.createDataFrame(rows, ENTRIES) for rows in ([zero[0]], [zero[1], *odd]))
    found = entries_changes(earlier, later)
    assert {tuple(row) for row in found.collect()} == {(*row, 0, 1) for row in odd}
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffled_by = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert shuffled_by and all("," not in key for key in shuffled_by)


def test_years_with_other_numbers_of_entries_are_told_by_the_year_alone(spark):
    def entry(year, name):
        return (name, None, "City", "A", year, "Sport", "Event", "F", 180, None)
    earlier = [entry(None, "a"), entry(1996, "a"), entry(2000, "a"), entry(2004, "a"), entry(2004, None)]
    later = [entry(1996, "a"), entry(1996, "a"), entry(2000, "b"), entry(2004, None), entry(2004, "a")]
    sides = [spark.createDataFrame(rows, ENTRIES).withColumn("side", F.lit(side)) for side, rows in enumerate((earlier, later))]
    fails = F.when(F.col("year").isNull() | (F.col("year") == 1996), F.raise_error(F.lit("name read"))).otherwise(F.col("name"))
    assert set(differing_years(sides[0].unionAll(sides[1]).withColumn("name", fails))) == {None, 1996, 2000}
    assert differing_years(sides[0].unionAll(sides[0].withColumn("side", F.lit(1)))) == []
    assert differing_years(sides[0].limit(0)) == []
