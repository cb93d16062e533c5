"""Hand-checked answers on a small entries table built in the test.

The table mixes the three kinds of "no medal" (the text 'null', SQL NULL and
the marker 'NA', which counts as a medal under 'Any'), a team event with two
gold winners, an athlete in two events, a year with two host cities and a
women-only edition. Names and places are made up for the test.
"""

from __future__ import annotations

import pytest

from podium.plans import medals, participation, programme
from podium.sources.schemas import ENTRIES

ROWS = [
    ("Bea", "G", "Alpha", "GBR", 2000, "Rowing", "Pair", "F", 178, 70.5),
    ("Ada", "G", "Alpha", "GBR", 2000, "Rowing", "Pair", "F", 180, 72.0),
    ("Cal", "G", "Alpha", "DEU", 2000, "Running", "Sprint", "M", 185, 80.0),
    ("Dov", "S", "Alpha", "DEU", 2000, "Running", "Sprint", "M", None, None),
    ("Eli", "B", "Alpha", "GBR", 2000, "Running", "Sprint", "M", 176, 68.0),
    ("Eli", "null", "Alpha", "GBR", 2000, "Running", "Mile", "M", 176, 68.0),
    ("Fox", None, "Alpha", "FRA", 2000, "Running", "Mile", "M", 171, 60.0),
    ("Gus", "G", "Beta", "FRA", 2000, "Riding", "Jump", "M", 169, 64.0),
    ("Hal", "G", "Gamma", "GBR", 1996, "Running", "Sprint", "M", 182, 77.0),
    ("Ivy", "S", "Delta", "GBR", 2004, "Rowing", "Pair", "F", 175, 69.0),
    ("Joy", "NA", "Delta", "GER", 2004, "Rowing", "Pair", "F", 174, 66.5),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(ROWS, ENTRIES)


def rows(df):
    return [tuple(r) for r in df.collect()]


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_medalists_counts_na_as_a_medal(golden):
    assert medals.medalists(golden, 2000, "Any").count() == 6
    assert medals.medalists(golden, 2000, "G").count() == 4
    assert medals.medalists(golden, 2004, "Any").count() == 2


def test_medalists_are_ordered_by_committee(golden):
    nocs = [r["noc"] for r in medals.medalists(golden, 2000, "Any").collect()]
    assert nocs == sorted(nocs)


def test_three_ways_of_counting_medals(golden):
    assert as_dict(medals.medalists_by_noc(golden, 2000)) == {"GBR": 3, "DEU": 2, "FRA": 1}
    assert as_dict(medals.medal_events_by_noc(golden, 2000)) == {"GBR": 2, "DEU": 1, "FRA": 1}
    assert rows(medals.medal_table(golden, 2000)) == [("DEU", 2), ("GBR", 2), ("FRA", 1)]
    assert as_dict(medals.medal_table(golden, 2000, "G")) == {"GBR": 1, "DEU": 1, "FRA": 1}


def test_medal_event_total_and_edition_totals(golden):
    assert rows(medals.medal_event_total(golden, 2000)) == [(3,)]
    assert rows(participation.edition_totals(golden, 2000)) == [(4, 8, 3)]
    assert as_dict(participation.entries_by_noc(golden, 2000)) == {"GBR": 4, "DEU": 2, "FRA": 2}


def test_empty_year_gives_one_row_of_zeros(golden):
    assert rows(medals.medal_event_total(golden, 1900)) == [(0,)]
    assert rows(participation.edition_totals(golden, 1900)) == [(0, 0, 0)]
    assert rows(participation.team_gender_split(golden, "USA", 2000)) == [(0, 0, 0.0, 0.0)]
    assert medals.medal_table(golden, 1900).count() == 0


def test_trends_per_edition(golden):
    assert rows(participation.entries_per_edition(golden)) == [
        ("1996-Gamma", 1), ("2000-Alpha", 7), ("2000-Beta", 1), ("2004-Delta", 2)]
    assert [r[1] for r in rows(participation.nocs_per_edition(golden))] == [1, 3, 1, 2]
    assert [r[1] for r in rows(participation.sports_per_edition(golden))] == [1, 2, 1, 1]


def test_event_podiums_in_podium_order(golden):
    assert rows(medals.event_podiums(golden, 2000)) == [
        ("Jump", "FRA", "G", "Gus"), ("Pair", "GBR", "G", "Ada,Bea"),
        ("Sprint", "DEU", "G", "Cal"), ("Sprint", "DEU", "S", "Dov"),
        ("Sprint", "GBR", "B", "Eli")]


def test_gender_breakdown_rounds_shares(golden):
    assert rows(participation.gender_breakdown(golden)) == [
        ("1996-Gamma", 1, 0, 100.0, 0.0), ("2000-Alpha", 5, 2, 71.43, 28.57),
        ("2000-Beta", 1, 0, 100.0, 0.0), ("2004-Delta", 0, 2, 0.0, 100.0)]


def test_progression_and_events_per_year(golden):
    assert rows(medals.medal_progression(golden, "GBR")) == [
        ("1996-Gamma", 1), ("2000-Alpha", 2), ("2004-Delta", 1)]
    assert rows(programme.events_per_year(golden)) == [("1996", 1), ("2000", 4), ("2004", 1)]


def test_team_gender_split(golden):
    assert rows(participation.team_gender_split(golden, "GBR", 2000)) == [(2, 2, 50.0, 50.0)]


def test_laws_between_the_medal_counts(golden):
    table = as_dict(medals.medal_table(golden, 2000))
    events = as_dict(medals.medal_events_by_noc(golden, 2000))
    members = as_dict(medals.medalists_by_noc(golden, 2000))
    for noc in table:
        assert events[noc] <= table[noc] <= members[noc]


def test_event_held_by_two_hosts_lists_winners_twice(spark):
    # Made-up entries: one event listed under two host cities of one year.
    data = [("Ann", "G", "North", "GBR", 1956, "Riding", "Jump", "F", None, None),
            ("Bob", None, "South", "FRA", 1956, "Riding", "Jump", "M", None, None)]
    df = spark.createDataFrame(data, ENTRIES)
    assert rows(medals.event_podiums(df, 1956)) == [("Jump", "GBR", "G", "Ann,Ann")]
    assert rows(medals.medal_table(df, 1956)) == [("GBR", 1)]


def test_null_event_and_null_names(spark):
    # Made-up entries: a medal row without an event, and winners without names.
    data = [(None, "G", "North", "GBR", 1960, "Riding", "Jump", "F", None, None),
            (None, "G", "North", "GBR", 1960, "Riding", "Jump", "F", None, None),
            ("Cy", "S", "North", "FRA", 1960, "Riding", None, "M", None, None)]
    df = spark.createDataFrame(data, ENTRIES)
    assert rows(medals.event_podiums(df, 1960)) == [("Jump", "GBR", "G", "")]
    assert as_dict(medals.medalists_by_noc(df, 1960)) == {"GBR": 2, "FRA": 1}
    assert as_dict(medals.medal_events_by_noc(df, 1960)) == {"GBR": 1, "FRA": 0}
    assert rows(medals.medal_event_total(df, 1960)) == [(2,)]
    assert as_dict(medals.medal_table(df, 1960)) == {"GBR": 1}


def test_invalid_medal_argument_is_rejected(golden):
    with pytest.raises(ValueError):
        medals.medal_table(golden, 2000, "Gold")
    with pytest.raises(ValueError):
        medals.event_winners(golden, 2000, "Any")
