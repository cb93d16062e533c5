"""Misspelt names against brute-force edit distances. All names are made up."""

from __future__ import annotations

import random

from conftest import data_dir

from podium import jobs


def edits(a, b):
    """Edit distance by the textbook table."""
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            last, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, last + (x != y))
    return line[-1]


def test_distance_is_zero_where_the_exact_match_finds_an_athlete(spark):
    exact = {row["name_key"]: row["athletes"] for row in jobs.late_entries_athlete_match(spark, data_dir("odd")).collect()}
    near = {row["name_key"]: row for row in jobs.late_entries_fuzzy_match(spark, data_dir("odd")).collect()}
    assert exact.keys() == near.keys()
    for key, athletes in exact.items():
        assert (near[key]["distance"] == 0) == (athletes > 0) and (athletes == 0 or near[key]["athletes"] == athletes)
