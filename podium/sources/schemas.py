"""Declared schemas of the raw sources and the published tables.

Declaring the schemas instead of inferring them saves a pass over every input
file, keeps id columns 64-bit whatever a sample looks like, and lets the CSV
reader check each file's header against the expected column order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw sources -----------------------------------------------------------------

#: One row per athlete in one event at one Games, as delivered per Games.
RESULT_FILE = _schema(
    ("athlete_id", LongType()), ("game_id", LongType()), ("sport_id", LongType()),
    ("team_id", LongType()), ("event_id", LongType()), ("age", IntegerType()),
    ("medal", StringType()),
)

#: The stacked results as stored, with the time each row entered the source system.
RESULTS = _schema(
    *[(f.name, f.dataType) for f in RESULT_FILE.fields], ("recorded_at", TimestampType()),
)

ATHLETES = _schema(("id", LongType()), ("name", StringType()), ("gender", StringType()),
                   ("height", IntegerType()), ("weight", DoubleType()))
GAMES = _schema(("game_id", LongType()), ("year", IntegerType()), ("season", StringType()),
                ("city_id", LongType()))
CITIES = _schema(("city_id", LongType()), ("city", StringType()), ("country", StringType()))
SPORTS = _schema(("sport_id", LongType()), ("sport", StringType()))
COMPETITIONS = _schema(("event_id", LongType()), ("event", StringType()))
TEAMS = _schema(("team_id", LongType()), ("team", StringType()), ("noc", StringType()))
NOC_REGIONS = _schema(("noc", StringType()), ("region", StringType()), ("notes", StringType()))

#: Later editions delivered already flat; height and weight are still text.
LATE_ENTRIES = _schema(
    ("name", StringType()), ("medal", StringType()), ("city", StringType()),
    ("noc", StringType()), ("year", IntegerType()), ("sport", StringType()),
    ("event", StringType()), ("gender", StringType()), ("height", StringType()),
    ("weight", StringType()),
)

# Published tables ------------------------------------------------------------

#: The wide entries table every report reads.
ENTRIES = _schema(
    ("name", StringType()), ("medal", StringType()), ("city", StringType()),
    ("noc", StringType()), ("year", IntegerType()), ("sport", StringType()),
    ("event", StringType()), ("gender", StringType()), ("height", IntegerType()),
    ("weight", DoubleType()),
)
ENTRY_COLUMNS = [f.name for f in ENTRIES.fields]

HOSTS = _schema(("year", IntegerType()), ("season", StringType()), ("noc", StringType()))

SOURCES = {
    "results": RESULTS,
    "athletes": ATHLETES,
    "games": GAMES,
    "cities": CITIES,
    "sports": SPORTS,
    "competitions": COMPETITIONS,
    "teams": TEAMS,
    "noc_regions": NOC_REGIONS,
    "late_entries": LATE_ENTRIES,
    "hosts": HOSTS,
}
