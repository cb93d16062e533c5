"""The reports stated in plain SQL over the raw tables.

Each report module keeps, beside its Spark code, a SQL body named for what it
computes. :func:`statement_sql` puts a body in context: the raw tables are
expected as views under their source names (results, athletes, games, cities,
sports, competitions, teams, noc_regions, late_entries), and the common
relations below are defined as CTEs:

* ``params``     - the report parameters (year, medal, noc, k, n);
* ``published``  - the published entries plus games.season;
* ``late``       - the late editions with height and weight cast;
* ``e``          - the entries the reports read (published + late);
* ``medal_rows`` - rows of ``e`` for the year whose medal passes.

The statements are written for DuckDB and are what the test-suite compares
the Spark reports with. They state *what* a report returns and make no attempt
at an efficient plan.
"""

from __future__ import annotations

from podium.functions.codes import code_map_values_sql

#: Default edition: the n-th Summer Games label in chronological order.
DEFAULT_EDITION_BODY = """
SELECT label, year FROM (
  SELECT CAST(g.year AS VARCHAR) || ' ' || c.city AS label, g.year
  FROM games g JOIN cities c ON g.city_id = c.city_id
  WHERE g.season = 'Summer')
ORDER BY year, label
LIMIT 1 OFFSET ({n} - 1)
"""

#: Exact number check used for late heights and weights.
NUMBER_RE = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"


def _number(col: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({col}), {NUMBER_RE}) "
            f"THEN CAST(trim({col}) AS DOUBLE) END")


def recode_sql(col: str) -> str:
    """Exact whole-value recode of a code column."""
    return f"coalesce((SELECT new FROM code_map WHERE old = {col}), {col})"


def context_sql(year: int | None = None, medal: str = "Any", noc: str = "GBR",
                k: int = 10, n: int = 10) -> str:
    """The CTE list shared by every SQL statement (without ``WITH``)."""
    year_sql = (str(int(year)) if year is not None
                else f"(SELECT year FROM ({DEFAULT_EDITION_BODY.format(n=10)}))")
    medal_pred = ("m.medal IS NOT NULL AND m.medal <> 'null'" if medal == "Any"
                  else f"m.medal = '{medal}'")
    return f"""
params AS (SELECT {year_sql} AS year, '{medal}' AS medal, '{noc}' AS noc,
                  {int(k)} AS k, {int(n)} AS n),
code_map(old, new) AS {code_map_values_sql()},
published AS (
  SELECT a.name, r.medal, c.city, {recode_sql('t.noc')} AS noc, g.year, s.sport,
         v.event, a.gender, a.height, a.weight, g.season
  FROM results r
  JOIN games g ON r.game_id = g.game_id
  JOIN cities c ON g.city_id = c.city_id
  JOIN sports s ON r.sport_id = s.sport_id
  JOIN teams t ON r.team_id = t.team_id
  JOIN competitions v ON r.event_id = v.event_id
  JOIN athletes a ON r.athlete_id = a.id),
late AS (
  SELECT name, medal, city, noc, year, sport, event, gender,
         CAST(trunc({_number('height')}) AS INTEGER) AS height,
         {_number('weight')} AS weight
  FROM late_entries),
e AS (
  SELECT name, medal, city, noc, year, sport, event, gender, height, weight FROM published
  UNION ALL
  SELECT name, medal, city, noc, year, sport, event, gender, height, weight FROM late),
passing AS (SELECT m.* FROM e m WHERE {medal_pred}),
medal_rows AS (SELECT * FROM passing WHERE year = (SELECT year FROM params)),
ed AS (SELECT *, {edition_sql()} AS edition FROM e),
medal_tables AS (
  SELECT year, noc, count(noc) AS medals FROM (
    SELECT DISTINCT year, noc, event,
           CASE WHEN (SELECT medal FROM params) = 'Any' THEN medal ELSE sport END AS place
    FROM passing WHERE year IS NOT NULL AND event IS NOT NULL)
  GROUP BY year, noc),
games_pub AS (
  SELECT g.year, g.season, c.city, c.country
  FROM games g JOIN cities c ON g.city_id = c.city_id),
nocs_pub AS (SELECT {recode_sql('noc_regions.noc')} AS noc, region, notes FROM noc_regions),
seasoned AS (
  SELECT name, medal, city, noc, year, sport, event, gender, height, weight, season
  FROM published
  UNION ALL
  SELECT name, medal, city, noc, year, sport, event, gender, height, weight, 'Summer'
  FROM late)
"""


def statement_sql(body: str, **params) -> str:
    """A runnable statement: the shared CTEs, then ``body``.

    A body that needs CTEs of its own lists them (``name AS (...)``, comma
    separated) above a line ``-- query`` that precedes its final ``SELECT``.
    """
    if "-- query" in body:
        ctes, query = body.split("-- query", 1)
        return f"WITH {context_sql(**params)}, {ctes.strip().rstrip(',')}\n{query}"
    return f"WITH {context_sql(**params)}\n{body}"


def round2_sql(expr: str) -> str:
    """Round half up to 2 decimals the way Spark does for doubles."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


def edition_sql(year: str = "year", city: str = "city") -> str:
    """``year-city`` label, NULL when either part is NULL."""
    return f"(CAST({year} AS VARCHAR) || '-' || {city})"
