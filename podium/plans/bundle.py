"""The reporting job: every report for one chosen year, medal and committee.

The entries are built once and written as a staging table partitioned by
year; all reports then read that table. The write cuts the lineage (a lost
executor recomputes from the staging files, not from the raw sources), the
per-year reports read only their year's partition, and nothing is cached in
executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.functions.expressions import check_medal
from podium.plans import medals, participation, programme
from podium.plans.ingest import read_published_entries, store_entries_by_year
from podium.sources import sinks


def bundle_reports(entries: DataFrame, year: int, medal: str, noc: str) -> dict[str, DataFrame]:
    """The parameterised and trend reports, by name, for one year, medal and committee."""
    check_medal(medal)
    winners = (("event_podiums", medals.event_podiums(entries, year)) if medal == "Any"
               else ("event_winners", medals.event_winners(entries, year, medal)))
    return dict([
        ("medalists", medals.medalists(entries, year, medal)),
        ("medalists_by_noc", medals.medalists_by_noc(entries, year, medal)),
        ("medal_events_by_noc", medals.medal_events_by_noc(entries, year, medal)),
        ("medal_event_total", medals.medal_event_total(entries, year, medal)),
        ("entries_by_noc", participation.entries_by_noc(entries, year)),
        ("edition_totals", participation.edition_totals(entries, year)),
        winners,
        ("medal_table", medals.medal_table(entries, year, medal)),
        ("medal_progression", medals.medal_progression(entries, noc, medal)),
        ("team_gender_split", participation.team_gender_split(entries, noc, year)),
        ("entries_per_edition", participation.entries_per_edition(entries)),
        ("nocs_per_edition", participation.nocs_per_edition(entries)),
        ("sports_per_edition", participation.sports_per_edition(entries)),
        ("event_entries_per_edition", participation.event_entries_per_edition(entries)),
        ("gender_breakdown", participation.gender_breakdown(entries)),
        ("events_per_year", programme.events_per_year(entries)),
    ])


def report_bundle(spark: SparkSession, entries: DataFrame, out_root: str, year: int,
                  medal: str, noc: str) -> DataFrame:
    """Write every report to ``out_root/<report>`` (replacing it); (report, rows) per report.

    Of the two reports on winners only one applies to a medal. Where an earlier
    run left the other, it is replaced by an empty table.
    """
    check_medal(medal)
    staging = f"{out_root}/_entries_by_year"
    store_entries_by_year(entries, staging)
    staged = read_published_entries(spark, staging)
    counts = []
    for name, report in bundle_reports(staged, year, medal, noc).items():
        counts.append((name, sinks.publish_counted(report, f"{out_root}/{name}")))
    other = f"{out_root}/{'event_winners' if medal == 'Any' else 'event_podiums'}"
    if sinks.is_written(spark, other):
        sinks.publish(sinks.read_table(spark, other).limit(0), other)
    return spark.createDataFrame(counts, "report string, rows bigint")
