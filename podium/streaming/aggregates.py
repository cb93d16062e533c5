"""Live aggregates over results arriving during the Games.

Result rows stream in; the lookup tables are static and joined to each
micro-batch (stream-static joins), exactly as the batch star join does. State
lives in the checkpoint, so a restarted query resumes its totals instead of
recounting or losing rows.

Each job publishes its current totals through ``foreachBatch``:

* complete-mode aggregates (medal table, edition counts) publish the full,
  current result after every micro-batch - idempotent if a batch is replayed,
  and readers always find the whole table of one batch;
* the watermarked daily volume runs in update mode and appends each batch's
  changed rows, tagged with the batch id, to a change log partitioned by batch;
  a replayed batch overwrites its own partition, and readers take the latest
  value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.expressions import edition_label, medal_passes
from podium.plans.ingest import entries_table
from podium.sources.sinks import publish
from podium.sources.tables import SourceTables


def _await(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _publish_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, path)
    return write


def streamed_entries(tables: SourceTables, results: DataFrame) -> DataFrame:
    """Published entries of a stream of result rows, joined to the static lookups."""
    t = tables
    return entries_table(results, t.athletes, t.games, t.cities, t.sports, t.teams,
                         t.competitions)


def live_medal_table(entries: DataFrame) -> DataFrame:
    """Streaming (year, noc, medals): distinct (event, medal) podium places per committee.

    The de-duplication state holds one row per podium place, a set bounded by
    the programme rather than by the number of results.
    """
    places = (entries.where(F.col("year").isNotNull() & F.col("event").isNotNull()
                            & medal_passes("Any"))
              .select("year", "noc", "event", "medal")
              .dropDuplicates(["year", "noc", "event", "medal"]))
    return places.groupBy("year", "noc").agg(F.count("noc").alias("medals"))


def live_edition_counts(entries: DataFrame) -> DataFrame:
    """Streaming (edition, entries): named entries per edition."""
    return entries.groupBy(edition_label().alias("edition")).agg(F.count("name").alias("entries"))


def run_complete(agg: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep ``table`` equal to the current complete result of a streaming aggregate."""
    writer = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_publish_each_batch(table)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_volume(results: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Streaming (game_id, day, rows) by recording day, dropping rows later than ``lateness``.

    The watermark trails the latest recording time seen by ``lateness``; rows
    recorded before it are dropped and day windows older than it leave the
    state store, so state stays bounded however long the stream runs.
    """
    return (results.withWatermark("recorded_at", lateness)
            .groupBy("game_id", F.window("recorded_at", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("game_id", F.to_date(F.col("w.start")).alias("day"), "rows"))


def run_change_log(agg: DataFrame, log: str, checkpoint: str, available_now: bool = True):
    """Append each micro-batch's updated rows to ``log``, partitioned by batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log))

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_from_change_log(spark: SparkSession, log: str, keys: list[str],
                           values: list[str]) -> DataFrame:
    """Current value per key of an update-mode change log (the latest batch wins)."""
    changes = spark.read.parquet(log)
    latest = [F.max_by(F.col(v), F.col("batch_id")).alias(v) for v in values]
    return changes.groupBy(*keys).agg(*latest)


def stream_and_wait(query) -> None:
    """Block until an ``availableNow`` query has drained its input."""
    _await(query)


# The totals once every row has arrived, in plain SQL (see podium.plans.sql_context).

LIVE_MEDAL_TABLE_SQL = """
SELECT year, noc, count(noc) AS medals FROM (
  SELECT DISTINCT year, noc, event, medal FROM published
  WHERE year IS NOT NULL AND event IS NOT NULL AND medal IS NOT NULL AND medal <> 'null')
GROUP BY year, noc
"""

LIVE_EDITION_COUNTS_SQL = """
SELECT CAST(year AS VARCHAR) || '-' || city AS edition, count(name) AS entries
FROM published GROUP BY 1
"""
