"""Podium corrections while results arrive.

The state of the stream is the earliest result of every podium place, a set
bounded by the programme, not by the number of results. It does not depend on the
order of arrival or on where batches and runs end. After each micro-batch the
corrections that follow from it are published anew, because an older result that
arrives later can also take a correction back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.codes import recode
from podium.plans.sql_context import recode_sql
from podium.sources.sinks import publish

#: A committee that joins a podium later than this after its first one is a correction.
SETTLED_AFTER_DAYS = 30


def podium_places(results: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """(game_id, event_id, medal, noc, joined_at): since when each committee has been on a podium."""
    codes = teams.where("noc IS NOT NULL").select("team_id", recode("noc").alias("noc"))
    return (results.where(F.col("medal").isin("G", "S", "B")).join(games.select("game_id"), "game_id", "left_semi")
            .join(codes, "team_id").groupBy("game_id", "event_id", "medal", "noc")
            .agg(F.min("recorded_at").alias("joined_at")))


def podium_corrections(places: DataFrame) -> DataFrame:
    """The places taken long after the podium's first, with the number of committees that held the medal before."""
    podium = Window.partitionBy("game_id", "event_id")
    earlier = F.rank().over(Window.partitionBy("game_id", "event_id", "medal").orderBy("joined_at")) - 1
    settled = F.min("joined_at").over(podium) + F.make_dt_interval(F.lit(SETTLED_AFTER_DAYS))
    return (places.withColumn("settled_at", settled).withColumn("earlier_holders", earlier.cast("long"))
            .where("joined_at > settled_at").drop("settled_at"))


def run_podium_corrections(places: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep the published ``table`` equal to the corrections that follow from all results so far."""
    def report(batch: DataFrame, batch_id: int) -> None:
        publish(podium_corrections(batch), table)

    writer = places.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(report)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# The corrections once every row has arrived, in plain SQL (see podium.plans.sql_context).

PODIUM_CORRECTIONS_SQL = f"""
places AS (
  SELECT r.game_id, r.event_id, r.medal, {recode_sql('t.noc')} AS noc, min(r.recorded_at) AS joined_at
  FROM results r JOIN teams t ON t.team_id = r.team_id
  WHERE t.noc IS NOT NULL AND r.medal IN ('G', 'S', 'B') AND r.game_id IN (SELECT game_id FROM games)
  GROUP BY ALL)
-- query
SELECT p.*, (SELECT count(*) FROM places o WHERE o.game_id = p.game_id AND o.event_id = p.event_id
             AND o.medal = p.medal AND o.joined_at < p.joined_at) AS earlier_holders
FROM places p
WHERE epoch_us(p.joined_at) > 30 * 86400 * 1000000::BIGINT
      + (SELECT min(epoch_us(f.joined_at)) FROM places f WHERE f.game_id = p.game_id AND f.event_id = p.event_id)
"""
