"""Events that athletes often enter together, which a timetable should keep apart."""

from __future__ import annotations

import uuid

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.relational import in_even_parts
from podium.session import work_dir
from podium.sources.sinks import stage


def athlete_programmes(results: DataFrame, games: DataFrame, competitions: DataFrame) -> DataFrame:
    """(events): the distinct events of one athlete at the Games of one season and year."""
    return (results.select("athlete_id", "game_id", "event_id").distinct()
            .join(games.select("game_id", "season", "year"), "game_id")
            .join(competitions.where("event IS NOT NULL").select("event_id", "event"), "event_id")
            .groupBy("season", "year", "athlete_id").agg(F.collect_set("event").alias("events")).select("events"))


def event_counts(programmes: DataFrame) -> DataFrame:
    """(event, programmes, listed_first, of_several): one row per event of the programmes.

    ``listed_first`` counts the programmes that begin with the event, so its sum is the
    number of all programmes; ``of_several`` counts those of them with further events.
    """
    listed = (programmes.select("events", F.size("events").alias("size"))
              .select("size", F.posexplode_outer("events").alias("at", "event")))
    first = F.coalesce("at", F.lit(0)) == 0
    return listed.groupBy("event").agg(
        F.count(F.lit(1)).alias("programmes"), F.count_if(first).alias("listed_first"),
        F.count_if(first & (F.col("size") > 1)).alias("of_several"))


def events_entered_together(programmes: DataFrame, one_in: int = 10_000) -> DataFrame:
    """(events, size, programmes, lift) of all sets of events that many programmes contain.

    A set counts from two programmes on, and from one in ``one_in`` of all.
    ``programmes`` has the rows of :func:`athlete_programmes` and is read twice: to
    count the events, and to search the programmes of several events, as the others
    contain no set. ``lift`` compares a set with what chance would bring together.
    """
    folder = work_dir(programmes.sparkSession, "podium", "events_together", uuid.uuid4().hex)
    counts = stage(event_counts(programmes), f"{folder}/counts")
    total, several = counts.select(F.sum("listed_first"), F.sum("of_several")).first()
    total, several = total or 0, several or 0
    least = max(2, -(-total // one_in))
    growth = FPGrowth(itemsCol="events", minSupport=min(1.0, (least - 0.5) / max(several, 1)))
    # As many parts as for all programmes, so that none holds more than it would with them.
    # Kept while it is searched, as each step of the search would deal the rows out again.
    searched = in_even_parts(programmes.where("size(events) > 1"), total).persist()
    try:
        sets = stage(growth.fit(searched).freqItemsets.where(f"size(items) > 1 AND freq >= {least}")
                     .select(F.array_sort("items").alias("items"), "freq"), f"{folder}/sets")
    finally:
        searched.unpersist()
    every = F.lit(float(max(total, 1)))
    single = counts.select("event", (F.col("programmes") / every).alias("share"))
    return (sets.withColumn("event", F.explode("items")).join(single, "event").groupBy("items", "freq")
            .agg(F.product("share").alias("by_chance"))
            .select(F.array_join("items", " + ").alias("events"), F.size("items").alias("size"),
                    F.col("freq").alias("programmes"), (F.col("freq") / every / F.col("by_chance")).alias("lift")))
