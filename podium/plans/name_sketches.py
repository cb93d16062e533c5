"""Estimates of distinct names over any span of Games years, from one stored sketch per year."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A sketch has 2 to this power cells: a standard error of 0.8 percent, and some kilobytes a year.
CELL_BITS = 14


def stored_sketches(spark: SparkSession, store: str) -> DataFrame:
    """(year, names): the sketches stored so far."""
    try:
        return spark.read.schema("year int, names binary").parquet(store)
    except AnalysisException:
        return spark.createDataFrame([], "year int, names binary")


def add_new_years(entries: DataFrame, store: str) -> None:
    """Store a sketch for every year that has none yet; others are neither read again nor changed.

    The year filter reaches the scan of entries that are stored by year. All new
    sketches come in one file, so a stopped run leaves either all or none.
    """
    known = [row["year"] for row in stored_sketches(entries.sparkSession, store).select("year").distinct().collect()]
    new = entries.where(F.col("year").isNotNull() & ~F.col("year").isin(known)).groupBy("year").agg(
        F.hll_sketch_agg("name", F.lit(CELL_BITS)).alias("names"))
    new.coalesce(1).write.mode("append").parquet(store)


def names_by_span(sketches: DataFrame) -> DataFrame:
    """(first_year, last_year, names): estimated distinct names for every pair of years.

    The spans from one year on are joined up one after the other, so each takes one
    union more. Only the list of years comes to the driver.
    """
    years = F.array(*[F.lit(row["year"]) for row in sketches.select("year").distinct().collect()]).cast("array<int>")
    onwards = Window.partitionBy("first_year").orderBy("last_year")
    spans = sketches.select(F.explode(F.filter(years, lambda first: first <= F.col("year"))).alias("first_year"),
                            F.col("year").alias("last_year"), "names")
    return spans.select("first_year", "last_year", F.hll_union_agg("names").over(onwards).alias("names")).select(
        "first_year", "last_year", F.hll_sketch_estimate("names").cast("double").alias("names"))
