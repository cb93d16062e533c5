"""Continuous ingestion of result files as they land.

The landing folder is read as a file stream with the declared schema. Spark's
file source remembers which files it has read (in the checkpoint) and the
file sink commits each micro-batch atomically in its own log, so every landed
row is appended exactly once however often the job is stopped and restarted.

Jobs here run with ``availableNow``: they process everything that has landed
(in micro-batches of ``max_files_per_batch`` files) and stop, which suits a
scheduled job; the same query with a processing-time trigger runs forever.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.plans.ingest import RESULT_COLUMNS
from podium.sources.file_checks import check_parquet_columns, checked_as_read
from podium.sources.schemas import RESULT_FILE, RESULTS


#: Result columns that are never empty; a Parquet file without one of them
#: (renamed or missing) reads it as NULL in every row.
REQUIRED_IDS = ["athlete_id", "game_id", "sport_id", "team_id", "event_id"]


def require_ids(df: DataFrame) -> DataFrame:
    """Fail the micro-batch when a required id is NULL, naming the columns to check.

    Parquet files are read by column name, so a landed file whose columns
    differ from the schema shows up as NULL ids rather than as a header error.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_IDS])
    return df.withColumn("athlete_id", F.when(~missing, F.col("athlete_id")).otherwise(
        F.raise_error(F.lit("result row without an id: check the landed file's columns "
                            + ", ".join(REQUIRED_IDS)))))


def read_result_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                       max_files_per_batch: int | None = None) -> DataFrame:
    """Result rows of files landing in ``landing`` as a stream.

    CSV files must carry a header naming the declared columns in order
    (``enforceSchema=False``), otherwise the batch fails; Parquet files are
    read by column name with the declared schema, and a batch fails when one of
    its files has other columns, or a NULL in a required id (:func:`require_ids`).
    """
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_batch))
    if fmt == "csv":
        return (reader.schema(RESULT_FILE).option("header", True)
                .option("enforceSchema", False).csv(landing))
    check_parquet_columns(spark, landing, RESULT_FILE)
    return require_ids(checked_as_read(reader.schema(RESULTS).parquet(landing), RESULT_FILE))


def start_results_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         fmt: str = "parquet", max_files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start appending landed result rows (age dropped) to the Parquet table ``table``."""
    stream = read_result_stream(spark, landing, fmt, max_files_per_batch).select(*RESULT_COLUMNS)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table)


def ingest_landed_results(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          fmt: str = "parquet", max_files_per_batch: int | None = None) -> DataFrame:
    """Append everything landed since the last run, then return the results table."""
    query = start_results_ingest(spark, landing, table, checkpoint, fmt, max_files_per_batch)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.schema(RESULT_FILE).parquet(table).select(*RESULT_COLUMNS)


def compact_results_table(spark: SparkSession, table: str, compacted: str,
                          files: int | None = None) -> DataFrame:
    """Rewrite a streamed results table into ``compacted`` as fewer, larger files.

    A file sink adds one file per task and micro-batch, so a table fed all
    season holds many small files. Reading it through the sink's log (only
    committed batches) and writing it once, rebalanced, gives well-sized
    files; ``files`` fixes their number instead. The streamed table is left as
    it is; readers switch to ``compacted``.
    """
    rows = spark.read.parquet(table).select(*RESULT_COLUMNS)
    rows = rows.repartition(int(files)) if files else rows.hint("rebalance")
    rows.write.mode("overwrite").parquet(compacted)
    return spark.read.parquet(compacted)
