"""Joins to what was known at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, on: list[str], left_time: str, right_time: str,
               inclusive: bool = False) -> DataFrame:
    """Each row of ``left`` with the columns of the latest earlier row of ``right`` that has the same keys.

    ``right`` holds states, each valid until the next one of its keys. Without an
    earlier state the columns are NULL; with ``inclusive`` a state of the same time
    counts. Of states of one time, any may be taken. NULL keys equal each other;
    states without a time are left out, and rows without a time get no state.

    Both sides are sorted together by keys and time, once, so the cost does not
    depend on how many states lie before a row. All rows of one combination of keys
    pass one task in order: reduce ``right`` to the states that differ beforehand.
    """
    values = [name for name in right.columns if name not in (*on, right_time)]
    state_type = right.select(F.struct(*values).alias("state")).schema["state"].dataType
    row_type = left.select(F.struct(*left.columns).alias("row")).schema["row"].dataType
    rows = left.select(*on, F.col(left_time).cast("timestamp").alias("_time"), F.lit(inclusive).alias("_second"),
                       F.struct(*left.columns).alias("_row"), F.lit(None).cast(state_type).alias("_state"))
    states = right.where(F.col(right_time).isNotNull()).select(
        *on, F.col(right_time).cast("timestamp").alias("_time"), F.lit(not inclusive).alias("_second"),
        F.lit(None).cast(row_type).alias("_row"), F.struct(*values).alias("_state"))
    until_now = (Window.partitionBy(*on).orderBy(F.asc_nulls_first("_time"), "_second")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = F.last("_state", ignorenulls=True).over(until_now)
    return (rows.unionAll(states).withColumn("_state", known).where("_row IS NOT NULL")
            .select("_row.*", *[F.col(f"_state.{name}").alias(name) for name in values]))
