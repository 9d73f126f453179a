"""Stable keys for gages, calibration events and readings.

Ids are derived from natural keys instead of a global sequence, so they need
no global sort and a retried task recomputes the same values. Stored tables
keep integer ids; derived ids carry a letter prefix, so they never equal the
decimal text of a stored id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gage_key(serial: Column) -> Column:
    """Id of a new gage: depends only on its (stripped) serial number."""
    return F.concat(F.lit("g-"), F.md5(F.coalesce(serial, F.lit(""))))


def event_key(load_id: Column, *parts: Column) -> Column:
    """Id of a calibration event: depends only on the load and the source position."""
    return F.concat(F.lit("c-"), F.md5(F.to_json(F.array(load_id.cast("string"), *[p.cast("string") for p in parts]))))


def reading_key(calibration_id: Column, checkpoint: Column, reading_number: Column) -> Column:
    """Id of a reading: its event, checkpoint and reading number."""
    return F.concat_ws(":", calibration_id, checkpoint, reading_number.cast("string"))


def number_rows(df: DataFrame, order_cols: list[str], start: Column | int, name: str = "id"
                ) -> DataFrame:
    """Number rows consecutively from ``start`` in the order of ``order_cols``.

    The rows (which must be distinct on ``order_cols``) are range-partitioned
    and sorted within each partition; a row's number is the count of rows in
    earlier partitions plus its position in its own. Only one row per
    partition is brought together, so no task ever holds the whole input.
    The sorted partitions are checkpointed so that the counts and the
    positions come from one materialisation.
    """
    ranged = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        )
        .checkpoint()
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total over partitions is tiny.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (start_col + F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_part", "_pos", "_offset")
    )
