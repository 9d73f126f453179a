"""Typical and extreme deviations per gage type and checkpoint, kept current load by load.

Every load adds a small quantile sketch of its own readings for each group. The
percentiles of all loads come from merging the sketches, so no reading is read
twice. The sketches of loads that are added together share files, so many small
loads do not make many small files. Each is marked with the time it was added: a
load that is repeated replaces its own sketches only, as its latest ones count.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of the sketches; keeps the rank of a percentile within half a percentage point.
SKETCH_SIZE = 1000
GROUP = ["gage_type", "checkpoint"]


def stored_deviations(gages: DataFrame, events: DataFrame, readings: DataFrame) -> DataFrame:
    """(gage_type, checkpoint, value) of the stored readings of known gages."""
    owners = events.select(F.col("id").alias("calibration_id"), "gage_id").join(gages.select(F.col("id").alias("gage_id"), "gage_type"), "gage_id")
    return readings.join(owners, "calibration_id").select(*GROUP, "value")


def add_loads(deviations: DataFrame, load: Column, state: str) -> None:
    """Add the sketches of one or more loads to the folder ``state``.

    ``deviations`` has ``gage_type``, ``checkpoint`` and ``value``; ``load`` names each row's
    load. Null values and checkpoints other than A, B and C do not count.
    """
    size = F.abs(F.col("value") * 100_000).cast("long")
    kept = deviations.filter(F.col("value").isNotNull() & F.col("checkpoint").isin("A", "B", "C"))
    sketches = kept.groupBy(load.alias("load"), *GROUP).agg(F.count("*").alias("readings"), F.kll_sketch_agg_bigint(size, F.lit(SKETCH_SIZE)).alias("sketch"))
    sketches.withColumn("added", F.lit(time.time_ns())).write.mode("append").parquet(state)


def deviation_percentiles(spark: SparkSession, state: str) -> DataFrame:
    """Readings and the 50th, 95th and 99th percentile of their magnitude, per gage type and checkpoint, over all loads."""
    sketches = spark.read.parquet(state)
    latest = sketches.groupBy(F.col("load").alias("of")).agg(F.max("added").alias("last"))
    valid = sketches.join(latest, F.col("load").eqNullSafe(F.col("of")) & (F.col("added") == F.col("last")), "left_semi")
    merged = valid.groupBy(*GROUP).agg(F.sum("readings").alias("readings"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    percentile = lambda p: (F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).cast("decimal(15,0)") / 100_000).cast("decimal(10,5)").alias(f"p{p}")
    return merged.select(*GROUP, "readings", *[percentile(p) for p in (50, 95, 99)])
