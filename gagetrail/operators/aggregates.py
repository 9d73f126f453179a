"""Aggregations: the reading pivot and load counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gagetrail.schemas import READING_CELLS


def pivot_readings(readings: DataFrame, key: str = "calibration_id") -> DataFrame:
    """Nine conditional maxima per event: a1 is the largest value of (A, 1), and so on.

    Conditional aggregates plan a single hash aggregate with map-side
    combining; other checkpoints and reading numbers are ignored.
    """
    aggs = [
        F.max(F.when((F.col("checkpoint") == cp) & (F.col("reading_number") == n), F.col("value"))).alias(c)
        for c, cp, n in READING_CELLS
    ]
    return readings.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def load_counts(units: DataFrame, accepted: str, job: str) -> DataFrame:
    """One report row: units found, units imported and their difference.

    ``units`` holds one row per unit found, with a boolean ``accepted`` column;
    both counts come from one aggregate that combines map-side.
    """
    return units.agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(F.col(accepted)).alias("imported"),
    ).select(
        F.lit(job).alias("job"), "found", "imported", (F.col("found") - F.col("imported")).alias("rejected")
    )
