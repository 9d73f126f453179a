"""The calibration summary report and the reports derived from it.

The summary shows every calibration event with its gage's current attributes
and its nine readings side by side, newest first. Readings are pivoted per
event first (one aggregate that combines map-side), joined to their events one
to one, and the events are then joined to their gages with a salted join,
since one gage can hold a large share of all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gagetrail.operators.aggregates import pivot_readings
from gagetrail.operators.joins import DEFAULT_ROWS_PER_TASK, join_gage_events
from gagetrail.schemas import GAGE_ATTRIBUTES

SUMMARY_COLUMNS = [
    "serial_number", *GAGE_ATTRIBUTES,
    "sn_gage_used_to_cal", "date_calibrated", "calibrated_by", "status", "notes",
    "checkpoint_a_value", "a1", "a2", "a3",
    "checkpoint_b_value", "b1", "b2", "b3",
    "checkpoint_c_value", "c1", "c2", "c3",
]

EVENT_FIELDS = ["sn_gage_used_to_cal", "date_calibrated", "calibrated_by", "status", "notes",
                "checkpoint_a_value", "checkpoint_b_value", "checkpoint_c_value"]
READINGS = ["a1", "a2", "a3", "b1", "b2", "b3", "c1", "c2", "c3"]


def events_with_readings(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Each event with its nine pivoted readings (null where missing)."""
    pivot = pivot_readings(readings).withColumnRenamed("calibration_id", "_cal")
    return events.join(pivot, events["id"] == pivot["_cal"], "left").drop("_cal")


def summary_rows(gages: DataFrame, events: DataFrame, readings: DataFrame,
                 rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Summary rows without ordering: one per event whose gage exists."""
    return identified_rows(gages, events, readings, rows_per_task).select(*SUMMARY_COLUMNS)


def identified_rows(gages: DataFrame, events: DataFrame, readings: DataFrame, rows_per_task: int) -> DataFrame:
    """Summary rows that still carry the ``id`` of their event."""
    ev = events_with_readings(events.select("id", "gage_id", *EVENT_FIELDS), readings)
    g = gages.select("id", "serial_number", *GAGE_ATTRIBUTES)
    return join_gage_events(g, ev, rows_per_task)


def calibration_summary(gages: DataFrame, events: DataFrame, readings: DataFrame,
                        rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The summary, newest calibration first; events of one date by id, so that a busy date can be split over tasks."""
    rows = identified_rows(gages, events, readings, rows_per_task)
    return rows.orderBy(F.col("date_calibrated").desc(), "id").select(*SUMMARY_COLUMNS)


def latest_summary_per_gage(gages: DataFrame, events: DataFrame, readings: DataFrame
                            ) -> DataFrame:
    """Each gage's most recent summary row, with the number of its summary rows.

    The latest event per gage is found by an aggregate (a hot gage is reduced
    map-side), so only one event per gage reaches the joins; only readings of
    those events are pivoted.
    """
    latest = (
        events.filter(F.col("gage_id").isNotNull())
        .groupBy("gage_id")
        .agg(
            F.max(F.struct("date_calibrated", "created_at", "id",
                           *[c for c in EVENT_FIELDS if c != "date_calibrated"])).alias("_w"),
            F.count(F.lit(1)).alias("events"),
        )
        .select("gage_id", "events", *[F.col(f"_w.{c}").alias(c) for c in ["id", *EVENT_FIELDS]])
    )
    g = gages.select(F.col("id").alias("_gid"), "serial_number", *GAGE_ATTRIBUTES)
    per_gage = latest.join(g, latest["gage_id"] == g["_gid"], "inner")
    wanted = readings.join(per_gage.select(F.col("id").alias("calibration_id")), "calibration_id", "left_semi")
    pivot = pivot_readings(wanted).withColumnRenamed("calibration_id", "_cal")
    out = per_gage.join(pivot, per_gage["id"] == pivot["_cal"], "left")
    return out.select(*SUMMARY_COLUMNS, F.col("events").cast("long").alias("events"))


def summary_by_year(summary: DataFrame) -> DataFrame:
    """Summary rows with their calibration year, the partition key of the export."""
    return summary.withColumn("year", F.year("date_calibrated").cast("int"))
