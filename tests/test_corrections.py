"""Removing repeated calibrations and exporting histories, on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gagetrail.plans.corrections import export_histories, remove_repeated_calibrations
from gagetrail.schemas import GAGE_ATTRIBUTES
from gagetrail.session import work_dir

EVENTS = ("id long, gage_id long, sn_gage_used_to_cal string, date_calibrated date, calibrated_by string, checkpoint_a_value string, "
          "checkpoint_b_value string, checkpoint_c_value string, status string, notes string, created_at timestamp_ntz")
READINGS = "id long, calibration_id long, checkpoint string, reading_number int, value decimal(10,5)"


def event(id, gage, day, master="M1", notes=None):
    return (id, gage, master, dt.date(2024, 1, day), "Ann", "1", None, "3", "READY", notes, dt.datetime(2025, 1, id))


def test_each_calibration_stays_once_with_its_readings(spark):
    events = spark.createDataFrame(
        [event(1, 7, 1), event(2, 7, 1), event(3, 7, 1), event(4, None, 1), event(5, None, 1), event(6, 7, 1, notes="")], EVENTS)
    readings = spark.createDataFrame(
        [(1, 1, "A", 1, Decimal("0.1")), (2, 1, "B", 1, None), (3, 2, "B", 1, None), (4, 2, "A", 1, Decimal("0.1")),
         (5, 3, "A", 1, Decimal("0.2"))], READINGS)
    target = work_dir(spark, "repeats")
    kept = remove_repeated_calibrations(spark, events, readings, target)
    assert sorted(map(tuple, kept.collect())) == [(1, 2, 2), (3, 1, 1), (4, 2, 0), (6, 1, 0)]
    assert sorted(map(tuple, spark.read.parquet(f"{target}/removed").collect())) == [(2, 1), (5, 4)]
    left = [spark.read.parquet(f"{target}/{name}") for name in ("events", "readings")]
    assert sorted(r.id for r in left[1].collect()) == [1, 2, 5]
    again = work_dir(spark, "repeats")
    assert {r.copies for r in remove_repeated_calibrations(spark, *left, again).collect()} == {1}
    assert spark.read.parquet(f"{again}/removed").isEmpty()


def test_export_has_one_payload_for_each_master_gage_and_places_readings_by_number(spark):
    gages = spark.createDataFrame(
        [(7, "S7", *[None] * 6), (8, "S8", *["x"] * 6)], "id long, serial_number string, " + ", ".join(f"{c} string" for c in GAGE_ATTRIBUTES))
    events = spark.createDataFrame(
        [event(1, 7, 9), event(2, 7, 3, notes=" two\nlines "), event(3, 7, 4, master=None), event(4, 99, 1), event(5, None, 1)], EVENTS)
    readings = spark.createDataFrame(
        [(1, 1, "A", 3, Decimal("0.00001")), (2, 1, "A", 1, Decimal("-2")), (3, 1, "B", 2, None), (4, 1, "C", 0, Decimal("1")),
         (5, 1, "D", 1, Decimal("1"))], READINGS)
    rows = export_histories(spark, gages, events, readings, work_dir(spark, "export")).collect()
    found = {r.sn_gage_used_to_cal: r for r in rows}
    assert len(rows) == 2 and {r.serial_number for r in rows} == {"S7"}
    assert tuple(found["M1"].checkpoints) == ("1", None, "3")
    assert [(e.date, e.notes) for e in found["M1"].history] == [("01/03/2024", " two\nlines "), ("01/09/2024", None)]
    assert [tuple(e.readings) for e in found["M1"].history] == [([], [], []), (["-2.00000", None, "0.00001"], [], [])]
    assert [e.date for e in found[None].history] == ["01/04/2024"]
