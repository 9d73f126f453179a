"""Merging a load's readings into the stored ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gagetrail.operators.merge import upsert_readings
from gagetrail.plans.sheet_batch import import_batch, sync_batch

from test_repeated_loads import sheet

READINGS = "id string, calibration_id string, checkpoint string, reading_number int, value decimal(10,5)"


def test_repeated_key_replaces_its_value_and_a_second_merge_changes_nothing(spark):
    stored = spark.createDataFrame([
        ("1", "e1", "A", 1, Decimal("0.1")), ("2", "e1", "A", 2, Decimal("0.2")),
        ("3", None, "A", 1, Decimal("0.3")), ("4", None, "A", 1, Decimal("0.4"))], READINGS)
    batch = spark.createDataFrame([("x", "e1", "A", 1, Decimal("9")), ("y", "e2", "B", 3, Decimal("8"))], READINGS)
    once = upsert_readings(stored, batch)
    rows = sorted(map(tuple, once.collect()))
    assert rows == [
        ("1", "e1", "A", 1, Decimal("9")), ("2", "e1", "A", 2, Decimal("0.2")),
        ("3", None, "A", 1, Decimal("0.3")), ("4", None, "A", 1, Decimal("0.4")), ("y", "e2", "B", 3, Decimal("8"))]
    assert sorted(map(tuple, upsert_readings(once, batch).collect())) == rows


def test_readings_of_an_event_are_stored_side_by_side(spark):
    rows = [(f"{e}:{n}", f"e{e}", "A", n, Decimal(n)) for e in range(20) for n in range(1, 10)]
    batch = spark.createDataFrame(rows, READINGS)
    usual = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        merged = upsert_readings(batch.limit(0), batch).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", usual)
    assert len({r["part"] for r in merged}) > 1
    assert len({(r["calibration_id"], r["part"]) for r in merged}) == 20


@pytest.mark.parametrize("judge", [import_batch, sync_batch])
def test_a_batch_of_few_columns_has_the_rows_of_the_whole_batch(spark, judge):
    once = sheet(spark, "a", ("G1", "m"), ("G2", "n"))
    rows = once.unionByName(once).unionByName(once.withColumn("notes", F.lit("another row of the same position")))
    wanted = ["serial_number", "errors"]
    few = judge(rows, only=wanted)
    assert few.columns == ["_file", "_row", *wanted]
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, judge(rows).select("_file", "_row", *wanted).collect()))
    assert few.count() == 4
