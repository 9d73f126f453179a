"""Edge cases of the two sheet loaders on hand-built sheet rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from gagetrail.operators.quality import quarantine
from gagetrail.plans import sheet_batch
from gagetrail.plans.store import CalibrationStore
from gagetrail.schemas import LAYOUT, SHEET_ROWS_SCHEMA

RUN_TS = "2026-06-01 08:00:00"

# (row, serial, date, manufacturer, a1, status); other cells hold valid values.
EDGE_ROWS = [
    (2, "G1", "3/4/2026", "Starrett", "-0.0001", None),
    (3, " G1 ", "2025-01-15", None, None, "PASSED"),
    (4, "G1", "3/5/2026", "Other", "bad", "FAILED"),
    (5, None, "3/4/2026", "Starrett", "0", "PASSED"),
    (6, "G2", "3/4/69", "Starrett", "0", "  "),
    (7, "G3", "n/a", "Starrett", "0", "PASSED"),
    (8, "G4", "03-04-2026", "Starrett", "0.000005", "PASSED"),
    (9, "G5", "3/4/2026", "Starrett", "100000", "PASSED"),
    (10, "S" * 51, "3/4/2026", "Starrett", "0", "PASSED"),
    (11, "  ", "3/4/2026", "Starrett", "0", "PASSED"),
]


def sheet_row(row, serial, date, maker, a1, status, file="book.xlsx"):
    cells = {c: None for c in LAYOUT}
    cells.update({
        "gage_type": "O.D. Micrometer", "sn_gage_used_to_cal": "95901", "graduation": "0.001",
        "procedure": "DP-140", "procedure_number": "04-201", "date_calibrated": date,
        "serial_number": serial, "manufacturer": maker, "model_number": "No.436",
        "calibrated_by": "ER", "checkpoint_a_value": "9.100", "a1": a1,
        "checkpoint_b_value": "9.500", "checkpoint_c_value": "9.900", "status": status,
    })
    return (file, row, *[cells[c] for c in LAYOUT])


@pytest.fixture()
def edge_rows(spark):
    return spark.createDataFrame([sheet_row(*r) for r in EDGE_ROWS], SHEET_ROWS_SCHEMA)


@pytest.fixture()
def store(spark):
    return CalibrationStore(spark, tempfile.mkdtemp(prefix="store-"))


def test_accepted_and_rejected_partition_the_found_rows(spark, edge_rows):
    batch = sheet_batch.import_batch(edge_rows)
    accepted, rejected = quarantine(batch)

    def keys(df):
        return {(r["_file"], r["_row"]) for r in df.select("_file", "_row").collect()}

    assert keys(accepted) & keys(rejected) == set()
    assert keys(accepted) | keys(rejected) == keys(batch)


def test_repeated_rows_count_once_and_partitioning_does_not_matter(spark, edge_rows):
    doubled = edge_rows.unionByName(edge_rows.filter(F.col("_row") < 5))
    one = sorted(map(tuple, sheet_batch.import_batch(edge_rows).collect()))
    many = sorted(map(tuple, sheet_batch.import_batch(doubled.repartition(7)).collect()))
    assert one == many


def test_rules_strip_each_cell_once(spark):
    from gagetrail.plans.sheet_batch import import_batch, sync_batch
    from gagetrail.schemas import LAYOUT

    rows = spark.createDataFrame([], ", ".join(["_file string, _row long", *[f"{c} string" for c in LAYOUT]]))
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", 10_000)
    try:
        for batch in (import_batch, sync_batch):
            plan = str(batch(rows.repartition(2))._jdf.queryExecution().analyzed())
            steps = [line for line in plan.splitlines() if "trim(" in line]
            # Once per cell, and again for a blank status and for the padded day of each date format.
            assert sum(line.count("trim(") for line in steps) <= len(LAYOUT) + 10
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", shown)
