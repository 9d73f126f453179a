"""Loads that are repeated, overlap, resume or continue, on hand-built sheet rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gagetrail.functions.dates import upload_date
from gagetrail.plans import header_import
from gagetrail.plans.store import CalibrationStore
from gagetrail.schemas import SHEET_ROWS_SCHEMA
from gagetrail.sources.payloads import read_payload_files

from test_nested_and_headers import CELLS, FILES
from test_sheet_loaders import sheet_row

RUN_TS = "2026-06-01 08:00:00"


def fresh_store(spark):
    return CalibrationStore(spark, tempfile.mkdtemp(prefix="store-"))


def sheet(spark, file, *rows):
    """Sheet rows of one workbook, each given as (serial, manufacturer)."""
    return spark.createDataFrame(
        [sheet_row(i + 2, serial, "3/4/2026", maker, "0.0001", None, file) for i, (serial, maker) in enumerate(rows)],
        SHEET_ROWS_SCHEMA)


def makers(store, table="gages"):
    return {r["serial_number"]: r["manufacturer"] for r in store.read(table).collect()}


def test_passing_upload_sheet_is_inserted_with_new_ids(spark):
    path = "/u/gage_upload_1.xlsx"
    files = spark.createDataFrame([(path, "/u", "gage_upload_1.xlsx", 1, None, ["MAIN_INPUT"], "MAIN_INPUT")], FILES)
    kinds = ["text", "text"]
    cells = spark.createDataFrame([(path, "MAIN_INPUT", 1, ["serial_number", "date_calibrated"], kinds),
                                   (path, "MAIN_INPUT", 2, ["G1", "6/1/2024"], kinds),
                                   (path, "MAIN_INPUT", 3, ["G2", "2024-06-01 00:00:00"], kinds)], CELLS)
    columns = "id long, " + ", ".join(f"{c} {'date' if c == 'date_calibrated' else 'string'}" for c in header_import.INSERT_COLUMNS)
    current = spark.createDataFrame([(7, "Z", *[None] * (len(header_import.INSERT_COLUMNS) - 1), None)], columns + ", updated_at timestamp_ntz")
    result = header_import.import_by_header(spark, files, cells, current, RUN_TS)
    assert {(r["id"], r["serial_number"], r["date_calibrated"]) for r in result.table.collect()} == {
        (7, "Z", None), (8, "G1", dt.date(2024, 6, 1)), (9, "G2", dt.date(2024, 6, 1))}
    assert result.verdicts.first().asDict() == {"_file": path, "records": 2, "accepted": True, "errors": []}
    # The plain append takes only yyyy-MM-dd text.
    inserted, verdicts = header_import.append_batches(header_import.header_records(files, cells), F.lit(RUN_TS).cast("timestamp_ntz"))
    assert inserted.count() == 0 and verdicts.first()["errors"] == ["date_calibrated:invalid"]


def test_upload_dates(spark):
    cases = {"2024-6-1": "2024-06-01", "2024/06/01 10:11:12": "2024-06-01", "6.1.2024": "2024-06-01", "6/1/69": "2069-06-01",
             "6/1/70": "1970-06-01", "6/1-2024": None, "2/30/2024": None, "13/1/2024": None, "n/a": None, "": None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", upload_date(F.col("t")).cast("string").alias("d"))
    assert {r["t"]: r["d"] for r in rows.collect()} == cases


def test_payload_lines_that_are_lists_are_set_aside(spark):
    folder = tempfile.mkdtemp(prefix="payloads-")
    lines = ['{"_row": 1, "serial_number": "G1"}', '[{"_row": 2, "serial_number": "G2"}]', '{"_row": 3, "serial']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{folder}/in")
    good, bad = read_payload_files(spark, f"{folder}/in", f"{folder}/parsed")
    assert [r["_row"] for r in good.collect()] == [1]
    assert sorted(r["raw"] for r in bad.collect()) == sorted(lines[1:])


def test_plain_append_takes_repeated_and_missing_serials(spark):
    path = "/u/gage_upload_1.xlsx"
    files = spark.createDataFrame([(path, "/u", "gage_upload_1.xlsx", 1, None, ["MAIN_INPUT"], "MAIN_INPUT")], FILES)
    rows = [["serial_number", "date_calibrated", "notes"], ["Z", "2024-06-01", "stored already"], ["G1", None, "a"], ["G1", None, "a"], [None, None, "no serial"]]
    cells = spark.createDataFrame([(path, "MAIN_INPUT", i + 1, r, ["text" if x else None for x in r]) for i, r in enumerate(rows)], CELLS)
    columns = "id long, " + ", ".join(f"{c} {'date' if c == 'date_calibrated' else 'string'}" for c in header_import.INSERT_COLUMNS)
    current = spark.createDataFrame([(7, "Z", *[None] * (len(header_import.INSERT_COLUMNS) - 1), None)], columns + ", updated_at timestamp_ntz")
    ts = F.lit(RUN_TS).cast("timestamp_ntz")
    inserted, verdicts = header_import.append_batches(header_import.header_records(files, cells), ts)
    table = header_import.with_new_rows(current, inserted).collect()
    assert verdicts.first()["accepted"]
    assert sorted((r["id"], r["serial_number"], r["notes"], str(r["date_calibrated"])) for r in table) == [
        (7, "Z", None, "None"), (8, "Z", "stored already", "2024-06-01"), (9, "G1", "a", "None"), (10, "G1", "a", "None"),
        (11, None, "no serial", "None")]
    assert {str(r["updated_at"]) for r in table if r["id"] > 7} == {RUN_TS}
