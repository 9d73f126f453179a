"""Nested payloads, header-named upload sheets and trial matrices on hand-built rows."""

from __future__ import annotations

import json
import tempfile
from decimal import Decimal

from pyspark.sql import types as T

from gagetrail.operators import reshape
from gagetrail.plans import header_import, histories
from gagetrail.plans.store import CalibrationStore
from gagetrail.schemas import PAYLOAD_SCHEMA

RUN_TS = "2026-06-01 08:00:00"


def payload(row, serial, history, file="session-1"):
    return (file, row, serial, "Caliper", "Starrett", "No.436", "0.001", "DP-140", "04-201", "95901",
            ("9.100", "9.500", "9.900"), history)


def event(date, status="PASSED", a=None, b=None, c=None, by="ER"):
    return (date, by, status, "note", (a, b, c))


def test_payload_rules(spark):
    rows = [
        payload(1, "P1", []),
        payload(2, "P2", [event("3/4/2026", status=" ", a=["0.0001", None, ""])]),
        payload(3, "P3", [event("3/4/2026"), event("2026-03-04")]),
        payload(4, "P4", [event("3/4/2026", a=["0.1", "0.2", "0.3", "0.4"])]),
        payload(5, None, [event("3/4/2026")]),
        payload(6, "P6", [event("3/4/2026", b=["abc"]), event("3/5/2026", c=["100000"])]),
    ]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    store = CalibrationStore(spark, tempfile.mkdtemp(prefix="store-"))
    result = histories.import_histories(spark, df, store, "H1", RUN_TS)
    events = {(r["_row"], r["event_pos"]): r for r in result.events.collect()}
    assert set(events) == {(2, 1), (4, 1)}
    assert events[(2, 1)]["status"] == "PASSED"
    assert events[(2, 1)]["readings"] == 2
    assert events[(4, 1)]["readings"] == 4
    rejects = {r["_row"]: r["errors"] for r in result.rejects.collect()}
    assert rejects == {
        3: ["history.date:invalid"],
        5: ["serial_number:null"],
        6: ["reading:not_numeric", "reading:overflow"],
    }
    readings = sorted((r["checkpoint"], r["reading_number"], r["value"])
                      for r in store.read("calibration_measurements").collect())
    assert ("A", 1, Decimal("0.00010")) in readings
    assert ("A", 3, Decimal("0.00000")) in readings
    assert ("A", 4, Decimal("0.40000")) in readings
    assert len(readings) == 6
    gages = {r["serial_number"] for r in store.read("gages").collect()}
    assert gages == {"P2", "P4"}  # the empty and the rejected payloads write no gage
    report = result.report.first()
    assert (report["found"], report["imported"]) == (5, 2)


CELLS = T.StructType([
    T.StructField("_file", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("_row", T.LongType()), T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("kinds", T.ArrayType(T.StringType())),
])
FILES = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("sheet_names", T.ArrayType(T.StringType())), T.StructField("active_sheet", T.StringType()),
])


def upload(spark):
    files = spark.createDataFrame(
        [("/u/gage_upload_1.xlsx", "/u", "gage_upload_1.xlsx", 1, None, ["MAIN_INPUT"], "MAIN_INPUT")], FILES)
    text = ["text"] * 5
    cells = spark.createDataFrame([
        ("/u/gage_upload_1.xlsx", "MAIN_INPUT", 1, [" serial_number ", None, "notes", "notes", "date_calibrated"],
         ["text", None, "text", "text", "text"]),
        ("/u/gage_upload_1.xlsx", "MAIN_INPUT", 2, [" G1 ", "x", "first", "second", "2026-03-04 00:00:00"],
         ["text", "text", "text", "text", "datetime"]),
        ("/u/gage_upload_1.xlsx", "MAIN_INPUT", 3, ["G2", None, "first", "  ", None], text),
        ("/u/gage_upload_1.xlsx", "MAIN_INPUT", 4, [None, "  ", None, None, None], text),
        ("/u/gage_upload_1.xlsx", "MAIN_INPUT", 5, [None, "x", None, None, None], text),
    ], CELLS)
    return files, cells


def test_header_batch_fails_whole_on_null_serial(spark):
    files, cells = upload(spark)
    current = spark.createDataFrame([], "id long, serial_number string")
    verdict = header_import.sheet_verdicts(header_import.header_records(files, cells), current).first()
    assert verdict["records"] == 3
    assert not verdict["accepted"]
    assert verdict["errors"] == ["serial_number:null"]


def test_sheets_apply_in_path_order(spark):
    files = spark.createDataFrame([
        (f"/u/gage_upload_{i}.xlsx", "/u", f"gage_upload_{i}.xlsx", 1, None, ["MAIN_INPUT"], "MAIN_INPUT")
        for i in (1, 2, 3)], FILES)
    head = ["serial_number", "notes"]
    kinds = ["text", "text"]

    def sheet(i, serials):
        name = f"/u/gage_upload_{i}.xlsx"
        return [(name, "MAIN_INPUT", 1, head, kinds)] + [
            (name, "MAIN_INPUT", r + 2, [s, "n"], kinds) for r, s in enumerate(serials)]

    cells = spark.createDataFrame(sheet(1, ["A"]) + sheet(2, ["A", "B"]) + sheet(3, ["B", "C"]), CELLS)
    current = spark.createDataFrame([(7, "Z")], "id long, serial_number string")
    verdicts = {r["_file"][-6]: (r["accepted"], r["errors"]) for r in
                header_import.sheet_verdicts(header_import.header_records(files, cells), current).collect()}
    # Sheet 2 repeats A from the inserted sheet 1, so it fails and B stays free for sheet 3.
    assert verdicts == {"1": (True, []), "2": (False, ["serial_number:exists"]), "3": (True, [])}


def test_trial_columns_and_order(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0)],
                               "record_id long, `nom_10_0_1` double, `nom_2_5_1` double, `nom_0_010_1` double, "
                               "`nom_0_010_2` double, `nom_0_020_2` double, `nom_a_1` double, "
                               "`nom_neg1_5_1` double, `nom_0_011_1` double")
    matrix = [(r["nominal"], r["trial_1"], r["trial_2"], r["position"])
              for r in reshape.trial_matrix(df, ["record_id"]).orderBy("position").collect()]
    assert matrix == [("-1.5", 7.0, None, 1), ("0.010", 3.0, 4.0, 2), ("0.011", 8.0, None, 3),
                      ("2.5", 2.0, None, 4), ("10.0", 1.0, None, 5), ("a", 6.0, None, 6)]
    only_second = spark.createDataFrame([(1, 1.0)], "record_id long, `nom_0_020_2` double")
    assert reshape.trial_matrix(only_second, ["record_id"]).count() == 0
    positions = {r["nominal"]: r["position"] for r in reshape.order_nominals(df, ["record_id"]).collect()}
    assert positions["0.020"] == 4 and positions["a"] == 7


def test_pivot_undoes_unpivot(spark):
    from gagetrail.operators.aggregates import pivot_readings
    wide = spark.createDataFrame(
        [("f", 1, Decimal("0.00010"), None, Decimal("0"), None, None, None, None, None, Decimal("-0.00020"))],
        "_file string, _row long, a1 decimal(10,5), a2 decimal(10,5), a3 decimal(10,5), b1 decimal(10,5), "
        "b2 decimal(10,5), b3 decimal(10,5), c1 decimal(10,5), c2 decimal(10,5), c3 decimal(10,5)")
    long = reshape.unpivot_readings(wide, ["_file", "_row"]).withColumnRenamed("_row", "calibration_id")
    assert long.count() == 3
    back = pivot_readings(long).first()
    assert [back[c] for c in ("a1", "a2", "a3", "c3")] == [Decimal("0.00010"), None, Decimal("0E-5"), Decimal("-0.00020")]
