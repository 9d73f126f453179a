"""Layouts, column rules and table schemas of the calibration data model.

A calibration workbook's ``MAIN_INPUT`` sheet holds one calibration event per row
in a fixed 24-column layout. The loaders split it into three related tables
(gages, calibrations, calibration_measurements) or into one flat
current-state table (gage_current).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 cells of a MAIN_INPUT row, in sheet order (cell i is LAYOUT[i]).
LAYOUT = [
    "gage_type", "sn_gage_used_to_cal", "graduation", "procedure", "procedure_number",
    "date_calibrated", "serial_number", "manufacturer", "model_number", "calibrated_by",
    "checkpoint_a_value", "a1", "a2", "a3",
    "checkpoint_b_value", "b1", "b2", "b3",
    "checkpoint_c_value", "c1", "c2", "c3",
    "status", "notes",
]

# The cells the flat current-state loader reads: (cell index, column name).
FLAT_LAYOUT = [
    (0, "gage_type"), (1, "sn_gage_used_to_cal"), (2, "graduation"), (3, "procedure_name"),
    (4, "procedure_number"), (5, "date_calibrated"), (6, "serial_number"), (7, "manufacturer"),
    (8, "model_number"), (9, "calibrated_by"), (10, "checkpoint_a_value"),
    (14, "checkpoint_b_value"), (18, "checkpoint_c_value"), (22, "status"), (23, "notes"),
]

CHECKPOINTS = ["A", "B", "C"]
READINGS_PER_CHECKPOINT = 3
# The nine reading cells a1..c3 as (column, checkpoint, reading_number).
READING_CELLS = [
    (f"{cp.lower()}{n}", cp, n)
    for cp in CHECKPOINTS
    for n in range(1, READINGS_PER_CHECKPOINT + 1)
]
READING_COLUMNS = [c for c, _, _ in READING_CELLS]

GAGE_ATTRIBUTES = [
    "gage_type", "manufacturer", "model_number", "graduation", "procedure", "procedure_number",
]
EVENT_COLUMNS = [
    "sn_gage_used_to_cal", "date_calibrated", "calibrated_by",
    "checkpoint_a_value", "checkpoint_b_value", "checkpoint_c_value", "status", "notes",
]

# Flat current-state table: the 14 columns a sync overwrites, after serial_number.
CURRENT_ATTRIBUTES = [
    "gage_type", "manufacturer", "model_number", "graduation", "procedure_name",
    "procedure_number", "sn_gage_used_to_cal", "date_calibrated", "calibrated_by",
    "checkpoint_a_value", "checkpoint_b_value", "checkpoint_c_value", "status", "notes",
]
CURRENT_COLUMNS = ["id", "serial_number"] + CURRENT_ATTRIBUTES + ["updated_at"]

# Maximum text lengths the relational schema declares (VARCHAR(n)).
TEXT_LIMITS = {
    "serial_number": 50, "procedure": 50, "procedure_number": 50,
    "sn_gage_used_to_cal": 50, "calibrated_by": 50,
    "gage_type": 100, "manufacturer": 100, "model_number": 100,
    "graduation": 20, "checkpoint_a_value": 20, "checkpoint_b_value": 20,
    "checkpoint_c_value": 20, "status": 20,
}
# The flat table names the procedure column procedure_name.
CURRENT_TEXT_LIMITS = {
    ("procedure_name" if k == "procedure" else k): v for k, v in TEXT_LIMITS.items()
}
CHECKPOINT_LIMIT = 1

# Default status when a loader finds none.
SHEET_STATUS_DEFAULT = "READY"
ENTRY_STATUS_DEFAULT = "PASSED"

READING_TYPE = T.DecimalType(10, 5)

GAGES_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("serial_number", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in GAGE_ATTRIBUTES],
    T.StructField("created_at", T.TimestampNTZType()),
])

CALIBRATIONS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("gage_id", T.StringType()),
    T.StructField("sn_gage_used_to_cal", T.StringType()),
    T.StructField("date_calibrated", T.DateType()),
    T.StructField("calibrated_by", T.StringType()),
    T.StructField("checkpoint_a_value", T.StringType()),
    T.StructField("checkpoint_b_value", T.StringType()),
    T.StructField("checkpoint_c_value", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

MEASUREMENTS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("calibration_id", T.StringType()),
    T.StructField("checkpoint", T.StringType()),
    T.StructField("reading_number", T.IntegerType()),
    T.StructField("value", READING_TYPE),
])

READINGS_LIST = T.StructType([
    T.StructField("A", T.ArrayType(T.StringType())),
    T.StructField("B", T.ArrayType(T.StringType())),
    T.StructField("C", T.ArrayType(T.StringType())),
])

HISTORY_EVENT = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("by", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("readings", READINGS_LIST),
])

# A typed-in gage with its calibration history, as entry sessions record it.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("_file", T.StringType()),
    T.StructField("_row", T.LongType()),
    T.StructField("serial_number", T.StringType()),
    T.StructField("gage_type", T.StringType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("model_number", T.StringType()),
    T.StructField("graduation", T.StringType()),
    T.StructField("procedure", T.StringType()),
    T.StructField("procedure_number", T.StringType()),
    T.StructField("sn_gage_used_to_cal", T.StringType()),
    T.StructField("checkpoints", T.StructType([
        T.StructField("A", T.StringType()),
        T.StructField("B", T.StringType()),
        T.StructField("C", T.StringType()),
    ])),
    T.StructField("history", T.ArrayType(HISTORY_EVENT)),
])

SHEET_ROWS_SCHEMA = T.StructType(
    [T.StructField("_file", T.StringType()), T.StructField("_row", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in LAYOUT]
)
