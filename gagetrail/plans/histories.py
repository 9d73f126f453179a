"""Typed-in gage payloads with nested histories -> gages, calibrations and readings.

A payload is one gage with a list of calibration events, each holding reading
lists for checkpoints A, B and C. Payloads without events write nothing. One
bad value anywhere in a payload rejects the whole payload: events and readings
are exploded and checked with native column expressions, and their flags are
combined per payload by an aggregate that combines map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gagetrail.functions.dates import ENTRY_FORMATS, parse_date
from gagetrail.functions.readings import reading_error, reading_value
from gagetrail.functions.text import strip
from gagetrail.operators.aggregates import load_counts
from gagetrail.operators.cleaning import default_readings, default_status
from gagetrail.operators.filters import drop_empty_histories
from gagetrail.operators.joins import DEFAULT_ROWS_PER_TASK, salted_join
from gagetrail.operators.keys import event_key, gage_key, reading_key
from gagetrail.operators.merge import latest_per_key, merge_latest
from gagetrail.operators.quality import error_list
from gagetrail.plans.store import CalibrationStore, TableState, load_key, write_together
from gagetrail.schemas import (
    CHECKPOINTS, ENTRY_STATUS_DEFAULT, GAGE_ATTRIBUTES, GAGES_SCHEMA, TEXT_LIMITS,
)

PAYLOAD_TEXTS = ["serial_number", *GAGE_ATTRIBUTES, "sn_gage_used_to_cal"]
TARGETS = {"A": "checkpoint_a_value", "B": "checkpoint_b_value", "C": "checkpoint_c_value"}

HISTORY_OUTPUT = [
    "_row", "event_pos", "serial_number", "sn_gage_used_to_cal", "date_calibrated",
    "calibrated_by", "checkpoint_a_value", "checkpoint_b_value", "checkpoint_c_value",
    "status", "notes", "readings",
]


def _flags_per_event(events: DataFrame) -> DataFrame:
    """Per event: whether its date, inspector or status breaks a rule."""
    e = F.col("e")
    return events.select(
        "_row",
        parse_date(e["date"], ENTRY_FORMATS).isNull().alias("bad_date"),
        F.coalesce(F.length(strip(e["by"])) > TEXT_LIMITS["calibrated_by"], F.lit(False)).alias("long_by"),
        (F.length(default_status(e["status"], ENTRY_STATUS_DEFAULT)) > TEXT_LIMITS["status"]).alias("long_status"),
        F.lit(False).alias("not_numeric"),
        F.lit(False).alias("overflow"),
    )


def _flags_per_reading(events: DataFrame) -> DataFrame:
    """Per typed reading (blank read as 0): whether it is not a number or overflows."""
    lists = events.select(
        "_row", F.inline(F.array(*[F.struct(F.col("e.readings").getField(cp).alias("vals")) for cp in CHECKPOINTS])))
    values = lists.select("_row", F.explode("vals").alias("v")).filter(F.col("v").isNotNull())
    text = F.when(strip(F.col("v")) == F.lit(""), F.lit("0")).otherwise(strip(F.col("v")))
    err = reading_error(text)
    return values.select(
        "_row", F.lit(False).alias("bad_date"), F.lit(False).alias("long_by"), F.lit(False).alias("long_status"),
        F.coalesce(err == F.lit("not_numeric"), F.lit(False)).alias("not_numeric"),
        F.coalesce(err == F.lit("overflow"), F.lit(False)).alias("overflow"),
    )


FLAG_CODES = {
    "bad_date": "history.date:invalid",
    "not_numeric": "reading:not_numeric",
    "overflow": "reading:overflow",
    "long_by": "calibrated_by:too_long",
    "long_status": "status:too_long",
}


def payload_base(payloads: DataFrame) -> DataFrame:
    """Payloads with events, with their texts stripped and their history as typed."""
    return drop_empty_histories(payloads).select(
        "_file", "_row",
        F.col("serial_number").isNull().alias("_null_serial"),
        *[strip(c).alias(c) for c in PAYLOAD_TEXTS],
        *[strip(F.col("checkpoints").getField(cp)).alias(name) for cp, name in TARGETS.items()],
        "history",
    )


def judged_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads with events, each with its stripped texts and its error list.

    Events and readings are exploded and checked with code-generated column
    expressions; their flags are combined per payload by one aggregate that
    combines map-side, and joined back to the payload by its sequence number.
    """
    kept = drop_empty_histories(payloads)
    base = payload_base(payloads)
    events = kept.select("_row", F.explode("history").alias("e"))
    flags = (_flags_per_event(events).unionByName(_flags_per_reading(events))
             .groupBy("_row").agg(*[F.max(c).alias(c) for c in FLAG_CODES]))
    judged = base.join(flags, "_row", "left")
    codes = [F.when(F.col("_null_serial"), F.lit("serial_number:null"))]
    codes += [F.when(F.col(flag), F.lit(code)) for flag, code in FLAG_CODES.items()]
    codes += [F.when(F.length(c) > TEXT_LIMITS[c], F.lit(f"{c}:too_long")) for c in PAYLOAD_TEXTS]
    codes += [F.when(F.length(name) > TEXT_LIMITS[name], F.lit(f"{name}:too_long")) for name in TARGETS.values()]
    return judged.select(
        "_file", "_row", *PAYLOAD_TEXTS, *TARGETS.values(), "history", error_list(codes).alias("errors"))


def history_events(accepted: DataFrame) -> DataFrame:
    """One row per event of the accepted payloads, cleaned, with its reading lists."""
    exploded = accepted.select(
        "_file", "_row", "serial_number", "sn_gage_used_to_cal", *TARGETS.values(),
        F.posexplode("history").alias("_pos", "e"),
    )
    lists = {cp: default_readings(F.col("e.readings").getField(cp)) for cp in CHECKPOINTS}
    stored = sum((F.coalesce(F.size(F.filter(lists[cp], lambda r: r.isNotNull())), F.lit(0))
                  for cp in CHECKPOINTS), F.lit(0))
    return exploded.select(
        "_file", "_row", (F.col("_pos") + 1).cast("int").alias("event_pos"),
        "serial_number", "sn_gage_used_to_cal",
        parse_date(F.col("e.date"), ENTRY_FORMATS).alias("date_calibrated"),
        strip(F.col("e.by")).alias("calibrated_by"),
        *TARGETS.values(),
        default_status(F.col("e.status"), ENTRY_STATUS_DEFAULT).alias("status"),
        strip(F.col("e.notes")).alias("notes"),
        stored.cast("int").alias("readings"),
        *[lists[cp].alias(f"_r{cp}") for cp in CHECKPOINTS],
    )


def history_readings(events: DataFrame, load_id: str) -> DataFrame:
    """Reading table rows: list position is the reading number; nulls skipped."""
    per_list = events.select(
        "_file", "_row", "event_pos",
        F.inline(F.array(*[F.struct(F.lit(cp).alias("checkpoint"), F.col(f"_r{cp}").alias("vals"))
                           for cp in CHECKPOINTS])),
    ).filter(F.col("vals").isNotNull())
    long = per_list.select("_file", "_row", "event_pos", "checkpoint",
                           F.posexplode("vals").alias("_pos", "text")).filter(F.col("text").isNotNull())
    cal = event_key(F.lit(load_id), F.col("_file"), F.col("_row"), F.col("event_pos"))
    number = (F.col("_pos") + 1).cast("int")
    return long.select(
        reading_key(cal, F.col("checkpoint"), number).alias("id"),
        cal.alias("calibration_id"), "checkpoint", number.alias("reading_number"),
        reading_value(F.col("text")).alias("value"),
    )


@dataclass
class HistoryResult:
    events: DataFrame
    rejects: DataFrame
    report: DataFrame


def payload_rejects(judged: DataFrame) -> DataFrame:
    return judged.filter(F.size("errors") > 0).select("_row", "serial_number", "errors")


def import_histories(spark: SparkSession, payloads: DataFrame, store: CalibrationStore,
                     load_id: str, run_ts: str, on_write=None, rows_per_task: int = DEFAULT_ROWS_PER_TASK
                     ) -> HistoryResult:
    """Load payloads into the store's three tables, rejecting whole payloads."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    w = dict(on_write=on_write)
    key = load_key("histories", load_id)
    # Only the verdicts are staged; accepted payloads are read again from the input.
    judged_path = store.staging_path(key, "verdicts")
    store.write(judged_payloads(payloads).select("_file", "_row", "serial_number", "errors"),
                judged_path, **w)
    judged = spark.read.parquet(judged_path)
    accepted = payload_base(payloads).join(
        judged.filter(F.size("errors") == 0).select("_row"), "_row", "left_semi")

    rejects = judged.filter(F.size("errors") > 0).select(
        F.lit("entry").alias("source"), "_file", "_row", "serial_number",
        F.lit(None).cast("string").alias("raw_date"), "errors")
    winners = latest_per_key(accepted, "serial_number", GAGE_ATTRIBUTES, order=["_row"])
    events = history_events(accepted)
    report = load_counts(judged.select((F.size("errors") == 0).alias("accepted")), "accepted", "histories")
    parts = {name: store.part_path(name, key) for name in
             ("calibrations", "calibration_measurements", "quarantine", "load_report")}

    def merge(state: dict[str, TableState], version: str) -> dict[str, TableState]:
        merged = merge_latest(store.read("gages", state), winners, "serial_number", GAGE_ATTRIBUTES, ["id", "created_at"])
        next_gages = merged.select(
            F.when(F.col("_in_target"), F.col("id")).otherwise(gage_key(F.col("serial_number"))).alias("id"),
            "serial_number", *GAGE_ATTRIBUTES,
            F.when(F.col("_in_target"), F.col("created_at")).otherwise(ts).alias("created_at"),
        ).select(*[f.name for f in GAGES_SCHEMA.fields])
        gages_path = store.version_path("gages", version)
        write_together(store, [
            (rejects, parts["quarantine"]),
            (next_gages, gages_path),
            (history_readings(events, load_id), parts["calibration_measurements"]),
            (report, parts["load_report"]),
        ], on_write)
        ids = spark.read.parquet(gages_path).select(
            F.col("serial_number").alias("_gs"), F.col("id").alias("gage_id"))
        rows = salted_join(events, ids, "serial_number", "_gs", ["_row", "event_pos"], "inner", rows_per_task)
        event_table = rows.select(
            event_key(F.lit(load_id), F.col("_file"), F.col("_row"), F.col("event_pos")).alias("id"),
            "gage_id", "sn_gage_used_to_cal", "date_calibrated", "calibrated_by",
            *TARGETS.values(), "status", "notes", ts.alias("created_at"),
        )
        store.write(event_table, parts["calibrations"], **w)
        return {"gages": TableState(state["gages"].base, version, [])}

    if key not in store.state()["load_report"].loads:
        store.publish_load(key, merge, {name: [key] for name in parts})
    return HistoryResult(
        events=events.select(*HISTORY_OUTPUT),
        rejects=payload_rejects(judged),
        report=spark.read.parquet(parts["load_report"]),
    )
