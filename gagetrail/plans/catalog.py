"""Ready-to-run jobs over a calibration data folder.

Each function takes a ``SparkSession`` and a folder holding the stored tables
(``<name>.parquet``) and returns the job's result as a DataFrame. Jobs that
write tables do so under a fresh folder inside the shared folder the session
names in ``spark.checkpoint.dir``; their inputs are never modified.

Stored tables read here:

- ``calibration_rows``: sheet rows of calibration workbooks, split into 24 cells;
- ``history_payloads``: typed-in gages with nested calibration histories;
- ``workbook_files`` and ``sheet_cells``: listed workbook files and their raw sheet rows;
- ``gage_registry``, ``calibration_events``, ``calibration_readings``: the three
  normalised tables before a load;
- ``current_gages``: the flat current-state table before a load;
- ``gage_removals``: requests to delete gages;
- ``trial_records``: wide records of repeated trials at nominal sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gagetrail.operators import cleaning, filters, quality, reshape
from gagetrail.operators.aggregates import pivot_readings as _pivot
from gagetrail.operators.joins import join_event_readings as _join_event_readings
from gagetrail.operators.joins import join_gage_events as _join_gage_events
from gagetrail.operators.sorts import order_by_recency as _order_by_recency
from gagetrail.operators import merge
from gagetrail.operators.joins import fits_broadcast, salted_join
from gagetrail.operators.keys import event_key, gage_key
from gagetrail.operators.aggregates import load_counts
from gagetrail.plans import (
    audit, corrections, exports, folder_import, header_import, histories, migrations, percentiles, reviews, sheet_batch, sheet_import, summary, sync, timelines,
)
from gagetrail.sources import workbooks
from gagetrail.plans.store import CalibrationStore, TableState
from gagetrail.schemas import CURRENT_ATTRIBUTES, GAGE_ATTRIBUTES, LAYOUT, READING_COLUMNS
from gagetrail.session import work_dir
from gagetrail.sources.tables import read_table, stored_gages, stored_table

DEFAULT_LOAD_ID = "load-0001"
DEFAULT_RUN_TS = "2027-01-01 00:00:00"

STORED = {
    "gages": "gage_registry",
    "calibrations": "calibration_events",
    "calibration_measurements": "calibration_readings",
    "gage_current": "current_gages",
}


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    rows = _t(spark, folder, "calibration_rows")
    return filters.distinct_rows(filters.drop_keyless_rows(rows))


def new_store(spark: SparkSession, folder: str, name: str) -> CalibrationStore:
    """A store in a fresh work folder that starts from the folder's stored tables."""
    store = CalibrationStore(spark, work_dir(spark, name))
    store.attach_base({k: f"{folder.rstrip('/')}/{v}.parquet" for k, v in STORED.items()})
    return store


# -- filters and projections --------------------------------------------------

def drop_keyless_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows that have a raw serial number, one per sheet position."""
    return _keyed(spark, folder).select("_file", "_row", "serial_number")


def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows after row 1 that hold at least one filled cell, with their cell count."""
    cells = _t(spark, folder, "sheet_cells").filter(F.col("_row") > 1)
    return filters.drop_blank_rows(cells).select(
        "_file", "sheet", "_row", F.size("cells").cast("int").alias("cells"))


def drop_empty_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Nested payloads that carry at least one calibration event."""
    payloads = _t(spark, folder, "history_payloads")
    return filters.drop_empty_histories(payloads).select(
        "_row", "serial_number", F.size("history").cast("int").alias("events"))


def split_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Each sheet row split into its gage part and its calibration-event part."""
    return filters.split_entities(_keyed(spark, folder))


# -- cleaning -----------------------------------------------------------------

def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of the kept sheet rows stripped of Unicode white space."""
    return cleaning.clean_text(_keyed(spark, folder), LAYOUT).select("_file", "_row", *LAYOUT)


def normalize_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of every sheet row, normalised as the header loaders send it."""
    return cleaning.normalize_values(_t(spark, folder, "sheet_cells"))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The date cell of each kept sheet row under the import, sync and entry formats."""
    return cleaning.parse_dates(_keyed(spark, folder))


def cast_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The nine readings of each kept sheet row as DECIMAL(10,5), with a count of bad ones."""
    return cleaning.cast_readings(_keyed(spark, folder))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Status and reading defaults of the nested entry and of the sheets."""
    payloads = _t(spark, folder, "history_payloads")
    events = reshape.flatten_history(payloads, ["_row", "_file"], [])
    entry = events.select(
        F.lit("entry").alias("source"), F.col("_row").alias("id"), "_file", "event_pos",
        cleaning.default_status(F.col("event.status"), "PASSED").alias("status"),
        *[cleaning.default_readings(F.col("event.readings").getField(cp)).alias(cp.lower())
          for cp in ("A", "B", "C")],
    )
    sheet = _keyed(spark, folder).select(
        F.lit("sheet").alias("source"), F.col("_row").alias("id"), "_file",
        F.lit(None).cast("int").alias("event_pos"),
        cleaning.default_status(F.col("status"), "READY").alias("status"),
        *[F.lit(None).cast("array<string>").alias(c) for c in ("a", "b", "c")],
    )
    return entry.unionByName(sheet)


# -- rules --------------------------------------------------------------------

def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept sheet row with the sorted list of import rules it breaks."""
    return sheet_batch.import_batch(_t(spark, folder, "calibration_rows")).select("_file", "_row", "errors")


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows the import rejects, written to the quarantine table and read back."""
    store = new_store(spark, folder, "quarantine_rows")
    batch = sheet_batch.import_batch(_t(spark, folder, "calibration_rows"))
    path = store.part_path("quarantine", DEFAULT_LOAD_ID)
    store.write(sheet_import.sheet_rejects(batch), path)
    return spark.read.parquet(path).select("_file", "_row", "serial_number", "raw_date", "errors")


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events and readings whose foreign key points to no parent row."""
    gages = _t(spark, folder, "gage_registry")
    events = _t(spark, folder, "calibration_events")
    readings = _t(spark, folder, "calibration_readings")
    orphan_events = quality.check_references(events, gages, "gage_id").select(
        F.lit("calibration_events").alias("child"), "id", F.col("gage_id").alias("parent_id"))
    orphan_readings = quality.check_references(readings, events, "calibration_id").select(
        F.lit("calibration_readings").alias("child"), "id", F.col("calibration_id").alias("parent_id"))
    return orphan_events.unionByName(orphan_readings)


# -- reshaping ----------------------------------------------------------------

def unpivot_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per present reading of each kept sheet row whose readings are all valid."""
    # Materialised once, so the unpivot's nine output rows per sheet row do not each re-run the casts.
    cast = cleaning.cast_readings(_keyed(spark, folder)).checkpoint()
    long = reshape.unpivot_readings(cast, ["_file", "_row", "bad"])
    return long.filter(F.col("bad") == 0).select(
        "_file", "_row", "checkpoint", F.col("reading_number").cast("int").alias("reading_number"), "value")


def flatten_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per history event of every nested payload, with payload columns copied on."""
    payloads = _t(spark, folder, "history_payloads")
    flat = reshape.flatten_history(
        payloads, ["_row"], ["serial_number", "sn_gage_used_to_cal", "checkpoints"])
    return flat.select(
        "_row", "event_pos", "serial_number", "sn_gage_used_to_cal",
        F.col("checkpoints.A").alias("checkpoint_a_value"),
        F.col("checkpoints.B").alias("checkpoint_b_value"),
        F.col("checkpoints.C").alias("checkpoint_c_value"),
        F.col("event.date").alias("date"), F.col("event.by").alias("by"),
        F.col("event.status").alias("status"), F.col("event.notes").alias("notes"),
    )


def explode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-null typed reading of every nested event, numbered by position."""
    payloads = _t(spark, folder, "history_payloads")
    events = reshape.flatten_history(payloads, ["_row"], [])
    return reshape.explode_readings(events, ["_row", "event_pos"])


def melt_trial_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Trial records in long form: one row per record, nominal and trial."""
    return reshape.melt_trial_columns(_t(spark, folder, "trial_records"), ["record_id"])


def trial_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Trial records as nominal-by-trial tables, nominals in display order."""
    return reshape.trial_matrix(_t(spark, folder, "trial_records"), ["record_id", "serial_number"])


def order_nominals(spark: SparkSession, folder: str) -> DataFrame:
    """Display position of each nominal of each trial record."""
    return reshape.order_nominals(_t(spark, folder, "trial_records"), ["record_id"])


# -- joins, aggregates, orderings ---------------------------------------------

def join_gage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored calibration event paired with its gage."""
    gages = _t(spark, folder, "gage_registry").select("id", "serial_number")
    events = _t(spark, folder, "calibration_events").select("id", "gage_id", "date_calibrated")
    return _join_gage_events(gages, events).select(
        F.col("id").alias("event_id"), "gage_id", "serial_number", "date_calibrated")


def join_event_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored event with its readings, keeping events that have none."""
    events = _t(spark, folder, "calibration_events").select("id")
    readings = _t(spark, folder, "calibration_readings")
    return _join_event_readings(events, readings).select(
        F.col("id").alias("event_id"), "reading_id", "checkpoint", "reading_number", "value")


def pivot_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The nine stored readings of each event side by side."""
    return _pivot(_t(spark, folder, "calibration_readings"))


def order_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Summary events ranked newest first, ties by event id."""
    gages = _t(spark, folder, "gage_registry").select("id")
    events = _t(spark, folder, "calibration_events").select("id", "gage_id", "date_calibrated")
    matched = events.join(gages.select(F.col("id").alias("gage_id")), "gage_id", "left_semi")
    return _order_by_recency(matched).select(
        F.col("id").alias("event_id"), "date_calibrated", F.col("rank").cast("long").alias("rank"))


def events_without_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Summary events that have no stored reading at all."""
    gages = _t(spark, folder, "gage_registry").select(F.col("id").alias("gage_id"))
    events = _t(spark, folder, "calibration_events").select("id", "gage_id", "date_calibrated")
    readings = _t(spark, folder, "calibration_readings").select(F.col("calibration_id").alias("id"))
    shown = events.join(gages, "gage_id", "left_semi")
    return shown.join(readings.filter(F.col("id").isNotNull()), "id", "left_anti").select(
        "id", "gage_id", "date_calibrated")


def gages_without_events(spark: SparkSession, folder: str) -> DataFrame:
    """Registered gages with no calibration event."""
    gages = _t(spark, folder, "gage_registry").select("id", "serial_number")
    used = _t(spark, folder, "calibration_events").select(F.col("gage_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    return gages.join(used, "id", "left_anti")


# -- reports ------------------------------------------------------------------

def calibration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored calibration event with its gage and nine readings, newest first."""
    return summary.calibration_summary(
        _t(spark, folder, "gage_registry"), _t(spark, folder, "calibration_events"),
        _t(spark, folder, "calibration_readings"))


def latest_summary_per_gage(spark: SparkSession, folder: str) -> DataFrame:
    """Each gage's most recent calibration with its readings and its event count."""
    return summary.latest_summary_per_gage(
        _t(spark, folder, "gage_registry"), _t(spark, folder, "calibration_events"),
        _t(spark, folder, "calibration_readings"))


# -- loads --------------------------------------------------------------------

def import_calibrations(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sheet rows into the three tables; the events this load appends."""
    store = new_store(spark, folder, "import_calibrations")
    result = sheet_import.import_calibrations(
        spark, _t(spark, folder, "calibration_rows"), store, DEFAULT_LOAD_ID, DEFAULT_RUN_TS)
    return result.events



def _import_batch(spark: SparkSession, folder: str, only: list[str] | None = None) -> DataFrame:
    return sheet_batch.import_batch(_t(spark, folder, "calibration_rows"), only=only)


def _clean():
    """Marks rows that break no rule, for use inside aggregates rather than as a separate filter."""
    return F.size("errors") == 0


def _run_ts():
    return F.lit(DEFAULT_RUN_TS).cast("timestamp_ntz")


# -- table maintenance --------------------------------------------------------

def upsert_gages(spark: SparkSession, folder: str) -> DataFrame:
    """The gage table after merging the import's accepted rows by serial."""
    gages = stored_gages(_t(spark, folder, "gage_registry"))
    nxt = sheet_import.next_gages(gages, _import_batch(spark, folder, ["serial_number", *GAGE_ATTRIBUTES, "errors"]), _run_ts(), _clean())
    return nxt.select("serial_number", *GAGE_ATTRIBUTES, "created_at")


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Gage and calibration ids of each accepted row of a load."""
    accepted, _ = quality.quarantine(_import_batch(spark, folder))
    registry = _t(spark, folder, "gage_registry").select(
        F.col("serial_number").alias("_s"), F.col("id").cast("string").alias("_stored_id"))
    keys = accepted.select("_file", "_row", "serial_number")
    if not fits_broadcast(registry):
        keys = keys.checkpoint()  # the salted join reads them twice; the rules run once
    joined = salted_join(keys, registry, "serial_number", "_s", ["_file", "_row"], "left")
    return joined.select(
        "_file", "_row", "serial_number",
        F.coalesce(F.col("_stored_id"), gage_key(F.col("serial_number"))).alias("gage_id"),
        event_key(F.lit(DEFAULT_LOAD_ID), F.col("_file"), F.col("_row")).alias("calibration_id"),
    )


def append_calibrations(spark: SparkSession, folder: str) -> DataFrame:
    """The calibration history after appending one event per accepted row."""
    registry = _t(spark, folder, "gage_registry").select(
        F.col("id").alias("_gid"), F.col("serial_number"))
    events = _t(spark, folder, "calibration_events")
    stored = salted_join(events, registry, "gage_id", "_gid", ["id"], "left").select(
        F.lit("stored").alias("source"), "serial_number", "date_calibrated", "calibrated_by",
        "created_at")
    accepted, _ = quality.quarantine(_import_batch(spark, folder))
    added = accepted.select(
        F.lit("load").alias("source"), "serial_number", "date_calibrated", "calibrated_by",
        _run_ts().alias("created_at"))
    return stored.unionByName(added)


def upsert_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """The readings one load stores, merged into the reading table by event, checkpoint and number."""
    # Materialised once, so the unpivot's nine output rows per sheet row do not each re-run the rules.
    batch = _import_batch(spark, folder, [*READING_COLUMNS, "errors"]).select(
        "_file", "_row", *READING_COLUMNS, _clean().alias("_ok")).checkpoint()
    long = reshape.unpivot_readings(batch, ["_file", "_row", "_ok"]).filter("_ok")
    store = new_store(spark, folder, "upsert_measurements")
    path = store.version_path("calibration_measurements", DEFAULT_LOAD_ID)
    store.write(merge.upsert_readings(
        store.read("calibration_measurements"), sheet_import.keyed_readings(long, DEFAULT_LOAD_ID)), path)
    store.publish({"calibration_measurements": TableState(base=[path])})
    return long.select(
        "_file", "_row", "checkpoint", F.col("reading_number").cast("int").alias("reading_number"), "value")


def upsert_current(spark: SparkSession, folder: str) -> DataFrame:
    """The change set a sync batch applies to the flat table."""
    batch = sheet_batch.sync_batch(_t(spark, folder, "calibration_rows"))
    return sync.change_set(_t(spark, folder, "current_gages"), batch, _run_ts(), _clean())


def sync_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The flat current-state table after syncing the sheet rows into it."""
    store = new_store(spark, folder, "sync_current_state")
    result = sync.sync_current_state(spark, _t(spark, folder, "calibration_rows"), store,
                                     DEFAULT_RUN_TS, DEFAULT_LOAD_ID)
    return result.table


def stamp_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit times after an import (created_at of gages) and a sync (updated_at)."""
    gages = upsert_gages(spark, folder).select(
        F.lit("gages").alias("table"), "serial_number", "created_at",
        F.lit(None).cast("timestamp_ntz").alias("updated_at"))
    current = _t(spark, folder, "current_gages")
    batch = sheet_batch.sync_batch(_t(spark, folder, "calibration_rows"), only=["serial_number", *CURRENT_ATTRIBUTES, "errors"])
    nxt = sync.next_current(current, batch, _run_ts(), sync.max_id(current) + 1, _clean()).select(
        F.lit("gage_current").alias("table"), "serial_number",
        F.lit(None).cast("timestamp_ntz").alias("created_at"), "updated_at")
    return gages.unionByName(nxt)


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed with the requested gages; the remaining tables are written out."""
    gages = _t(spark, folder, "gage_registry")
    events = _t(spark, folder, "calibration_events")
    readings = _t(spark, folder, "calibration_readings")
    out = merge.cascade_delete(gages, events, readings, _t(spark, folder, "gage_removals"))
    store = new_store(spark, folder, "cascade_delete")
    version = DEFAULT_LOAD_ID
    written = {}
    for name in ("gages", "calibrations", "calibration_measurements"):
        path = f"{store.root}/{name}/version={version}"
        store.write(stored_table(name, out[name]), path)
        written[name] = TableState(base=[path])
    store.publish(written)
    removed = [
        out["removed_gages"].select(F.lit("gage_registry").alias("table_name"), "id"),
        out["removed_events"].select(F.lit("calibration_events").alias("table_name"), "id"),
        out["removed_readings"].select(F.lit("calibration_readings").alias("table_name"), "id"),
    ]
    return removed[0].unionByName(removed[1]).unionByName(removed[2])


# -- reports ------------------------------------------------------------------

def reject_report_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows of the import per workbook and reason."""
    return audit.reject_reasons(_import_batch(spark, folder), sheet_batch.IMPORT_ERROR_CODES)


def file_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook: rows found, imported, rejected and skipped, and gages touched."""
    rows = _t(spark, folder, "calibration_rows")
    return audit.file_loads(rows, sheet_batch.import_batch(rows))


def table_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that break a key, reference or length rule."""
    return audit.table_integrity(
        _t(spark, folder, "gage_registry"), _t(spark, folder, "calibration_events"),
        _t(spark, folder, "calibration_readings"), _t(spark, folder, "current_gages"))


def reconcile_current_with_gages(spark: SparkSession, folder: str) -> DataFrame:
    """Serials where the flat table and the gage table disagree."""
    return audit.reconcile(_t(spark, folder, "gage_registry"), _t(spark, folder, "current_gages"))


# -- nested histories ---------------------------------------------------------

def import_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Load the typed-in payloads into the three tables; the events of accepted payloads."""
    store = new_store(spark, folder, "import_histories")
    result = histories.import_histories(
        spark, _t(spark, folder, "history_payloads"), store, DEFAULT_LOAD_ID, DEFAULT_RUN_TS)
    return result.events


def quarantine_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads rejected whole, with their reasons, written to the quarantine table."""
    store = new_store(spark, folder, "quarantine_payloads")
    judged = histories.judged_payloads(_t(spark, folder, "history_payloads"))
    path = store.part_path("quarantine", DEFAULT_LOAD_ID)
    store.write(histories.payload_rejects(judged), path)
    return spark.read.parquet(path)


# -- workbooks and upload sheets ----------------------------------------------

def select_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Per watched folder, the workbook the import and the sync read."""
    return workbooks.select_workbooks(_t(spark, folder, "workbook_files"))


def bind_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """MAIN_INPUT rows named by their position in the 24-column layout."""
    return workbooks.bind_by_position(_t(spark, folder, "sheet_cells"))


def bind_by_position_flat(spark: SparkSession, folder: str) -> DataFrame:
    """MAIN_INPUT rows named for the flat loader's 15 columns."""
    return workbooks.bind_by_position_flat(_t(spark, folder, "sheet_cells"))


def bind_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Upload sheet rows as records keyed by their header names."""
    return workbooks.bind_by_header(_t(spark, folder, "workbook_files"), _t(spark, folder, "sheet_cells"))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return header_import.header_records(_t(spark, folder, "workbook_files"), _t(spark, folder, "sheet_cells"))


def preview_header_import(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the header upload: every record as JSON with explicit nulls.

    The number of records per sheet goes to a report folder; no table is written.
    """
    records = _records(spark, folder)
    records.groupBy("_file").agg(F.count("*").alias("records")).write.parquet(work_dir(spark, "preview_counts"))
    return records.select("_file", "_row", F.col("_preview").alias("json"))


def validate_header_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload sheet: its record count, whether it may be inserted, and why not."""
    return header_import.sheet_verdicts(_records(spark, folder), _t(spark, folder, "current_gages"))


def import_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the upload sheets inserted into the flat table, sheet by sheet."""
    result = header_import.import_by_header(
        spark, _t(spark, folder, "workbook_files"), _t(spark, folder, "sheet_cells"),
        _t(spark, folder, "current_gages"), DEFAULT_RUN_TS)
    store = new_store(spark, folder, "import_by_header")
    path = store.version_path("gage_current", DEFAULT_LOAD_ID)
    store.write(result.table, path)
    store.write(result.verdicts, f"{store.root}/sheet_report/load_id={DEFAULT_LOAD_ID}")
    store.publish({"gage_current": TableState([], DEFAULT_LOAD_ID, [])})
    return result.inserted.drop("_row")


def append_records(spark: SparkSession, folder: str) -> DataFrame:
    """Upload records bulk-inserted by column name, with no conflict handling."""
    inserted, verdicts = header_import.append_batches(_records(spark, folder), _run_ts())
    store = new_store(spark, folder, "append_records")
    path = store.version_path("gage_current", DEFAULT_LOAD_ID)
    store.write(header_import.with_new_rows(_t(spark, folder, "current_gages"), inserted), path)
    store.write(verdicts, f"{store.root}/sheet_report/load_id={DEFAULT_LOAD_ID}")
    store.publish({"gage_current": TableState([], DEFAULT_LOAD_ID, [])})
    return inserted


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Serials of upload batches repeated within their batch or already in the flat table."""
    records = _records(spark, folder)
    return quality.check_unique(records, _t(spark, folder, "current_gages"), ["_file"], "serial_number")


# -- load counts --------------------------------------------------------------

def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Units found and imported by the import, the sync, the history and the header loads."""
    rows = _t(spark, folder, "calibration_rows")
    imp = sheet_batch.import_batch(rows).select((F.size("errors") == 0).alias("ok"))
    syn = sheet_batch.sync_batch(rows).select((F.size("errors") == 0).alias("ok"))
    his = histories.judged_payloads(_t(spark, folder, "history_payloads")).select(
        (F.size("errors") == 0).alias("ok"))
    records = _records(spark, folder)
    verdicts = header_import.sheet_verdicts(records, _t(spark, folder, "current_gages"))
    hdr = records.join(verdicts.select("_file", "accepted"), "_file", "left").select(
        F.coalesce(F.col("accepted"), F.lit(False)).alias("ok"))
    parts = [load_counts(df, "ok", job) for df, job in
             ((imp, "import"), (syn, "sync"), (his, "histories"), (hdr, "header"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


# -- many workbooks and many loads ------------------------------------------

def import_workbook_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Per watched folder, load the chosen template's MAIN_INPUT sheet; the events appended."""
    files = _t(spark, folder, "workbook_files")
    cells = _t(spark, folder, "sheet_cells")
    store = new_store(spark, folder, "import_workbook_folders")
    result = folder_import.import_workbook_folders(
        spark, files, cells, store, DEFAULT_LOAD_ID, DEFAULT_RUN_TS)
    return result.events


def incremental_import(spark: SparkSession, folder: str) -> DataFrame:
    """Load each workbook as its own load in path order; the final gages with their counts."""
    store = new_store(spark, folder, "incremental_import")
    return folder_import.incremental_import(
        spark, _t(spark, folder, "calibration_rows"), store, DEFAULT_LOAD_ID, DEFAULT_RUN_TS)


def write_summary_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The summary exported to a folder partitioned by year, read back."""
    rows = summary.summary_rows(
        _t(spark, folder, "gage_registry"), _t(spark, folder, "calibration_events"),
        _t(spark, folder, "calibration_readings"))
    target = work_dir(spark, "summary_by_year")
    # Each task gets neighbouring dates, so it writes files for few years; the serial splits a busy date.
    ranged = summary.summary_by_year(rows).repartitionByRange("year", "date_calibrated", "serial_number")
    return exports.replace_partitioned(spark, ranged, target, ["year"])


def master_gage_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per master gage: events calibrated with it, distinct gages, first and last date."""
    return audit.master_gage_usage(_t(spark, folder, "calibration_events"))


# -- reviews and corrections ---------------------------------------------------

def _history(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [_t(spark, folder, name) for name in ("gage_registry", "calibration_events", "calibration_readings")]


def calibrations_due(spark: SparkSession, folder: str) -> DataFrame:
    """Gages that need calibration on 1 January 2026, with an interval of 12 months."""
    gages, events, _ = _history(spark, folder)
    return reviews.calibrations_due(gages, events, dt.date(2026, 1, 1))


def readings_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Calibration events with readings beyond the deviation limits."""
    return reviews.readings_out_of_range(*_history(spark, folder))


def reading_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each gage's deviations change at each checkpoint."""
    return reviews.reading_drift(*_history(spark, folder))


def trial_repeatability(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each operator's repeated trials agree, per nominal size."""
    return reviews.trial_repeatability(_t(spark, folder, "trial_records"))


def split_serials(spark: SparkSession, folder: str) -> DataFrame:
    """Serials that differ only in letter case over sheets, entries and tables."""
    sheet = filters.distinct_rows(_t(spark, folder, "calibration_rows").select("_file", "_row", "serial_number"))
    return reviews.split_serials(_t(spark, folder, "gage_registry"), sheet, _t(spark, folder, "history_payloads"),
                                 _t(spark, folder, "current_gages"))


def gage_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each gage's attributes over the accepted sheet rows."""
    accepted, _ = quality.quarantine(_import_batch(spark, folder))
    return reviews.gage_attribute_history(accepted)


def correct_stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The reading table after merging re-sent sheet rows, written and read back."""
    accepted, _ = quality.quarantine(_import_batch(spark, folder))
    target = work_dir(spark, "corrected_readings")
    corrections.correct_stored_readings(*_history(spark, folder), accepted).write.parquet(target)
    return spark.read.parquet(target).select("calibration_id", "checkpoint", "reading_number", "value", "change")


def export_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Stored gages as nested payloads in JSON files, read back."""
    return corrections.export_histories(spark, *_history(spark, folder), work_dir(spark, "exported_histories"))


def migrate_current_gages(spark: SparkSession, folder: str) -> DataFrame:
    """What moving each row of the flat table into the gage and event tables did."""
    store = new_store(spark, folder, "migrate_current_gages")
    return migrations.migrate_current_gages(store, _t(spark, folder, "current_gages"), DEFAULT_LOAD_ID, DEFAULT_RUN_TS)


# -- the history in time --------------------------------------------------------

def trace_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Each trial record with the calibration in force on its day."""
    gages, events, _ = _history(spark, folder)
    return timelines.trace_trials(_t(spark, folder, "trial_records"), gages, events)


def due_gages_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """How many gages were uncalibrated, due and up to date on every day."""
    gages, events, _ = _history(spark, folder)
    return timelines.due_gages_by_day(gages, events)


def interval_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """How often gages are out of range, by months since their previous calibration."""
    return timelines.interval_reliability(*_history(spark, folder))


def deviation_shift(spark: SparkSession, folder: str) -> DataFrame:
    """When each gage type's deviations shifted most."""
    return timelines.deviation_shift(*_history(spark, folder))


def deviation_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and extreme deviations after loading every workbook on top of the stored readings."""
    state = work_dir(spark, "deviation_sketches")
    percentiles.add_loads(percentiles.stored_deviations(*_history(spark, folder)), F.lit("stored"), state)
    batch = _import_batch(spark, folder).select("_file", "gage_type", *READING_COLUMNS, _clean().alias("_ok")).checkpoint()
    loaded = reshape.unpivot_readings(batch, ["_file", "gage_type", "_ok"]).filter("_ok")
    percentiles.add_loads(loaded, F.col("_file"), state)
    return percentiles.deviation_percentiles(spark, state)
