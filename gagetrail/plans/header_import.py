"""Header-named upload sheets -> inserts into the flat current-state table.

Each upload sheet is one all-or-nothing batch. Its records are the sheet's
rows keyed by the stripped header names of row 1. A batch is inserted only if
every header names a table column, every record has a serial that is unique
in the sheet and not yet stored, texts fit their limits and dates are empty,
date-time cells or text in one of the accepted forms.

Sheets are applied in path order, so a serial inserted by an earlier sheet
blocks a later one. That order dependence is resolved in rounds over
(sheet, serial) pairs rather than one sheet at a time: in each round every
sheet that is first in path order for all of its serials is decided, and
every later sheet sharing a serial with a newly inserted one is rejected.
A round is a few aggregates and joins, and long chains of sheets sharing a
hot serial resolve in one round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gagetrail.functions.dates import datetime_cell_date, upload_date
from gagetrail.functions.text import blank_to_null
from gagetrail.operators.cleaning import iso_datetime
from gagetrail.operators.keys import number_rows
from gagetrail.operators.quality import error_list
from gagetrail.schemas import CURRENT_ATTRIBUTES, CURRENT_COLUMNS, CURRENT_TEXT_LIMITS
from gagetrail.sources.workbooks import header_rows

INSERT_COLUMNS = ["serial_number", *CURRENT_ATTRIBUTES]
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _header_map() -> Column:
    return F.map_from_entries(F.transform("headers", lambda h: F.struct(h["name"], h["position"])))


def _cell(name: str) -> tuple[Column, Column]:
    pos = F.try_element_at(_header_map(), F.lit(name)).cast("int")
    return F.get(F.col("cells"), pos), F.get(F.col("kinds"), pos)


def header_records(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Records of the upload sheets with the table's columns as typed values.

    Adds ``_headers`` (the sheet's kept header names), ``_date_ok`` and
    ``_preview`` (the record as JSON with explicit nulls). ``_iso_ok`` is the
    stricter date rule of the plain append.
    """
    rows = header_rows(files, cells)
    out = {}
    date_ok = F.lit(True)
    for c in INSERT_COLUMNS:
        raw, kind = _cell(c)
        if c == "date_calibrated":
            text = blank_to_null(raw)
            out[c] = (F.when(kind == "datetime", datetime_cell_date(raw))
                      .otherwise(upload_date(text)))
            iso_ok = text.isNull() | (kind == "datetime") | (
                text.rlike(ISO_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull())
            date_ok = text.isNull() | (kind == "datetime") | out[c].isNotNull()
        else:
            out[c] = (F.when(kind == "datetime", F.date_format(datetime_cell_date(raw), "yyyy-MM-dd"))
                      .when(kind == "number", raw).otherwise(blank_to_null(raw)))
    preview = F.to_json(F.map_from_entries(F.transform("headers", lambda h: F.struct(
        h["name"],
        F.when(F.get(F.col("kinds"), h["position"].cast("int")) == "datetime",
               iso_datetime(F.get(F.col("cells"), h["position"].cast("int"))))
        .when(F.get(F.col("kinds"), h["position"].cast("int")) == "number",
              F.get(F.col("cells"), h["position"].cast("int")))
        .otherwise(blank_to_null(F.get(F.col("cells"), h["position"].cast("int"))))))))
    return rows.select(
        "_file", "_row",
        *[v.alias(k) for k, v in out.items()],
        F.transform("headers", lambda h: h["name"]).alias("_headers"),
        date_ok.alias("_date_ok"),
        iso_ok.alias("_iso_ok"),
        preview.alias("_preview"),
    )


def record_errors(records: DataFrame, check_serials: bool = True) -> DataFrame:
    """Per record, the codes that fail its batch (before checking other batches)."""
    known = F.array(*[F.lit(c) for c in (INSERT_COLUMNS if check_serials else CURRENT_COLUMNS)])
    unknown = F.transform(F.array_except(F.col("_headers"), known),
                          lambda h: F.concat(F.lit("unknown_column:"), h))
    date_ok = F.col("_date_ok" if check_serials else "_iso_ok")
    codes = [F.when(~F.coalesce(date_ok, F.lit(False)), F.lit("date_calibrated:invalid"))]
    if check_serials:
        codes.append(F.when(F.col("serial_number").isNull(), F.lit("serial_number:null")))
        codes += [F.when(F.length(c) > n, F.lit(f"{c}:too_long")) for c, n in CURRENT_TEXT_LIMITS.items()]
    return records.withColumn("_codes", F.array_union(error_list(codes), unknown))


def sheet_verdicts(records: DataFrame, current: DataFrame) -> DataFrame:
    """One row per sheet with records: record count, accepted and sorted reasons.

    Serials are compared exactly, case included; a null serial never conflicts.
    """
    # Every step below reads the per-record verdicts: materialise them once.
    errs = record_errors(records).select("_file", "serial_number", "_codes").checkpoint()
    per_sheet = errs.groupBy("_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_distinct(F.flatten(F.collect_set("_codes"))).alias("_own"),
    )
    pairs = errs.filter(F.col("serial_number").isNotNull()).groupBy("_file", "serial_number") \
        .agg(F.count(F.lit(1)).alias("_n"))
    dup = pairs.filter(F.col("_n") > 1).select("_file").distinct().withColumn("_dup", F.lit(True))
    stored = current.select("serial_number").filter(F.col("serial_number").isNotNull()).distinct()
    stored_hit = pairs.join(stored, "serial_number", "left_semi").select("_file").distinct() \
        .withColumn("_stored", F.lit(True))
    # One row per sheet, read by the order below and again by the verdicts.
    sheets = (per_sheet.join(dup, "_file", "left").join(stored_hit, "_file", "left")
              .withColumn("_own", F.array_union("_own", F.array_compact(F.array(
                  F.when(F.col("_dup"), F.lit("serial_number:duplicate")),
                  F.when(F.col("_stored"), F.lit("serial_number:exists"))))))
              .checkpoint())
    accepted_sheets = resolve_order(sheets.filter(F.size("_own") == 0).select("_file"),
                                    pairs.select("_file", "serial_number"))
    owner = (pairs.join(accepted_sheets, "_file", "left_semi")
             .select("serial_number", F.col("_file").alias("_owner")))
    blocked = (pairs.join(owner, "serial_number").filter(F.col("_owner") < F.col("_file"))
               .select("_file").distinct().withColumn("_blocked", F.lit(True)))
    out = sheets.join(blocked, "_file", "left").select(
        "_file", F.col("records").cast("long").alias("records"),
        F.array_sort(F.array_union("_own", F.array_compact(F.array(
            F.when(F.col("_blocked"), F.lit("serial_number:exists")))))).alias("errors"),
    )
    return out.select("_file", "records", (F.size("errors") == 0).alias("accepted"), "errors")


def resolve_order(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Which candidate sheets are inserted when sheets apply in path order.

    ``candidates`` are sheets with no error of their own; ``pairs`` their
    (sheet, serial) pairs. A candidate is inserted unless an earlier inserted
    sheet holds one of its serials. Each round decides every sheet that comes
    first for all its serials, then rejects the undecided sheets sharing a
    serial with a sheet just inserted. The first sheet left is always decided,
    so the rounds end. Each is checkpointed.
    """
    spark = candidates.sparkSession
    undecided = pairs.join(candidates, "_file", "left_semi").checkpoint()
    accepted = spark.createDataFrame([], "_file string")
    while not undecided.isEmpty():
        first = undecided.groupBy("serial_number").agg(F.min("_file").alias("_first"))
        ready = (undecided.join(first, "serial_number")
                 .groupBy("_file").agg(F.bool_and(F.col("_first") == F.col("_file")).alias("_ready"))
                 .filter("_ready").select("_file"))
        newly = ready.checkpoint()
        accepted = accepted.unionByName(newly)
        taken = undecided.join(newly, "_file", "left_semi").select("serial_number").distinct()
        blocked = undecided.join(taken, "serial_number", "left_semi").select("_file").distinct()
        undecided = (undecided.join(newly, "_file", "left_anti")
                     .join(blocked, "_file", "left_anti").checkpoint())
    return accepted


@dataclass
class HeaderResult:
    inserted: DataFrame
    verdicts: DataFrame
    table: DataFrame


def insert_rows(records: DataFrame, run_ts: Column) -> DataFrame:
    return records.select("_file", "_row", *INSERT_COLUMNS, run_ts.alias("updated_at"))


def with_new_rows(current: DataFrame, inserted: DataFrame) -> DataFrame:
    """The flat table with the inserted records appended under new ids."""
    top = int(current.agg(F.max("id")).first()[0] or 0)
    new = number_rows(inserted.select(*INSERT_COLUMNS, "updated_at", "_file", "_row"), ["_file", "_row"], top + 1, "id")
    return current.select(*CURRENT_COLUMNS).unionByName(new.select(*CURRENT_COLUMNS))


def import_by_header(spark: SparkSession, files: DataFrame, cells: DataFrame, current: DataFrame,
                     run_ts: str) -> HeaderResult:
    """Judge every upload sheet and append the accepted ones' records to the flat table."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    records = header_records(files, cells)
    verdicts = sheet_verdicts(records, current)
    good = verdicts.filter("accepted").select("_file")
    inserted = insert_rows(records.join(good, "_file", "left_semi"), ts)
    return HeaderResult(inserted=inserted, verdicts=verdicts, table=with_new_rows(current, inserted))


def append_batches(records: DataFrame, run_ts: Column) -> tuple[DataFrame, DataFrame]:
    """Plain bulk insert per sheet: only unknown columns and bad dates fail a batch.

    Returns the inserted rows and one verdict row per sheet.
    """
    errs = record_errors(records, check_serials=False)
    verdicts = errs.groupBy("_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_codes")))).alias("errors"),
    ).withColumn("accepted", F.size("errors") == 0)
    good = verdicts.filter("accepted").select("_file")
    return insert_rows(records.join(good, "_file", "left_semi"), run_ts), verdicts
