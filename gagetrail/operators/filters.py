"""Row filters and projections applied before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gagetrail.functions.text import strip
from gagetrail.schemas import EVENT_COLUMNS

ROW_KEY = ["_file", "_row"]

GAGE_PART = ["serial_number", "gage_type", "manufacturer", "model_number",
             "graduation", "procedure", "procedure_number"]


def has_key(raw: str = "serial_number", kind: str | None = None):
    """The sheet loaders' test of a raw serial cell, made before any trimming.

    A serial is missing when it is null, the empty string or, for cells read
    from a workbook, a number cell equal to zero. ``"  "`` and the text ``"0"``
    are kept.
    """
    cond = F.col(raw).isNotNull() & (F.col(raw) != F.lit(""))
    if kind is not None:
        zero = (F.col(kind) == F.lit("number")) & (F.col(raw).try_cast("double") == F.lit(0.0))
        cond = cond & ~F.coalesce(zero, F.lit(False))
    return cond


def drop_keyless_rows(rows: DataFrame, key: str = "serial_number",
                      kind: str | None = None) -> DataFrame:
    """Skip rows whose raw serial is null or '' (or a number cell equal to 0)."""
    return rows.filter(has_key(key, kind))


def distinct_rows(rows: DataFrame, keys: list[str] = ROW_KEY) -> DataFrame:
    """One row per sheet position: repeated deliveries of a row are identical copies.

    Rows are hash-partitioned on the position only, then de-duplicated as whole
    rows inside each partition: the partitioning already places equal rows
    together, so the hash aggregate needs no second shuffle and no map-side
    pass, and positions are near-unique, so no partition runs hot.
    """
    return rows.repartition(*keys).distinct()


def drop_blank_rows(sheet_rows: DataFrame, cells: str = "cells", kinds: str = "kinds") -> DataFrame:
    """Keep rows where some cell is a number or date-time, or holds non-blank text."""
    filled = F.exists(
        F.arrays_zip(F.col(cells).alias("v"), F.col(kinds).alias("k")),
        lambda e: e["v"].isNotNull()
        & (e["k"].isin("number", "datetime") | (strip(e["v"]) != F.lit(""))),
    )
    return sheet_rows.filter(filled)


def drop_empty_histories(payloads: DataFrame, history: str = "history") -> DataFrame:
    """Keep payloads whose history holds at least one event."""
    return payloads.filter(F.col(history).isNotNull() & (F.size(history) > 0))


def split_entities(rows: DataFrame) -> DataFrame:
    """Each sheet row as its gage part and its calibration-event part, keys kept."""
    return rows.select(
        *ROW_KEY,
        F.struct(*GAGE_PART).alias("gage"),
        F.struct(*EVENT_COLUMNS).alias("event"),
    )
