"""Validated batches of calibration sheet rows, for the two sheet loaders.

Both loaders skip rows without a raw serial, count a repeated sheet position
once, and strip every cell. The normalised import also parses the date under
its three formats, casts the nine readings and rejects rows that break a rule;
the flat sync only rejects over-long texts and lets a bad date become null.

All of this is a narrow projection after one shuffle (the de-duplication on
the sheet position), so it runs inside a single code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gagetrail.functions.dates import IMPORT_FORMATS, SYNC_FORMATS, datetime_cell_date, parse_date
from gagetrail.functions.readings import reading_error, reading_value
from gagetrail.functions.text import strip
from gagetrail.operators.cleaning import default_status
from gagetrail.operators.filters import distinct_rows, has_key
from gagetrail.operators.quality import error_list
from gagetrail.schemas import (
    CURRENT_TEXT_LIMITS, LAYOUT, READING_COLUMNS, SHEET_STATUS_DEFAULT, TEXT_LIMITS,
)

TEXT_CELLS = [c for c in LAYOUT if c not in READING_COLUMNS and c != "date_calibrated"]


def _too_long(expr: Column, limit: int, name: str) -> Column:
    return F.when(F.length(expr) > limit, F.lit(f"{name}:too_long"))


def keyed_rows(rows: DataFrame, serial_kind: Column | None = None) -> DataFrame:
    """Rows with a raw serial."""
    cond = has_key("serial_number")
    if serial_kind is not None:
        zero = (serial_kind == F.lit("number")) & (F.col("serial_number").try_cast("double") == F.lit(0.0))
        cond = cond & ~F.coalesce(zero, F.lit(False))
    return rows.filter(cond)


def stripped_rows(keyed: DataFrame, date_kind: Column | None, only: list[str] | None) -> DataFrame:
    """Every cell stripped, and ``_datetime``: whether the date is a workbook date-time cell.

    The rules use most cells several times, so stripping is a projection of its own
    that happens once per cell. Repeated deliveries of a row are dropped before it,
    unless ``only`` names the columns wanted: then ``batch_rows`` drops them, by the
    hash ``_content`` that tells different rows of one sheet position apart.
    """
    kept = ["_file", "_row"]
    if only is None:
        keyed = distinct_rows(keyed)
    else:
        kept.append(F.xxhash64(*keyed.columns, *[F.col(c).isNull() for c in keyed.columns]).alias("_content"))
    from_cell = F.lit(False) if date_kind is None else F.coalesce(date_kind == F.lit("datetime"), F.lit(False))
    return keyed.select(*kept, *[strip(c).alias(c) for c in LAYOUT], from_cell.alias("_datetime"))


def batch_rows(found: DataFrame, columns: list[Column | str], only: list[str] | None) -> DataFrame:
    """The given columns of each row; with ``only``, no others are shuffled to count repeated deliveries once."""
    if only is None:
        return found.select("_file", "_row", *columns)
    narrow = found.select("_file", "_row", *columns, "_content").select("_file", "_row", *only, "_content")
    return distinct_rows(narrow).drop("_content")


def _date(formats, date_kind: Column | None) -> Column:
    parsed = parse_date(F.col("date_calibrated"), formats, stripped=True)
    if date_kind is None:
        return parsed
    return F.when(F.col("_datetime"), datetime_cell_date(F.col("date_calibrated"))).otherwise(parsed)


# Every rule code the normalised import can give a row.
IMPORT_ERROR_CODES = (
    ["date_calibrated:missing"]
    + [f"{c}:{kind}" for c in READING_COLUMNS for kind in ("not_numeric", "overflow")]
    + [f"{c}:too_long" for c in TEXT_LIMITS]
)


def import_errors(date: Column, values: dict[str, Column]) -> Column:
    """The rule codes a stripped sheet row breaks under the normalised import, given its parsed date and readings."""
    codes = [F.when(date.isNull(), F.lit("date_calibrated:missing"))]
    codes += [F.concat(F.lit(f"{c}:"), reading_error(F.col(c), values[c])) for c in READING_COLUMNS]
    codes += [_too_long(F.col(c), limit, c) for c, limit in TEXT_LIMITS.items()]
    return error_list(codes)


def import_batch(rows: DataFrame, serial_kind: Column | None = None,
                 date_kind: Column | None = None, only: list[str] | None = None) -> DataFrame:
    """Sheet rows as the normalised import sees them, each with its error list.

    Columns: _file, _row, the stripped text cells, ``status`` with its READY
    default, ``raw_date`` (stripped), ``date_calibrated`` (DATE), the nine
    readings as DECIMAL(10,5), ``readings`` (how many are present) and
    ``errors``. A row is accepted when ``errors`` is empty. ``only`` names the
    columns wanted besides the first two, to shuffle no others.
    """
    stripped = stripped_rows(keyed_rows(rows, serial_kind), date_kind, only)
    # Parsed once here; the rules below look at the results.
    parsed = stripped.withColumns({
        "status": default_status(F.col("status"), SHEET_STATUS_DEFAULT),
        "_date": _date(IMPORT_FORMATS, date_kind),
        **{f"_{c}": reading_value(F.col(c)) for c in READING_COLUMNS},
    })
    values = {c: F.col(f"_{c}") for c in READING_COLUMNS}
    present = sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in READING_COLUMNS), F.lit(0))
    return batch_rows(parsed, [
        *TEXT_CELLS,
        F.col("date_calibrated").alias("raw_date"),
        F.col("_date").alias("date_calibrated"),
        *[values[c].alias(c) for c in READING_COLUMNS],
        present.cast("int").alias("readings"),
        import_errors(F.col("_date"), values).alias("errors"),
    ], only)


def sync_batch(rows: DataFrame, serial_kind: Column | None = None,
               date_kind: Column | None = None, only: list[str] | None = None) -> DataFrame:
    """Sheet rows as the flat sync sees them: only over-long texts are errors.

    The procedure cell becomes ``procedure_name``; the date is parsed under the
    sync formats (adding M/d/yy) and is null when nothing matches. ``only``
    names the columns wanted, as in ``import_batch``.
    """
    stripped = stripped_rows(keyed_rows(rows, serial_kind), date_kind, only)
    cells = stripped.withColumn("status", default_status(F.col("status"), SHEET_STATUS_DEFAULT))
    named = {("procedure_name" if c == "procedure" else c): F.col(c) for c in TEXT_CELLS}
    codes = [_too_long(named[c], limit, c) for c, limit in CURRENT_TEXT_LIMITS.items()]
    return batch_rows(cells, [
        *[v.alias(k) for k, v in named.items()],
        F.col("date_calibrated").alias("raw_date"),
        _date(SYNC_FORMATS, date_kind).alias("date_calibrated"),
        error_list(codes).alias("errors"),
    ], only)
