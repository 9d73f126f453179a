"""Column cleaning: text, values, dates, defaults, readings and audit stamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gagetrail.functions.dates import (
    ENTRY_FORMATS, IMPORT_FORMATS, SYNC_FORMATS, parse_date,
)
from gagetrail.functions.readings import reading_error, reading_value
from gagetrail.functions.text import blank_to_null, strip
from gagetrail.schemas import READING_COLUMNS


def clean_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Strip Unicode white space from the given columns; null stays null, blank becomes ''."""
    return df.withColumns({c: strip(c) for c in cols})


def iso_datetime(text: Column) -> Column:
    """A workbook date-time as ISO 8601 text, with microseconds only when non-zero."""
    ts = F.try_to_timestamp(text)
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(micros == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )


def normalize_cell(value: Column, kind: Column) -> Column:
    """A raw cell as the header loaders send it.

    Date-times become ISO text, text is stripped with blanks as null, number
    cells keep their text, and empty cells stay null.
    """
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(kind == F.lit("datetime"), iso_datetime(value))
        .when(kind == F.lit("number"), value)
        .otherwise(blank_to_null(value))
    )


def normalize_values(sheet_rows: DataFrame) -> DataFrame:
    """One row per cell of every sheet row, with its normalised value."""
    cells = sheet_rows.select(
        "_file", "sheet", "_row",
        F.posexplode(F.arrays_zip(F.col("cells").alias("v"), F.col("kinds").alias("k")))
        .alias("position", "cell"),
    )
    return cells.select(
        "_file", "sheet", "_row", F.col("position").cast("int").alias("position"),
        normalize_cell(F.col("cell.v"), F.col("cell.k")).alias("value"),
    )


def parse_dates(rows: DataFrame, col: str = "date_calibrated") -> DataFrame:
    """The date cell under each loader's formats: import, sync and nested entry."""
    return rows.select(
        "_file", "_row", F.col(col).alias("raw"),
        parse_date(col, IMPORT_FORMATS).alias("import_date"),
        parse_date(col, SYNC_FORMATS).alias("sync_date"),
        parse_date(col, ENTRY_FORMATS).alias("entry_date"),
    )


def default_status(col: Column, default: str) -> Column:
    """Stripped status, or the loader's default when null or blank."""
    return F.coalesce(blank_to_null(col), F.lit(default))


def default_readings(readings: Column) -> Column:
    """Strip each typed reading; a blank one becomes '0', a null one stays null."""
    return F.transform(
        readings,
        lambda r: F.when(r.isNull(), r).when(strip(r) == F.lit(""), F.lit("0")).otherwise(strip(r)),
    )


def cast_readings(rows: DataFrame, cols: list[str] = READING_COLUMNS) -> DataFrame:
    """The readings as DECIMAL(10,5) and ``bad``, the number invalid or overflowing."""
    stripped = {c: strip(c) for c in cols}
    bad = sum((F.when(reading_error(stripped[c]).isNotNull(), 1).otherwise(0) for c in cols),
              F.lit(0))
    return rows.select(
        "_file", "_row",
        *[reading_value(stripped[c]).alias(c) for c in cols],
        bad.cast("int").alias("bad"),
    )


def stamp_created(df: DataFrame, run_ts: Column, existed: Column, stored: str = "created_at") -> DataFrame:
    """``created_at``: the stored value for rows that existed, the run time for new ones."""
    return df.withColumn(stored, F.when(existed, F.col(stored)).otherwise(run_ts))


def stamp_updated(df: DataFrame, run_ts: Column, touched: Column, stored: str = "updated_at") -> DataFrame:
    """``updated_at``: the run time for every row a batch touched, else the stored value."""
    return df.withColumn(stored, F.when(touched, run_ts).otherwise(F.col(stored)))
