"""Reading the stored Parquet tables of a calibration data folder.

A data folder holds one ``<name>.parquet`` per table. The stored relational
tables keep integer ids; the jobs carry ids as text so that new ids can be
derived from natural keys without a global sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gagetrail.schemas import CALIBRATIONS_SCHEMA, GAGES_SCHEMA, MEASUREMENTS_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns by name, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stored_gages(registry: DataFrame) -> DataFrame:
    """The instrument table with its ids as decimal text."""
    return conform(registry, GAGES_SCHEMA)


def stored_calibrations(events: DataFrame) -> DataFrame:
    """The calibration-event table with its ids as decimal text."""
    return conform(events, CALIBRATIONS_SCHEMA)


def stored_measurements(readings: DataFrame) -> DataFrame:
    """The reading table with its ids as decimal text."""
    return conform(readings, MEASUREMENTS_SCHEMA)


_CANONICAL = {
    "gages": GAGES_SCHEMA,
    "calibrations": CALIBRATIONS_SCHEMA,
    "calibration_measurements": MEASUREMENTS_SCHEMA,
}


def stored_table(name: str, df: DataFrame) -> DataFrame:
    """A stored table in the canonical schema of ``name`` (ids as text)."""
    return conform(df, _CANONICAL[name])
