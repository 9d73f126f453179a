"""Nested gage payload files: JSON Lines read with a fixed schema.

The schema is applied on read and nothing is inferred. A line that does not
fit it (truncated JSON, a list where an object belongs) yields no record and
is set aside with its file and raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gagetrail.schemas import PAYLOAD_SCHEMA

CORRUPT = "_corrupt_record"


def read_payload_files(spark: SparkSession, paths: str | list[str], parsed: str
                       ) -> tuple[DataFrame, DataFrame]:
    """Well-formed payloads and the quarantined malformed lines (``_source``, ``_row``, ``raw``).

    The files are parsed once and the parsed lines are written to ``parsed``
    (Parquet); both results read from there, so the text is not parsed twice
    and any projection of them is allowed.
    """
    schema = T.StructType(PAYLOAD_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
    (
        spark.read.text(paths).filter(F.trim("value") != "").select(
            F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}).alias("p"),
            "value", F.col("_metadata.file_path").alias("_source"))
        # A list that holds a payload would be read as that payload.
        .withColumn("damaged", F.when(F.ltrim("value").startswith("["), F.col("value")).otherwise(F.col(f"p.{CORRUPT}")))
        .select(*[F.col(f"p.{f.name}").alias(f.name) for f in PAYLOAD_SCHEMA.fields],
                F.col("damaged").alias(CORRUPT), "_source")
        .write.mode("overwrite").parquet(parsed)
    )
    raw = spark.read.parquet(parsed)
    good = raw.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    # The row number, when the damaged line still yields it, helps trace the source.
    bad = raw.filter(F.col(CORRUPT).isNotNull()).select("_source", "_row", F.col(CORRUPT).alias("raw"))
    return good, bad


def payload_summary(payloads: DataFrame) -> DataFrame:
    """One row per payload: its key fields and the length of its history."""
    return payloads.select(
        "_file", "_row", "serial_number",
        F.when(F.col("history").isNotNull(), F.size("history")).cast("int").alias("history_events"),
    )
