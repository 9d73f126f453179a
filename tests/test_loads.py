"""Loads over the small data folder: streams, one load per workbook, exports, summary order."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from gagetrail.plans import exports, summary
from gagetrail.plans.store import CalibrationStore
from gagetrail.sources.tables import read_table

from helpers import spark_rows

RUN_TS = "2026-06-01 08:00:00"


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def fresh_store(spark):
    return CalibrationStore(spark, tempfile.mkdtemp(prefix="store-"))


def rows_of(df):
    return spark_rows(df)


def land_per_workbook(spark, rows):
    """Write the rows as one folder per workbook, plus the first workbook delivered again."""
    target = tempfile.mkdtemp(prefix="landing-")
    rows.withColumn("arrival", F.md5("_file")).write.mode("overwrite").partitionBy("arrival").parquet(target)
    first = rows.select(F.min("_file")).first()[0]
    rows.filter(F.col("_file") == first).withColumn("arrival", F.lit("again")) \
        .write.mode("append").partitionBy("arrival").parquet(target)
    schema = rows.schema.add("arrival", "string")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(target)


def test_export_rerun_replaces_the_whole_export(spark, folder):
    rows = summary.summary_by_year(summary.summary_rows(
        read_table(spark, folder, "gage_registry"), read_table(spark, folder, "calibration_events"),
        read_table(spark, folder, "calibration_readings")))
    target = tempfile.mkdtemp(prefix="export-")
    first = exports.replace_partitioned(spark, rows, target, ["year"])
    again = exports.replace_partitioned(spark, rows, target, ["year"])
    assert first.count() == again.count() == rows.count()
    assert rows_of(again.select(rows.columns)) == rows_of(rows)


def test_summary_lists_newest_first(spark, folder):
    out = summary.calibration_summary(
        read_table(spark, folder, "gage_registry"), read_table(spark, folder, "calibration_events"),
        read_table(spark, folder, "calibration_readings")).collect()
    dates = [r["date_calibrated"] for r in out]
    assert dates == sorted(dates, reverse=True)


def test_salted_join_spreads_hot_keys_and_keeps_rows(spark):
    from gagetrail.operators.joins import salted_join
    facts = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(1000, None), (1001, "missing")],
        "id long, key string")
    dim = spark.createDataFrame([("hot", 1), *[(f"k{i}", i) for i in range(7)]], "dkey string, v int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for how in ("inner", "left"):
            salted = salted_join(facts, dim, "key", "dkey", ["id"], how, rows_per_task=10)
            plain = facts.join(dim, facts["key"] == dim["dkey"], how)
            assert spark_rows(salted.select("id", "key", "v")) == spark_rows(plain.select("id", "key", "v"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
