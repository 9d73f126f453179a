"""Repairing stored histories: corrected readings, repeated calibrations, and their exchange format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gagetrail.operators.keys import number_rows
from gagetrail.operators.reshape import unpivot_readings
from gagetrail.schemas import GAGE_ATTRIBUTES, PAYLOAD_SCHEMA, READING_COLUMNS

READING_KEY = ["calibration_id", "checkpoint", "reading_number"]


def correct_stored_readings(gages: DataFrame, events: DataFrame, readings: DataFrame, accepted: DataFrame) -> DataFrame:
    """The reading table after re-sent sheet rows corrected it, with what happened to each reading in ``change``.

    A row corrects the event of its gage and date, the one with the highest id if
    there are several. The last row that gives a reading wins. Stored readings
    keep their ids; added ones are numbered after them.
    """
    targets = (events.join(gages.select(F.col("id").alias("gage_id"), "serial_number"), "gage_id")
               .groupBy("serial_number", "date_calibrated").agg(F.max("id").alias("calibration_id")))
    rows = accepted.select("_file", "_row", "serial_number", "date_calibrated", *READING_COLUMNS)
    # Materialised once, so that the nine readings of a row do not each repeat its rule checks.
    hits = rows.join(targets, ["serial_number", "date_calibrated"]).drop("serial_number", "date_calibrated").checkpoint()
    sent = (unpivot_readings(hits, ["_file", "_row", "calibration_id"])
            .withColumn("reading_number", F.col("reading_number").cast("int"))
            .groupBy(*READING_KEY).agg(F.max(F.struct("_file", "_row", "value"))["value"].alias("sent")).checkpoint())
    merged = readings.join(sent, READING_KEY, "left").select(
        "id", *READING_KEY, F.coalesce("sent", "value").alias("value"),
        F.when(F.col("sent").isNotNull(), "replaced").otherwise("kept").alias("change"))
    new = sent.join(readings.select(*READING_KEY), READING_KEY, "left_anti").select(*READING_KEY, F.col("sent").alias("value"))
    highest = readings.agg(F.max("id")).first()[0] or 0
    added = number_rows(new, READING_KEY, highest + 1).withColumn("change", F.lit("added"))
    return merged.unionByName(added)


def remove_repeated_calibrations(spark: SparkSession, events: DataFrame, readings: DataFrame, target: str) -> DataFrame:
    """Keep each calibration once and write the cleaned tables, and the list of removed events, under ``target``.

    Events are copies if they agree in everything but id and creation time, and
    have the same readings. The one with the lowest id stays. Returns the ids that
    stay, with the number of ``copies`` (itself included) and of its ``readings``.
    """
    stored = readings.groupBy("calibration_id").agg(
        F.sort_array(F.collect_set(F.struct("checkpoint", "reading_number", "value"))).alias("measured"), F.count("*").alias("readings"))
    same = [c for c in events.columns if c not in ("id", "created_at")]
    judged = (events.join(stored, events["id"] == stored["calibration_id"], "left")
              .select("id", F.struct(*same, F.coalesce("measured", F.array().cast(stored.schema["measured"].dataType)).alias("measured")).alias("content"),
                      F.coalesce("readings", F.lit(0)).cast("long").alias("readings")).checkpoint())
    groups = judged.groupBy("content").agg(
        F.min(F.struct("id", "readings")).alias("kept"), F.count("*").alias("copies")).checkpoint()
    repeated = groups.filter("copies > 1").select("content", F.col("kept.id").alias("repeats"))
    removed = judged.join(repeated, "content").filter("id > repeats").select("id", "repeats")
    removed.write.parquet(f"{target}/removed")
    removed = spark.read.parquet(f"{target}/removed")
    events.join(removed, "id", "left_anti").write.parquet(f"{target}/events")
    readings.join(removed.select(F.col("id").alias("calibration_id")), "calibration_id", "left_anti").select(
        readings.columns).write.parquet(f"{target}/readings")
    return groups.select("kept.id", "copies", "kept.readings")


def reading_lists(readings: DataFrame) -> DataFrame:
    """Per event the texts of its readings as lists A, B and C; element n has reading number n, or is null."""
    values = (readings.filter(F.col("value").isNotNull() & (F.col("reading_number") >= 1))
              .groupBy(*READING_KEY).agg(F.max("value").cast("string").alias("text")))
    by_number = [F.map_from_entries(F.collect_list(F.when(F.col("checkpoint") == c, F.struct("reading_number", "text")))).alias(c) for c in "ABC"]

    def as_list(c: str):
        last = F.array_max(F.map_keys(c))
        return F.coalesce(F.transform(F.sequence(F.lit(1), last), lambda i: F.try_element_at(F.col(c), i)), F.array().cast("array<string>")).alias(c)

    return values.groupBy("calibration_id").agg(*by_number).select("calibration_id", F.struct(*[as_list(c) for c in "ABC"]).alias("readings"))


def export_histories(spark: SparkSession, gages: DataFrame, events: DataFrame, readings: DataFrame, target: str) -> DataFrame:
    """Write stored gages as nested payloads, one JSON object per line, to ``target`` and read them back.

    A payload has one master gage and one set of targets, so a gage has one
    payload for each combination among its events.
    """
    none = F.array().cast("array<string>")
    lists = reading_lists(readings)
    entry = F.struct(
        "date_calibrated", "id", F.date_format("date_calibrated", "MM/dd/yyyy").alias("date"), F.col("calibrated_by").alias("by"), "status", "notes",
        F.coalesce("readings", F.struct(*[none.alias(c) for c in "ABC"])).alias("readings"))
    targets = [F.col(f"checkpoint_{c.lower()}_value").alias(c) for c in "ABC"]
    payloads = (events.filter("gage_id IS NOT NULL").join(lists, events["id"] == lists["calibration_id"], "left")
                .groupBy("gage_id", "sn_gage_used_to_cal", F.struct(*targets).alias("checkpoints"))
                .agg(F.sort_array(F.collect_list(entry)).alias("history"))
                .withColumn("history", F.transform("history", lambda e: e.dropFields("date_calibrated", "id"))))
    named = gages.select(F.col("id").alias("gage_id"), "serial_number", *GAGE_ATTRIBUTES)
    columns = [c for c in PAYLOAD_SCHEMA.names if not c.startswith("_")]
    named.join(payloads, "gage_id").select(columns).write.option("ignoreNullFields", "false").json(target)
    return spark.read.schema(PAYLOAD_SCHEMA).json(target).select(columns)
