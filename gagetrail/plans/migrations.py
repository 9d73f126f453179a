"""Changing what the store holds: the flat table moved into the history, and split gages joined.

Both jobs write whole new tables first and publish them together, so readers see
the tables from before or after a job, never between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gagetrail.functions.text import is_blank, strip
from gagetrail.operators.cleaning import stamp_created
from gagetrail.operators.joins import fits_broadcast, salted_join
from gagetrail.operators.keys import event_key, gage_key
from gagetrail.operators.merge import merge_latest
from gagetrail.plans.store import CalibrationStore, TableState, load_key
from gagetrail.schemas import GAGE_ATTRIBUTES
from gagetrail.sources.tables import stored_table


def migrate_current_gages(store: CalibrationStore, current: DataFrame, load_id: str, run_ts: str) -> DataFrame:
    """Move flat rows, each a gage and its last calibration, into the gage and event tables.

    A known gage takes the row's attributes, nulls included; others are added. The
    calibration becomes an event unless it has no date or its gage has an event on
    that day already. Returns per row the ``gage`` (known or new) and the ``event``
    (added, present or undated). Migrating again adds nothing.
    """
    spark, key, ts = store.spark, load_key("migration", load_id), F.lit(run_ts).cast("timestamp_ntz")
    verdicts = store.staging_path(key, "verdicts")
    rows = current.withColumnRenamed("procedure_name", "procedure")

    def merge(state: dict[str, TableState], version: str) -> dict[str, TableState]:
        gages = store.read("gages", state)
        days = (store.read("calibrations", state).filter("gage_id IS NOT NULL")
                .select(F.col("gage_id").alias("of"), F.col("date_calibrated").alias("day")).distinct())
        known = gages.select(F.col("id").alias("gage_id"), F.col("serial_number").alias("registered"))
        judged = (rows.join(known, F.col("serial_number") == F.col("registered"), "left")
                  .join(days, (F.col("gage_id") == F.col("of")) & (F.col("date_calibrated") == F.col("day")), "left")
                  .withColumn("gage", F.when(F.col("gage_id").isNull(), "new").otherwise("known"))
                  .withColumn("event", F.when(F.col("date_calibrated").isNull(), "undated")
                              .when(F.col("day").isNotNull(), "present").otherwise("added")))
        # Written anew for every state that the migration is worked out from.
        store.write(judged.drop("registered", "of", "day"), verdicts, resume=False)
        found = spark.read.parquet(verdicts)
        merged = stamp_created(merge_latest(gages, found, "serial_number", GAGE_ATTRIBUTES, ["id", "created_at"]), ts, F.col("_in_target"))
        merged = merged.withColumn("id", F.when(F.col("_in_target"), F.col("id")).otherwise(gage_key(F.col("serial_number"))))
        store.write(stored_table("gages", merged), store.version_path("gages", version), resume=False)
        events = (found.filter("event = 'added'")
                  .withColumn("gage_id", F.coalesce("gage_id", gage_key(F.col("serial_number"))))
                  .withColumn("id", event_key(F.lit(key), F.col("id")))
                  .withColumn("status", F.when(is_blank("status"), "READY").otherwise(F.col("status")))
                  .withColumn("created_at", ts))
        store.write(stored_table("calibrations", events), store.part_path("calibrations", key), resume=False)
        return {"gages": TableState(state["gages"].base, version, [])}

    if key not in store.state()["calibrations"].loads:
        store.publish_load(key, merge, {"calibrations": [key]})
    return spark.read.parquet(verdicts).select("id", "serial_number", "date_calibrated", "gage", "event")


def merge_split_gages(store: CalibrationStore, version: str) -> DataFrame:
    """Join gages whose serials differ only in letter case or outer white space.

    The gage with most events stays, the first serial on a tie; it keeps its
    attributes and takes over the others' events with their readings. Returns one
    row per joined gage: ``serial_number``, the ``merged`` serials, and how many
    ``events`` and ``readings`` it has now. ``version`` names the tables of this run. Raises
    StaleState if a load published meanwhile; the published tables stay as they were.
    """
    def staged(df: DataFrame, step: str) -> DataFrame:
        path = store.staging_path(version, step)
        store.write(df, path, resume=False)
        return store.spark.read.parquet(path)

    seq, state = store.snapshot()
    gages, events = store.read("gages", state), store.read("calibrations", state)
    named = gages.filter("serial_number IS NOT NULL").select("id", "serial_number", F.lower(strip("serial_number")).alias("name"))
    split = named.groupBy("name").agg(F.count("*").alias("spellings")).filter("spellings > 1").select("name")
    members = staged(named.join(split, "name"), "members")
    # Only the events of split gages meet their readings.
    owned = staged(salted_join(events.select(F.col("id").alias("event"), "gage_id"), members.select("id"), "gage_id", "id", ["event"])
                   .select("event", F.col("gage_id").alias("owner")), "events")
    readings = store.read("calibration_measurements", state).select("calibration_id", F.lit(1).alias("n"))
    if not fits_broadcast(owned):  # an event's readings are stored side by side, so one row of each event is shuffled
        readings = readings.groupBy("calibration_id").agg(F.sum("n").alias("n"))
    measured = readings.join(owned, F.col("calibration_id") == F.col("event"))
    total = lambda rows, name: rows.groupBy(F.col("owner").alias("id")).agg(F.sum("n").alias(name))
    sizes = members.join(total(owned.withColumn("n", F.lit(1)), "events"), "id", "left").join(total(measured, "readings"), "id", "left").fillna(0, ["events", "readings"])
    joined = staged(
        sizes.groupBy("name").agg(F.min(F.struct(-F.col("events"), "serial_number", "id")).alias("stays"),
                                  F.array_sort(F.collect_list(F.struct("serial_number", "id"))).alias("all"),
                                  F.sum("events").alias("events"), F.sum("readings").alias("readings"))
        .select("stays", F.filter("all", lambda g: g["id"] != F.col("stays.id")).alias("gone"), "events", "readings"), "joined")

    if not joined.isEmpty():
        moves = staged(joined.select(F.explode("gone.id").alias("gone"), F.col("stays.id").alias("heir")), "moves")
        moved = (salted_join(events, moves, "gage_id", "gone", ["id"], "left")
                 .withColumn("gage_id", F.coalesce("heir", "gage_id")).select(events.columns))
        left = gages.join(moves, gages["id"] == moves["gone"], "left_anti")
        paths = {name: store.version_path(name, version) for name in ("gages", "calibrations")}
        store.write(left, paths["gages"], resume=False)
        store.write(moved, paths["calibrations"], resume=False)
        store.publish({"gages": TableState(state["gages"].base, version), "calibrations": TableState([paths["calibrations"]])}, seq)
    return joined.select("stays.serial_number", F.col("gone.serial_number").alias("merged"), "events", "readings")
