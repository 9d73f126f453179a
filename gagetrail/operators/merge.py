"""Table maintenance: upserts by key, appends and cascading deletes.

Each function maps the current table and a batch to the next table. The last
row of a key in sheet order wins whole: its nulls replace stored values, so
columns are chosen by whether the batch holds the key, never merged one by
one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ["_file", "_row"]


def latest_per_key(batch: DataFrame, key: str, cols: list[str], order: list[str] = ORDER,
                   where: Column | None = None) -> DataFrame:
    """The last row of each key in ``order``, as one row per key.

    ``max`` over a struct that leads with the order columns picks the last row.
    It is an aggregate, so each map task reduces a hot key to one row before
    the shuffle. ``where`` limits the candidates inside the aggregate instead
    of filtering first, so the rules behind it are evaluated once per row in
    the aggregate's own stage; keys with no candidate are dropped.
    """
    row = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols])
    winner = F.max(row if where is None else F.when(where, row))
    out = batch.groupBy(key).agg(winner.alias("_w"))
    if where is not None:
        out = out.filter(F.col("_w").isNotNull())
    return out.select(key, *[F.col(f"_w.{c}").alias(c) for c in order + cols])


def merge_latest(target: DataFrame, winners: DataFrame, key: str, cols: list[str],
                 keep: list[str]) -> DataFrame:
    """Insert keys new to the target and overwrite ``cols`` of known ones.

    ``winners`` has one row per key. ``keep`` lists target columns carried over
    unchanged (such as ids and creation times); for new keys they are null.
    Adds ``_in_batch`` and ``_in_target`` flags for the caller's stamps.
    """
    t = target.select(key, *cols, *keep).withColumn("_in_target", F.lit(True))
    b = winners.select(key, *[F.col(c).alias(f"_b_{c}") for c in cols]).withColumn("_in_batch", F.lit(True))
    joined = t.join(b, key, "full_outer")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    return joined.select(
        key,
        *[F.when(in_batch, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in cols],
        *keep,
        in_batch.alias("_in_batch"),
        F.coalesce(F.col("_in_target"), F.lit(False)).alias("_in_target"),
    )


def upsert_gages(gages: DataFrame, accepted: DataFrame, run_ts: Column, new_id,
                 where: Column | None = None) -> DataFrame:
    """Next gage table: the last accepted row per serial sets all six attributes.

    ``gages`` has id, serial_number, the six attributes and created_at; ``new_id``
    maps a serial column to the id of a gage not yet stored. ``where``, when
    given, marks the accepted rows of ``accepted``.
    """
    from gagetrail.schemas import GAGE_ATTRIBUTES
    winners = latest_per_key(accepted, "serial_number", GAGE_ATTRIBUTES, where=where)
    merged = merge_latest(gages, winners, "serial_number", GAGE_ATTRIBUTES, ["id", "created_at"])
    from gagetrail.operators.cleaning import stamp_created
    stamped = stamp_created(merged, run_ts, F.col("_in_target"))
    return stamped.select(
        F.when(F.col("_in_target"), F.col("id")).otherwise(new_id(F.col("serial_number"))).alias("id"),
        "serial_number", *GAGE_ATTRIBUTES, "created_at", "_in_batch", "_in_target",
    )


def upsert_readings(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Next reading table: a batch reading sets the value of its event, checkpoint and number.

    Both have id, calibration_id, checkpoint, reading_number and value. A known
    reading keeps its id, other stored readings stay, and merging the same batch
    again changes nothing. Stored readings with an incomplete key match nothing.

    An event's few readings are shuffled and stored side by side, so that the
    long ids they share compress well.
    """
    key = ["calibration_id", "checkpoint", "reading_number"]
    keyed = F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull() & F.col(key[2]).isNotNull()
    both = stored.filter(keyed).withColumn("_new", F.lit(False)).unionByName(batch.withColumn("_new", F.lit(True)))
    merged = both.repartition("calibration_id").groupBy(*key).agg(
        F.min(F.struct("_new", "id")).alias("_first"), F.max(F.struct("_new", "value")).alias("_last"))
    return (merged.select(F.col("_first.id").alias("id"), *key, F.col("_last.value").alias("value"))
            .unionByName(stored.filter(~keyed)))


def cascade_delete(gages: DataFrame, events: DataFrame, readings: DataFrame,
                   gage_ids: DataFrame) -> dict[str, DataFrame]:
    """Rows removed when gages are deleted, following the cascading references.

    Returns the removed gages, events and readings (ids only) plus the three
    remaining tables. Events with a null gage id are never removed.
    """
    removed_gages = gages.select("id").join(gage_ids.select(F.col("gage_id").alias("id")).distinct(), "id", "left_semi")
    removed_events = (
        events.select("id", "gage_id").filter(F.col("gage_id").isNotNull())
        .join(removed_gages.select(F.col("id").alias("gage_id")), "gage_id", "left_semi")
        .select("id")
    )
    removed_readings = (
        readings.select("id", "calibration_id")
        .join(removed_events.select(F.col("id").alias("calibration_id")), "calibration_id", "left_semi")
        .select("id")
    )
    return {
        "removed_gages": removed_gages,
        "removed_events": removed_events,
        "removed_readings": removed_readings,
        "gages": gages.join(removed_gages, "id", "left_anti"),
        "calibrations": events.join(removed_events, "id", "left_anti"),
        "calibration_measurements": readings.join(removed_readings, "id", "left_anti"),
    }
