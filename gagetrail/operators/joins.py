"""Equi-joins of the summary, with a salted form for hot keys.

One gage can hold a large share of all calibration events. A plain shuffle
join would send all of that gage's events to one task, so joins of events to
gages either broadcast the gage side, when the optimizer's size estimate of it
is within the session's broadcast threshold, or spread each hot key over as
many tasks as its row count needs: its event rows get a salt derived from
their own ids and its one gage row is copied once per salt value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one join key that one task should receive at most; keys with more are spread.
DEFAULT_ROWS_PER_TASK = 1_000_000


def salted_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                salt_from: list[str], how: str = "inner", rows_per_task: int = DEFAULT_ROWS_PER_TASK
                ) -> DataFrame:
    """Join ``facts`` to ``dim`` (unique on ``dim_key``) without a hot-key task.

    When the optimizer's size estimate of ``dim`` is within the broadcast
    threshold, ``dim`` is broadcast. Otherwise the keys of ``facts`` holding
    more than ``rows_per_task`` rows are found with one key-only aggregate
    (combined map-side). Each such key is spread over ``ceil(rows /
    rows_per_task)`` salts: its fact rows get a salt from a hash of
    ``salt_from``, and its one ``dim`` row is copied once per salt. The hot-key
    table has at most ``rows / rows_per_task`` entries, so broadcasting it is
    bounded; other keys join unsalted. Rows of ``facts`` with a null key keep a
    null match under a left join.
    """
    if fits_broadcast(dim):
        return facts.join(F.broadcast(dim), facts[fact_key] == dim[dim_key], how)
    hot = (
        facts.filter(F.col(fact_key).isNotNull()).groupBy(F.col(fact_key).alias("_hot_key"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > rows_per_task)
        .select("_hot_key", F.ceil(F.col("_n") / rows_per_task).cast("int").alias("_spread"))
    )
    salted_facts = (
        facts.join(F.broadcast(hot), facts[fact_key] == hot["_hot_key"], "left")
        .withColumn("_salt", F.when(F.col("_spread").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.col("_spread")).cast("int")))
        .drop("_hot_key", "_spread")
    )
    salted_dim = (
        dim.join(F.broadcast(hot), dim[dim_key] == hot["_hot_key"], "left")
        .withColumn("_dsalt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_spread"), F.lit(1)) - 1)))
        .drop("_hot_key", "_spread")
    )
    cond = (salted_facts[fact_key] == salted_dim[dim_key]) & (salted_facts["_salt"] == salted_dim["_dsalt"])
    return salted_facts.join(salted_dim, cond, how).drop("_salt", "_dsalt")


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a DataFrame, or None when it has none."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def fits_broadcast(df: DataFrame) -> bool:
    """True when the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    spark = df.sparkSession
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")
    try:
        limit = int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting))
    except Exception:
        return False
    size = estimated_bytes(df)
    return limit > 0 and size is not None and size <= limit


def join_gage_events(gages: DataFrame, events: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK
                     ) -> DataFrame:
    """Each event paired with its gage; events with a null or unknown gage drop out."""
    g = gages.select(F.col("id").alias("_gage_pk"), *[F.col(c) for c in gages.columns if c != "id"])
    return salted_join(events, g, "gage_id", "_gage_pk", ["id"], "inner", rows_per_task).drop("_gage_pk")


def join_event_readings(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Each event with its readings; an event without any keeps one row of nulls.

    An event holds a handful of readings, so neither side has a hot key.
    """
    r = readings.select(
        F.col("id").alias("reading_id"), F.col("calibration_id").alias("_event_fk"),
        "checkpoint", "reading_number", "value",
    )
    return events.join(r, events["id"] == r["_event_fk"], "left").drop("_event_fk")