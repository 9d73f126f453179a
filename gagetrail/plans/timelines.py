"""Reports over the calibration history in time: what was in force, what was due, and when deviations changed.

All of them look at calendar days. So rows are first added up per gage (or gage
type) and day, and only then put in order: one gage may hold a third of all
events, but it has no more days than the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gagetrail.plans.reviews import DEVIATION_LIMITS

EVENT_DETAILS = ["date_calibrated", "calibrated_by", "sn_gage_used_to_cal", "status"]


def trace_trials(trials: DataFrame, gages: DataFrame, events: DataFrame, months: int = 12) -> DataFrame:
    """Each trial record with the calibration that its gage had on that day, and whether it was still valid.

    The latest calibration on or before the day counts, the one with the highest
    id if a gage has several that day. It is valid for ``months``. Trials of unknown
    gages, and those before the first calibration, keep a row without one.
    """
    serials = gages.select(F.col("id").alias("gage_id"), "serial_number")
    event = F.struct(F.col("id").alias("calibration_id"), *EVENT_DETAILS)
    known = (events.groupBy("gage_id", F.col("date_calibrated").alias("day")).agg(F.max(event).alias("event"))
             .join(serials, "gage_id").select("serial_number", "day", "event", F.lit(0).alias("asked")))
    day = F.to_date("recorded_at")
    asked = (trials.select("serial_number", day.alias("day")).distinct().join(serials, "serial_number")
             .select("serial_number", "day", F.lit(None).cast(known.schema["event"].dataType).alias("event"), F.lit(1).alias("asked")))
    in_order = Window.partitionBy("serial_number").orderBy("day", "asked")
    in_force = (known.unionByName(asked).withColumn("event", F.last("event", ignorenulls=True).over(in_order)).filter("asked = 1")
                .select("serial_number", "day", "event", F.lit(True).alias("known_gage")))
    valid = F.col("day") < F.add_months("event.date_calibrated", months)
    return trials.select("record_id", "serial_number", "recorded_at", day.alias("day")).join(in_force, ["serial_number", "day"], "left").select(
        "record_id", "serial_number", "recorded_at", F.coalesce("known_gage", F.lit(False)).alias("known_gage"), "event.calibration_id",
        *[f"event.{c}" for c in EVENT_DETAILS], F.coalesce(valid, F.lit(False)).alias("valid"))


def due_gages_by_day(gages: DataFrame, events: DataFrame, months: int = 12) -> DataFrame:
    """For every day of the calibration history, how many gages were uncalibrated, due and up to date.

    A gage is due from ``months`` after its latest calibration until the next one.
    Each gage only adds its changes of state; their running totals over the
    calendar give the counts. No events of known gages give no days.
    """
    days = (events.select("gage_id", F.col("date_calibrated").alias("day")).distinct()
            .join(gages.select(F.col("id").alias("gage_id")), "gage_id"))
    per_gage = Window.partitionBy("gage_id").orderBy("day")
    spans = days.select("day", F.lag("day").over(per_gage).alias("before"), F.lead("day").over(per_gage).alias("after"),
                        F.add_months("day", months).alias("due"))
    lapses = F.col("after").isNull() | (F.col("after") > F.col("due"))
    change = lambda day, first, due: F.struct(day.alias("day"), first.cast("long").alias("first"), F.lit(due).cast("long").alias("due"))
    changes = spans.select(F.inline(F.array_compact(F.array(
        change(F.col("day"), F.col("before").isNull().cast("int"), 0),
        F.when(lapses, change(F.col("due"), F.lit(0), 1)),
        F.when(lapses & F.col("after").isNotNull(), change(F.col("after"), F.lit(0), -1))))))
    calendar = days.agg(F.min("day").alias("low"), F.max("day").alias("high")).filter("low IS NOT NULL")
    calendar = calendar.select(F.explode(F.sequence("low", "high")).alias("day"), F.lit(0).cast("long").alias("first"), F.lit(0).cast("long").alias("due"),
                               F.lit(True).alias("shown"))
    # One row per day is left here, however many gages and events there are.
    per_day = (changes.withColumn("shown", F.lit(False)).unionByName(calendar).groupBy("day")
               .agg(F.sum("first").alias("first"), F.sum("due").alias("due"), F.max("shown").alias("shown")))
    so_far = Window.orderBy("day")
    total = gages.agg(F.count("*").alias("gages"))
    counted = per_day.withColumn("first", F.sum("first").over(so_far)).withColumn("due", F.sum("due").over(so_far)).filter("shown")
    return counted.join(F.broadcast(total)).select(
        "day", (F.col("gages") - F.col("first")).alias("uncalibrated"), "due", (F.col("first") - F.col("due")).alias("up_to_date"))


def full_months(start: Column, end: Column) -> Column:
    """The largest number of months that can be added to ``start`` without passing ``end``."""
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return (months - (F.add_months(start, months) > end).cast("int")).cast("int")


def interval_reliability(gages: DataFrame, events: DataFrame, readings: DataFrame, limits: dict[str, str] = DEVIATION_LIMITS) -> DataFrame:
    """Per gage type and full months since the previous calibration: events with readings, and those out of range.

    A gage's first calibration has no interval and does not count. Events of one
    day share their previous calibration.
    """
    beyond = [(F.col("checkpoint") == c) & (F.abs("value") > F.lit(limit).cast("decimal(10,5)")) for c, limit in limits.items()]
    judged = (readings.filter(F.col("value").isNotNull() & F.col("checkpoint").isin(*limits)).groupBy(F.col("calibration_id").alias("id"))
              .agg(F.max(F.greatest(*beyond)).alias("out_of_range")))
    per_day = (events.filter("gage_id IS NOT NULL").select("id", "gage_id", "date_calibrated").join(judged, "id", "left")
               .groupBy("gage_id", "date_calibrated").agg(F.count("out_of_range").alias("events"), F.count_if("out_of_range").alias("out_of_range")))
    before = F.lag("date_calibrated").over(Window.partitionBy("gage_id").orderBy("date_calibrated"))
    spans = per_day.withColumn("before", before).filter("before IS NOT NULL AND events > 0")
    return (spans.join(gages.select(F.col("id").alias("gage_id"), "gage_type"), "gage_id")
            .groupBy("gage_type", full_months(F.col("before"), F.col("date_calibrated")).alias("months"))
            .agg(F.sum("events").alias("events"), F.sum("out_of_range").alias("out_of_range")))


def deviation_shift(gages: DataFrame, events: DataFrame, readings: DataFrame) -> DataFrame:
    """The date that best divides each gage type's deviations at a checkpoint into two levels.

    The best date leaves the least squared differences from the two means; of
    dates that are equally good but for rounding, the earliest counts. Readings are
    added up per day as whole hundred-thousandths, so the sums are exact. Groups
    with a single date have no shift.
    """
    dated = events.select(F.col("id").alias("calibration_id"), "gage_id", F.col("date_calibrated").alias("day"))
    exact = lambda c: F.sum(c.cast("decimal(24,0)")).cast("decimal(38,0)")
    value = (F.col("value") * 100_000).cast("long")
    per_gage = (readings.filter(F.col("value").isNotNull() & F.col("checkpoint").isin("A", "B", "C")).join(dated, "calibration_id")
                .groupBy("gage_id", "checkpoint", "day")
                .agg(F.count("*").alias("n"), exact(value).alias("s"), exact(value.cast("decimal(12,0)") * value.cast("decimal(12,0)")).alias("ss")))
    total = lambda c: F.sum(c).cast("decimal(38,0)").alias(c)
    days = (per_gage.join(gages.select(F.col("id").alias("gage_id"), "gage_type"), "gage_id")
            .groupBy("gage_type", "checkpoint", "day").agg(F.sum("n").alias("n"), total("s"), total("ss")))
    group = Window.partitionBy("gage_type", "checkpoint")
    earlier = group.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    splits = days.select(
        "gage_type", "checkpoint", "day", F.sum("n").over(earlier).alias("n1"), F.sum("s").over(earlier).cast("decimal(38,0)").alias("s1"),
        F.sum("n").over(group).alias("n"), F.sum("s").over(group).cast("decimal(38,0)").alias("s"),
        F.sum("ss").over(group).cast("decimal(38,0)").alias("ss")).filter("n1 IS NOT NULL")
    number = lambda c: F.col(c).cast("double")
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    n2, s2 = F.col("n") - F.col("n1"), F.col("s") - F.col("s1")
    # What a split explains of the spread is the squared distance of the two means, weighted by their readings.
    apart = (F.col("s").cast("decimal(28,0)") * F.col("n1").cast("decimal(10,0)") - F.col("s1").cast("decimal(28,0)") * F.col("n").cast("decimal(10,0)"))
    splits = splits.withColumn("gain", F.pow(apart.cast("double"), F.lit(2.0)) / (number("n") * number("n1") * n2.cast("double")))
    spread = (F.col("ss").cast("decimal(28,0)") * F.col("n").cast("decimal(10,0)") - whole("s") * whole("s")).cast("double") / number("n")
    splits = splits.withColumn("spread", spread).withColumn("most", F.max("gain").over(group))
    best = splits.filter("gain >= most - 1e-9 * spread").groupBy("gage_type", "checkpoint").agg(
        F.min(F.struct("day", "n", "n1", "gain", "spread", number("s1").alias("s1"), s2.cast("double").alias("s2"))).alias("at"))
    mean = lambda s, n: F.round(s / n / 100_000, 9)
    return best.select(
        "gage_type", "checkpoint", F.col("at.n").alias("readings"), F.col("at.day").alias("shift_date"),
        mean(F.col("at.s1"), F.col("at.n1")).alias("mean_before"), mean(F.col("at.s2"), F.col("at.n") - F.col("at.n1")).alias("mean_after"),
        F.round(F.when(F.col("at.spread") > 0, F.col("at.gain") / F.col("at.spread")).otherwise(0.0), 9).alias("explained"))
