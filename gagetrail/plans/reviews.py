"""Reports for the owners of gages: what is due, what is out of range, and what changes over time.

One gage or operator may hold a large share of the rows. So numbers are added up
per gage id before gages are joined, and nothing orders all rows of one gage in
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gagetrail.functions.text import blank_to_null
from gagetrail.operators.joins import salted_join
from gagetrail.operators.reshape import trial_columns
from gagetrail.schemas import GAGE_ATTRIBUTES

#: Largest deviation allowed at each checkpoint.
DEVIATION_LIMITS = {"A": "0.0005", "B": "0.0006", "C": "0.0007"}


def calibrations_due(gages: DataFrame, events: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Gages last calibrated ``months`` or longer before ``as_of``, or never; events after that day do not count."""
    last = (events.filter((F.col("date_calibrated") <= F.lit(as_of)) & F.col("gage_id").isNotNull())
            .groupBy("gage_id").agg(F.max("date_calibrated").alias("last_calibrated")))
    known = gages.select(F.col("id").alias("gage_id"), "serial_number", "gage_type").join(last, "gage_id", "left")
    due = known.withColumn("due_date", F.add_months("last_calibrated", months))
    return (due.filter(F.col("due_date").isNull() | (F.col("due_date") <= F.lit(as_of)))
            .select("gage_id", "serial_number", "gage_type", "last_calibrated", "due_date",
                    F.datediff(F.lit(as_of), "due_date").alias("days_overdue")))


def readings_out_of_range(gages: DataFrame, events: DataFrame, readings: DataFrame,
                          limits: dict[str, str] = DEVIATION_LIMITS) -> DataFrame:
    """Events with readings beyond their checkpoint's limit, how many there are, and the worst of each checkpoint."""
    beyond = [(F.col("checkpoint") == c) & (F.abs("value") > F.lit(limit).cast("decimal(10,5)")) for c, limit in limits.items()]
    worst = [F.max(F.when(F.col("checkpoint") == c, F.struct(F.abs("value").alias("size"), "value")))["value"].alias(f"{c.lower()}_worst")
             for c in limits]
    found = (readings.filter(F.coalesce(*[F.when(b, True) for b in beyond], F.lit(False)))
             .groupBy("calibration_id").agg(F.count("*").alias("out_of_range"), *worst))
    rows = events.join(found, events["id"] == found["calibration_id"])
    named = gages.select(F.col("id").alias("_gage"), "serial_number")
    return salted_join(rows, named, "gage_id", "_gage", ["calibration_id"], "left").select(
        "calibration_id", "serial_number", "date_calibrated", "calibrated_by", "sn_gage_used_to_cal", "status",
        "out_of_range", *[f"{c.lower()}_worst" for c in limits])


def reading_drift(gages: DataFrame, events: DataFrame, readings: DataFrame) -> DataFrame:
    """Slope of each gage's deviations over its calibration dates, per checkpoint and year of 365.25 days.

    The sums of the least-squares line are exact: days and hundred-thousandths
    are whole numbers, so the order in which tasks add them does not matter.
    """
    dated = events.filter("gage_id IS NOT NULL").select(F.col("id").alias("calibration_id"), "gage_id", "date_calibrated")
    points = (readings.filter(F.col("value").isNotNull() & F.col("checkpoint").isin("A", "B", "C"))
              .join(dated, "calibration_id").filter("date_calibrated IS NOT NULL")
              .withColumn("x", F.datediff("date_calibrated", F.lit(dt.date(2000, 1, 1))).cast("long"))
              .withColumn("y", (F.col("value") * 100_000).cast("long")))
    whole = lambda c: F.sum(c.cast("decimal(28,0)")).cast("decimal(38,0)")
    x, y = F.col("x"), F.col("y")
    sums = points.groupBy("gage_id", "checkpoint").agg(
        F.count("*").alias("readings"), F.min("date_calibrated").alias("first_date"), F.max("date_calibrated").alias("last_date"),
        whole(x).alias("sx"), whole(y).alias("sy"), whole(x * y).alias("sxy"), whole(x * x).alias("sxx"))
    n = F.col("readings").cast("decimal(38,0)")
    slope = ((n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
             / (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double"))
    return (sums.filter("first_date < last_date")
            .withColumn("drift_per_year", F.round(slope * 365.25 / 100_000, 9))
            .join(gages.select(F.col("id").alias("gage_id"), "serial_number"), "gage_id")
            .select("gage_id", "checkpoint", "serial_number", "readings", "first_date", "last_date", "drift_per_year"))


def trial_repeatability(trials: DataFrame) -> DataFrame:
    """Pooled standard deviation of repeated trials, per operator and nominal size.

    A record counts for a nominal if it has two finite trials there or more.
    """
    columns = trial_columns(trials.columns)
    cells = []
    for nominal in sorted({nominal for nominal, _ in columns}):
        values = F.array(*[F.col(f"`{name}`").cast("double") for (other, _), name in columns.items() if other == nominal])
        cells.append(F.struct(F.lit(nominal).alias("nominal"), values.alias("given")))
    if not cells:
        return trials.selectExpr("operator", "string(null) nominal", "0L records", "0L trials", "0D repeatability").limit(0)
    finite = F.filter("given", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    present = trials.select("operator", F.inline(F.array(*cells))).withColumn("given", finite).filter(F.size("given") >= 2)
    mean = F.aggregate("given", F.lit(0.0), lambda a, v: a + v) / F.size("given")
    # Distances from the first trial, so that equal trials give exactly 0.
    shifted = present.withColumn("given", F.transform("given", lambda v: v - F.get("given", F.lit(0)))).withColumn("mean", mean)
    spread = F.aggregate("given", F.lit(0.0), lambda a, v: a + (v - F.col("mean")) * (v - F.col("mean")))
    return (shifted.select("operator", "nominal", F.size("given").cast("long").alias("n"), spread.alias("spread"))
            .groupBy("operator", "nominal")
            .agg(F.count("*").alias("records"), F.sum("n").alias("trials"), F.sum("spread").alias("spread"))
            .select("operator", "nominal", "records", "trials",
                    F.round(F.sqrt(F.col("spread") / (F.col("trials") - F.col("records"))), 9).alias("repeatability")))


def split_serials(registered: DataFrame, *others: DataFrame) -> DataFrame:
    """Serials written in several letter cases over tables that each have a ``serial_number``.

    ``registered`` is the gage table; the result counts how many of the spellings it has.
    """
    stripped = blank_to_null("serial_number").alias("spelling")
    rows = registered.select(stripped, F.lit(1).alias("known"))
    for other in others:
        rows = rows.unionAll(other.select(stripped, F.lit(0).alias("known")))
    spellings = (rows.filter("spelling IS NOT NULL").groupBy("spelling")
                 .agg(F.count("*").alias("records"), F.max("known").cast("long").alias("known")))
    return (spellings.groupBy(F.lower("spelling").alias("serial"))
            .agg(F.sort_array(F.collect_list("spelling")).alias("spellings"), F.sum("records").alias("records"),
                 F.sum("known").alias("registered"))
            .filter(F.size("spellings") > 1))


def gage_attribute_history(accepted: DataFrame) -> DataFrame:
    """Versions of each gage's attributes in sheet order, with the rows each version spans.

    Changes are first found within each workbook; then one row per gage and
    workbook numbers them, so that a gage with very many rows is split by workbook.
    """
    rows = accepted.select("serial_number", "_file", "_row", F.struct(*GAGE_ATTRIBUTES).alias("now"))
    in_file = Window.partitionBy("serial_number", "_file").orderBy("_row")
    before = F.lag("now").over(in_file)
    changed = F.when(before.isNotNull() & ~before.eqNullSafe(F.col("now")), 1).otherwise(0)
    pieces = (rows.withColumn("changed", changed).withColumn("step", F.sum("changed").over(in_file))
              .groupBy("serial_number", "_file", "step")
              .agg(F.first("now").alias("now"), F.min("_row").alias("low"), F.max("_row").alias("high"), F.count("*").alias("n"))
              .checkpoint())
    files = pieces.groupBy("serial_number", "_file").agg(
        F.min_by("now", "step").alias("head"), F.max_by("now", "step").alias("tail"), F.max("step").alias("steps"))
    in_order = Window.partitionBy("serial_number").orderBy("_file")
    previous = F.lag("tail").over(in_order)
    files = (files.withColumn("fresh", F.when(previous.isNotNull() & previous.eqNullSafe(F.col("head")), 0).otherwise(1))
             .withColumn("end", F.sum(F.col("fresh") + F.col("steps")).over(in_order))
             .withColumn("versions", F.max("end").over(Window.partitionBy("serial_number")))
             .select("serial_number", "_file", (F.col("end") - F.col("steps")).alias("start"), "versions"))
    return (pieces.join(files, ["serial_number", "_file"])
            .groupBy("serial_number", (F.col("start") + F.col("step")).cast("int").alias("version"))
            .agg(F.first("now").alias("now"), F.min(F.struct("_file", "low")).alias("from"), F.max(F.struct("_file", "high")).alias("to"),
                 F.sum("n").alias("row_count"), F.max("versions").alias("versions"))
            .select("serial_number", "version", "now.*", F.col("from._file").alias("from_file"), F.col("from.low").alias("from_row"),
                    F.col("to._file").alias("to_file"), F.col("to.high").alias("to_row"), "row_count",
                    (F.col("version") == F.col("versions")).alias("is_current")))
