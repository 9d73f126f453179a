"""Reports for data owners: rejects, per-file loads, table integrity and reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gagetrail.operators.filters import has_key
from gagetrail.operators.quality import check_references
from gagetrail.schemas import CHECKPOINT_LIMIT, CURRENT_TEXT_LIMITS, GAGE_ATTRIBUTES, TEXT_LIMITS


def reject_reasons(batch: DataFrame, codes: list[str]) -> DataFrame:
    """Rejected rows per workbook and reason; a row counts under each of its reasons.

    ``codes`` lists every reason the rules can give. One aggregate per
    workbook counts the rows holding each code (combining map-side), and only
    that small per-workbook result is turned into one row per reason, so the
    rule expressions are evaluated once per sheet row and never re-evaluated
    by a generator.
    """
    per_file = batch.groupBy("_file").agg(*[
        F.count_if(F.array_contains("errors", F.lit(code))).alias(f"_n{i}") for i, code in enumerate(codes)
    ])
    counts = F.array(*[F.struct(F.lit(code).alias("reason"), F.col(f"_n{i}").alias("rows"))
                       for i, code in enumerate(codes)])
    return (per_file.select("_file", F.inline(counts))
            .filter(F.col("rows") > 0).select("_file", "reason", F.col("rows").cast("long").alias("rows")))


def file_loads(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Per workbook: rows found, imported and rejected, gages touched, rows skipped.

    ``rows`` are the raw sheet rows, ``batch`` the validated kept rows. Both
    sides are aggregated per file before they meet, so the join is one row
    per workbook on each side.
    """
    skipped = (
        rows.filter(~has_key("serial_number")).select("_file", "_row").distinct()
        .groupBy("_file").agg(F.count(F.lit(1)).alias("skipped"))
    )
    ok = F.size("errors") == 0
    loaded = batch.groupBy("_file").agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(ok).alias("imported"),
        F.count_distinct(F.when(ok, F.col("serial_number"))).alias("gages"),
    )
    files = rows.select("_file").distinct()
    return (
        files.join(loaded, "_file", "left").join(skipped, "_file", "left")
        .select(
            "_file",
            F.coalesce("found", F.lit(0)).cast("long").alias("found"),
            F.coalesce("imported", F.lit(0)).cast("long").alias("imported"),
            (F.coalesce("found", F.lit(0)) - F.coalesce("imported", F.lit(0))).cast("long").alias("rejected"),
            F.coalesce("gages", F.lit(0)).cast("long").alias("gages"),
            F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped"),
        )
    )


def _violations(df: DataFrame, table: str, rule: str, cond) -> DataFrame:
    return df.filter(cond).select(F.lit(table).alias("table_name"), F.col("id").cast("long").alias("id"),
                                  F.lit(rule).alias("rule"))


def _duplicates(df: DataFrame, table: str, rule: str, keys: list[str]) -> DataFrame:
    """Every row whose non-null key another row shares; counts combine map-side."""
    keyed = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    repeated = keyed.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    return keyed.join(repeated, keys, "left_semi").select(
        F.lit(table).alias("table_name"), F.col("id").cast("long").alias("id"), F.lit(rule).alias("rule"))


def _too_long(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    cond = reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits.items()])
    return _violations(df, table, "too_long", cond)


def table_integrity(registry: DataFrame, events: DataFrame, readings: DataFrame,
                    current: DataFrame) -> DataFrame:
    """Every stored row that breaks a key, reference or length rule of the schema."""
    gage_limits = {c: TEXT_LIMITS[c] for c in ["serial_number", *GAGE_ATTRIBUTES]}
    event_limits = {c: TEXT_LIMITS[c] for c in [
        "sn_gage_used_to_cal", "calibrated_by", "checkpoint_a_value", "checkpoint_b_value",
        "checkpoint_c_value", "status"]}
    parts = [
        _violations(registry, "gage_registry", "null_serial", F.col("serial_number").isNull()),
        _violations(current, "current_gages", "null_serial", F.col("serial_number").isNull()),
        _duplicates(registry, "gage_registry", "duplicate_serial", ["serial_number"]),
        _duplicates(current, "current_gages", "duplicate_serial", ["serial_number"]),
        check_references(events, registry, "gage_id").select(
            F.lit("calibration_events").alias("table_name"), F.col("id").cast("long").alias("id"),
            F.lit("orphan_gage").alias("rule")),
        check_references(readings, events, "calibration_id").select(
            F.lit("calibration_readings").alias("table_name"), F.col("id").cast("long").alias("id"),
            F.lit("orphan_calibration").alias("rule")),
        _duplicates(readings, "calibration_readings", "duplicate_reading",
                    ["calibration_id", "checkpoint", "reading_number"]),
        _too_long(registry, "gage_registry", gage_limits),
        _too_long(events, "calibration_events", event_limits),
        _too_long(readings, "calibration_readings", {"checkpoint": CHECKPOINT_LIMIT}),
        _too_long(current, "current_gages", CURRENT_TEXT_LIMITS),
    ]
    return reduce(DataFrame.unionByName, parts)


RECONCILED = sorted(GAGE_ATTRIBUTES)


def reconcile(registry: DataFrame, current: DataFrame) -> DataFrame:
    """Serials only in one of the two gage tables, or whose six attributes differ."""
    r = registry.filter(F.col("serial_number").isNotNull()).select(
        "serial_number", *[F.col(c).alias(f"_r_{c}") for c in GAGE_ATTRIBUTES],
        F.lit(True).alias("_in_r"))
    c = current.filter(F.col("serial_number").isNotNull()).select(
        "serial_number",
        *[F.col("procedure_name" if a == "procedure" else a).alias(f"_c_{a}") for a in GAGE_ATTRIBUTES],
        F.lit(True).alias("_in_c"))
    j = r.join(c, "serial_number", "full_outer")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_r_{a}").eqNullSafe(F.col(f"_c_{a}")), F.lit(a)) for a in RECONCILED
    ]))
    both = F.col("_in_r").isNotNull() & F.col("_in_c").isNotNull()
    side = (
        F.when(F.col("_in_c").isNull(), F.lit("registry_only"))
        .when(F.col("_in_r").isNull(), F.lit("current_only"))
        .otherwise(F.lit("differs"))
    )
    out = j.select(
        "serial_number", side.alias("side"),
        F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("differing"),
    )
    return out.filter((F.col("side") != "differs") | (F.size("differing") > 0))


def master_gage_usage(events: DataFrame) -> DataFrame:
    """Per master gage: the events it was used for, the gages it calibrated, first and last date.

    Traces a master gage found out of tolerance to everything it calibrated.
    Grouping combines map-side, so a master gage used for most events is no
    hot spot; the distinct gage count is planned as a second aggregation on
    (master, gage) pairs.
    """
    from gagetrail.functions.text import blank_to_null

    used = events.select(blank_to_null("sn_gage_used_to_cal").alias("sn_gage_used_to_cal"),
                         "gage_id", "date_calibrated").filter(F.col("sn_gage_used_to_cal").isNotNull())
    return used.groupBy("sn_gage_used_to_cal").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("gage_id").alias("gages"),
        F.min("date_calibrated").alias("first_date"),
        F.max("date_calibrated").alias("last_date"),
    )
