"""Reports over the history in time, and stored percentiles, on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gagetrail.plans import catalog, percentiles, reviews, timelines
from gagetrail.session import work_dir

from helpers import duck_connection

DAY = dt.date


@pytest.fixture(scope="module")
def gages(spark):
    return spark.createDataFrame([(1, "S1", "caliper"), (2, "S2", None), (3, "S3", "caliper")], "id long, serial_number string, gage_type string")


@pytest.fixture(scope="module")
def events(spark):
    days = [(10, 1, DAY(2020, 2, 29)), (11, 1, DAY(2020, 2, 29)), (12, 1, DAY(2022, 1, 31)), (13, 2, DAY(2021, 3, 1)), (14, None, DAY(2019, 1, 1)), (15, 9, DAY(2030, 1, 1))]
    return spark.createDataFrame([(i, g, d, "Ann", f"M{i}", None) for i, g, d in days],
                                 "id long, gage_id long, date_calibrated date, calibrated_by string, sn_gage_used_to_cal string, status string")


def test_trials_are_traced_to_the_calibration_in_force(spark, gages, events):
    trials = [(1, "S1", "2020-02-28 23:59:59"), (2, "S1", "2020-02-29 00:00:01"), (3, "S1", "2021-02-27 10:00:00"), (4, "S1", "2021-02-28 10:00:00"),
              (5, "S1", "2022-01-31 00:00:00"), (6, "S3", "2022-01-01 00:00:00"), (7, "s1", "2022-01-01 00:00:00"), (8, None, "2022-01-01 00:00:00")]
    table = spark.createDataFrame(trials, "record_id long, serial_number string, at string").withColumn("recorded_at", F.col("at").cast("timestamp_ntz"))
    found = {r["record_id"]: (r["known_gage"], r["calibration_id"], r["valid"]) for r in timelines.trace_trials(table, gages, events).collect()}
    assert found == {1: (True, None, False), 2: (True, 11, True), 3: (True, 11, True), 4: (True, 11, False), 5: (True, 12, True),
                     6: (True, None, False), 7: (False, None, False), 8: (False, None, False)}


def test_due_gages_add_up_on_every_day(gages, events):
    found = {r["day"]: tuple(r)[1:] for r in timelines.due_gages_by_day(gages, events).collect()}
    assert min(found) == DAY(2020, 2, 29) and max(found) == DAY(2022, 1, 31) and len(found) == (max(found) - min(found)).days + 1
    assert {d: found[d] for d in (DAY(2020, 2, 29), DAY(2021, 2, 27), DAY(2021, 2, 28), DAY(2021, 3, 1), DAY(2022, 1, 31))} == {
        DAY(2020, 2, 29): (2, 0, 1), DAY(2021, 2, 27): (2, 0, 1), DAY(2021, 2, 28): (2, 1, 0), DAY(2021, 3, 1): (1, 1, 1), DAY(2022, 1, 31): (1, 0, 2)}
    assert all(sum(x) == 3 for x in found.values())
    for day in (DAY(2021, 2, 28), DAY(2021, 12, 1)):
        assert found[day][0] + found[day][1] == reviews.calibrations_due(gages, events, day).count()
    assert timelines.due_gages_by_day(gages, events.limit(0)).count() == 0


def test_shift_of_constant_and_moved_deviations(spark, gages):
    days = [DAY(2024, 1, 1) + dt.timedelta(i) for i in range(10)]
    events = spark.createDataFrame([(i, 1, d) for i, d in enumerate(days)], "id long, gage_id long, date_calibrated date")
    value = lambda c, i: {"A": Decimal("0.1"), "B": Decimal("0.2") if i < 7 else Decimal("0.5")}[c]
    readings = spark.createDataFrame([(i, c, value(c, i)) for i in range(10) for c in "AB"], "calibration_id long, checkpoint string, value decimal(10,5)")
    for moved in (0, 90000):
        found = timelines.deviation_shift(gages, events, readings.withColumn("value", (F.col("value") + moved).cast("decimal(10,5)"))).collect()
        assert {r["checkpoint"]: (r["shift_date"], r["explained"]) for r in found} == {"A": (days[1], 0.0), "B": (days[7], 1.0)}


def exact_enough(values, p, found):
    below, not_above = sum(v < found for v in values), sum(v <= found for v in values)
    return found in values and below <= (p + 1) / 100 * len(values) and not_above >= (p - 1) / 100 * len(values)


def test_percentiles_do_not_depend_on_the_grouping_of_loads(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "", None]), rng.choice("ABCD"), Decimal(rng.randint(-99999, 99999)) / 100_000 if rng.random() < 0.98 else None, i % 7) for i in range(30000)]
    table = spark.createDataFrame(rows, "gage_type string, checkpoint string, value decimal(10,5), part int").checkpoint()
    one, many = work_dir(spark, "sketches"), work_dir(spark, "sketches")
    percentiles.add_loads(table, F.lit("all"), one)
    for part in (3, 0, 1, 2, 4, 5, 6, 3):  # one load comes twice
        percentiles.add_loads(table.filter(F.col("part") == part), F.col("part").cast("string"), many)
    for state in (one, many):
        found = percentiles.deviation_percentiles(spark, state).collect()
        assert len(found) == 9
        for r in found:
            values = [abs(v) for t, c, v, _ in rows if (t, c) == (r["gage_type"], r["checkpoint"]) and v is not None]
            assert r["readings"] == len(values) and all(exact_enough(values, p, r[f"p{p}"]) for p in (50, 95, 99))


def test_percentiles_of_stored_and_loaded_readings(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = catalog.deviation_percentiles(spark, folder).collect()
    stored = duck_connection(folder, ["calibration_readings", "calibration_events", "gage_registry"]).sql(
        "SELECT count(*) FROM calibration_readings r JOIN calibration_events e ON e.id = r.calibration_id JOIN gage_registry g ON g.id = e.gage_id "
        "WHERE r.value IS NOT NULL AND r.checkpoint IN ('A', 'B', 'C')").fetchall()[0][0]
    loaded = catalog.upsert_measurements(spark, folder).filter("value IS NOT NULL").count()
    assert sum(r["readings"] for r in found) == stored + loaded


def test_sketches_of_many_loads_share_files(spark):
    table = spark.range(600).selectExpr("'x' AS gage_type", "'A' AS checkpoint", "CAST(id / 100 AS decimal(10,5)) AS value", "CAST(id % 60 AS string) AS load")
    state = work_dir(spark, "sketches")
    percentiles.add_loads(table, F.col("load"), state)
    assert len(spark.read.parquet(state).inputFiles()) < 30
    # A load that comes again with other readings replaces its own only.
    percentiles.add_loads(table.filter("load = '7'").limit(4), F.col("load"), state)
    assert percentiles.deviation_percentiles(spark, state).first()["readings"] == 594
