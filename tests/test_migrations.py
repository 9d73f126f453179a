"""Moving the flat table into the history, and joining split gages, on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gagetrail.plans.migrations import merge_split_gages, migrate_current_gages
from gagetrail.plans.store import CURRENT_SCHEMA, CalibrationStore
from gagetrail.schemas import CALIBRATIONS_SCHEMA, GAGES_SCHEMA, MEASUREMENTS_SCHEMA
from gagetrail.session import work_dir

THEN, NOW = dt.datetime(2024, 5, 1), "2025-01-01 00:00:00"


def store_with(spark, gages, events, readings=()):
    """A store holding (id, serial), (id, gage, day) and (id, event) rows."""
    root = work_dir(spark, "migrations")
    tables = {
        "gages": ([(i, s, *["old"] * 6, THEN) for i, s in gages], GAGES_SCHEMA),
        "calibrations": ([(i, g, None, dt.date(2024, 1, d), None, None, None, None, "READY", None, THEN) for i, g, d in events], CALIBRATIONS_SCHEMA),
        "calibration_measurements": ([(i, e, "A", 1, Decimal("0.1")) for i, e in readings], MEASUREMENTS_SCHEMA)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/given/{name}")
    store = CalibrationStore(spark, f"{root}/store")
    store.attach_base({name: f"{root}/given/{name}" for name in tables})
    return store


def contents(store):
    return [sorted(map(tuple, store.read(name).collect()), key=str) for name in ("gages", "calibrations", "calibration_measurements")]


def flat(id, serial, day, status="PASSED", maker=None):
    row = dict.fromkeys(CURRENT_SCHEMA.names)
    return tuple((row | {"id": id, "serial_number": serial, "manufacturer": maker, "procedure_name": "P", "status": status,
                         "date_calibrated": day and dt.date(2024, 1, day)}).values())


def test_flat_rows_become_gages_and_events(spark):
    store = store_with(spark, [("1", "S1"), ("2", "S2"), ("3", "other")], [("10", "1", 5), ("11", "1", 5), ("12", None, 7)])
    current = spark.createDataFrame(
        [flat(1, "S1", 5, maker="new"), flat(2, "S2", 7, "\u3000 "), flat(3, "s1", 5), flat(4, "S4", None)], CURRENT_SCHEMA)
    found = migrate_current_gages(store, current, "one", NOW)
    assert {r.id: (r.gage, r.event) for r in found.collect()} == {
        1: ("known", "present"), 2: ("known", "added"), 3: ("new", "added"), 4: ("new", "undated")}
    gages = {r.serial_number: r for r in store.read("gages").collect()}
    assert set(gages) == {"S1", "S2", "other", "s1", "S4"} and gages["other"].manufacturer == "old"
    assert (gages["S1"].id, gages["S1"].manufacturer, gages["S1"].procedure, gages["S1"].created_at) == ("1", "new", "P", THEN)
    assert gages["S2"].manufacturer is None and gages["S4"].created_at == dt.datetime(2025, 1, 1)
    added = {r.gage_id: r for r in store.read("calibrations").collect() if r.id not in ("10", "11", "12")}
    assert {g: (r.date_calibrated.day, r.status) for g, r in added.items()} == {"2": (7, "READY"), gages["s1"].id: (5, "PASSED")}
    before = contents(store)
    assert {r.event for r in migrate_current_gages(store, current, "two", NOW).collect()} == {"present", "undated"}
    assert contents(store) == before
    assert migrate_current_gages(store, current, "one", NOW).count() == 4 and contents(store) == before


def test_split_gages_are_joined_with_their_history(spark):
    store = store_with(
        spark, [("1", "ab-1"), ("2", "AB-1"), ("3", "Ab-1"), ("4", "x"), ("5", "X"), ("6", "a b-1"), ("7", None), ("8", None)],
        [("10", "1", 1), ("11", "2", 1), ("12", "2", 2), ("13", "6", 1), ("14", None, 1)], [("20", "10"), ("21", "12"), ("22", "12"), ("23", "13")])
    before = contents(store)
    found = merge_split_gages(store, "first").collect()
    assert {r.serial_number: (r.merged, r.events, r.readings) for r in found} == {"AB-1": (["Ab-1", "ab-1"], 3, 3), "X": (["x"], 0, 0)}
    gages, events, readings = contents(store)
    assert {g[0] for g in gages} == {"2", "5", "6", "7", "8"} and readings == before[2]
    assert {e[0]: e[1] for e in events} == {"10": "2", "11": "2", "12": "2", "13": "6", "14": None}
    assert [e[2:] for e in events] == [e[2:] for e in before[1]]
    assert merge_split_gages(store, "second").count() == 0 and contents(store) == [gages, events, readings]


def test_stored_tables_are_compact(spark):
    from gagetrail.session import work_dir
    from gagetrail.plans.store import CalibrationStore

    store = CalibrationStore(spark, work_dir(spark, "compact"))
    ids = spark.range(20_000).selectExpr("md5(CAST(id AS string)) AS id").coalesce(1)
    store.write(ids, f"{store.root}/ids")
    size = sum(spark.read.format("binaryFile").load(f"{store.root}/ids/*.parquet").select("length").toPandas()["length"])
    assert size < 20_000 * 25  # of 32 characters each
