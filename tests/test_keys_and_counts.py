"""Ids, unique keys and load counts on the stored tables and on small rows built here."""

from __future__ import annotations

from gagetrail.operators.quality import check_unique
from gagetrail.plans import catalog


def test_assigned_ids_follow_their_laws(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = catalog.assign_keys(spark, folder).collect()
    stored = {r["serial_number"]: str(r["id"]) for r in spark.read.parquet(f"{folder}/gage_registry.parquet").collect()}
    accepted = catalog.check_columns(spark, folder).filter("size(errors) = 0").count()
    assert len(rows) == accepted > 0
    assert len({r["calibration_id"] for r in rows}) == len(rows)
    ids = {(r["serial_number"], r["gage_id"]) for r in rows}
    assert len(ids) == len({s for s, _ in ids}) == len({i for _, i in ids})  # one id per gage, one gage per id
    assert all(i == stored[s] if s in stored else i not in stored.values() for s, i in ids)
    assert sorted(rows) == sorted(catalog.assign_keys(spark, folder).collect())


def test_repeated_and_stored_serials(spark):
    batch = spark.createDataFrame(
        [("a", "G1"), ("a", "G1"), ("a", "G2"), ("b", "G1"), ("b", None), ("b", None)], "_file string, serial_number string")
    stored = spark.createDataFrame([("G2",), ("G2",), (None,)], "serial_number string")
    found = check_unique(batch, stored, ["_file"], "serial_number").collect()
    assert sorted(map(tuple, found)) == [("a", "G1", "batch"), ("a", "G2", "target")]


def test_load_report_counts_what_the_rules_accept(spark, data_root):
    folder = f"{data_root}/sf0.001"
    report = {r[0]: r.asDict() for r in catalog.load_report(spark, folder).collect()}
    checked = catalog.check_columns(spark, folder)
    assert set(report) == {"import", "sync", "histories", "header"}
    assert report["import"]["found"] == checked.count()
    assert report["import"]["imported"] == checked.filter("size(errors) = 0").count()
    assert report["header"]["found"] == catalog.preview_header_import(spark, folder).count()
    assert report["histories"]["found"] - report["histories"]["imported"] == catalog.quarantine_payloads(spark, folder).count()
