"""Exports that replace a previous export as a whole."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gagetrail.plans.store import CalibrationStore, TableState

EXPORT = "export"


def replace_partitioned(spark: SparkSession, df: DataFrame, target: str, partition_by: list[str]
                        ) -> DataFrame:
    """Write ``df`` partitioned by ``partition_by`` and make it the export at ``target``.

    The rows go to a new folder under the target, and a new manifest naming
    that folder is published only after the write has committed. A rerun
    writes another folder and publishes again, so readers never see stale,
    partial or doubled rows. Returns the rows read back from the export.
    """
    store = CalibrationStore(spark, target)
    folder = f"{store.root}/export={uuid.uuid4().hex}"
    store.write(df, folder, resume=False, partition_by=partition_by)
    store.publish({EXPORT: TableState(base=[folder])})
    return read_export(spark, target)


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the export last published at ``target``."""
    _, doc = CalibrationStore(spark, target)._latest_manifest()
    return spark.read.parquet(doc[EXPORT]["base"][0])
