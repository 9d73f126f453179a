"""Each query that has a DuckDB statement returns exactly the rows that statement returns."""

from __future__ import annotations

import pytest

from gagetrail.plans import catalog
from gagetrail.plans.sql import oracle_queries

from helpers import diff, duck_connection, duck_rows, spark_rows

TABLES = ["calibration_rows", "history_payloads", "workbook_files", "sheet_cells", "gage_registry",
          "calibration_events", "calibration_readings", "current_gages", "gage_removals", "trial_records"]

ORACLES = oracle_queries()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    import os
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_oracle(spark, folder, name):
    df = getattr(catalog, name)(spark, folder)
    con = duck_connection(folder, TABLES)
    expected = duck_rows(con, ORACLES[name], df.columns)
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
