"""Column functions and workbook choice on hand-built values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gagetrail.functions.dates import ENTRY_FORMATS, IMPORT_FORMATS, SYNC_FORMATS, parse_date
from gagetrail.functions.readings import reading_error, reading_value
from gagetrail.functions.text import strip


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_follow_each_loaders_formats(spark):
    values = ["3/4/2026", "03/04/2026", "3/ 4/2026", " 2026-3-4 ", "03-04-2026", "3/4/69", "3/4/68",
              "2/30/2024", "0000-01-01", "2026-03-04 00:00:00", "4.3.2026", "", None]
    d = dt.date
    assert one_column(spark, values, lambda c: parse_date(c, IMPORT_FORMATS)) == [
        d(2026, 3, 4), d(2026, 3, 4), d(2026, 3, 4), d(2026, 3, 4), d(2026, 3, 4),
        None, None, None, None, None, None, None, None]
    assert one_column(spark, values, lambda c: parse_date(c, SYNC_FORMATS))[5:7] == [d(1969, 3, 4), d(2068, 3, 4)]
    assert one_column(spark, values, lambda c: parse_date(c, ENTRY_FORMATS))[:5] == [
        d(2026, 3, 4), d(2026, 3, 4), d(2026, 3, 4), None, None]


def test_readings_are_plain_decimals(spark):
    values = ["-0.0001", ".0002", "1e-4", "+0.00030", "0.000005", "-0.000005", "99999.999994",
              "99999.999995", "100000", "NaN", "1_0", "0,0003", "—0.1", "", None]
    got = one_column(spark, values, lambda c: reading_value(strip(c)))
    assert got[:7] == [Decimal("-0.00010"), Decimal("0.00020"), Decimal("0.00010"), Decimal("0.00030"),
                       Decimal("0.00001"), Decimal("-0.00001"), Decimal("99999.99999")]
    assert got[7:] == [None] * 8
    errors = one_column(spark, values, lambda c: reading_error(strip(c)))
    assert errors[7:] == ["overflow", "overflow", "not_numeric", "not_numeric", "not_numeric",
                          "not_numeric", "not_numeric", None]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    values = ["　 G1\t", " a b ", "   ", None]
    assert one_column(spark, values, strip) == ["G1", "a b", "", None]


def test_later_trial_column_wins_and_dotted_names_work(spark):
    from gagetrail.operators import reshape
    df = spark.createDataFrame([(1, 1.0, 2.0, None)], "record_id long, `nom_a_b_1` double, `nom_a.b_1` double, "
                                                      "`nom_x_4` double")
    got = [(r["nominal"], r["trial"], r["value"]) for r in reshape.melt_trial_columns(df, ["record_id"]).collect()]
    assert got == [("a.b", 1, 2.0)]
