"""Orderings of the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_by_recency(events: DataFrame, date: str = "date_calibrated", tie: str = "id") -> DataFrame:
    """Newest calibration first, ties by event id, as a global rank.

    The rank is the position in a range-partitioned global sort, numbered
    without bringing all rows into one task.
    """
    from gagetrail.operators.keys import number_rows
    keyed = events.withColumn("_neg_days", -F.datediff(F.col(date), F.lit("1970-01-01")))
    ranked = number_rows(keyed, ["_neg_days", tie], 1, "rank")
    return ranked.drop("_neg_days")
