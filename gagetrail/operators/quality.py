"""Table rules as data-quality operators.

Parquet tables take no key constraints, so the relational schema's rules
(not-null, maximum lengths, numeric readings, unique keys and references)
become operators that tag or set aside the rows that break them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def error_list(codes: list[Column]) -> Column:
    """Sorted, distinct error codes of a row; empty when the row is clean."""
    # array_except also removes repeats; these functions stay in generated code, unlike array_compact and array_sort.
    return F.sort_array(F.array_except(F.array(*codes), F.array(F.lit(None).cast("string"))))


def too_long(col: str, limit: int, name: str | None = None) -> Column:
    """``<column>:too_long`` when the text has more than ``limit`` characters."""
    return F.when(F.length(F.col(col)) > limit, F.lit(f"{name or col}:too_long"))


def quarantine(df: DataFrame, errors: str = "errors") -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted (no error) and rejected (at least one)."""
    bad = F.size(errors) > 0
    return df.filter(~bad), df.filter(bad)


def check_unique(batch: DataFrame, target: DataFrame, batch_keys: list[str], key: str
                 ) -> DataFrame:
    """Keys repeated within a batch, or already present in the target.

    One row per (batch, key, conflict) with conflict ``batch`` or ``target``.
    A null key never conflicts.
    """
    keyed = batch.filter(F.col(key).isNotNull())
    repeated = (
        keyed.groupBy(*batch_keys, key).count().filter(F.col("count") > 1)
        .select(*batch_keys, key, F.lit("batch").alias("conflict"))
    )
    stored = target.select(key).filter(F.col(key).isNotNull()).distinct()
    present = (
        keyed.select(*batch_keys, key).distinct().join(stored, key, "left_semi")
        .select(*batch_keys, key, F.lit("target").alias("conflict"))
    )
    return repeated.unionByName(present)


def check_references(child: DataFrame, parent: DataFrame, fk: str, pk: str = "id"
                     ) -> DataFrame:
    """Child rows whose non-null foreign key equals no parent key."""
    parents = parent.select(F.col(pk).alias(fk)).filter(F.col(fk).isNotNull())
    return child.filter(F.col(fk).isNotNull()).join(parents, fk, "left_anti")
