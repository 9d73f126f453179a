"""Reshaping readings and trial records between wide and long forms."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gagetrail.schemas import CHECKPOINTS, READING_CELLS


def unpivot_readings(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Nine reading columns a1..c3 -> one (checkpoint, reading_number, value) row each.

    Empty readings are skipped; zeros are kept. ``DataFrame.unpivot`` plans an
    Expand, which stays in whole-stage code generation with its input.
    """
    names = {c: (cp, n) for c, cp, n in READING_CELLS}
    long = rows.unpivot(keys, [c for c, _, _ in READING_CELLS], "_cell", "value")
    checkpoint = F.coalesce(*[F.when(F.col("_cell") == c, F.lit(cp)) for c, (cp, _) in names.items()])
    number = F.coalesce(*[F.when(F.col("_cell") == c, F.lit(n)) for c, (_, n) in names.items()])
    return long.filter(F.col("value").isNotNull()).select(
        *keys, checkpoint.alias("checkpoint"), number.cast("int").alias("reading_number"), "value")


def flatten_history(payloads: DataFrame, keys: list[str], carried: list[str]) -> DataFrame:
    """One row per history event, numbered from 1, with payload columns copied on."""
    return payloads.select(
        *keys, *carried,
        F.posexplode("history").alias("_pos", "event"),
    ).withColumn("event_pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def explode_readings(events: DataFrame, keys: list[str], readings: str = "event.readings"
                     ) -> DataFrame:
    """Reading lists per checkpoint -> one row per non-null element.

    ``reading_number`` is the 1-based position in its list, so a skipped null
    keeps its number and lists of any length are kept.
    """
    lists = F.array(*[
        F.struct(F.lit(cp).alias("checkpoint"), F.col(readings).getField(cp).alias("_values"))
        for cp in CHECKPOINTS
    ])
    per_list = (
        events.filter(F.col(readings).isNotNull())
        .select(*keys, F.inline(lists))
        .filter(F.col("_values").isNotNull())
    )
    return (
        per_list.select(*keys, "checkpoint", F.posexplode("_values").alias("_pos", "value"))
        .filter(F.col("value").isNotNull())
        .select(*keys, "checkpoint", (F.col("_pos") + 1).cast("int").alias("reading_number"), "value")
    )


TRIAL_NAME = re.compile(r"^nom_(.+)_([123])$")
SIGNED_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def trial_columns(columns: list[str]) -> dict[tuple[str, int], str]:
    """Trial columns of a wide record: (nominal, trial) -> column name.

    A name is ``nom_``, then at least one character, then ``_1``, ``_2`` or
    ``_3``. Exactly one suffix is removed; a leading ``neg`` becomes a minus
    sign and every ``_`` becomes ``.``. Of two columns giving the same nominal
    and trial, the later one wins.
    """
    found: dict[tuple[str, int], str] = {}
    for name in columns:
        m = TRIAL_NAME.match(name)
        if not m:
            continue
        body, trial = m.group(1), int(m.group(2))
        if body.startswith("neg"):
            body = "-" + body[3:]
        found[(body.replace("_", "."), trial)] = name
    return found


def nominal_order(nominals: set[str]) -> dict[str, int]:
    """Display positions from 1: signed decimal nominals by value, then the rest by code point."""
    numeric = sorted((n for n in nominals if SIGNED_DECIMAL.match(n)), key=lambda n: (float(n), n))
    text = sorted(n for n in nominals if not SIGNED_DECIMAL.match(n))
    return {n: i + 1 for i, n in enumerate(numeric + text)}


def melt_trial_columns(df: DataFrame, ids: list[str]) -> DataFrame:
    """One row per record and trial column: nominal, trial and value (nulls kept).

    The trial columns are found in the schema while planning, so the reshaping
    is a single generator with no shuffle.
    """
    cols = trial_columns(df.columns)
    cells = F.array(*[
        F.struct(F.lit(nominal).alias("nominal"), F.lit(trial).alias("trial"),
                 F.col(f"`{name}`").cast("double").alias("value"))
        for (nominal, trial), name in cols.items()
    ])
    if not cols:
        return df.select(*ids, F.lit(None).cast("string").alias("nominal"),
                         F.lit(None).cast("int").alias("trial"),
                         F.lit(None).cast("double").alias("value")).limit(0)
    return df.select(*ids, F.inline(cells))


def order_nominals(df: DataFrame, ids: list[str]) -> DataFrame:
    """Each nominal with any trial column, with its display position per record."""
    cols = trial_columns(df.columns)
    positions = nominal_order({n for n, _ in cols})
    cells = F.array(*[
        F.struct(F.lit(n).alias("nominal"), F.lit(p).alias("position"))
        for n, p in sorted(positions.items(), key=lambda kv: kv[1])
    ])
    if not positions:
        return df.select(*ids, F.lit(None).cast("string").alias("nominal"),
                         F.lit(None).cast("int").alias("position")).limit(0)
    return df.select(*ids, F.inline(cells))


def trial_matrix(df: DataFrame, ids: list[str]) -> DataFrame:
    """Per record, one row per nominal that has a trial-1 column, trials 1-3 side by side.

    Missing trials are null; nominals without a trial-1 column do not appear,
    and with none at all there are no rows. ``position`` orders the nominals.
    """
    cols = trial_columns(df.columns)
    firsts = {n for n, t in cols if t == 1}
    positions = nominal_order(firsts)

    def trial(n: str, t: int):
        name = cols.get((n, t))
        return (F.col(f"`{name}`").cast("double") if name else F.lit(None).cast("double")).alias(f"trial_{t}")

    if not firsts:
        return df.select(*ids, F.lit(None).cast("string").alias("nominal"),
                         *[F.lit(None).cast("double").alias(f"trial_{t}") for t in (1, 2, 3)],
                         F.lit(None).cast("int").alias("position")).limit(0)
    cells = F.array(*[
        F.struct(F.lit(n).alias("nominal"), trial(n, 1), trial(n, 2), trial(n, 3),
                 F.lit(p).alias("position"))
        for n, p in sorted(positions.items(), key=lambda kv: kv[1])
    ])
    return df.select(*ids, F.inline(cells))
