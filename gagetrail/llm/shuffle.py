"""Sending many small hash postings through a Spark shuffle as packed arrays.

A corpus has about as many word windows as words. As one row each they would
cost several times the size of the text; packed by target slice, with each
owner written once before its hashes, they cost eight bytes each. A slice is
the shuffle key: all postings with one hash meet in one slice.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gagetrail.llm.words import binary_rows
from gagetrail.operators.joins import estimated_bytes
from gagetrail.session import work_dir

SCHEMA = "slice int, known boolean, owners binary, counts binary, hashes binary"
#: Text bytes whose postings one slice holds on average.
BYTES_PER_SLICE = 64 << 20
#: The optimizer estimates at least this much where it knows nothing.
UNKNOWN_BYTES = 1 << 60


def slice_count(docs: DataFrame) -> int:
    """Slices to deal postings into: as many as shuffle partitions, more if the input is large for them."""
    setting = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = estimated_bytes(docs)
    if size is None or size >= UNKNOWN_BYTES:  # no files behind it, such as a checkpoint: measure the texts
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(setting, math.ceil(size / BYTES_PER_SLICE))


def pack(slices: int, to: np.ndarray, owner: np.ndarray, hashes: np.ndarray, known: bool = False) -> pa.RecordBatch:
    """One row per slice in ``to``; ``owner`` (int64) and ``hashes`` (uint64) belong to its postings."""
    ids, local = np.unique(owner, return_inverse=True)
    key = to.astype(np.int64) * max(1, len(ids)) + local
    order = np.argsort(key, kind="stable")
    runs, begins = np.unique(key[order], return_index=True)  # a run: one owner's postings in one slice
    run_slice = runs // max(1, len(ids))
    used, first_run = np.unique(run_slice, return_index=True)
    cuts = np.append(first_run, len(runs))
    ends = np.append(begins, len(order))
    return pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32)), pa.array(np.full(len(used), known)),
         binary_rows(ids[runs % max(1, len(ids))], cuts),
         binary_rows(np.diff(ends).astype(np.int32), cuts),
         binary_rows(hashes[order], ends[cuts])],
        ["slice", "known", "owners", "counts", "hashes"])


def unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of every posting in packed rows."""
    read = lambda name, kind: np.concatenate(
        [np.frombuffer(x.as_buffer(), kind) for x in rows.column(name)] or [np.zeros(0, kind)])
    return np.repeat(read("owners", np.int64), read("counts", np.int32)), read("hashes", np.uint64)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that no later step repeats its work."""
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
