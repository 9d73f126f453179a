"""The calibration tables as Parquet folders, published together.

A load writes everything it produces under its own folders first and only
then publishes a new manifest, a small JSON file naming the parts that make
up each table. Readers resolve tables through the latest manifest, so they see
either all of a load or none of it, and a load that stops half-way leaves
nothing visible.

Layout under the root folder::

    gages/version=<v>/                     the whole gage table as of version v
    gage_current/version=<v>/              the whole flat current-state table
    calibrations/load_id=<id>/             events appended by one load
    calibration_measurements/load_id=<id>/ readings stored by one load
    quarantine/load_id=<id>/               rows or payloads a load rejected
    load_report/load_id=<id>/              counts a load found and imported
    _staging/<load_id>/<step>/             intermediate results of a load
    _manifest/<sequence>.json              published states, newest last

Appending a load writes new partitions only, so the large event and reading
tables are never rewritten by a load. Writing a partition again under the same
load id replaces it, which makes reruns and restarts idempotent.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gagetrail.schemas import (
    CALIBRATIONS_SCHEMA, CURRENT_COLUMNS, GAGES_SCHEMA, MEASUREMENTS_SCHEMA,
)

CURRENT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("serial_number", T.StringType())]
    + [T.StructField(c, T.DateType() if c == "date_calibrated" else T.StringType())
       for c in CURRENT_COLUMNS[2:-1]]
    + [T.StructField("updated_at", T.TimestampNTZType())]
)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("_file", T.StringType()),
    T.StructField("_row", T.LongType()),
    T.StructField("serial_number", T.StringType()),
    T.StructField("raw_date", T.StringType()),
    T.StructField("errors", T.ArrayType(T.StringType())),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("found", T.LongType()),
    T.StructField("imported", T.LongType()),
    T.StructField("rejected", T.LongType()),
])

SCHEMAS = {
    "gages": GAGES_SCHEMA,
    "calibrations": CALIBRATIONS_SCHEMA,
    "calibration_measurements": MEASUREMENTS_SCHEMA,
    "gage_current": CURRENT_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
    "load_report": REPORT_SCHEMA,
}
VERSIONED = {"gages", "gage_current"}


class StaleState(RuntimeError):
    """Another load published after this one read the tables."""


def load_key(job: str, load_id: str) -> str:
    """Name of a load's folders: two jobs may use one load id."""
    return f"{job}-{load_id}"


@dataclass
class TableState:
    """The parts of one table: base folders plus published load partitions."""

    base: list[str] = field(default_factory=list)
    version: str | None = None
    loads: list[str] = field(default_factory=list)


class CalibrationStore:
    """Gage, calibration, reading and current-state tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system -------------------------------------------------------
    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def completed(self, folder: str) -> bool:
        """True when a Spark write to ``folder`` committed (its _SUCCESS marker exists)."""
        return self.exists(f"{folder}/_SUCCESS")

    # -- manifest ----------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifest"

    def _latest_manifest(self) -> tuple[int, dict]:
        d = self._manifest_dir()
        fs = self._fs(d)
        if not fs.exists(self._path(d)):
            return 0, {}
        names = [s.getPath().getName() for s in fs.listStatus(self._path(d))]
        seqs = sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())
        if not seqs:
            return 0, {}
        stream = fs.open(self._path(f"{d}/{seqs[-1]:010d}.json"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return seqs[-1], json.loads(text)

    def state(self) -> dict[str, TableState]:
        return self.snapshot()[1]

    def snapshot(self) -> tuple[int, dict[str, TableState]]:
        """The newest published state and its number."""
        seq, doc = self._latest_manifest()
        return seq, {name: TableState(**doc.get(name, {})) for name in SCHEMAS}

    def publish(self, changes: dict[str, TableState], expected: int | None = None) -> int:
        """Make a new state visible at once: one manifest file, written then renamed.

        With ``expected``, the number of the state that the changes were worked
        out from, raises StaleState if a newer one exists.
        """
        seq, doc = self._latest_manifest()
        if expected is not None and seq != expected:
            raise StaleState(f"state {seq} was published after state {expected} was read")
        for name, st in changes.items():
            doc[name] = {"base": st.base, "version": st.version, "loads": st.loads}
        d = self._manifest_dir()
        fs = self._fs(d)
        fs.mkdirs(self._path(d))
        tmp = self._path(f"{d}/_tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(doc, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        final = self._path(f"{d}/{seq + 1:010d}.json")
        if fs.exists(final) or not fs.rename(tmp, final):
            raise StaleState(f"another load published {final} first")
        return seq + 1

    def publish_load(self, key: str, merge: Callable[[dict[str, TableState], str], dict[str, TableState]],
                     appended: dict[str, list[str]]) -> None:
        """Publish a load on top of the newest state, whatever was published while it ran.

        ``merge`` writes the next version of the load's versioned tables from the
        given state, under the given version name, and returns their new states.
        If another load publishes first, it is called again with the newer state.
        ``appended`` names the parts that the load adds to each other table.
        """
        while True:
            seq, state = self.snapshot()
            changes = merge(state, f"{key}-{seq:010d}")
            for name, parts in appended.items():
                st = state[name]
                changes[name] = TableState(st.base, st.version, sorted(set(st.loads) | set(parts)))
            try:
                self.publish(changes, seq)
                return
            except StaleState:
                continue

    def attach_base(self, tables: dict[str, str]) -> None:
        """Start from existing tables (Parquet folders), when nothing is published yet."""
        seq, _ = self._latest_manifest()
        if seq == 0:
            self.publish({name: TableState(base=[path]) for name, path in tables.items()})

    # -- reading -----------------------------------------------------------
    def read(self, name: str, state: dict[str, TableState] | None = None) -> DataFrame:
        """The published table, in its canonical schema."""
        st = (state or self.state())[name]
        schema = SCHEMAS[name]
        frames = []
        for path in st.base:
            frames.append(self.spark.read.parquet(path).select(
                [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]))
        if name in VERSIONED and st.version is not None:
            frames = [self.spark.read.schema(schema).parquet(self.version_path(name, st.version))]
        if st.loads:
            parts = self.spark.read.schema(schema).parquet(
                *[self.part_path(name, load) for load in st.loads])
            frames.append(parts)
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    # -- writing -----------------------------------------------------------
    def part_path(self, name: str, load_id: str) -> str:
        return f"{self.root}/{name}/load_id={load_id}"

    def version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/version={version}"

    def staging_path(self, load_id: str, step: str) -> str:
        return f"{self.root}/_staging/{load_id}/{step}"

    def write(self, df: DataFrame, path: str, resume: bool = True, on_write=None,
              partition_by: list[str] | None = None) -> bool:
        """Write ``df`` to ``path`` unless a committed write of the same step exists.

        Returns True when it wrote. ``on_write`` is called with the path after
        each completed write, for progress reporting.
        """
        if resume and self.completed(path):
            return False
        # The tables hold many long hashed ids, which this codec halves.
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if on_write is not None:
            on_write(path)
        return True


def create_tables(spark: SparkSession, root: str, reset: bool = False) -> CalibrationStore:
    """Set up the calibration tables under ``root`` and register them as views.

    Creates the gage, calibration, reading and flat current-state tables (empty
    when new) and registers each, plus the ``calibration_summary`` report, as a
    temporary view. With ``reset`` the tables start empty again: a new manifest
    publishes empty tables, and earlier files stay where they are, unread.
    Repeating the call is safe.
    """
    from gagetrail.plans.summary import calibration_summary

    store = CalibrationStore(spark, root)
    seq, _ = store._latest_manifest()
    if reset or seq == 0:
        version = f"empty-{uuid.uuid4().hex[:8]}"
        changes = {}
        for name in ("gages", "calibrations", "calibration_measurements", "gage_current"):
            path = f"{store.root}/{name}/version={version}"
            store.write(spark.createDataFrame([], SCHEMAS[name]), path, resume=False)
            changes[name] = TableState(base=[path])
        for name in ("quarantine", "load_report"):
            changes[name] = TableState()
        store.publish(changes)
    state = store.state()
    for name in ("gages", "calibrations", "calibration_measurements", "gage_current"):
        store.read(name, state).createOrReplaceTempView(name)
    calibration_summary(store.read("gages", state), store.read("calibrations", state),
                        store.read("calibration_measurements", state)).createOrReplaceTempView(
        "calibration_summary")
    return store


def write_together(store: CalibrationStore, outputs: list[tuple[DataFrame, str]], on_write=None, resume: bool = True) -> None:
    """Write independent outputs as concurrent Spark jobs, then raise the first failure.

    Small outputs of one load would otherwise leave most of the cluster idle
    while each waits for the one before; every write still commits on its own
    and is skipped on a restart once committed, unless ``resume`` is off.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        futures = [pool.submit(store.write, df, path, resume, on_write) for df, path in outputs]
    for f in futures:
        f.result()
