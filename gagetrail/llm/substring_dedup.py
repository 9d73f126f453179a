"""Removing passages that an earlier document already has.

Every run of ``width`` words of every text gets a rolling (Rabin-Karp) hash.
Spark brings equal hashes together and finds the smallest document id each
window occurs in. A window that also occurs in a document with a smaller id is
a repeat; overlapping and touching repeats merge into maximal intervals, and
the words in them are removed. Windows are judged on the texts as given, so the
outcome does not depend on the order of work.

A window shared by very many documents reaches the shuffle once per few
megabytes of text: within such a slice all but its smallest document are
already known to repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gagetrail.llm.shuffle import SCHEMA, pack, slice_count, unpack
from gagetrail.llm.words import PLAIN, hash_words, text_buffer, text_slices, window_hashes
from gagetrail.session import ship_package

WIDTH = 13
RESULT = "doc_id long, text string, n_words long, n_removed long, removed array<struct<first: long, last: long>>"


def window_postings(docs: DataFrame, width: int, slices: int) -> DataFrame:
    """Packed (document, window hash) postings, repeats known within a slice of text marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = hash_words(*text_buffer(part.column("text")), PLAIN)
            hashes, at = window_hashes(words, width)
            if not len(hashes):
                continue
            owner = part.column("doc_id").to_numpy(zero_copy_only=False)[words.text_of()[at]]
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            new_hash = np.append(True, hashes[1:] != hashes[:-1])
            new_posting = new_hash | np.append(True, owner[1:] != owner[:-1])
            to = (hashes >> np.uint64(32)) % np.uint64(slices)
            yield pack(slices, to[new_hash], owner[new_hash], hashes[new_hash])
            repeat = new_posting & ~new_hash
            if repeat.any():  # judged already: dealt evenly, by document and hash
                spread = (hashes ^ owner.astype(np.uint64)) % np.uint64(slices)
                yield pack(slices, spread[repeat], owner[repeat], hashes[repeat], known=True)

    return docs.mapInArrow(run, SCHEMA)


def dealt_to(doc_id, slices: int):
    """The slice in which a document meets its repeats; two moduli, so that evenly spaced ids spread too."""
    return doc_id % 1_000_003 % slices


def repeated_windows(postings: DataFrame, slices: int) -> DataFrame:
    """Packed postings of the windows that a smaller document id has too, dealt by document."""

    def run(rows: pa.Table) -> pa.Table:
        known = rows.column("known").to_numpy()
        owner, hashes = unpack(rows.filter(pa.array(~known)))
        order = np.lexsort((owner, hashes))
        owner, hashes = owner[order], hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, int)
        smallest = np.repeat(owner[first], np.diff(np.append(first, len(hashes))))
        later = owner > smallest
        known_owner, known_hashes = unpack(rows.filter(pa.array(known)))
        owner = np.concatenate([owner[later], known_owner])
        hashes = np.concatenate([hashes[later], known_hashes])
        return pa.Table.from_batches([pack(slices, dealt_to(owner, slices), owner, hashes)])

    return postings.groupBy("slice").applyInArrow(run, SCHEMA)


def intervals(covered: np.ndarray) -> list[dict[str, int]]:
    """Maximal runs of true values, both ends included."""
    edge = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Remove every word covered by a ``width``-word window that a document with a smaller id has too.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored,
    whatever their names. Returns one row per input row: ``doc_id``, the kept
    words joined by one space as ``text``, ``n_words``, ``n_removed`` and the
    removed intervals of word positions. A null or empty text has no words; a
    text shorter than ``width`` keeps all its words. Rows that share a
    ``doc_id`` count as one document and do not remove each other's words; a row
    without ``doc_id`` has no place in the order and is kept whole.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    slices = slice_count(docs)
    found = repeated_windows(window_postings(texts.filter("doc_id IS NOT NULL"), width, slices).repartition(slices, "slice"), slices)

    def run(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        owner, repeated = unpack(repeats)
        order = np.argsort(owner, kind="stable")
        owner, repeated = owner[order], repeated[order]
        done = []
        for part in text_slices(docs.select(["doc_id", "text"]).to_batches()):
            data, bounds = text_buffer(part.column("text"))
            words = hash_words(data, bounds, PLAIN)
            hashes, at = window_hashes(words, width)
            window_from = np.searchsorted(at, words.first)
            out = []
            for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                a, b = words.first[i], words.first[i + 1]
                covered = np.zeros(b - a, bool)
                own_repeats = slice(0, 0) if doc_id is None else slice(*np.searchsorted(owner, [doc_id, doc_id + 1]))
                if own_repeats.stop > own_repeats.start:
                    own = slice(window_from[i], window_from[i + 1])
                    begins = at[own][np.isin(hashes[own], repeated[own_repeats])] - a
                    step = np.zeros(b - a + 1, np.int64)
                    step[begins] += 1
                    step[begins + width] -= 1  # begins are distinct, so each place changes once
                    covered = np.cumsum(step[:-1]) > 0
                kept = [data[s:e].tobytes() for s, e in zip(words.start[a:b][~covered], words.end[a:b][~covered])]
                out.append((doc_id, b" ".join(kept).decode(), b - a, int(covered.sum()), intervals(covered)))
            done.append(pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema))
        return pa.Table.from_batches(done, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("removed", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])
    # Rows without an id have no repeats; they are dealt by their text.
    dealt = texts.withColumn("slice", F.coalesce(
        F.pmod(F.pmod("doc_id", F.lit(1_000_003)), F.lit(slices)), F.pmod(F.xxhash64("text"), F.lit(slices))).cast("int"))
    return dealt.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(run, RESULT)
