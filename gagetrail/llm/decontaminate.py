"""Finding benchmark text in training documents with a positional inverted index.

``build_index`` turns the documents into index shards: for every distinct word
of a few megabytes of text, the sorted list of its positions. Shards are rows
of a table, so the index is distributed, can be stored, and serves any number
of searches without the texts.

``find_windows`` looks up phrases (runs of words of the benchmark items) in
every shard. It starts from each phrase's rarest word, shifts that word's
positions to where the phrase would begin, and intersects them with the
shifted lists of the other words, rarest first. With ``slack`` above 0, words
may stand that many places off, which gives proximity matches. Items are
searched in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gagetrail.llm.shuffle import staged
from gagetrail.llm.words import ALPHANUMERIC, binary_rows, hash_words, text_buffer, text_slices
from gagetrail.session import ship_package

WIDTH = 13
#: Phrases searched in one pass over the index; bounds what is broadcast.
BLOCK_PHRASES = 100_000
#: Besides these, a shard has its number.
INDEX = "doc_ids binary, doc_starts binary, terms binary, counts binary, positions binary"
SPANS = "array<struct<first: long, last: long, item_id: string, exact: boolean>>"


def build_index(docs: DataFrame) -> DataFrame:
    """Index shards of ``docs`` (``doc_id``, ``text``): documents, distinct word hashes, and their positions.

    Positions count the words of the whole shard; ``doc_starts`` says where each
    document begins. Null and empty texts are documents without words.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = hash_words(*text_buffer(part.column("text")), ALPHANUMERIC)
            order = np.argsort(words.hash, kind="stable").astype(np.int32)
            terms, begins = np.unique(words.hash[order], return_index=True)
            row = lambda values: binary_rows(values, np.array([0, len(values)]))
            yield pa.RecordBatch.from_arrays(
                [row(part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)), row(words.first.astype(np.int64)),
                 row(terms), row(np.diff(np.append(begins, len(order))).astype(np.int32)), row(order)],
                ["doc_ids", "doc_starts", "terms", "counts", "positions"])

    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, INDEX).withColumn("shard", F.monotonically_increasing_id())


def phrases(items: DataFrame, width: int) -> DataFrame:
    """(item_id, size, hashes): the distinct runs of ``width`` words of each item; a shorter item is one run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = hash_words(*text_buffer(part.column("text")), ALPHANUMERIC)
            out = []
            for i, item in enumerate(part.column("item_id").to_pylist()):
                own = words.hash[words.first[i]: words.first[i + 1]]
                size = min(width, len(own))
                out += [(item, size, own[k: k + size].tobytes()) for k in range(len(own) - size + 1) if size]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*out), (pa.string(), pa.int32(), pa.binary()))],
                    ["item_id", "size", "hashes"])

    texts = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "item_id string, size int, hashes binary").distinct()


class Shard:
    """One row of the index, with its position lists behind one sorted array."""

    def __init__(self, row: dict[str, bytes]):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.doc_ids, self.doc_starts = read("doc_ids", np.int64), read("doc_starts", np.int64)
        self.terms, self.counts = read("terms", np.uint64), read("counts", np.int32).astype(np.int64)
        self.length = int(self.doc_starts[-1])
        self.step = self.length + 1
        self.begins = np.cumsum(self.counts) - self.counts
        self.positions = read("positions", np.int32)
        self.lists = self.positions + np.repeat(np.arange(len(self.terms)) * self.step, self.counts)

    def search(self, words: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase (row of ``words``), first position and exactness of every match."""
        none = np.zeros(0, np.int64)
        if not len(self.terms):
            return none, none, none.astype(bool)
        size = words.shape[1]
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        phrase = np.flatnonzero((self.terms[term] == words).all(axis=1))
        term = term[phrase]
        rarest = np.argsort(self.counts[term], axis=1, kind="stable")
        lead = rarest[:, 0]
        lead_term = term[np.arange(len(phrase)), lead]
        many = self.counts[lead_term]
        which = np.repeat(np.arange(len(phrase)), many)
        at = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(self.begins[lead_term], many)
        start = self.positions[at].astype(np.int64) - lead[which]
        fits = (start >= 0) & (start + size <= self.length)
        which, start = which[fits], start[fits]
        doc = np.searchsorted(self.doc_starts, start, "right") - 1
        inside = start + size <= self.doc_starts[doc + 1]
        which, start, doc = which[inside], start[inside], doc[inside]
        exact = np.ones(len(which), bool)
        for k in range(1, size):
            offset = rarest[which, k]
            want = start + offset
            # The first place of the word from `slack` before to `slack` after where it should stand, inside the document.
            low = np.maximum(want - slack, self.doc_starts[doc])
            high = np.minimum(want + slack, self.doc_starts[doc + 1] - 1)
            base = term[which, offset] * self.step
            found = np.searchsorted(self.lists, base + low)
            near = (found < len(self.lists)) & (self.lists[np.minimum(found, len(self.lists) - 1)] <= base + high)
            if slack:
                there = np.searchsorted(self.lists, base + want)
                exact &= (there < len(self.lists)) & (self.lists[np.minimum(there, len(self.lists) - 1)] == base + want)
            which, start, doc, exact = which[near], start[near], doc[near], exact[near]
        return phrase[which], start, exact


def spans(item: np.ndarray, start: np.ndarray, end: np.ndarray, exact: np.ndarray) -> list[tuple]:
    """Overlapping and touching matches of one item, merged; exact and near ones apart."""
    order = np.lexsort((start, exact, item))
    out: list[list] = []
    for i, s, e, x in zip(item[order].tolist(), start[order].tolist(), end[order].tolist(), exact[order].tolist()):
        if out and out[-1][2] == i and out[-1][3] == x and s <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], e)
        else:
            out.append([s, e, i, x])
    return out


def find_windows(index: DataFrame, items: DataFrame, width: int = WIDTH, slack: int = 0) -> DataFrame:
    """Where runs of ``width`` consecutive words of the items occur in the indexed documents.

    ``items`` needs ``item_id`` and ``text``. Returns one row per indexed
    document: ``doc_id``, ``n_words`` and ``spans``, each with the first and last
    word position, the item, and whether every word stood in its exact place
    (always, without ``slack``). An item with fewer words is one phrase; an item
    without words matches nothing. Repeated items and document ids are kept
    apart by row: every indexed row gives a row.
    """
    spark = index.sparkSession
    ship_package(spark)
    wanted = staged(phrases(items, width), "benchmark-phrases")
    blocks = max(1, -(-wanted.count() // BLOCK_PHRASES))
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("item_id", "hashes"), F.lit(blocks)))
    found = None
    for block in range(blocks):
        rows = wanted.filter(F.col("block") == block).toArrow()  # about BLOCK_PHRASES rows
        names = rows.column("item_id").to_pylist()
        sizes = rows.column("size").to_numpy()
        groups = [(int(s), np.flatnonzero(sizes == s)) for s in np.unique(sizes)]
        hashes = rows.column("hashes").to_pylist()
        packed = spark.sparkContext.broadcast(
            (names, [(s, at, np.frombuffer(b"".join(hashes[i] for i in at), np.uint64).reshape(-1, s)) for s, at in groups]))

        def run(batches: Iterator[pa.RecordBatch], packed=packed) -> Iterator[pa.RecordBatch]:
            names, groups = packed.value
            number = {name: i for i, name in enumerate(dict.fromkeys(names))}
            item_of = np.array([number[x] for x in names], np.int64)
            label = list(number)
            for batch in batches:
                for row in range(len(batch)):
                    shard = Shard({c: batch.column(c)[row].as_buffer() for c in batch.schema.names if c != "shard"})
                    parts = [(item_of[at[p]], s, s + size - 1, exact) for size, at, words in groups
                             for p, s, exact in [shard.search(words, slack)]]
                    item, start, end, exact = (np.concatenate([x[i] for x in parts]) if parts else np.zeros(0, np.int64) for i in range(4))
                    doc = np.searchsorted(shard.doc_starts, start, "right") - 1
                    out: list[list[dict]] = [[] for _ in shard.doc_ids]
                    for d in np.unique(doc):
                        own, base = doc == d, int(shard.doc_starts[d])
                        out[d] = [{"first": s - base, "last": e - base, "item_id": label[i], "exact": bool(x)}
                                  for s, e, i, x in spans(item[own], start[own], end[own], exact[own])]
                    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("item_id", pa.string()), ("exact", pa.bool_())]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column("shard")[row].as_py()] * len(out), pa.int64()), pa.array(np.arange(len(out))),
                         pa.array(shard.doc_ids), pa.array(np.diff(shard.doc_starts)), pa.array(out, kind)],
                        ["shard", "place", "doc_id", "n_words", "spans"])

        part = index.mapInArrow(run, f"shard long, place long, doc_id long, n_words long, spans {SPANS}")
        found = part if found is None else found.union(part)
    if blocks > 1:
        found = found.groupBy("shard", "place", "doc_id", "n_words").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return found.drop("shard", "place")


def words_covered(spans: Column) -> Column:
    """Number of word positions that lie in any of the spans."""
    step = F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))),
        F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-1).cast("long").alias("until")),
        lambda at, s: F.struct(
            (at["covered"] + F.greatest(F.lit(0).cast("long"), s["last"] - F.greatest(s["first"] - 1, at["until"]))).alias("covered"),
            F.greatest(at["until"], s["last"]).alias("until")))
    return step["covered"]


def contamination(docs: DataFrame, items: DataFrame, width: int = WIDTH, least_share: float = 0.05) -> DataFrame:
    """Which documents contain benchmark text, and how much of it.

    Returns one row per document with an id: ``doc_id``, ``n_words``, ``n_hit``
    (words inside an occurrence of an item's phrase), ``item_ids`` (sorted) and
    ``contaminated``: some word is hit, and at least ``least_share`` of all are.
    Only ``doc_id``, ``item_id`` and the texts are read; other columns may have any name.
    """
    index = staged(build_index(docs), "word-index")
    found = find_windows(index, items, width)
    n_hit = F.coalesce(words_covered(F.col("spans")), F.lit(0).cast("long"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct(F.col("spans.item_id"))).alias("item_ids"),
        ((n_hit > 0) & (n_hit >= F.lit(least_share) * F.col("n_words") - 1e-9)).alias("contaminated"))
