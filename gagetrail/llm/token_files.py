"""Token ids of a corpus in compact binary blocks, in document order.

Texts are range-partitioned and sorted by document id, encoded, and written as
Parquet rows of about a quarter of a million ids each. A row lists its
documents and holds the ids in blocks of 256 (patched frame of reference): the
block's minimum is subtracted, the differences are packed at the width that
fits most of them, and the few that do not fit are kept as exceptions beside the
block. ``block_starts`` gives each block's place, so a reader can decode any
block alone.

One block: minimum (4 bytes), width in bits (1), number of exceptions (2), the
packed values, then the exceptions' positions (1 byte each) and whole
differences (4 bytes each). All numbers are little-endian.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gagetrail.llm.shuffle import slice_count
from gagetrail.llm.words import text_slices
from gagetrail.session import ship_package

BLOCK = 256
HEADER = 7
#: Share of a block's values that its width must fit.
FITTING = 0.9
ROW_IDS = 1 << 18
#: Words from which on a Python worker forgets those it did not just meet. Most distinct words are
#: rare, and a million of them take about 400 MB in every worker.
REMEMBERED = 100_000
FILE = ("part int, place long, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, "
        "block_starts array<int>, blocks binary")


def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encoded bytes of ``ids`` and the place of each block in them."""
    if not len(ids):
        return np.zeros(0, np.uint8), np.zeros(0, np.int32)
    count = -(-len(ids) // BLOCK)
    values = np.full(count * BLOCK, ids[-1], np.uint32)
    values[: len(ids)] = ids
    values = values.reshape(count, BLOCK)
    least = values.min(axis=1)
    values = values - least[:, None]
    fitting = np.partition(values, int(FITTING * BLOCK) - 1, axis=1)[:, int(FITTING * BLOCK) - 1]
    width = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.int64)
    over = values >= (np.int64(1) << width)[:, None]
    extra = over.sum(axis=1)
    size = HEADER + width * BLOCK // 8 + 5 * extra
    start = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint8)
    head = np.empty((count, HEADER), np.uint8)
    head[:, :4] = least.astype("<u4").view(np.uint8).reshape(-1, 4)
    head[:, 4] = width
    head[:, 5:] = extra.astype("<u2").view(np.uint8).reshape(-1, 2)
    out[start[:, None] + np.arange(HEADER)] = head
    low = np.where(over, 0, values)
    for w in np.unique(width[width > 0]):
        group = np.flatnonzero(width == w)
        bits = np.unpackbits(low[group].astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - w:]
        packed = np.packbits(bits.reshape(len(group), -1), axis=1)
        out[start[group][:, None] + HEADER + np.arange(packed.shape[1])] = packed
    block, at = np.nonzero(over)
    begin = (start + HEADER + width * BLOCK // 8)[block]
    rank = np.arange(len(block)) - (np.cumsum(extra) - extra)[block]
    out[begin + rank] = at
    out[(begin + extra[block] + 4 * rank)[:, None] + np.arange(4)] = values[block, at].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out, start.astype(np.int32)


def unpack_blocks(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``start``, ``BLOCK`` for each; the last may be padded."""
    start = start.astype(np.int64)
    head = data[start[:, None] + np.arange(HEADER)]
    least = np.ascontiguousarray(head[:, :4]).view("<u4")[:, 0]
    width = head[:, 4].astype(np.int64)
    extra = np.ascontiguousarray(head[:, 5:]).view("<u2")[:, 0].astype(np.int64)
    values = np.zeros((len(start), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        group = np.flatnonzero(width == w)
        packed = data[start[group][:, None] + HEADER + np.arange(w * BLOCK // 8)]
        bits = np.zeros((len(group) * BLOCK, 32), np.uint8)
        bits[:, 32 - w:] = np.unpackbits(packed, axis=1).reshape(-1, w)
        values[group] = np.packbits(bits, axis=1).view(">u4").reshape(-1, BLOCK)
    block = np.repeat(np.arange(len(start)), extra)
    rank = np.arange(len(block)) - (np.cumsum(extra) - extra)[block]
    begin = (start + HEADER + width * BLOCK // 8)[block]
    whole = data[(begin + extra[block] + 4 * rank)[:, None] + np.arange(4)]
    values[block, data[begin + rank]] = np.ascontiguousarray(whole).view("<u4")[:, 0]
    return (values + least[:, None]).ravel()


@lru_cache(maxsize=2)
def word_encoder(definition: str, end_id: int) -> WordEncoder:
    """The worker's encoder; tasks that follow each other in one worker share what it remembers."""
    return WordEncoder(definition, end_id)


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words it has seen.

    For tokenizers that drop white space and never join words over it, this
    gives the same ids as encoding the whole text.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(definition), end_id
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, an end id after each text, and the number of ids of each text."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        flat = words.flatten().dictionary_encode()
        distinct = flat.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:  # frequent words are in every slice of text, so they stay
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        new = [w for w in distinct if w not in self.known]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()
        ids = [self.known[w] for w in distinct] + [array("I", [self.end_id]).tobytes()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool = np.frombuffer(b"".join(ids), np.uint32)
        ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
        word = np.insert(flat.indices.to_numpy().astype(np.int64), ends, len(ids) - 1)
        many = sizes[word]
        total = np.cumsum(many)
        out = pool[np.arange(int(total[-1])) - np.repeat(total - many - (np.cumsum(sizes) - sizes)[word], many)]
        return out, np.diff(np.append(0, total[ends + np.arange(len(ends))]))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to ``path`` in ascending ``doc_id`` order.

    ``end_id`` follows every document; a null or empty text is that id alone.
    Rows that repeat a ``doc_id`` are all written, ordered by text; rows without
    one come first. Other columns are ignored. ``tokenizer_file`` is read on the
    driver and sent to the tasks, so executors need no copy.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value, end_id)
        part, place, first_id = TaskContext.get().partitionId(), 0, 0
        for batch in text_slices(batches):
            ids, lengths = encoder.encode(batch.column("text"))
            ends = np.cumsum(lengths)
            at = 0
            while at < len(batch):  # whole documents, up to about ROW_IDS ids
                before = int(ends[at - 1]) if at else 0
                to = max(at + 1, int(np.searchsorted(ends, before + ROW_IDS, "right")))
                own = ids[before: int(ends[to - 1])]
                blocks, starts = pack_blocks(own)
                yield pa.RecordBatch.from_pylist(
                    [{"part": part, "place": place, "first_id": first_id, "n_ids": len(own),
                      "doc_ids": batch.column("doc_id")[at:to].to_pylist(), "lengths": lengths[at:to],
                      "block_starts": starts, "blocks": blocks.tobytes()}], schema)
                place, first_id, at = place + 1, first_id + len(own), to

    schema = pa.schema([("part", pa.int32()), ("place", pa.int64()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("block_starts", pa.list_(pa.int32())), ("blocks", pa.binary())])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange(slice_count(docs), "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, FILE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it in the whole corpus), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, as a training loader maps them.
    """
    ship_package(spark)
    rows = spark.read.schema(FILE).parquet(path)
    # One row per file part: running totals over parts are tiny.
    parts = {r["part"]: r["n"] for r in rows.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(parts):
        before[part], total = total, total + parts[part]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                get = lambda name: batch.column(name)[row]
                starts = get("block_starts").values.to_numpy()
                ids = unpack_blocks(np.frombuffer(get("blocks").as_buffer(), np.uint8), starts)[: get("n_ids").as_py()]
                lengths = get("lengths").values.to_numpy()
                cuts = np.append(0, np.cumsum(lengths))
                yield pa.RecordBatch.from_arrays(
                    [get("doc_ids").values, pa.array(cuts[:-1] + get("first_id").as_py() + before[get("part").as_py()]),
                     pa.array(lengths), pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])])],
                    ["doc_id", "start", "n_tokens", "ids"])

    return rows.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
