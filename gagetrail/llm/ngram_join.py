"""Exact Jaccard self-join of documents on their word n-grams.

The universe of n-gram hashes is partitioned into segments, by bands of set
size. Two sets whose Jaccard similarity reaches the threshold differ in a
bounded number of n-grams, and each of those can change one segment at most, so
by the pigeonhole principle they agree on the whole content of some segment.
Every document is therefore indexed under hashes of its segments' contents:

- Sets too small to spread over segments are one segment, indexed with its
  one-deletion neighbourhood: the content, and the content without each n-gram.
- For larger sets the allocation goes by cost: each document takes its cheapest
  segments first, by how often their n-grams occur in the corpus, and takes one
  more than the differences allowed. As every document orders segments alike,
  two similar documents still share one, while passages that thousands of
  documents share are hardly ever looked up.

Documents that share an index entry are candidates, and candidates are verified
on their full sets. Groups of copies stay cheap: equal sets are one candidate,
every bucket is first checked against one member only, and only members that
are not connected after that are compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gagetrail.llm.components import linked_groups
from gagetrail.llm.shuffle import SCHEMA, pack, slice_count, staged, unpack
from gagetrail.llm.words import FOLDED, binary_rows, hash_words, mix, text_buffer, text_slices, window_hashes
from gagetrail.session import ship_package

N = 5
#: Sets under this size are one segment with its one-deletion neighbourhood.
SMALL = 6
#: Each size band ends at this multiple of its start.
BAND = 4
LEAST_SEGMENTS = 4096
#: Entries of the table of n-gram frequencies; bounds what is broadcast.
FREQUENCIES = 1 << 16
#: Classes of the small profile kept of every set.
PROFILE = 256


def shingle_sets(part: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, and where each text's begin.

    A text with words but fewer than ``n`` has one: its whole word sequence.
    """
    words = hash_words(*text_buffer(part.column("text")), FOLDED)
    grams, at = window_hashes(words, n)
    text = words.text_of()[at]
    sizes = np.diff(words.first)
    for i in np.flatnonzero((sizes > 0) & (sizes < n)):
        whole = np.uint64(sizes[i])
        for h in words.hash[words.first[i]: words.first[i + 1]]:
            whole = mix(np.array([whole ^ h]))[0]
        grams, text = np.append(grams, whole), np.append(text, i)
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.append(True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1]))[: len(grams)]
    return grams[new], np.searchsorted(text[new], np.arange(len(part) + 1))


def set_keys(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set; equal sets have equal keys, and empty sets have 0."""
    total = np.append(np.uint64(0), np.cumsum(mix(grams ^ np.uint64(0x5BF03635)), dtype=np.uint64))
    return mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def sketches(grams: np.ndarray, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Two small descriptions of each set that bound what it can share with another.

    The profile counts the set's n-grams in PROFILE classes: two sets share no
    more than the smaller count of every class. It is null if a count needs more
    than a byte. The parity has one bit for each of twice as many classes, set if
    the count is odd: two sets differ in at least as many n-grams as bits.
    """
    sets, classes = len(first) - 1, 2 * PROFILE
    place = np.repeat(np.arange(sets), np.diff(first)) * classes + (grams >> np.uint64(40)).astype(np.int64) % classes
    counts = np.bincount(place, minlength=sets * classes).reshape(sets, classes)
    parity = np.packbits((counts & 1).astype(np.uint8), axis=1).view(np.int64)
    counts = counts[:, :PROFILE] + counts[:, PROFILE:]
    profile = pa.array([None if row.max() > 255 else row.astype(np.uint8).tobytes() for row in counts], pa.binary())
    return profile, pa.ListArray.from_arrays(np.arange(0, parity.size + 1, parity.shape[1], dtype=np.int32), pa.array(parity.ravel()))


def band_start(size: np.ndarray) -> np.ndarray:
    """The smallest size in each size's band."""
    level = np.floor(np.log(np.maximum(size, SMALL) / SMALL) / np.log(BAND) + 1e-9).astype(np.int64)
    return SMALL * BAND ** level


def segment_entries(grams, first, chosen, start, allowed, frequency):
    """Index entries of the ``chosen`` sets in the bands from ``start``: their cheapest segments, one more than ``allowed`` differences."""
    sizes = np.diff(first)[chosen]
    owner = np.repeat(np.arange(len(chosen)), sizes)
    own = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first[chosen], sizes)
    gram = grams[own]
    seed = np.repeat(mix(start.astype(np.uint64)), sizes)
    segments = np.repeat(np.maximum(LEAST_SEGMENTS, 2 * BAND * start), sizes)
    segment = (mix(gram ^ seed) % segments.astype(np.uint64)).astype(np.int64)
    key = owner * (segments.max(initial=1) + 1) + segment
    order = np.argsort(key)
    begins = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))[: len(key)]
    if not len(begins):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    content = mix(np.add.reduceat(mix(gram[order]), begins) ^ seed[order][begins])
    cost = np.maximum.reduceat(frequency[(gram[order] % np.uint64(FREQUENCIES)).astype(np.int64)], begins)
    whose = owner[order][begins]
    order = np.lexsort((content, cost, whose))
    whose, content = whose[order], content[order]
    rank = np.arange(len(whose)) - np.searchsorted(whose, np.arange(len(chosen)))[whose]
    taken = rank <= allowed[whose]
    return chosen[whose[taken]], content[taken]


def index_entries(grams: np.ndarray, first: np.ndarray, threshold: float, frequency: np.ndarray):
    """(set, entry) pairs such that any two different sets at or over the threshold share an entry."""
    sizes = np.diff(first)
    differences = np.floor(sizes * (1 / threshold - 1) + 1e-9).astype(np.int64)
    start = band_start(sizes)
    out = []
    if (small := np.flatnonzero((sizes > 0) & (sizes <= SMALL / threshold))).size:
        for i in small:
            parts = mix(grams[first[i]: first[i + 1]])
            near = parts.sum(dtype=np.uint64, keepdims=True)
            if len(parts) - 1 >= threshold * len(parts):  # a partner can have one n-gram less
                near = np.append(near, near[0] - parts)
            elif len(parts) < threshold * (len(parts) + 1):  # only an equal set is similar
                continue
            out.append((np.full(len(near), i), mix(near ^ np.uint64(SMALL))))
    large = np.flatnonzero(sizes >= SMALL)
    out.append(segment_entries(grams, first, large, start[large], differences[large], frequency))
    # A partner can lie in the band below: then both are indexed by that band's segments too.
    below = np.flatnonzero((start > SMALL) & (sizes * threshold <= start - 1))
    most = np.floor((start[below] - 1) * (1 / threshold - 1) + 1e-9).astype(np.int64)
    out.append(segment_entries(grams, first, below, start[below] // BAND, np.minimum(most, differences[below]), frequency))
    return np.concatenate([x[0] for x in out]), np.concatenate([x[1] for x in out])


def describe(texts: DataFrame, n: int) -> DataFrame:
    """Per document its set's size and key; and, in rows without a document, how often n-grams occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "set_key", "profile", "parity", "slot", "uses"]
        uses = np.zeros(FREQUENCIES, np.int64)
        nothing = lambda k: pa.nulls(k, pa.int64())
        for part in text_slices(batches):
            grams, first = shingle_sets(part, n)
            uses += np.bincount((grams % np.uint64(FREQUENCIES)).astype(np.int64), minlength=FREQUENCIES)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)), pa.array(set_keys(grams, first)), *sketches(grams, first),
                 nothing(len(part)), nothing(len(part))], names)
        slot = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays(
            [nothing(len(slot))] * 3 + [pa.nulls(len(slot), pa.binary()), pa.nulls(len(slot), pa.list_(pa.int64())), pa.array(slot), pa.array(uses[slot])], names)

    return texts.mapInArrow(run, "doc_id long, n_shingles long, set_key long, profile binary, parity array<long>, slot long, uses long")


def shared_entries(texts: DataFrame, n: int, threshold: float, frequency: np.ndarray, slices: int) -> DataFrame:
    """(bucket, set_key): sets that share an index entry; entries with the same members count once."""
    spread = texts.sparkSession.sparkContext.broadcast(frequency)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            grams, first = shingle_sets(part, n)
            keys, one = np.unique(set_keys(grams, first), return_index=True)  # a copy is indexed once
            sizes = np.diff(first)[one]
            if not sizes.sum():
                continue
            own = np.concatenate([np.arange(first[i], first[i + 1]) for i in one])
            whose, entry = index_entries(grams[own], np.append(0, np.cumsum(sizes)), threshold, spread.value)
            yield pack(slices, (entry >> np.uint64(32)) % np.uint64(slices), keys[whose], entry)

    def buckets(rows: pa.Table) -> pa.Table:
        key, entry = unpack(rows)
        order = np.lexsort((key, entry))
        key, entry = key[order], entry[order]
        new = np.append(True, (entry[1:] != entry[:-1]) | (key[1:] != key[:-1]))[: len(key)]
        key, entry = key[new], entry[new]
        begins = np.flatnonzero(np.append(True, entry[1:] != entry[:-1]))[: len(key)]
        if len(begins):
            counts = np.diff(np.append(begins, len(key)))
            members = mix(np.add.reduceat(mix(key.view(np.uint64)), begins))
            _, one = np.unique(np.where(counts > 1, members, 0), return_index=True)
            one = one[counts[one] > 1]
            take = np.repeat(np.isin(np.arange(len(begins)), one), counts)
            bucket = np.repeat(members, counts)[take]
            key = key[take]
        else:
            bucket = entry
        return pa.table({"bucket": pa.array(bucket.view(np.int64)), "set_key": pa.array(key)})

    packed = texts.mapInArrow(entries, SCHEMA).repartition(slices, "slice")
    return packed.groupBy("slice").applyInArrow(buckets, "bucket long, set_key long").distinct()


def plausible(pairs: DataFrame, firsts: DataFrame, threshold: float) -> DataFrame:
    """The (a, b) pairs whose sizes and profiles allow the threshold."""

    def side(name: str) -> DataFrame:
        # Only the profiles that some pair needs are moved.
        needed = firsts.join(pairs.select(F.col(name).alias("set_key")).distinct(), "set_key", "left_semi")
        return needed.select(F.col("set_key").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("profile").alias(f"profile_{name}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column("profile_a"), batch.column("profile_b")
            known = np.flatnonzero(x.is_valid().to_numpy(zero_copy_only=False) & y.is_valid().to_numpy(zero_copy_only=False))
            keep = np.ones(len(batch), bool)
            if len(known):
                read = lambda c: np.frombuffer(b"".join(c.take(pa.array(known)).to_pylist()), np.uint8).reshape(-1, PROFILE)
                common = np.minimum(read(x), read(y)).sum(axis=1, dtype=np.int64)
                sizes = batch.column("size_a").to_numpy()[known] + batch.column("size_b").to_numpy()[known]
                keep[known] = common >= threshold * (sizes - common) - 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    fitting = pairs.join(side("b"), "b").join(side("a"), "a").filter(
        F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-9)
    return fitting.select("a", "b", "size_a", "size_b", "profile_a", "profile_b").mapInArrow(run, "a long, b long")


def parities(grams: np.ndarray, first: np.ndarray) -> pa.Array:
    """Per set one bit for each of at least four times as many classes as it has n-grams, set if their count in the class is odd."""
    out = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        classes = 1 << max(3, (4 * (high - low) - 1).bit_length())
        out.append(np.packbits(np.bincount((grams[low:high] & np.uint64(classes - 1)).astype(np.int64), minlength=classes) & 1).tobytes())
    return pa.array(out, pa.binary())


def fewest_differences(x: np.ndarray, y: np.ndarray) -> int:
    """How many n-grams two sets differ in at least, by their parities."""
    while len(x) != len(y):  # the one with more classes is folded: a count is odd if one of its halves is
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def differences(x: np.ndarray, y: np.ndarray) -> int:
    """How many n-grams two whole sets differ in."""
    x, y = x.view(np.uint64), y.view(np.uint64)
    return len(x) + len(y) - 2 * len(np.intersect1d(x, y, assume_unique=True))


def compared(pairs: DataFrame, texts: DataFrame, firsts: DataFrame, n: int, threshold: float,
             describe: Callable[[np.ndarray, np.ndarray], pa.Array], differ: Callable[[np.ndarray, np.ndarray], int]) -> DataFrame:
    """Those of the (a, b) pairs whose sets differ little enough for the threshold, by what ``describe`` makes of them.

    A pair meets at its ``a``: what describes ``a`` is sent there once, and what
    describes ``b`` once for each of its pairs.
    """

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            keys = part.column("set_key").to_numpy()
            new = np.append(True, keys[1:] != keys[:-1])  # the rows of one text follow each other; it is read once
            grams, first = shingle_sets(part.take(pa.array(np.flatnonzero(new))), n)
            own = pa.array(np.cumsum(new) - 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("meet"), part.column("set_key"), pa.array(np.diff(first)).take(own), describe(grams, first).take(own)],
                ["meet", "set_key", "size", "data"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            most = (1 - threshold) / (1 + threshold) * sizes + 1e-9
            data = zip(batch.column("data_a"), batch.column("data_b"))
            keep = [differ(*(np.frombuffer(x.as_buffer(), np.uint8) for x in both)) <= limit for both, limit in zip(data, most)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ends = pairs.select(F.col("a").alias("meet"), F.col("b").alias("set_key")).union(pairs.select("a", "a").distinct())
    # Written first: with its size known, a small list is sent to the texts, not the texts to it.
    wanted = staged(ends.join(firsts.select("set_key", "first_id"), "set_key"), "ngram-wanted")
    sets = lambda rows: texts.join(rows, texts["doc_id"] == rows["first_id"]).select("meet", "set_key", "text").mapInArrow(
        read_sets, "meet long, set_key long, size long, data binary")
    one = sets(wanted.filter("meet = set_key")).toDF("a", "same", "size_a", "data_a")
    other = sets(wanted.filter("meet <> set_key")).toDF("a", "b", "size_b", "data_b")
    return other.join(one, "a").select("a", "b", "size_a", "size_b", "data_a", "data_b").mapInArrow(compare, "a long, b long")


def verified(pairs: DataFrame, texts: DataFrame, firsts: DataFrame, n: int, threshold: float) -> DataFrame:
    """Those of the (a, b) pairs whose whole sets, read from the texts, reach the threshold.

    Most pairs that are not links are ruled out by parities, a tenth of the size of the sets.
    """
    pairs = staged(plausible(staged(pairs, "ngram-pairs"), firsts, threshold), "ngram-pairs")
    for describe, differ in ((parities, fewest_differences), (binary_rows, differences)):
        if pairs.isEmpty():
            break
        pairs = staged(compared(pairs, texts, firsts, n, threshold, describe, differ), "ngram-pairs")
    return pairs


def near_duplicate_groups(docs: DataFrame, n: int = N, threshold: float = 0.75) -> DataFrame:
    """Group documents whose sets of lower-case word ``n``-grams have a Jaccard similarity of ``threshold`` or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored,
    whatever their names. Returns one row per input row: ``doc_id``,
    ``n_shingles`` (size of its set) and ``component_id``, the smallest ``doc_id``
    reachable over links. A text with fewer than ``n`` words has one n-gram, its
    whole word sequence. A null text, or one without words, is linked with
    nothing and is its own group; a row without ``doc_id`` has no group.
    ``threshold`` is at least 0.75: below it, small sets can differ in more than
    the one n-gram that their one-deletion neighbourhoods cover.
    """
    if not 0.75 <= threshold <= 1:
        raise ValueError("threshold must be from 0.75 to 1")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    slices = slice_count(docs)
    described = staged(describe(texts, n), "ngram-sets")
    table = described.filter("slot IS NOT NULL").groupBy("slot").agg(F.sum("uses")).collect()  # at most FREQUENCIES rows
    frequency = np.zeros(FREQUENCIES, np.int64)
    for slot, uses in table:
        frequency[slot] = uses
    sizes = described.filter("slot IS NULL").select("doc_id", "n_shingles", "set_key", "profile", "parity")
    firsts = staged(
        sizes.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key", "n_shingles", "profile", "parity")
        .agg(F.min("doc_id").alias("first_id")), "ngram-firsts")

    buckets = staged(shared_entries(texts.filter("doc_id IS NOT NULL"), n, threshold, frequency, slices), "ngram-buckets")


    def possible(x: Column, y: Column) -> Column:
        """Length filter, and the differences that the parities show against those the threshold allows."""
        sizes = x["n_shingles"] + y["n_shingles"]
        differences = reduce(Column.__add__, [F.bit_count(F.get(x["parity"], i).bitwiseXOR(F.get(y["parity"], i)))
                                              for i in range(2 * PROFILE // 64)])
        return ((F.least(x["n_shingles"], y["n_shingles"]) >= threshold * F.greatest(x["n_shingles"], y["n_shingles"]) - 1e-9)
                & (differences <= (1 - threshold) / (1 + threshold) * sizes + 1e-9))

    groups = linked_groups(
        buckets.withColumnRenamed("set_key", "node"), lambda pairs: verified(pairs, texts, firsts, n, threshold),
        firsts.select(F.col("set_key").alias("node"), "n_shingles", "parity"), possible)
    classes = firsts.join(groups, firsts["set_key"] == groups["node"], "left").select(
        firsts["set_key"], F.coalesce("component", "set_key").alias("class"), "first_id")
    smallest = classes.groupBy("class").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "class").select("set_key", "component_id")
    return (sizes.join(classes, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
