"""SimHash fingerprints of documents, and groups of documents with near fingerprints.

The terms of a text are its words in lower case, weighted by their length and how
often they occur. Each term's 64-bit hash votes on the 64 bits of the fingerprint,
for a set bit or against, with its weight; the sign of each sum is the bit. Texts
that share most of their terms differ in few bits.

To find all fingerprints within a Hamming radius, the 64 bits are cut into
blocks. Two fingerprints that differ in at most ``radius`` bits agree on all but
that many blocks, so one table per choice of the remaining blocks, keyed by
their bits, brings every such pair together.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gagetrail.llm.components import linked_groups

BITS = 64
#: A word: letters, digits and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Two 32-bit counters in one 64-bit sum: bits j and j + 32 of every hash.
PAIR = (1 << 32) + 1
#: Radius and blocks for near copies of ordinary documents. Of copies with one word changed, 9 in 10 are within 4 bits,
#: with 2% of the words changed 3 in 4; of unrelated texts hardly any. Unweighted words bring copies closer, but other texts too.
COPIES = {"radius": 4, "blocks": 7}


def fingerprints(docs: DataFrame, key: list[str]) -> DataFrame:
    """(*key, fingerprint) for the ``text`` of each row, as a signed 64-bit integer.

    Equal texts have equal fingerprints; letter case, punctuation and the order of
    words do not count. A text without words has the fingerprint 0. Rows with equal
    keys count as one text. Votes are summed before the shuffle, so a long text is
    never gathered in one place. A text's words may total up to 4 billion characters.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(TERM), F.lit(0))
    votes = docs.select(*key, F.explode_outer(words).alias("term")).select(*key, F.xxhash64("term").alias("hash"), F.coalesce(F.length("term"), F.lit(0)).cast("long").alias("weight"))
    half = BITS // 2
    sums = votes.groupBy(*key).agg(F.sum("weight").alias("all"), *[
        F.sum(F.shiftright("hash", j).bitwiseAND(F.lit(PAIR)) * F.col("weight")).alias(f"bits{j}") for j in range(half)])
    # Set votes outweigh the others when they are more than half of all.
    bit = lambda count, j: F.when(count * 2 > F.col("all"), F.shiftleft(F.lit(1).cast("long"), j)).otherwise(F.lit(0).cast("long"))
    parts = [bit(F.col(f"bits{j}").bitwiseAND(F.lit((1 << half) - 1)), j) for j in range(half)]
    parts += [bit(F.shiftrightunsigned(f"bits{j}", half), j + half) for j in range(half)]
    return sums.select(*key, reduce(Column.bitwiseOR, parts).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def near_fingerprints(found: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """(fingerprint, nearest_class): groups of fingerprints linked by steps of at most ``radius`` bits.

    ``found`` has a column ``fingerprint``; nulls are ignored and equal ones count
    once. A group is named by its smallest fingerprint. More ``blocks`` give
    longer table keys, for larger corpora, but more tables.
    """
    if not 0 <= radius < blocks:
        raise ValueError("radius must be smaller than the number of blocks")
    spread = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a fingerprint is small, but it has many keys
    distinct = found.select("fingerprint").filter("fingerprint IS NOT NULL").distinct().repartition(spread, "fingerprint").checkpoint()
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                       for i, m in enumerate(signed)])
    rows = distinct.select("fingerprint", F.explode(tables).alias("at")).select(
        F.xxhash64("at.table", "at.bits").alias("bucket"), F.col("fingerprint").alias("node")).repartition("bucket")
    # Compares nodes instead of counting them: with the same columns as the join, both use one shuffle.
    shared = rows.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most")
    buckets = rows.join(shared.select("bucket"), "bucket").checkpoint()
    near = lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= radius
    groups = linked_groups(buckets, lambda pairs: pairs.filter(near(F.col("a"), F.col("b"))),
                           distinct.toDF("node"), lambda x, y: near(x["node"], y["node"]))
    return distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("nearest_class"))
