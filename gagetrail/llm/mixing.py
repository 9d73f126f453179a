"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words: its weight's share of the whole
corpus, but never more than ``most_repeats`` times what it has. All documents of
a source then have the same expected number of copies, target over size. Laid
end to end in order of size, these expectations form a line; starting at one
random offset per source, a document is taken once for every whole number it
crosses. That keeps each document within one copy of its expectation and each
source's words close to the target, long and short documents alike.

Ranks come from a distributed numbering, so a source that holds a third of all
documents is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gagetrail.llm.shuffle import staged
from gagetrail.operators.joins import salted_join
from gagetrail.operators.keys import number_rows

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """(no_source, name, source_size, target) per source, from one row per document.

    Weights go to the sources in code-point order, over and over; a null source
    comes last. What a capped source cannot take is shared by the others.
    """
    totals = sizes.groupBy("no_source", "name").agg(F.sum("size").alias("source_size"))
    ranked = number_rows(totals, ["no_source", "name"], 0, "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).checkpoint()
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * F.lit(float(most_repeats))
    level, capped = 0.0, None
    while True:  # each turn caps at least one more source, or ends
        full = cap <= F.col("weight") * F.lit(level)
        held, n, free = ranked.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.count(F.when(full, 1)),
            F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not free:
            break
        capped, level = n, (total - held) / free
    return ranked.select("no_source", "name", "source_size", F.least(cap, F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3, seed: int = 0) -> DataFrame:
    """How many copies of each document make a mix of all sources by weight.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words; 0 for a
    null text), ``source_size``, ``target`` and ``copies``, from 0 to
    ``most_repeats`` rounded up. A null source is a source of its own. A source
    without any words has nothing to give and no copies. The same rows and seed
    give the same copies in any order and partitioning.
    """
    sizes = staged(docs.select(
        "doc_id", F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("name"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, most_repeats).checkpoint()
    placed = number_rows(sizes, ["no_source", "name", "size", "doc_id"], 0, "place").checkpoint()
    begins = placed.groupBy("no_source", "name").agg(F.min("place").alias("begin"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("no_source", "name", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    key = F.concat(F.when(F.col("no_source"), "0").otherwise("1"), "name")
    # Written first: with its size known, a short list of sources is sent to the documents; a long one meets them spread out.
    sources = staged(targets.join(begins, ["no_source", "name"]).select(
        key.alias("of"), "source_size", "target", "begin", rate.alias("rate"), offset.alias("offset")), "mix-sources")
    rank = F.col("place") - F.col("begin")
    crossed = F.floor((rank + 1) * F.col("rate") + F.col("offset")) - F.floor(rank * F.col("rate") + F.col("offset"))
    return (salted_join(placed.withColumn("from", key), sources, "from", "of", ["place"])
            .select("doc_id", F.when(~F.col("no_source"), F.col("name")).alias("source"), "size", "source_size", "target",
                    crossed.cast("long").alias("copies")))
