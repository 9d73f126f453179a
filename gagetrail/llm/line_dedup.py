"""Removing lines that nearly repeat an earlier line of the corpus.

An exact set-similarity join of lines on their words. Each line's distinct words
are ordered from rare to common. Two lines whose Jaccard similarity reaches the
threshold must share a word among their first few in that order, so only those
are looked up. The lines' lengths, a 64-bit summary of their words, and the place
of the word that they share, rule most pairs out before they are written; the
rest are verified on their whole word sets.

A line goes if an earlier line (by document id, then line number) matches it.
Lines that share one of their very rarest words are first compared with the
earliest of them; lines that match it are not compared with each other. So a
template with thousands of variants costs a few comparisons each, not one for
every pair.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gagetrail.llm.shuffle import staged

#: Words are counted by the first 16 bits of their hash; bounds the table of ranks.
SLOTS = 1 << 16
#: So many of a line's rarest words are looked up to find an earlier line that stands for many.
FIRST_LOOK = 3
#: What separates words.
SPACE = " \t\n\x0b\f\r"


def text_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line) of every line with a word, in lower case without outer white space."""
    lines = docs.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line"))
    return lines.select("doc_id", "line_no", F.btrim("line", F.lit(SPACE)).alias("line")).filter("line <> ''")


def words(line: Column) -> Column:
    return F.split(line, r"\s+")


def slot(hash: Column) -> Column:
    return F.shiftrightunsigned(hash, 48).cast("int")


def rarity(texts: DataFrame) -> Column:
    """What turns the first 16 bits of a hash into its slot's rank by how many words of the corpus it has, as a constant array."""
    hashes = texts.select(F.explode(words(F.lower("text"))).alias("word")).select(slot(F.xxhash64("word")).alias("slot"))
    counts = dict(hashes.groupBy("slot").count().collect())  # at most SLOTS rows
    ranks = [0] * SLOTS
    for rank, s in enumerate(sorted(range(SLOTS), key=lambda s: (counts.get(s, 0), s))):
        change = s ^ rank ^ (SLOTS >> 1)  # the highest bit is the sign: rank 0 becomes the least number
        ranks[s] = (change - SLOTS if change >= SLOTS >> 1 else change) << 48
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<long>")


def word_set(line: Column) -> Column:
    """Hashes of the distinct words of a line."""
    return F.array_distinct(F.transform(words(line), lambda w: F.xxhash64(w)))


def rarest_first(word_hashes: Column, ranks: Column) -> Column:
    """Word hashes with the rank of their slot in place of the slot, in ascending order."""
    return F.sort_array(F.transform(word_hashes, lambda h: h.bitwiseXOR(F.get(ranks, slot(h)))))


def flag(hash: Column) -> Column:
    """The bit, of 64, that the last bits of a hash name."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), hash.bitwiseAND(F.lit(63)).cast("int"))


def maybe_among(key: Column, keys: DataFrame) -> Column:
    """False only for a ``key`` that is not in the one column of ``keys``: one bit for each of 64 * SLOTS classes, as a constant array."""
    wanted = F.col(keys.columns[0])
    bits = dict(keys.groupBy(slot(wanted)).agg(F.bit_or(flag(wanted))).collect())  # at most SLOTS rows
    table = F.split(F.lit(",".join(str(bits.get(s, 0)) for s in range(SLOTS))), ",").cast("array<long>")
    return F.get(table, slot(key)).bitwiseAND(flag(key)) != 0


def parity(word_hashes: Column) -> Column:
    """One bit for each of 64 classes of words, set if the line has an odd number of them.

    Two lines differ in at least as many words as their parities differ in bits.
    """
    return F.aggregate(word_hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(flag(h)))


def matching(pairs: DataFrame, texts: DataFrame, firsts: DataFrame, threshold: float) -> DataFrame:
    """The ``later`` line of each (x, y) pair whose whole word sets reach the threshold."""
    pairs = staged(pairs, "line-pairs")
    if pairs.isEmpty():
        return pairs.select(F.col("x").alias("later"))
    wanted = pairs.select(F.col("x").alias("line_key")).union(pairs.select("y")).distinct()
    places = staged(firsts.join(wanted, "line_key").select("line_key", "doc_id", "line_no"), "line-wanted")
    # Nearly all other lines are left out where the texts are read, so that the texts are never shuffled.
    lines = text_lines(texts).withColumn("line_key", F.xxhash64("line")).filter(maybe_among(F.col("line_key"), places.select("line_key")))
    sets = staged(lines.join(places, ["doc_id", "line_no", "line_key"])
                  .select("line_key", F.struct("doc_id", "line_no").alias("at"), word_set(F.col("line")).alias("words")), "line-sets")
    common = F.size(F.array_intersect("x_words", "y_words"))
    return (pairs.join(sets.toDF("x", "x_at", "x_words"), "x").join(sets.toDF("y", "y_at", "y_words"), "y")
            .filter(common >= threshold * (F.size("x_words") + F.size("y_words") - common) - 1e-9)
            .select(F.when(F.col("x_at") > F.col("y_at"), F.col("x")).otherwise(F.col("y")).alias("later")).distinct())


def repeated_line_numbers(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per document the lines that an earlier line matches: ``doc_id``, ``n_lines``, ``n_removed``, ``removed``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Lines are
    numbered from 0; ``n_lines`` counts those with a word. Blank lines match
    nothing. A null or empty text has no lines. Rows without ``doc_id`` are left
    out; rows that share one are one document, whose equal line numbers stand or
    fall together.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    size = F.size("words")
    prefix = (size - F.ceil(size * threshold - 1e-9) + 1).cast("int")
    # The first words are kept as 32-bit hashes: a false match only adds a pair to verify.
    short = F.transform(F.slice(rarest_first(F.col("words"), rarity(texts)), F.lit(1), prefix), lambda w: F.hash(w))
    places = staged(text_lines(texts).select("doc_id", "line_no", F.xxhash64("line").alias("line_key"), word_set(F.col("line")).alias("words"))
                    .select("doc_id", "line_no", "line_key", size.alias("size"), parity(F.col("words")).alias("parity"),
                            short.alias("rare")), "line-places")
    firsts = staged(places.groupBy("line_key").agg(F.min(F.struct("doc_id", "line_no", "size", "parity", "rare")).alias("first"), F.count("*").alias("places"))
                    .select("line_key", "first.*", "places"), "line-firsts")

    def needed(x: str, y: str) -> Column:
        """How many words two lines must have in common."""
        return threshold / (1 + threshold) * (F.col(f"{x}.size") + F.col(f"{y}.size")) - 1e-9

    def reaching(x: str, y: str) -> Column:
        """Whether two lines have enough words from the shared one on; words stand from rare to common, so their first shared one passes."""
        return F.least(f"{x}.left", f"{y}.left") >= needed(x, y)

    def fitting(x: str, y: str) -> Column:
        """Whether sizes and parities allow two lines the threshold."""
        both = F.col(f"{x}.size") + F.col(f"{y}.size")
        differences = F.bit_count(F.col(f"{x}.parity").bitwiseXOR(F.col(f"{y}.parity")))
        return ((F.least(f"{x}.size", f"{y}.size") >= threshold * F.greatest(f"{x}.size", f"{y}.size") - 1e-9)
                & (differences <= (1 - threshold) / (1 + threshold) * both + 1e-9))

    def lists(rows: DataFrame, rare: Column, *columns: str) -> DataFrame:
        """One row per line and looked-up word; ``left`` counts the line's words from that one on."""
        return rows.select(F.posexplode(rare).alias("at", "word"), "line_key", "size", "parity", *columns).select(
            "word", "line_key", "size", (F.col("size") - F.col("at")).alias("left"), "parity", *columns)

    line = F.struct("doc_id", "line_no", "line_key", "size", "left", "parity")
    rarest = lists(firsts, F.slice("rare", 1, FIRST_LOOK), "doc_id", "line_no").select("word", line.alias("x"))
    near_first = rarest.withColumn("y", F.min("x").over(Window.partitionBy("word"))).filter(
        (F.col("x.line_key") != F.col("y.line_key")) & reaching("x", "y") & fitting("x", "y"))
    found = staged(matching(near_first.select(F.col("x.line_key").alias("x"), F.col("y.line_key").alias("y")).distinct(),
                            texts, firsts, threshold), "line-found")

    # Both sides of the join are the same rows, so they are shuffled once.
    known = firsts.join(found.select(F.col("later").alias("line_key"), F.lit(True).alias("found")), "line_key", "left")
    entries = lists(known.withColumn("open", F.col("found").isNull()), F.col("rare"), "open")
    # Common words that are not looked up for both lines lie beyond the looked-up part of one of them.
    beyond = F.ceil(F.greatest("x.size", "y.size") * threshold - 1e-9) - 1
    pairs = (entries.alias("x").join(entries.alias("y"), F.col("x.word") == F.col("y.word"))
             .filter((F.col("x.line_key") < F.col("y.line_key")) & (F.col("x.open") | F.col("y.open")) & fitting("x", "y"))
             .select(F.col("x.line_key").alias("x"), F.col("y.line_key").alias("y"),
                     F.ceil(needed("x", "y") - beyond).cast("int").alias("least"), reaching("x", "y").alias("reaching"))
             .groupBy("x", "y", "least").agg(F.count("*").alias("shared"), F.max("reaching").alias("reaching"))
             .filter("reaching AND shared >= least").select("x", "y"))
    found = found.union(matching(pairs, texts, firsts, threshold)).distinct().withColumn("matched", F.lit(True))

    # Only lines that match an earlier one or stand in several places are looked up again.
    repeated = staged(
        firsts.join(found, F.col("line_key") == F.col("later"), "left").filter("matched OR places > 1")
        .select("line_key", F.when(F.col("matched").isNull(), F.struct("doc_id", "line_no")).alias("kept")), "line-repeats")
    judged = (places.select("doc_id", "line_no", "line_key").join(repeated.withColumn("repeats", F.lit(True)), "line_key", "left")
              .withColumn("gone", F.col("repeats") & (F.col("kept").isNull() | (F.struct("doc_id", "line_no") > F.col("kept")))))
    per_doc = judged.groupBy("doc_id").agg(
        F.count("*").alias("n_lines"), F.array_sort(F.collect_set(F.when(F.col("gone"), F.col("line_no")))).alias("removed"))
    ids = texts.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return ids.join(per_doc, "doc_id", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.size(removed).cast("long").alias("n_removed"), removed.alias("removed"))


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with the lines that nearly repeat an earlier one taken out of ``text``; all columns and rows stay."""
    found = repeated_line_numbers(docs, threshold).select(F.col("doc_id").alias("_line_doc"), F.col("removed").alias("_line_gone"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_line_gone", i)), "\n")
    joined = docs.join(found, docs["doc_id"] == found["_line_doc"], "left")
    return joined.withColumn("text", F.when(F.size("_line_gone") > 0, kept).otherwise(F.col("text"))).select(docs.columns)
