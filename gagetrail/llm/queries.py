"""The corpus operators applied to the tables of one folder.

Every function takes a session and a folder holding ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet`` and returns one
row per document (or page) with counts and digests of what the operator did.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gagetrail.llm.decontaminate import contamination
from gagetrail.llm.fingerprints import COPIES, fingerprints, likeness, near_fingerprints
from gagetrail.llm.html_text import extract_pages
from gagetrail.llm.license_scan import labels_of, license_spans
from gagetrail.llm.line_dedup import repeated_line_numbers
from gagetrail.llm.mixing import mix_sources
from gagetrail.llm.ngram_join import near_duplicate_groups
from gagetrail.llm.personal_data import KINDS, personal_data
from gagetrail.llm.quality_rules import STATISTICS, fit_rules, text_statistics
from gagetrail.llm.shuffle import staged
from gagetrail.llm.substring_dedup import remove_repeated_passages
from gagetrail.llm.token_files import read_token_files, write_token_files
from gagetrail.operators.joins import salted_join
from gagetrail.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier document already has, and a digest of the rest."""
    out = remove_repeated_passages(table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by five-word shingles."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words it shares with benchmark items and whether they make it unfit for training."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in each document."""
    found = license_spans(table(spark, folder, "documents"))
    named = F.filter("spans", lambda s: s["named"])
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(named["first"]).alias("first_word"), F.array_max(named["first"]).alias("last_word"),
        labels_of(named).alias("base_labels"), labels_of(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What each document contributes, in words, to a mix of all sources by weight."""
    mix = mix_sources(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files, read them back, and describe each document's ids."""
    path = work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def fingerprint_likeness(texts: DataFrame) -> DataFrame:
    """How near each document's fingerprint is to that of an edited copy, and to that of another document.

    ``texts`` has the columns ``doc_id``, ``text``, ``edited`` (the copy) and
    ``next_id`` (the other document). Rows that share an id give one row, of the
    longest text. ``nearest_class`` names the group of fingerprints that the document's
    belongs to.
    """
    # Length and digest travel with the votes, so that the texts are read once.
    versions = F.array(F.struct(F.col("text").alias("text"), F.length("text").cast("long").alias("n_chars"), F.lit(None).cast("binary").alias("digest")),
                       F.struct(F.col("edited").alias("text"), F.lit(None).cast("long").alias("n_chars"), F.unhex(F.sha2("edited", 256)).alias("digest")))
    found = fingerprints(texts.select("doc_id", "next_id", F.explode(versions).alias("version")).select("doc_id", "next_id", "version.*"),
                         ["doc_id", "next_id", "n_chars", "digest"])
    own, copy = F.struct("n_chars", "fingerprint", "next_id"), F.struct("digest", "fingerprint")
    judged = staged(found.groupBy("doc_id").agg(F.max(F.when(F.col("digest").isNull(), own)).alias("own"),
                                                F.max(F.when(F.col("digest").isNotNull(), copy)).alias("copy"))
                    .select("doc_id", "own.*", F.col("copy.digest").alias("digest"), F.col("copy.fingerprint").alias("edited_fingerprint")), "fingerprints")
    following = judged.select(F.col("doc_id").alias("other"), F.col("fingerprint").alias("next_fingerprint"))
    classes = near_fingerprints(judged, **COPIES).withColumnRenamed("fingerprint", "member")
    name = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    # Many copies of one text have one fingerprint, so its rows meet their class spread out.
    return (salted_join(judged.join(following, F.col("next_id") == F.col("other")), classes, "fingerprint", "member", ["doc_id"])
            .select("doc_id", "n_chars", F.lower(F.hex("digest")).alias("edited_sha256"), name("fingerprint").alias("fingerprint"),
                    name("edited_fingerprint").alias("edited_fingerprint"),
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
                    name("nearest_class").alias("nearest_class")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that nearly repeat an earlier line of the corpus."""
    return repeated_line_numbers(table(spark, folder, "documents"))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are kept for measuring the classifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """(*keys, held_out, score, predicted) of every document, from rules fitted on the labels that are not held out.

    ``keys`` are the columns that tell rows apart, ``doc_id`` among them. A document without an id has no label.
    """
    found = text_statistics(docs.select(F.struct(*keys).alias("doc_id"), "text"))
    statistics = staged(found.select("doc_id.*", *STATISTICS), "text-statistics")
    known = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label")).dropDuplicates(["doc_id"])
    model = fit_rules(statistics.join(known, "doc_id"))
    return statistics.select(*keys, held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, by rules learnt from the labelled ones."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: how much stands there plainly, and where all of it is, disguised or not."""
    found = personal_data(table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the one with most periods, and digests of all runs and of the text left."""
    more = lambda x, y: x["length"] * y["period"] > y["length"] * x["period"]
    # Runs come by start, then period, so the first of equals stays.
    best = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)), lambda top, x: F.when(more(x, top), x).otherwise(top))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
