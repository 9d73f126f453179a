"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last returns the tokens. Stages are written to the
shared work folder and read back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gagetrail.llm.decontaminate import contamination
from gagetrail.llm.mixing import mix_sources
from gagetrail.llm.ngram_join import near_duplicate_groups
from gagetrail.llm.queries import score_quality, table
from gagetrail.llm.shuffle import staged
from gagetrail.llm.token_files import read_token_files, write_token_files
from gagetrail.session import work_dir


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    while name.lower() in map(str.lower, docs.columns):
        name = f"_{name}"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for every row, and the name of that column.

    Stages judge rows by this number, so rows without an id, or that share one, are
    documents of their own. It follows the row's place in the written files of
    ``docs``, so it is the same each time they are read.
    """
    row = free_name(docs, "_row")
    return docs.withColumn(row, F.monotonically_increasing_id()), row


def chosen(rows: DataFrame) -> DataFrame:
    """Row numbers that a stage decided on, written first: with its size known, a short list is sent to the texts."""
    return staged(rows, "corpus-chosen")


def by_row(rows: DataFrame, row: str, *columns: str) -> DataFrame:
    """What an operator needs of the rows, with their number as the id."""
    return rows.select(F.col(row).alias("doc_id"), *columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept. Null and empty texts are scored like any other."""
    rows, row = numbered(docs)
    accepted = score_quality(rows, table(spark, sf_dir, "labels"), ["doc_id", row]).filter("predicted = 1").select(row)
    return rows.join(chosen(accepted), row, "left_semi").drop(row)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group. Documents without words are no duplicates of each other."""
    rows, row = numbered(docs)
    first = near_duplicate_groups(by_row(rows, row, "text")).filter("doc_id = component_id").select(F.col("doc_id").alias(row))
    return rows.join(chosen(first), row, "left_semi").drop(row)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share too little text with the benchmark to spoil it."""
    rows, row = numbered(docs)
    found = contamination(by_row(rows, row, "text"), table(spark, sf_dir, "benchmark"))
    return rows.join(chosen(found.filter("contaminated").select(F.col("doc_id").alias(row))), row, "left_anti").drop(row)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them: some not at all, some several times."""
    rows, row = numbered(docs)
    times = free_name(rows, "_times")
    copies = mix_sources(by_row(rows, row, "source", "text")).filter("copies > 0")
    copies = copies.select(F.col("doc_id").alias(row), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(times))
    return rows.join(chosen(copies), row).drop(row, times)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files and return what they hold: doc_id, start, n_tokens, ids."""
    path = work_dir(spark, "corpus-tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("source_mix", mixed_sources),
    ("token_files", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
