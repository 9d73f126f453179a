"""Every stage of the corpus pipeline on rows made up for the test: repeated and missing ids, clashing column names, no rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row long, _times string, copies int"
STAGES = dict(pipeline.STAGES)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """A benchmark made up for the test beside the given labels."""
    path = f"file://{tmp_path_factory.mktemp('tables')}"
    spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b", " ".join(f"question{i}" for i in range(20)))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, data_root):
    """Good and different texts, most of which share an id or have none."""
    good = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").join(
        spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").filter("quality = 1"), "doc_id").orderBy("doc_id").limit(12).collect()
    rng = random.Random(1)
    made = []
    for i, r in enumerate(good):
        words = r["text"].split(" ")
        rng.shuffle(words)
        made.append(([None, 7, 7, i][i % 4], " ".join(words), r["lang"], ["x", "y", None][i % 3], 1, 5, "t", 2))
    return spark.createDataFrame(made, SCHEMA).repartition(3).checkpoint()


def test_quality_judges_rows_without_an_id(spark, docs, data_root, folder):
    labelled = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").join(spark.read.parquet(f"{data_root}/sf0.001/labels.parquet"), "doc_id")
    rows = lambda id, kind: [id, "text", *docs.columns[2:4], "1L", "5L", kind, "2"]
    known = labelled.selectExpr(*rows("doc_id", "'known'"))
    again = labelled.selectExpr(*rows("CAST(null AS LONG)", "IF(quality = 1, 'good', 'bad')"))
    given = known.union(again).toDF(*docs.columns).checkpoint()
    kept = STAGES["quality"](spark, given, folder)
    assert kept.columns == docs.columns
    count = lambda df, kind: df.filter(df["_times"] == kind).count()
    assert count(kept, "good") >= 0.9 * count(given, "good") and count(kept, "bad") <= 0.3 * count(given, "bad")
    assert count(kept, "known") == count(kept, "good") + count(kept, "bad")


def test_only_near_duplicates_go(spark, docs, folder):
    kept = STAGES["near_duplicates"](spark, docs.union(docs).union(docs.limit(1).selectExpr("99L", "text || ' end'", *docs.columns[2:])).checkpoint(), folder)
    assert kept.columns == docs.columns and kept.count() == docs.count() and kept.select("text").distinct().count() == docs.count()


def test_only_benchmark_text_goes(spark, docs, folder):
    spoiled = docs.limit(1).selectExpr("doc_id", "concat_ws(' ', transform(sequence(0, 19), i -> 'question' || i)) AS text", *docs.columns[2:])
    kept = STAGES["decontamination"](spark, docs.union(spoiled).checkpoint(), folder)
    assert kept.columns == docs.columns and rows_of(kept) == rows_of(docs)


def test_mix_takes_whole_rows(spark, docs, folder):
    mixed = STAGES["source_mix"](spark, docs, folder)
    given = rows_of(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert all(given[r] == 1 and n <= 3 for r, n in rows_of(mixed).items())


def test_every_row_has_its_tokens(spark, docs, folder):
    found = STAGES["token_files"](spark, docs, folder).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r["doc_id"] for r in docs.collect())
    assert all(r["n_tokens"] > 1 for r in found)


@pytest.mark.parametrize("stage", STAGES)
def test_no_rows(spark, docs, folder, stage):
    assert STAGES[stage](spark, docs.limit(0), folder).count() == 0
