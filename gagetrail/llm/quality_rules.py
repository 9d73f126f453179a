"""A document quality classifier made of a few readable rules.

Statistics of each text (how long its words are, how much is symbols or
capitals, how often words repeat) feed shallow decision trees. Every path of
every tree is a rule, a conjunction of thresholds. A logistic regression with an
L1 penalty keeps the few rules that matter and weighs them, and the result is
compiled into one Spark column expression over the statistics. Scoring a corpus
is then a single pass without a model server or any Python per rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gagetrail.llm.words import FOLDED, hash_words, text_buffer, text_slices
from gagetrail.session import ship_package

STATISTICS = ["words", "word_length", "capitals", "symbols", "stops", "digits", "lone_symbols", "distinct", "same_as_last", "words_per_line"]
#: Bytes that rarely occur in prose.
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~!"
#: Labelled rows that the trees and weights are fitted on, at most.
MOST_LABELS = 20_000


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, *STATISTICS) for the whole text of every row; all 0 for a null or empty text."""
    ship_package(docs.sparkSession)
    table = np.zeros((6, 256), np.uint8)
    table[0, 65:91] = 1
    table[1, list(SYMBOLS)] = 1
    table[2, list(b".,;:?")] = 1
    table[3, 48:58] = 1
    table[4, 10] = 1
    table[5] = [b & 0xC0 != 0x80 for b in range(256)]  # the first byte of each character

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, bounds = text_buffer(part.column("text"))
            count = []
            for kind in table:
                total = np.append(0, np.cumsum(kind[data], dtype=np.int64))
                count.append(np.diff(total[bounds]).astype(float))
            capitals, symbols, stops, digits, breaks, chars = count
            words = hash_words(data, bounds, FOLDED)
            text, n = words.text_of(), np.diff(words.first).astype(float)
            per_text = lambda flags: np.bincount(text[flags], minlength=len(part)).astype(float)
            order = np.lexsort((words.hash, text))
            hashes = words.hash[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[order][1:] != text[order][:-1]))[: len(hashes)]
            distinct = np.bincount(text[order][new], minlength=len(part)).astype(float)
            again = np.append(False, (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1]))[: len(hashes)]
            lone = (words.end - words.start == 1) & (table[1][data[words.start]] == 1) if len(hashes) else again
            some, ink = np.maximum(n, 1), np.maximum(chars, 1)
            values = [n, chars / some, capitals / ink, symbols / ink, stops / some, digits / ink,
                      per_text(lone) / some, distinct / some, per_text(again) / some, n / (breaks + 1)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, values)], ["doc_id", *STATISTICS])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass(frozen=True)
class Rule:
    """A conjunction: (statistic, is it at most the threshold, threshold) for each part."""

    parts: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, at_most, value in self.parts:
            out = out & (F.col(name) <= value if at_most else F.col(name) > value)
        return out.cast("double")


@dataclass
class RuleModel:
    """Weighted rules; ``score`` is the probability of label 1."""

    intercept: float
    weights: dict[Rule, float] = field(default_factory=dict)

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + rule.column() * F.lit(weight)
        return 1 / (1 + F.exp(-total))


def tree_rules(root) -> set[Rule]:
    """One rule for every node of a fitted tree but its root."""
    found, work = set(), [(root, ())]
    while work:
        node, parts = work.pop()
        if parts:
            found.add(Rule(tuple(sorted(set(parts)))))
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            name, value = STATISTICS[split.featureIndex()], float(split.threshold())
            work += [(node.leftChild(), (*parts, (name, True, value))), (node.rightChild(), (*parts, (name, False, value)))]
    return found


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002, most_labels: int = MOST_LABELS) -> RuleModel:
    """Fit on rows of STATISTICS and ``label`` (0 or 1).

    At most ``most_labels`` rows are used, chosen by a hash of ``doc_id``. Rows
    without a label are ignored. With one label only, every score is near that
    label; with none, 0.5.
    """
    rows = (labelled.filter("label IN (0, 1)").select("doc_id", *STATISTICS, F.col("label").cast("double").alias("label"))
            .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(most_labels).drop("doc_id"))
    # A bounded sample: fitted in few partitions, as its jobs are many and small.
    sample = VectorAssembler(inputCols=STATISTICS, outputCol="statistics").transform(rows.coalesce(1)).checkpoint()
    n, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        return RuleModel(float(np.log((ones + 0.5) / (n - ones + 0.5))))
    forest = RandomForestClassifier(featuresCol="statistics", labelCol="label", numTrees=trees, maxDepth=depth, seed=1).fit(sample)
    rules = sorted(set().union(*(tree_rules(t._java_obj.rootNode() if hasattr(t, "_java_obj") else t) for t in forest.trees)), key=lambda r: r.parts)
    if not rules:
        return RuleModel(float(np.log(ones / (n - ones))))
    held = sample.select("label", *[r.column().alias(f"rule{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="rules").transform(held).select("label", "rules").checkpoint()
    lasso = LogisticRegression(featuresCol="rules", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=50).fit(held)
    return RuleModel(float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients) if w})
