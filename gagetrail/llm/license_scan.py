"""Finding license names and license texts in documents by diagonal voting.

Every run of two consecutive words of a document is hashed and joined, in
Spark, with the positions of the same runs in the license templates. A match at
document word ``d`` and template word ``t`` votes for the diagonal ``d - t``: all
votes of one verbatim copy fall on one diagonal, and a word added or dropped
moves the rest to a neighbouring one. Votes are gathered in bands of
neighbouring diagonals. A band holds a span if enough of the template's runs
occur in it in their order, each counted once. Short names are templates too;
they count only when every word stands in its place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gagetrail.llm.license_texts import LICENSE_TEXTS
from gagetrail.llm.words import ALPHANUMERIC, hash_words, text_buffer, text_slices, window_hashes
from gagetrail.session import ship_package

K = 2
#: Phrases that name a license, with their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Well-known sentences of license notices, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved no part of this publication may be reproduced": "all-rights-reserved",
}
#: Share of a notice's word pairs that a span must hold.
LEAST_SHARE = 0.6
#: Words that may be added to or missing from a notice on balance, at any point of it.
DRIFT = 16


def word_runs(texts: DataFrame, key: str, k: int = K) -> DataFrame:
    """(key, n_words, run, at): the hash and first position of every run of ``k`` words; one row with nulls if there is none."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = hash_words(*text_buffer(part.column("text")), ALPHANUMERIC)
            hashes, at = window_hashes(words, k)
            text = words.text_of()[at]
            sizes = words.first[1:] - words.first[:-1]
            bare = pa.array((sizes < k).nonzero()[0])
            keys = pa.concat_arrays([part.column(key).take(pa.array(text)), part.column(key).take(bare)])
            yield pa.RecordBatch.from_arrays(
                [keys, pa.concat_arrays([pa.array(sizes[text]), pa.array(sizes[sizes < k])]),
                 pa.concat_arrays([pa.array(hashes.view("int64")), pa.nulls(len(bare), pa.int64())]),
                 pa.concat_arrays([pa.array(at - words.first[text]), pa.nulls(len(bare), pa.int64())])],
                [key, "n_words", "run", "at"])

    kind = dict(texts.dtypes)[key]
    return texts.select(key, "text").mapInArrow(rows, f"{key} {kind}, n_words long, run long, at long")


def template_runs(spark, names: dict[str, str], notices: Sequence[tuple[str, str]]) -> DataFrame:
    """The word runs of all templates: a table of a few hundred rows."""
    rows = [(i, text, label, named) for i, (text, label, named) in enumerate(
        [(t, l, True) for t, l in names.items()] + [(t, l, False) for t, l in notices])]
    templates = spark.createDataFrame(rows, "template int, text string, label string, named boolean")
    runs = word_runs(templates, "template").filter("run IS NOT NULL")
    return runs.select("template", "run", F.col("at").alias("template_at"), (F.col("n_words") - K + 1).alias("template_runs")).join(
        F.broadcast(templates.select("template", "label", "named")), "template")


def longest_in_order(votes: list[tuple[int, int]]) -> list[int]:
    """Document positions of the longest run of votes in which both template and document positions rise."""
    ends: list[int] = []  # the smallest document position that ends a run of each length
    links: list[tuple[int, tuple | None]] = []
    for _, at in sorted(votes, key=lambda v: (v[0], -v[1])):
        k = bisect_left(ends, at)
        link = (at, links[k - 1] if k else None)
        if k == len(ends):
            ends.append(at)
            links.append(link)
        else:
            ends[k], links[k] = at, link
    chain, link = [], links[-1] if links else None
    while link:
        chain.append(link[0])
        link = link[1]
    return chain[::-1]


def license_spans(docs: DataFrame, names: dict[str, str] = NAMES,
                  notices: Sequence[tuple[str, str]] = (*NOTICES.items(), *((t, label) for label, t in LICENSE_TEXTS.items())),
                  least_share: float = LEAST_SHARE, drift: int = DRIFT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and its license ``spans``.

    A span has the template's ``label``, whether it is a license's name
    (``named``), its ``first`` and ``last`` word and its ``share`` of the
    template's word pairs, counted in order. ``docs`` needs ``doc_id`` and ``text``;
    other columns are ignored. A null or empty text has no words and no spans.
    Rows that repeat a ``doc_id`` are reported once, with the spans of all of them.
    """
    ship_package(docs.sparkSession)
    runs = word_runs(docs.select("doc_id", F.col("text").cast("string").alias("text")), "doc_id")
    templates = F.broadcast(template_runs(docs.sparkSession, names, notices))
    diagonal = F.col("at") - F.col("template_at")
    # Bands overlap by half, so a span that drifts no further than allowed lies whole in one of them.
    bands = F.array(F.floor(diagonal / (2 * drift)) * 2, F.floor((diagonal + drift) / (2 * drift)) * 2 + 1)
    # Documents without a match keep one row, at their first word.
    votes = (runs.join(templates, "run", "left")
             .filter("template IS NOT NULL OR at IS NULL OR at = 0")
             .withColumn("band", F.explode_outer(F.when(F.col("named"), F.array(diagonal)).when(~F.col("named"), bands))))
    least = F.when(F.col("named"), F.lit(1.0)).otherwise(F.lit(least_share))
    # A band holds a bounded number of votes: its width times the template's length at most.
    banded = votes.groupBy("doc_id", "template", "band").agg(
        F.max("n_words").alias("n_words"), F.first("label").alias("label"), F.first("named").alias("named"),
        F.first("template_runs").alias("template_runs"), F.collect_set(F.when(F.col("template").isNotNull(), F.struct("template_at", "at"))).alias("votes"))
    enough = F.size(F.array_distinct("votes.template_at")) >= least * F.col("template_runs") - 1e-9
    banded = banded.select("doc_id", "n_words", "template", "label", "named", "template_runs", F.when(enough, F.col("votes")).alias("votes"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last, share = [], [], []
            for votes, wanted in zip(batch.column("votes").to_pylist(), batch.column("template_runs").to_pylist()):
                chain = longest_in_order([(v["template_at"], v["at"]) for v in votes or ()])
                first.append(chain[0] if chain else None)
                last.append(chain[-1] + K - 1 if chain else None)
                share.append(len(chain) / wanted if chain else 0.0)
            kept = ["doc_id", "n_words", "template", "label", "named"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array(share, pa.float64())], [*kept, "first", "last", "share"])

    kind = dict(docs.dtypes)["doc_id"]
    found = banded.mapInArrow(verify, f"doc_id {kind}, n_words long, template int, label string, named boolean, first long, last long, share double")
    # Of a span found in two bands the fuller one stays.
    found = found.withColumn("held", F.col("share") >= least - 1e-9)
    place = Window.partitionBy("doc_id", "template", "held").orderBy("first", "last", "share")
    span = F.struct("first", "last", "share")
    found = found.withColumn("before", F.lag(span).over(place)).withColumn("after", F.lead(span).over(place))
    fuller = lambda other: F.coalesce((other["first"] <= F.col("last")) & (other["last"] >= F.col("first")) & (other["share"] > F.col("share")), F.lit(False))
    again = fuller(F.col("before")) | fuller(F.col("after")) | F.coalesce(F.col("before") == span, F.lit(False))
    kept = F.when(F.col("held") & (F.col("named") | ~again), F.struct("first", "last", "label", "named", "share"))
    return found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_list(kept)).alias("spans"))


def labels_of(spans: Column) -> Column:
    """The distinct labels of spans, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")
