"""Each document with the next one in the order of ids, without a global sort task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gagetrail.llm.shuffle import slice_count


def with_next_text(docs: DataFrame) -> DataFrame:
    """Rows of (doc_id, text) with ``next_id`` and ``next_text``: the document with the next smaller id.

    After the smallest id comes the largest. Ids are cut into ranges at
    approximate quantiles, each range is one window partition, and the first
    document of the following range is added to it as an end mark. Only one id
    per range reaches the driver.
    """
    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    many = slice_count(docs)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / many for i in range(1, many)] or [0.5], 10_000)).first()[0] or []
    bounds = F.array(*[F.lit(x).cast("long") for x in sorted(set(cuts))]) if cuts else F.array().cast("array<long>")
    bucket = F.size(F.filter(bounds, lambda b: b < F.col("doc_id")))
    placed = docs.withColumn("bucket", bucket)
    ranges = sorted(placed.groupBy("bucket").agg(F.max("doc_id")).collect())
    # The head of each range is the mark of the range above; the topmost head follows the smallest id of all.
    mark_of = {head: ranges[(i + 1) % len(ranges)][0] for i, (_, head) in enumerate(ranges)}
    if mark_of:
        marks = docs.filter(F.col("doc_id").isin(list(mark_of))).dropDuplicates(["doc_id"])
        to = F.element_at(F.create_map(*[F.lit(x) for pair in mark_of.items() for x in pair]), F.col("doc_id"))
        placed = placed.withColumn("mark", F.lit(0)).unionByName(marks.withColumn("bucket", to).withColumn("mark", F.lit(1)))
    else:
        placed = placed.withColumn("mark", F.lit(0))
    order = Window.partitionBy("bucket").orderBy("mark", F.desc("doc_id"))
    return placed.select("doc_id", "text", "mark", F.lead("doc_id").over(order).alias("next_id"),
                         F.lead("text").over(order).alias("next_text")).filter("mark = 0").drop("mark")
