"""Connected components of a link table, by alternating star contractions.

Each round points the larger neighbours of every node at the smallest node it
knows (large star), then does the same for its smaller neighbours (small star).
The links shrink towards one star per component whose centre is the smallest
id, in a number of rounds that grows with the logarithm of the longest path.
A node with very many links costs one aggregated minimum and a join that
adaptive execution can split; no task collects its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links (a > b) re-pointed at the smallest neighbour of each node."""
    if large:
        both = links.union(links.select("b", "a")).toDF("node", "near")
    else:
        both = links.toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select(F.col("node").alias("centre"), F.least("node", "least").alias("least"))
    joined = both.join(least, both["node"] == least["centre"])
    if large:
        moved = joined.filter("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("near").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("centre").alias("a"), F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of ids): the smallest id it is linked to.

    Links may repeat, point either way or join a node to itself; links with a
    null end are ignored. A node whose only link is to itself is left out, and no
    links give no rows.
    """
    ends = links.toDF("x", "y").filter("x IS NOT NULL AND y IS NOT NULL AND x <> y")
    links = ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().checkpoint()
    before = None
    while True:
        links = _star(_star(links, large=True), large=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.toDF("node", "component").union(links.select("b", "b").distinct())


def linked_groups(buckets: DataFrame, verified: Callable[[DataFrame], DataFrame], traits: DataFrame,
                  possible: Callable[[Column, Column], Column]) -> DataFrame:
    """(node, component) of the links among nodes that share a bucket.

    ``buckets`` has the columns ``bucket`` and ``node``; ``verified`` keeps those of
    its (a, b) pairs that are links. Comparing all members of a bucket would take
    the square of its size, so every member is first compared with one other node
    only: the most typical one, which shares the most with the others. In a group
    of edited copies that is the copy nearest to their original, and it is linked
    to nearly all that have a link. Those that are connected after that need no more comparisons; only
    members still apart are compared with each other, so no link between groups
    is missed. ``traits`` has one small row per ``node``, and ``possible`` says of
    two such rows whether a link can be; where many nodes are almost linked, it
    keeps their pairs from being made at all.
    """
    typical = (buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("members")), "bucket")
               .groupBy("node").agg(F.sum("members").alias("weight")))
    centre = (buckets.join(typical, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("top"))
              .select("bucket", F.col("top.node").alias("a")))
    shared = buckets.join(centre, "bucket").select("a", F.col("node").alias("b")).filter("a <> b").groupBy("a", "b").count()
    # A member is compared with the one centre that it shares most buckets with.
    stars = shared.groupBy("b").agg(F.max(F.struct("count", "a")).alias("most")).select("most.a", "b")
    links = verified(stars).checkpoint()
    groups = connected_components(links).toDF("member", "part")
    placed = (buckets.join(groups, buckets["node"] == groups["member"], "left")
              .select("bucket", "node", F.coalesce("part", "node").alias("part")))
    apart = placed.groupBy("bucket").agg(
        F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    unsettled = placed.join(apart, "bucket").select("bucket", "node", "part")
    told = traits.select(F.col("node").alias("member"), F.struct(traits.columns).alias("trait"))
    unsettled = unsettled.join(told, unsettled["node"] == told["member"]).select("bucket", "part", "trait").checkpoint()
    one, other = unsettled.toDF("bucket", "part_a", "x"), unsettled.toDF("bucket", "part_b", "y")
    pairs = (one.join(other, "bucket").filter((F.col("x.node") < F.col("y.node")) & (F.col("part_a") != F.col("part_b")))
             .filter(possible(F.col("x"), F.col("y"))).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    return connected_components(links.union(verified(pairs)))
