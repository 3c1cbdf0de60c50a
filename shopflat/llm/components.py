"""Connected components of a distributed graph, and of pairs that are found on the way."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflat.llm.staging import SMALL_BATCH, staged

FINER_PASSES = 2      # passes with leaders among the ids that share a finer key


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    ``edges`` has two columns of one type; direction, repeats and loops don't
    matter. Every round links each node's neighbours to the smallest one it
    knows, first the larger neighbours, then the smaller ones, until every
    component is a star around its smallest node. The number of rounds grows
    with the logarithm of the longest path. Only minimums meet per node, so a
    node with very many neighbours is no burden for one task.
    """
    a, b = (F.col(name) for name in edges.columns)
    links = staged(edges.select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small"))
                   .where("big != small").distinct(), "links")
    state = None
    while state != (state := _fingerprint(links)):
        both = links.unionByName(links.select(F.col("small").alias("big"),
                                              F.col("big").alias("small")))
        least = both.groupBy("big").agg(F.least(F.min("small"), F.col("big")).alias("least"))
        larger = links.select(F.col("small").alias("big"), F.col("big").alias("other")) \
            .join(least, "big").select(F.col("other").alias("big"), F.col("least").alias("small"))
        larger = larger.unionByName(least.select("big", F.col("least").alias("small"))) \
            .where("big != small").distinct()
        least = larger.groupBy("big").agg(F.min("small").alias("least"))
        smaller = larger.join(least, "big") \
            .select(F.col("small").alias("big"), F.col("least").alias("small"))
        links = staged(smaller.unionByName(least.select("big", F.col("least").alias("small")))
                       .where("big != small").distinct(), "links")
    roots = links.select(F.col("small").alias("node")).distinct()
    return links.select(F.col("big").alias("node"), F.col("small").alias("component")) \
        .unionByName(roots.withColumn("component", F.col("node")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("big", "small")),
                           F.bit_xor(F.xxhash64("small", "big"))).first())


def link_by_keys(postings: DataFrame, least_ratio: float,
                 verified: Callable[[DataFrame], DataFrame], leader_passes: int = 2,
                 finer: Callable[[DataFrame], DataFrame] | None = None,
                 may_first_share: Callable[..., Column] | None = None) -> DataFrame:
    """Components over all similar pairs that share a key, without comparing all pairs.

    ``postings`` has the columns ``key``, ``id`` and ``size``; ids whose sizes differ
    by more than ``least_ratio`` can't be similar. ``verified`` returns the similar
    ones of the pairs (``a``, ``b``) that it is given. In the first
    passes each key compares its ids with one leader only. Ids that turn out
    connected need no more comparison with each other; the last pass takes all
    pairs left whose components differ, so no link between components is missed.

    Where a key is shared by many ids of which few are similar, that last pass would
    grow with the square of their number. ``finer`` avoids this: it gets the ids left
    (``id``, ``size``) and returns postings with keys that tell them apart better and
    that similar ones still share. These get leaders of their own before the last pass.

    Where all ids have their keys in one order, ``postings`` may also say how much of an
    id's size is left from a key on (``rest``). ``may_first_share`` then tells from size and
    rest of one id and of another whether they can be similar if this key is the first they
    share. The last pass leaves out the pairs for which it says no.
    """
    links, groups, left = None, None, postings
    last = leader_passes if finer is None else leader_passes + FINER_PASSES
    for step in range(last + 1):
        if groups is not None:
            left = staged(_undecided(postings, groups), "undecided")
        if finer is not None and step == leader_passes:
            postings = staged(finer(left.select("id", "size").distinct()), "finer-keys")
            left = staged(_undecided(postings, groups), "undecided")
        if step < last:
            leader = F.min(F.struct(F.xxhash64("id", F.lit(step)), "id", "size"))
            pairs = left.join(left.groupBy("key").agg(leader.alias("leader")), "key") \
                .select("id", "size", F.col("leader.id").alias("other"),
                        F.col("leader.size").alias("other_size")).where("id != other")
        else:
            x, y = left.alias("x"), left.alias("y")
            pairs = x.join(y, (F.col("x.key") == F.col("y.key"))
                           & (F.col("x.group") < F.col("y.group"))
                           & _comparable(F.col("x.size"), F.col("y.size"), least_ratio)
                           & (F.lit(True) if may_first_share is None else may_first_share(
                               *(F.col(c) for c in ("x.size", "x.rest", "y.size", "y.rest"))))) \
                .select(F.col("x.id").alias("id"), F.col("x.size").alias("size"),
                        F.col("y.id").alias("other"), F.col("y.size").alias("other_size"))
        pairs = pairs.where(_comparable(F.col("size"), F.col("other_size"), least_ratio)) \
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
        found = staged(verified(pairs.distinct()), "similar", SMALL_BATCH)
        links = found if links is None else links.unionByName(found)
        groups = components(links)
    return groups


def _comparable(x: Column, y: Column, least_ratio: float) -> Column:
    return F.least(x, y) >= least_ratio * F.greatest(x, y)


def _undecided(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """The postings of keys that still meet several components."""
    marked = postings.join(groups.withColumnRenamed("node", "id"), "id", "left") \
        .select(*postings.columns, F.coalesce("component", "id").alias("group"))
    several = marked.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")) \
        .where("low < high").select("key")
    return marked.join(several, "key")
