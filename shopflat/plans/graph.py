"""Airport networks from the flights of accepted offers.

Both jobs iterate joins until nothing changes. Each round's result is
checkpointed to the shared checkpoint folder (``spark.checkpoint.dir``) so the
lineage stays one round long and a lost executor recomputes one round, not
the whole history. Rounds are bounded by the graph's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflat.schema import ACCEPTED
from shopflat.session import ensure_checkpoint_dir


def accepted_flight_edges(classified: DataFrame) -> DataFrame:
    """Distinct directed (from_airport, to_airport) pairs over every non-null
    flight of an accepted itinerary, both codes non-null, as written."""
    valid = classified
    pairs = F.arrays_zip(F.col("screened").alias("s"),
                         F.col("responseitineraries").alias("it"))
    flights = F.flatten(F.transform(
        F.filter(pairs, lambda p: p["s"]["verdict"] == ACCEPTED), lambda p: p["it"]["flights"]))
    edges = (valid.select(F.explode_outer(flights).alias("f"))
             .where(F.col("f").isNotNull())
             .select(F.col("f.departureairportcode").alias("from_airport"),
                     F.col("f.arrivalairportcode").alias("to_airport"))
             .where(F.col("from_airport").isNotNull() & F.col("to_airport").isNotNull()))
    return edges.distinct()


def airport_reachability(edges: DataFrame) -> DataFrame:
    """Every ordered pair of different airports with a path, and the fewest
    edges on one (breadth-first, one join per round)."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    # Edges are read every round; checkpoint them once so their derivation
    # from the search log runs a single time.
    edges = edges.checkpoint()
    hop = edges.where(F.col("from_airport") != F.col("to_airport")) \
        .select(F.col("from_airport").alias("src"), F.col("to_airport").alias("dst")) \
        .distinct().checkpoint()
    # Each round's new pairs are checkpointed once; the pairs known so far are
    # the union of those checkpoints, so no round rewrites earlier results.
    rounds = [hop.withColumn("min_hops", F.lit(1))]
    frontier = hop
    links = edges.select(F.col("from_airport").alias("a"), F.col("to_airport").alias("b"))
    hops = 1
    while True:
        hops += 1
        known = _union(rounds).select("src", "dst")
        step = (frontier.join(links, frontier["dst"] == links["a"])
                .select(frontier["src"], links["b"].alias("dst"))
                .where(F.col("src") != F.col("dst")).distinct())
        fresh = step.join(known, ["src", "dst"], "left_anti").checkpoint()
        if fresh.isEmpty():
            break
        rounds.append(fresh.withColumn("min_hops", F.lit(hops)))
        frontier = fresh
    return _union(rounds).select(F.col("src").alias("from_airport"),
                                 F.col("dst").alias("to_airport"),
                                 F.col("min_hops").cast("int"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def route_graph_components(edges: DataFrame) -> DataFrame:
    """Each airport with the smallest code among airports connected to it
    (edges taken as undirected), by min-label propagation."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    undirected = edges.select(F.col("from_airport").alias("a"), F.col("to_airport").alias("b")) \
        .unionByName(edges.select(F.col("to_airport").alias("a"),
                                  F.col("from_airport").alias("b"))) \
        .distinct().checkpoint()
    labels = undirected.select(F.col("a").alias("airport")).distinct() \
        .withColumn("component", F.col("airport")).checkpoint()
    while True:
        offered = (undirected.join(labels, undirected["b"] == labels["airport"])
                   .select(undirected["a"].alias("airport"), F.col("component").alias("offer")))
        best = offered.groupBy("airport").agg(F.min("offer").alias("offer"))
        updated = (labels.join(best, "airport", "left")
                   .select("airport", F.least("component", F.coalesce("offer", "component"))
                           .alias("component"),
                           (F.col("offer") < F.col("component")).alias("_changed"))
                   .checkpoint())
        changed = not updated.where(F.col("_changed")).isEmpty()
        labels = updated.drop("_changed")
        if not changed:
            break
    return labels
