"""Transitive clustering of records: connected components over shared keys.

Records are linked when they belong to one entity, share a valid phone or share
an exact (name, address) pair. Entities are the graph's nodes, and keys that
several entities share are its edges; the components are found with the
alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), which need O(log^2 n)
rounds. Each round is a pair of aggregations and joins on node ids; its
result is written to the shared folder so lineage stays short and a lost
executor only repeats the current round.

A hot node (a phone shared by a tenth of all rows) is handled by partial
aggregation for its minimum and by a many-to-one join, which Spark's adaptive
skew handling splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlake.sources.tables import materialize


def phone_node() -> Column:
    return F.when(
        F.col("phone_valid") & F.col("phone_e164").isNotNull(), F.concat(F.lit("p"), F.col("phone_e164"))
    )


def pair_node() -> Column:
    """An unambiguous id of the exact (name, address) pair."""
    return F.when(
        F.col("name_clean").isNotNull() & F.col("address_clean").isNotNull(),
        F.concat(F.lit("a"), F.md5(F.to_json(F.array("name_clean", "address_clean")))),
    )


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.select(F.col("hi").alias("a"), F.col("lo").alias("b")).unionByName(
        e.select(F.col("lo").alias("a"), F.col("hi").alias("b"))
    )
    m = sym.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (
        sym.join(m, "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    leaves = (
        e.join(m, "hi")
        .where(F.col("lo") != F.col("m"))
        .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    )
    centers = m.select("hi", F.col("m").alias("lo"))
    return leaves.unionByName(centers).distinct()


def _converged(e: DataFrame) -> bool:
    """True when the edges form stars: each node has at most one smaller
    neighbour and no smaller end is itself a larger end. One aggregation per
    node over both ends of every edge."""
    ends = e.select(F.col("hi").alias("x"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")).unionByName(
        e.select(F.col("lo").alias("x"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo"))
    )
    per_node = ends.groupBy("x").agg(F.sum("as_hi").alias("h"), F.max("as_lo").alias("l"))
    bad = per_node.where((F.col("h") > 1) | ((F.col("h") >= 1) & (F.col("l") == 1)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, workdir: str) -> DataFrame:
    """(node, root) for every node of the undirected ``edges`` (src, dst),
    ``root`` being the least node of its component."""
    e = edges.select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).where(F.col("hi") != F.col("lo")).distinct()
    e = materialize(e, f"{workdir}/round-0")
    done = 0
    while not _converged(e):
        done += 1
        e = materialize(_small_star(_large_star(e)), f"{workdir}/round-{done}")
    return e.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
        e.select(F.col("lo").alias("node"), F.col("lo").alias("root"))
    ).distinct()


def linked_components(keyed: DataFrame, workdir: str) -> DataFrame:
    """Per record: the component of records linked by entity, valid phone or exact
    (name, address) pair, identified by the least entity id in it, and its size.

    ``keyed`` holds clean records with ``restaurant_id``. The graph's nodes are the
    entities, and only keys found in several entities make edges, so a chain's
    shared phone, which lies within one entity, adds none.
    """
    keys = F.array_compact(F.array(phone_node(), pair_node()))
    nodes = materialize(keyed.select("raw_id", "restaurant_id", keys.alias("keys")), f"{workdir}/nodes")
    links = nodes.select("restaurant_id", F.explode("keys").alias("key"))
    shared = links.groupBy("key").agg(F.min("restaurant_id").alias("least"), F.max("restaurant_id").alias("most"))
    edges = (
        links.distinct().join(shared.where("least != most"), "key")
        .where("restaurant_id != least")
        .select(F.col("restaurant_id").alias("src"), F.col("least").alias("dst"))
    )
    roots = connected_components(edges, workdir).withColumnRenamed("node", "restaurant_id")
    entities = (
        nodes.groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(roots, "restaurant_id", "left")
        .select("restaurant_id", "n", F.coalesce("root", "restaurant_id").alias("component_id"))
    )
    sizes = entities.groupBy("component_id").agg(F.sum("n").alias("component_size"))
    found = entities.join(sizes, "component_id").select("restaurant_id", "component_id", "component_size")
    return nodes.join(found, "restaurant_id").select("raw_id", "component_id", "component_size")
