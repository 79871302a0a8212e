"""A Merkle manifest of a table: one digest per source and for all, and a proof for every row.

Each row is a leaf. The leaves of a source, in order of ``doc_id``, are the lowest
nodes of its tree; every RUN nodes in a row become the digest of their texts, until
one is left. The roots of the sources, in order of their names, form one more tree.

Trees are cut into superblocks of ``RUN ** LEVELS`` nodes. Going up, each superblock
gives only its root to the next stage. Going down, the nodes of a superblock meet the
nodes they need from outside it in one cogroup, which finishes their proofs and folds
the received copy of each row with them. So a task holds a few superblocks, however
many rows a source has.

Defined results: a null source is a source of its own, before all others; rows that
repeat a doc_id follow each other by their digest; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerlake.sources.tables import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
LEVELS = 8
HEX = 64

_NODES = ["doc_id", "tree", "place", "n", "digest", "received", "below", "below_block"]
_RESULT = (
    "doc_id string, below string, below_block long, digest string, proof string, steps string, "
    "subroot string, root string, folded_root string"
)


def leaf_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(node: str, proof: str, steps: str) -> str:
    """The root that ``node`` gives with the siblings in ``proof``.

    ``steps`` has two digits per level: how many siblings stand before and after the node.
    """
    at = 0
    for k in range(0, len(steps), 2):
        middle = at + HEX * int(steps[k])
        end = middle + HEX * int(steps[k + 1])
        node = digest(proof[at:middle] + node + proof[middle:end])
        at = end
    return node


def _levels(nodes: list[str], in_tree: int, most: int) -> list[list[str]]:
    """The nodes of a superblock level by level up to its root, in a tree of ``in_tree`` nodes; at most ``most`` above them."""
    levels = [nodes]
    while in_tree > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + RUN])) for i in range(0, len(below), RUN)])
        in_tree = -(-in_tree // RUN)
    return levels


def _block_roots(group: pd.DataFrame, most: int) -> pd.DataFrame:
    out = []
    for (tree, block), nodes in group.groupby(["tree", "block"], sort=False):
        n = int(nodes["n"].iloc[0])
        top = _levels(nodes.sort_values("place")["digest"].tolist(), n, most)[-1][0]
        out.append((tree, block, -(-n // RUN**most), top))
    return pd.DataFrame(out, columns=["tree", "place", "n", "digest"])


def _proofs(levels: list[list[str]], proof: str, steps: str) -> list[tuple[str, str]]:
    """(siblings up to the root, steps) of every lowest node, given those of the superblock's root."""
    found = [(proof, steps)]
    for nodes in levels[-2::-1]:
        lower = []
        for i in range(len(nodes)):
            first, place = i - i % RUN, i % RUN
            run = nodes[first : first + RUN]
            above, turns = found[i // RUN]
            lower.append(("".join(run[:place] + run[place + 1 :]) + above, f"{place}{len(run) - 1 - place}{turns}"))
        found = lower
    return found


def _exchange(group: pd.DataFrame, outer: pd.DataFrame, most: int) -> pd.DataFrame:
    """Finish the proofs of the nodes of some superblocks and fold the received nodes with them."""
    known = {(r.tree, r.block): r for r in outer.itertuples(index=False)}
    out = [pd.DataFrame({c.split()[0]: pd.Series(dtype=object) for c in _RESULT.split(", ")})]
    for key, nodes in group.groupby(["tree", "block"], sort=False):
        nodes, above = nodes.sort_values("place"), known[key]
        proofs = _proofs(_levels(nodes["digest"].tolist(), int(nodes["n"].iloc[0]), most), above.proof, above.steps)
        part = nodes[["doc_id", "below", "below_block", "digest"]].copy()
        part["proof"], part["steps"] = zip(*proofs)
        part["subroot"], part["root"] = above.subroot, above.root
        part["folded_root"] = [fold(node, *p) for node, p in zip(nodes["received"], proofs)]
        out.append(part)
    return pd.concat(out[1:] or out)


def _dealt(rows: DataFrame, groups: int) -> DataFrame:
    """Whole superblocks dealt over ``groups``, so that small trees share a group."""
    return rows.withColumn("dealt", F.pmod(F.xxhash64("tree", "block"), F.lit(groups))).groupBy("dealt")


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Stored ``rows`` with ``place``, from 0, by ``order`` within their tree, and ``n``, the tree's size.

    Sorting by range splits a large tree over tasks; only the sizes of the parts are added up.
    """
    rows = rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    rows = materialize(rows, path)
    sizes = rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    sizes = sizes.select("tree", "part", before.alias("before"), F.sum("size").over(tree).alias("n"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return rows.withColumn("within", within).join(sizes, ["tree", "part"]).withColumn("place", F.col("before") + F.col("within"))


def _inner(nodes: DataFrame, below: Column, below_block: Column) -> DataFrame:
    """``nodes`` that are no rows of the table, with the superblock below each."""
    return nodes.withColumns(
        {
            "doc_id": F.lit(None).cast("string"),
            "received": F.col("digest"),
            "below": below,
            "below_block": below_block.cast("long"),
        }
    )


def _stages(nodes: DataFrame, path: str, most: int) -> tuple[list[tuple[DataFrame, int]], DataFrame]:
    """The nodes that each stage reduces, with the number of groups for them, and the roots of the trees."""
    stages, size = [], RUN**most
    while True:
        nodes = materialize(nodes.withColumn("block", F.expr(f"place div {size}")), f"{path}-{len(stages)}")
        rows, largest = nodes.agg(F.count(F.lit(1)), F.max("n")).first()
        groups = rows // size + 1
        stages.append((nodes, groups))
        tops = _dealt(nodes.select("tree", "place", "block", "n", "digest"), groups).applyInPandas(
            lambda group: _block_roots(group, most), "tree string, place long, n long, digest string"
        )
        if (largest or 0) <= size:
            return stages, materialize(tops, f"{path}-roots")
        nodes = _inner(tops, F.col("tree"), F.col("place"))


def manifest(docs: DataFrame, workdir: str, received: Mapping[str, str] | None = None, levels: int = LEVELS) -> DataFrame:
    """Per row: doc_id, leaf, subroot, root, proof, steps, folded_root and verified.

    ``received`` names, for columns of FIELDS, the column of ``docs`` that holds the value
    as it came back from a copy. ``folded_root`` is the root that the received row gives
    with the proof of the original, and ``verified`` tells whether it equals ``root``.
    """
    other = [(received or {}).get(c, c) for c in FIELDS]
    leaves = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        leaf_digest(list(FIELDS)).alias("digest"),
        leaf_digest(other).alias("received"),
        F.lit(None).cast("string").alias("below"),
        F.lit(None).cast("long").alias("below_block"),
    )
    leaves = _numbered(leaves, ["doc_id", "digest", "received"], f"{workdir}/leaves")
    # As text, because pandas turns integers with nulls into floating point.
    leaves = leaves.withColumn("doc_id", F.col("doc_id").cast("string")).select(*_NODES)
    by_source, subroots = _stages(leaves, f"{workdir}/source", levels)
    named = _inner(subroots, F.col("tree"), F.lit(0)).drop("place", "n").withColumn("tree", F.lit(""))
    named = _numbered(named, ["below"], f"{workdir}/subroots").select(*_NODES)
    over_sources, top = _stages(named, f"{workdir}/all", levels)
    start = {"block": "0L", "proof": "''", "steps": "''", "subroot": "CAST(NULL AS STRING)", "root": "digest"}
    outer = top.select("tree", *[F.expr(value).alias(c) for c, value in start.items()])
    down = [(*stage, "digest") for stage in reversed(over_sources)] + [(*stage, "subroot") for stage in reversed(by_source)]
    for step, (nodes, groups, subroot) in enumerate(down, 1):
        both = _dealt(nodes, groups).cogroup(_dealt(outer, groups))
        found = both.applyInPandas(lambda inner, above: _exchange(inner, above, levels), _RESULT)
        if step < len(down):
            above = {"tree": "below", "block": "below_block", "subroot": subroot}
            above = found.select("proof", "steps", "root", *[F.col(c).alias(name) for name, c in above.items()])
            outer = materialize(above, f"{workdir}/outer-{step}")
    return found.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        F.col("digest").alias("leaf"),
        *["subroot", "root", "proof", "steps", "folded_root"],
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
