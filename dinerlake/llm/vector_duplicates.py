"""Near-duplicate embeddings of one label, found through small-world graphs per shard.

Equal vectors of a label collapse into one class, so copies cost no comparisons.
Each label is split into shards of about SHARD_ROWS classes, and each shard gets
a proximity graph. Every shard is queried with its own vectors and those of the
label's other shards. A beam that ends above the threshold is widened until it
ends below; a sample of queries compared with the whole shard checks how many
of their nearest vectors the beams find, and all beams start wider until that audit
passes. Links are confirmed in double precision and counted where they are found: each
pair of shards returns one row per linked vector, however many links a group has. The
connected components of these rows are the groups.

Defined results: rows with a null label or without a usable vector (see
``is_usable``) link with nothing and are their own component; rows without a vec_id
have null components. Rows repeating a vec_id each keep their own row, in one component.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.llm.proximity_graph import ProximityGraph
from dinerlake.llm.vectors import is_usable, usable_vectors
from dinerlake.operators.components import connected_components
from dinerlake.sources.tables import materialize

SHARD_ROWS = 8192
FIRST_BEAM = 48
AUDIT_QUERIES = 64
AUDIT_NEAREST = 10
AUDIT_RECALL = 0.999
NEAREST_RECALL = 0.95
_BATCH = 512


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per shard: its ids, class sizes, unit vectors and graph layers."""
    rows = rows.sort_values("rep")
    x = np.stack(rows["vector"].to_numpy())
    # Dividing by the largest component first keeps the squares finite.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    graph = ProximityGraph.build(x)
    content = pickle.dumps((rows["rep"].to_numpy(), rows["n"].to_numpy(), x, graph.layers), protocol=5)
    return pd.DataFrame({"label": rows["label"].iloc[:1], "shard": rows["shard"].iloc[:1], "content": [content]})


def links_in(graph: ProximityGraph, own: np.ndarray, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, node) numbers whose cosine is at least ``least``; ``own`` holds the graph's vectors in full precision."""
    near = least - 1e-4

    def search(part: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        if beam >= len(own):
            return np.nonzero(queries[part] @ own.T >= near)
        nodes, product = graph.search(queries[part], beam)
        wide = product[:, -1] >= near
        row, place = np.nonzero((product >= near) & ~wide[:, None])
        found = row, nodes[row, place]
        if wide.any():
            more = np.flatnonzero(wide)
            row, node = search(part[more], 4 * beam)
            found = np.concatenate([found[0], more[row]]), np.concatenate([found[1], node])
        return found

    beam = FIRST_BEAM
    audit = np.unique(np.linspace(0, len(queries) - 1, AUDIT_QUERIES).astype(int))
    true = int((queries[audit] @ own.T >= near).sum())
    k = min(AUDIT_NEAREST, len(own))
    kth = np.partition(queries[audit] @ own.T, -k, axis=1)[:, -k] - 1e-5
    while beam < len(own) and (
        len(search(audit, beam)[0]) < AUDIT_RECALL * true
        or (graph.search(queries[audit], beam)[1][:, :k] >= kth[:, None]).mean() < NEAREST_RECALL
    ):
        beam *= 2
    for start in range(0, len(queries), _BATCH):
        part = np.arange(start, min(start + _BATCH, len(queries)))
        row, node = search(part, beam)
        exact = np.einsum("ij,ij->i", queries[part[row]], own[node]) >= least
        yield part[row[exact]], node[exact]


def _components(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A component number for each row and each column of a link matrix; -1 without links."""
    of_row, of_column = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for first in np.flatnonzero(linked.any(axis=1)):
        if of_row[first] < 0:
            rows = np.array([first])
            while len(rows):
                of_row[rows] = first
                columns = np.flatnonzero(linked[rows].any(axis=0) & (of_column < 0))
                of_column[columns] = first
                rows = np.flatnonzero(linked[:, columns].any(axis=1) & (of_row < 0))
    return of_row, of_column


def _sums(linked: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of ``sizes`` over the links of each row."""
    return np.concatenate([part @ sizes for part in np.array_split(linked, 1 + len(linked) // _BATCH)])


def _link_shards(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two in zip(batch.column(0), batch.column(1)):
                ids, sizes, x, layers = pickle.loads(one.as_py())
                graph = ProximityGraph(x.astype(np.float32), layers)
                other, other_sizes, queries, _ = pickle.loads(two.as_py())
                # One byte per pair of a shard's rows, so the number of links takes no more memory.
                linked = np.zeros((len(other), len(ids)), bool)
                for query, node in links_in(graph, x, queries, least):
                    linked[query, node] = True
                same = np.array_equal(ids, other)
                if same:
                    linked |= linked.T.copy()
                    np.fill_diagonal(linked, False)
                of_row, of_column = _components(linked)
                ends = [(other, of_row, _sums(linked, sizes))]
                # Within one shard each link is in both halves of the matrix, and is counted by rows alone.
                ends.append((ids, of_column, np.zeros(len(ids), np.int64) if same else _sums(linked.T, other_sizes)))
                for end, component, count in ends:
                    some = component >= 0
                    columns = [end[some], other[component[some]], count[some]]
                    yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], names=["rep", "head", "linked"])

    return run


def near_duplicate_vectors(embeddings: DataFrame, workdir: str, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``embeddings`` (vec_id, embedding, label)."""
    rows = materialize(usable_vectors(embeddings, "label").where("label IS NOT NULL"), f"{workdir}/vectors")
    classes = rows.groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("n"))
    classes = materialize(classes, f"{workdir}/classes")
    parts = classes.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).cast("int").alias("parts"))
    shards = classes.join(parts, "label").withColumn("shard", F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int"))
    kind = rows.schema["label"].dataType.simpleString()
    shards = shards.drop("parts").groupBy("label", "shard").applyInPandas(_build_shard, f"label {kind}, shard int, content binary")
    shards = materialize(shards, f"{workdir}/shards")
    other = shards.select("label", F.col("shard").alias("other"), F.col("content").alias("queries"))
    pairs = shards.join(other, "label").where("shard <= other").select("content", "queries")
    links = pairs.repartition(F.xxhash64("content", "queries")).mapInArrow(
        _link_shards(least), "rep long, head long, linked long"
    )
    links = materialize(links, f"{workdir}/links")
    roots = connected_components(links.select(F.col("rep").alias("src"), F.col("head").alias("dst")), f"{workdir}/components")
    linked = links.groupBy("rep").agg(F.sum("linked").alias("linked"))
    found = classes.join(linked, "rep", "left").join(roots.withColumnRenamed("node", "rep"), "rep", "left")
    found = found.select(
        "label",
        "vector",
        (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("root", "rep").alias("component_id"),
    )
    found = rows.join(found, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    others = embeddings.where(~is_usable() | F.col("label").isNull())
    out = found.union(others.select("vec_id", F.lit(0).cast("long"), F.col("vec_id")))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
