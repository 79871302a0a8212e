"""Nearest neighbours by inner product, with an inverted multi-index.

Both halves of the vectors are quantised on their own, so a few centroids span a
fine grid of cells. A query visits cells by the sum of its products with the two
half centroids, best first, from a heap, until they hold enough entries; these are
ranked by the exact product in double precision.

How many entries are enough is measured: for AUDIT_QUERIES queries the true
neighbours are found by comparing them with every row, and the budget reaches the
cells of ``recall`` of them. The centroids are fitted on SAMPLE_ROWS rows; every
row is indexed. Cells are grouped by their first centroid, and large groups and
large query sets are split into blocks, so no task holds an unbounded group.

Defined results: rows without a usable vector (see ``usable_vectors``) take no
part; queries with fewer candidates return all; ties go to the smaller vec_id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerlake.llm.vectors import matrix, usable_vectors
from dinerlake.sources.tables import materialize

SAMPLE_ROWS = 20_000
AUDIT_QUERIES = 200
ENTRIES_PER_CELL = 50
MOST_CENTROIDS = 256
BLOCK_ROWS = 20_000


def centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """K-means centres of ``points``, started from rows spread over the sample."""
    centre = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        own = nearest(points, centre)
        n = np.bincount(own, minlength=k)
        for d in range(points.shape[1]):
            centre[:, d] = np.where(n > 0, np.bincount(own, points[:, d], k) / np.maximum(n, 1), centre[:, d])
    return centre


def nearest(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.argmin((centre**2).sum(axis=1) - 2 * points @ centre.T, axis=1)


def cells_in_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by falling sum of a query's products with the two halves."""
    rows, columns = np.argsort(-first), np.argsort(-second)
    heap, seen = [(-first[rows[0]] - second[columns[0]], 0, 0)], {(0, 0)}
    while heap:
        _, a, b = heapq.heappop(heap)
        yield int(rows[a]), int(columns[b])
        for step in ((a + 1, b), (a, b + 1)):
            if step[0] < len(rows) and step[1] < len(columns) and step not in seen:
                seen.add(step)
                heapq.heappush(heap, (-first[rows[step[0]]] - second[columns[step[1]]], *step))


def _best(query: np.ndarray, found: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best rows, ties to the smaller id."""
    order = np.lexsort((found, -score, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _search_block(k: int):
    def run(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(entries) and len(queries):
            entries = entries.sort_values("second", kind="stable")
            ids, x = entries["vec_id"].to_numpy(), np.stack(entries["vector"].to_numpy())
            own, q = queries["query_id"].to_numpy(), np.stack(queries["vector"].to_numpy())
            sizes = queries["cells"].map(len).to_numpy()
            visitor, cell = np.repeat(np.arange(len(q)), sizes), np.concatenate(queries["cells"].to_numpy())
            second = entries["second"].to_numpy()
            for j in np.unique(second):
                a, b = np.searchsorted(second, [j, j + 1])
                rows = visitor[cell == j]
                for part in np.array_split(rows, 1 + len(rows) * (b - a) // 4_000_000):
                    score = q[part] @ x[a:b].T
                    score[own[part][:, None] == ids[a:b]] = -np.inf
                    top = np.argpartition(-score, k - 1, axis=1)[:, :k] if b - a > k else np.tile(np.arange(b - a), (len(part), 1))
                    value = np.take_along_axis(score, top, axis=1).ravel()
                    keep = value > -np.inf
                    out.append((np.repeat(own[part], top.shape[1])[keep], ids[a:b][top.ravel()][keep], value[keep]))
        query, found, score = (np.concatenate(c) for c in zip(*out))
        top = _best(query, found, score, k)
        return pd.DataFrame({"query_id": query[top], "vec_id": found[top], "score": score[top]})

    return run


def _compare_all(queries: np.ndarray, ids: np.ndarray, k: int):
    """The audit's plain search: every row against a bounded set of queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, score = batch.column(0).to_numpy(), queries @ matrix(batch.column(1)).T
                score[ids[:, None] == own] = -np.inf
                top = np.argsort(-score, axis=1)[:, :k]
                yield pa.record_batch(
                    [
                        pa.array(np.repeat(np.arange(len(ids)), top.shape[1])),
                        pa.array(own[top.ravel()]),
                        pa.array(np.take_along_axis(score, top, axis=1).ravel()),
                        batch.column(2).take(pa.array(top.ravel())),
                        batch.column(3).take(pa.array(top.ravel())),
                    ],
                    names=["query", "vec_id", "score", "first", "second"],
                )

    return run


def nearest_by_product(embeddings: DataFrame, is_query: Column | str, workdir: str, k: int = 20, recall: float = 0.98) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest products, per row where ``is_query`` holds.

    ``is_query`` is a condition on ``vec_id``, as SQL or with unbound column names.
    """
    spark = embeddings.sparkSession
    rows = materialize(usable_vectors(embeddings), f"{workdir}/vectors")
    n = rows.count()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < 1_000_003 * min(1.0, SAMPLE_ROWS / n))
    points = matrix(sample.select("vector").toArrow()["vector"].combine_chunks())
    half = max(1, points.shape[1] // 2)
    size = int(np.clip((n / ENTRIES_PER_CELL) ** 0.5, 1, min(MOST_CENTROIDS, max(1, len(points)))))
    one, two = (centroids(x, size) if len(points) else np.zeros((1, 0)) for x in (points[:, :half], points[:, half:]))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1))
                own = [pa.array(nearest(x[:, :half], one).astype(np.int32)), pa.array(nearest(x[:, half:], two).astype(np.int32))]
                yield pa.record_batch([*batch.columns, *own], names=["vec_id", "vector", "first", "second"])

    index = rows.mapInArrow(assign, "vec_id long, vector array<double>, first int, second int")
    index = materialize(index, f"{workdir}/index")
    counts = np.zeros((size, size), np.int64)
    for r in index.groupBy("first", "second").count().collect():
        counts[r["first"], r["second"]] = r["count"]
    queries = rows.where(is_query)
    audit = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDIT_QUERIES).toArrow()
    if not audit.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked, ids = matrix(audit["vector"].combine_chunks()), audit["vec_id"].to_numpy()
    top = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    truth = index.mapInArrow(_compare_all(asked, ids, k), "query long, vec_id long, score double, first int, second int")
    truth = truth.withColumn("place", F.row_number().over(top)).where(F.col("place") <= k).collect()
    wanted: dict[int, list[tuple[int, int]]] = {}
    for r in truth:
        wanted.setdefault(r["query"], []).append((r["first"], r["second"]))
    needed = []
    for q, cells in wanted.items():
        total, before = 0, {}
        for cell in cells_in_order(asked[q, :half] @ one.T, asked[q, half:] @ two.T):
            before[cell] = total
            total += counts[cell]
        needed += [before[c] for c in cells]
    # At least k others besides the query's own row.
    budget = max(int(np.quantile(needed, recall)) + 1 if needed else 1, k + 1)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own, vector in zip(batch.column(0).to_pylist(), matrix(batch.column(1))):
                cells, total = {}, 0
                for a, b in cells_in_order(vector[:half] @ one.T, vector[half:] @ two.T):
                    if total >= budget:
                        break
                    if counts[a, b]:
                        cells.setdefault(a, []).append(b)
                        total += counts[a, b]
                out += [{"query_id": own, "vector": vector, "first": a, "cells": b} for a, b in cells.items()]
            if out:
                yield pa.RecordBatch.from_pylist(out, kinds)

    kinds = pa.schema([("query_id", pa.int64()), ("vector", pa.list_(pa.float64())), ("first", pa.int32()), ("cells", pa.list_(pa.int32()))])
    visits = queries.mapInArrow(visit, "query_id long, vector array<double>, first int, cells array<int>")
    # Entry blocks by query blocks: each meets once, and both sides have a bounded size.
    entry_blocks = int(counts.sum(axis=1).max()) // BLOCK_ROWS + 1
    query_blocks = queries.count() // BLOCK_ROWS + 1
    entries = index.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(entry_blocks)).cast("int"))
    entries = entries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    visits = visits.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))
    visits = visits.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(entry_blocks - 1))))
    keys = ["first", "part", "block"]
    found = entries.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(
        _search_block(k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
