"""Exact search for the largest inner products of integer vectors.

Rows are sorted by length, longest first, and cut into blocks. The first block gives
each query a score to beat. Later blocks are visited only while the product of the
lengths can still beat it. Inside a block, vectors are turned by the singular vectors
of the table, so that their first dimensions carry most of the sum; the rest is at most
the product of the two remaining lengths (Cauchy-Schwarz), and only candidates whose
bound reaches the score to beat are multiplied in full, in exact integers.

The rotation is fitted on SAMPLE_ROWS rows. It changes the work, never the result.

Defined results: components become ``floor(scale * x)``; rows without vec_id, null vectors and
those with a null or non-finite component take no part, nor do vectors of a scaled length of
2**31 or more, whose products need not fit a long. Shorter vectors are filled up with zeros.
Zero vectors take part. Rows with the query's vec_id are its own; queries that repeat one
are asked once. Queries with fewer candidates return all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerlake.llm.vectors import matrix
from dinerlake.sources.tables import materialize

SAMPLE_ROWS = 20_000
BLOCK_ROWS = 20_000
# Share of the squared length that the first, fully summed dimensions carry.
ENERGY = 0.8
_TILE = 512
_FOUND = "query_id long, vec_id long, score long"


def integer_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector array<long>, length double) of the rows that take part."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select("vec_id", vector.alias("vector")).where(F.col("vec_id").isNotNull() & finite)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    rows = rows.withColumn("length", F.sqrt(square)).where(F.col("length") < 2**31)
    return rows.withColumn("vector", F.col("vector").cast("array<long>"))


def _rotation(sample: np.ndarray) -> tuple[np.ndarray, int]:
    """Directions by falling share of the squared length, and how many of them carry ENERGY of it."""
    value, vector = np.linalg.eigh(sample.T @ sample)
    share = np.cumsum(value[::-1]) / max(value.sum(), 1e-300)
    return vector[:, ::-1], int(np.searchsorted(share, ENERGY)) + 1


def _products(q: np.ndarray, row: np.ndarray, x: np.ndarray, column: np.ndarray, largest: float) -> np.ndarray:
    """``q[row] * x[column]`` summed, in exact integers; doubles hold them exactly up to 2**53."""
    kind = np.float64 if largest < 2**53 else np.int64
    q, x, out = q.astype(kind), x.astype(kind), np.empty(len(row), np.int64)
    # A bounded number of gathered components at a time.
    for part in np.array_split(np.arange(len(row)), 1 + len(row) * q.shape[1] // (1 << 21)):
        out[part] = np.einsum("ij,ij->i", q[row[part]], x[column[part]])
    return out


def _search(entries: pd.DataFrame, queries: pd.DataFrame, k: int, turn: np.ndarray, summed: int) -> pd.DataFrame:
    """The ``k`` best entries of a block for each query, as far as they reach its score to beat."""
    out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
    if len(entries) and len(queries):
        entries = entries.sort_values("length", ascending=False, kind="stable")
        x, long = np.stack(entries["vector"].to_numpy()), entries["length"].to_numpy()
        ids = entries["vec_id"].to_numpy()
        turned = x @ turn
        rest = np.sqrt((turned[:, summed:] ** 2).sum(axis=1))
    for begin in range(0, len(queries) if len(entries) else 0, _TILE):
        part = queries.iloc[begin : begin + _TILE]
        own, q, size = part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy()), part["length"].to_numpy()
        # One below, so that ties are kept.
        beat = part["beat"].to_numpy().astype(float)
        q_turned = q @ turn
        q_rest = np.sqrt((q_turned[:, summed:] ** 2).sum(axis=1))
        best = [np.zeros(0, np.int64)] * 3
        for first in range(0, len(x), _TILE):
            tile = slice(first, first + _TILE)
            slack = 1 + 1e-9 * size * long[first]
            alive = np.flatnonzero(size * long[first] + slack >= beat)
            if not len(alive):
                break
            bound = q_turned[alive, :summed] @ turned[tile, :summed].T + q_rest[alive, None] * rest[tile]
            row, column = np.nonzero(bound + slack[alive, None] >= beat[alive, None])
            row = alive[row]
            other = own[row] != ids[tile][column]
            row, column = row[other], column[other]
            score = _products(q, row, x[tile], column, float(size.max() * long[first]))
            row, found, score = (np.concatenate(c) for c in zip(best, (row, ids[tile][column], score)))
            order = np.lexsort((found, -score, row))
            ranked = row[order]
            place = np.arange(len(order)) - np.searchsorted(ranked, ranked)
            full = order[place == k - 1]
            beat[row[full]] = np.maximum(beat[row[full]], score[full])
            best = [c[order[place < k]] for c in (row, found, score)]
        out.append(pd.DataFrame({"query_id": own[best[0]], "vec_id": best[1], "score": best[2]}))
    return pd.concat(out)


def _visits(longest: np.ndarray, first: int, last: int):
    """Each query once per block from ``first`` to before ``last`` whose longest vector may reach its score to beat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, beat = (batch.column(i).to_numpy() for i in (2, 3))
            for block in range(first, last):
                reach = size * longest[block] * (1 + 1e-9) + 1 >= beat
                if reach.any():
                    rows = batch.filter(pa.array(reach))
                    yield rows.append_column("block", pa.array(np.full(len(rows), block, np.int32)))

    return run


def largest_products(embeddings: DataFrame, is_query: Column | str, workdir: str, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest products with other rows, for rows where ``is_query`` holds.

    Ties go to the smaller vec_id. ``is_query`` is a condition on ``vec_id``.
    """
    spark = embeddings.sparkSession
    rows = integer_vectors(embeddings, scale)
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not width:
        width = 1
    fill = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", fill))
    # Equal lengths are spread by a hash, so blocks stay even.
    blocks = rows.repartitionByRange(n // BLOCK_ROWS + 1, F.desc("length"), F.xxhash64("vec_id"))
    blocks = materialize(blocks.withColumn("block", F.spark_partition_id()), f"{workdir}/blocks")
    longest = np.zeros(1)
    for r in blocks.groupBy("block").agg(F.max("length").alias("length")).collect():
        longest = np.pad(longest, (0, max(0, r["block"] + 1 - len(longest))), constant_values=-1.0)
        longest[r["block"]] = r["length"]
    sample = blocks.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_003)) < 1_000_003 * min(1.0, SAMPLE_ROWS / max(n, 1)))
    sample = matrix(sample.select("vector").toArrow()["vector"].combine_chunks()).astype(float)
    turn, summed = _rotation(sample if len(sample) else np.zeros((1, width)))
    asked = blocks.where(is_query).groupBy("vec_id").agg(F.min(F.struct("vector", "length")).alias("q"))
    asked = asked.select("vec_id", "q.vector", "q.length")
    groups = asked.count() // BLOCK_ROWS + 1

    def search(queries: DataFrame, first: int, last: int) -> DataFrame:
        kinds = "vec_id long, vector array<long>, length double, beat long, block int"
        visits = queries.mapInArrow(_visits(longest, first, last), kinds)
        visits = visits.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
        here = blocks.where(F.col("block").between(first, last - 1))
        here = here.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        both = here.groupBy("block", "part").cogroup(visits.groupBy("block", "part"))
        return both.applyInPandas(lambda entries, queries: _search(entries, queries, k, turn, summed), _FOUND)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    lowest = F.lit(-(2**62)).cast("long")
    start = materialize(search(asked.withColumn("beat", lowest), 0, 1), f"{workdir}/first")
    if len(longest) > 1:
        reached = start.groupBy(F.col("query_id").alias("vec_id")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
        asked = asked.join(reached, "vec_id", "left")
        asked = asked.withColumn("beat", F.when(F.col("n") == k, F.col("least")).otherwise(lowest)).drop("n", "least")
        start = start.union(search(asked, 1, len(longest)))
    ranked = start.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
