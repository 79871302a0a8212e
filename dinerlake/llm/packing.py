"""Packing tokenized documents into sequences of a fixed number of tokens.

A document is its token ids and an end id; only documents longer than a sequence
are cut. Bins are filled by minimum bin slack: the longest piece left opens a
bin, and a subset-sum table over the lengths still available, kept as the bits of
one number, finds the fullest feasible rest. The plan works on the histogram of
lengths, which has at most one row per length at any size of the corpus, and a
combination is repeated as often as its lengths last. Spark counts the lengths,
numbers the pieces of each length and looks up their places.

Defined results: null and empty texts are one end id; rows repeating a doc_id or
without one are packed like any other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerlake.llm.bpe import PairEncoder, encoded_chunks
from dinerlake.sources.tables import materialize

CAPACITY = 4096
END_ID = 1
# Pieces of one length that one task numbers, on average.
ROWS_PER_GROUP = 1_000_000


def token_pieces(docs: DataFrame, encoder: PairEncoder, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document's pieces."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in encoded_chunks(shared.value, batch.column(1)):
                total = np.diff(found.begins) + 1
                ids = np.insert(found.ids, found.begins[1:], END_ID).astype("<u4")
                first = np.cumsum(total) - total
                pieces = -(-total // capacity)
                own = np.repeat(np.arange(len(total)), pieces)
                number = np.arange(len(own)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * capacity
                length = np.minimum(total[own] - start, capacity)
                begin = first[own] + start
                data = memoryview(ids).cast("B")
                sums = [crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(begin.tolist(), length.tolist())]
                out = [
                    batch.column(0).take(pa.array(row + own)),
                    pa.array(number.astype(np.int32)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(sums, pa.int64()),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    cuts = pa.array(np.append(begin, len(ids)).astype(np.int32))
                    out.append(pa.ListArray.from_arrays(cuts, pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.record_batch(out, names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def fullest(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """The available lengths, longest first, that fill ``room`` best, with how often each is used."""
    sums, steps, limit = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        if length > room:
            continue
        left, times = min(counts[length], room // length), 1
        while left > 0:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= (sums << (length * times)) & limit
            left, times = left - times, times * 2
        if sums >> room:
            break
    goal, used = sums.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> goal & 1:
            used[length] = used.get(length, 0) + times
            goal -= length * times
    return used


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows (length, first number, times per bin, first bin, offset) that place the pieces of each length."""
    left = dict(counts)
    taken = dict.fromkeys(counts, 0)
    lengths = sorted(counts, reverse=True)
    rows, bins = [], 0
    while lengths:
        longest = lengths[0]
        left[longest] -= 1
        used = fullest(left, [x for x in lengths if left[x]], capacity - longest)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        repeats = min(left[x] // n for x, n in used.items())
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            rows.append((length, taken[length], n, bins, offset))
            taken[length] += n * repeats
            left[length] -= n * repeats
            offset += n * length
        bins += repeats
        lengths = [x for x in lengths if left[x]]
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, workdir: str, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with doc_id, piece and length) with their sequence_id and offset."""
    pieces = materialize(pieces, f"{workdir}/pieces")
    groups = 1 + pieces.count() // ROWS_PER_GROUP * 8
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    split = pieces.withColumn("part", part)
    sizes = split.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    # One row per length and part: a table of counts, not of pieces.
    sizes = materialize(sizes.withColumn("before", before), f"{workdir}/counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(plan_bins(counts, capacity))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    numbered = split.withColumn("within", within).join(sizes.drop("n"), ["length", "part"])
    numbered = numbered.select(*pieces.columns, (F.col("before") + F.col("within")).alias("number"))
    names, at = pieces.columns, pieces.columns.index("length")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, times, bin_, offset = shared.value.T
        keys = length << 44 | first
        for batch in batches:
            own, number = batch.column(at).to_numpy(), batch.column(len(names)).to_numpy()
            row = np.searchsorted(keys, own << 44 | number, "right") - 1
            past = number - first[row]
            columns = [batch.column(i) for i in range(len(names))]
            columns.append(pa.array(bin_[row] + past // times[row]))
            columns.append(pa.array(offset[row] + past % times[row] * own))
            yield pa.record_batch(columns, names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, doc_ids, ids): the token ids of each sequence, from packed pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids")
    )
