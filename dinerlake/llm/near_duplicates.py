"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each text becomes its set of distinct five-word shingles. Texts with equal sets
collapse into one representative, so a group of copies of any size costs one
aggregation. Each representative's signature is read in several orders (the
trees of the forest). Every tree is sorted across the cluster, and the rows next
to each other that share a prefix are the candidates: where many texts are alike
the nearest neighbours share long prefixes, elsewhere ``MIN_DEPTH`` values are
enough, so the depth follows the crowding of each region. Sorting is by range,
which splits a crowded region over tasks. Two sketches drop hopeless candidates where
they are found, so pairs of one template that are not alike enough never leave the task;
the rest is confirmed on the full shingle sets.

Where more texts share a prefix than a row is compared with, as among documents
made from one template, the rows are sorted again by other orders and compared
with more neighbours, until a partner at the threshold is missed with a chance of
at most ``MISSED``. Rows of one component are not compared and take no places.

Defined results for unusual rows: null or empty texts have no shingles and are
linked with nothing; rows repeating a ``doc_id`` each keep their own row and set; rows
with a null ``doc_id`` take no part and keep a null component. Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.llm.key_filter import split_by_keys
from dinerlake.llm.shingles import minhash, shingle_sets
from dinerlake.llm.word_arrays import text_chunks
from dinerlake.operators.components import connected_components
from dinerlake.sources.tables import materialize, scratch_folder

TREES = 16
DEPTH = 8
FIRST_TREES = 4
MIN_DEPTH = 3
NEIGHBOURS = 64
BEST = 6
SKETCH = 128
# Bits that hold, for each text, whether an odd number of its shingles falls on them.
PARITY_BITS = 1024
# Chance of missing a partner at the threshold below which a text is not sorted again.
MISSED = 0.001


def _fixed_binary(rows: np.ndarray) -> pa.Array:
    """Each row of a contiguous array as one binary value."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))]
    )


def _rows_of(column: pa.Array, width: int) -> np.ndarray:
    """Binary values of one width as the rows of a byte array."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), width)


def _parities(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """PARITY_BITS bits per text that has shingles.

    Two texts differ in at most as many bits as there are shingles in only one of them.
    """
    sizes = np.diff(begins)
    sizes = sizes[sizes > 0]
    bit = (shingles >> np.uint64(20)).astype(np.int64) % PARITY_BITS
    counts = np.bincount(np.repeat(np.arange(len(sizes)), sizes) * PARITY_BITS + bit, minlength=len(sizes) * PARITY_BITS)
    return np.packbits((counts % 2).astype(np.uint8).reshape(len(sizes), PARITY_BITS), axis=1)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, key_a, key_b, signature, parity): the two keys identify the shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                shingles, begins = shingle_sets(data, offsets)
                sizes = np.diff(begins)
                full = sizes > 0
                keys = np.zeros((2, len(sizes)), np.uint64)
                sigs = np.zeros((len(sizes), TREES * DEPTH), ">u4")
                parity = np.zeros((len(sizes), PARITY_BITS // 8), np.uint8)
                if full.any():
                    at = begins[:-1][full]
                    keys[0, full] = np.add.reduceat(shingles, at)
                    keys[1, full] = np.bitwise_xor.reduceat(shingles * (shingles >> np.uint64(7) | np.uint64(1)), at)
                    sigs[full] = minhash(shingles, begins, TREES * DEPTH)
                    parity[full] = _parities(shingles, begins)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(row, len(sizes)).cast(pa.int64()),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(keys[0].view(np.int64)),
                        pa.array(keys[1].view(np.int64)),
                        _fixed_binary(sigs),
                        _fixed_binary(parity),
                    ],
                    names=["doc_id", "n_shingles", "key_a", "key_b", "signature", "parity"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, key_a long, key_b long, signature binary, parity binary"
    )


def _tree_rows(trees: int, order: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each representative once per tree, with that tree's part of its signature taken in ``order``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            sig = _rows_of(batch.column(2), TREES * DEPTH * 4)
            sketch = _fixed_binary(sig[:, 3::4][:, :: TREES * DEPTH // SKETCH].copy())
            values = sig.view(np.uint32)
            for tree in range(trees):
                yield pa.record_batch(
                    [
                        pa.array(np.full(n, tree, np.int32)),
                        _fixed_binary(np.ascontiguousarray(values[:, order[tree * DEPTH : (tree + 1) * DEPTH]])),
                        batch.column(0),
                        batch.column(1),
                        sketch,
                        batch.column(3),
                        batch.column(4),
                    ],
                    names=["tree", "prefix", "doc_id", "n_shingles", "sketch", "root", "parity"],
                )

    return run


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], bool]]:
    """Sorted rows as arrays, cut only where the tree or the first MIN_DEPTH values change; True with the last."""
    parts: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [
            batch.column(0).to_numpy(),
            _rows_of(batch.column(1), DEPTH * 4).view(np.uint32),
            batch.column(2).to_numpy(),
            batch.column(3).to_numpy(),
            _rows_of(batch.column(4), SKETCH),
            batch.column(5).to_numpy(),
            _rows_of(batch.column(6), PARITY_BITS // 8).view(np.uint64),
        ]
        last = (rows[0] == rows[0][-1]) & (rows[1][:, :MIN_DEPTH] == rows[1][-1, :MIN_DEPTH]).all(axis=1)
        cut = int(np.argmax(last))
        if cut:
            yield [np.concatenate(x) for x in zip(*parts, [x[:cut] for x in rows])], False
            parts = []
        elif parts and (parts[-1][0][-1] != rows[0][0] or (parts[-1][1][-1, :MIN_DEPTH] != rows[1][0, :MIN_DEPTH]).any()):
            yield [np.concatenate(x) for x in zip(*parts)], False
            parts = []
        parts.append([x[cut:] for x in rows])
    if parts:
        yield [np.concatenate(x) for x in zip(*parts)], True


def _walk(row: np.ndarray, root: np.ndarray, region: np.ndarray, step: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of ``row``, one after another the rows of other components in its region, going by ``step``."""
    n = len(root)
    new = np.flatnonzero((root[1:] != root[:-1]) | (region[1:] != region[:-1])) + 1
    edges = np.concatenate([[0], new, [n]])
    run = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    # The next row behind each run of one component, in the direction of the walk.
    behind = (edges[:-1] - 1 if step < 0 else edges[1:])[run]

    def within(row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = (at >= 0) & (at < n)
        row, at = row[inside], at[inside]
        inside = region[at] == region[row]
        return row[inside], at[inside]

    at = row
    while len(row):
        row, at = within(row, at + step)
        row, at = within(row, np.where(root[at] == root[row], behind[at], at))
        if len(row):
            yield row, at


def _miss(share: float, depth: np.ndarray | int) -> np.ndarray:
    """Log of the chance that two texts of this similarity differ within ``depth`` values."""
    return np.where(np.asarray(depth) > DEPTH, 0.0, np.log1p(-(min(share, 0.99) ** np.asarray(depth, float))))


def _neighbour_pairs(
    percent: int, best: int | None, reach: int, whole: bool
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of each row and the nearest ``reach`` rows of other components on either side in its tree.

    With ``best``, only that many per row, the most alike. Without, every pair that
    the sketch allows, and besides for each row that shares a prefix with further rows
    a row without ``dst``: ``lack`` is what this tree leaves open of the log-chance.
    ``whole`` says that no region is split over tasks.
    """
    # Five standard deviations below the agreement expected at the threshold.
    share = percent / 100
    least = share - 5 * (share * (1 - share) / SKETCH) ** 0.5

    def batch_of(src: np.ndarray, dst: np.ndarray | None, lack: np.ndarray | None = None) -> pa.RecordBatch:
        n = len(src)
        columns = [pa.array(src), pa.nulls(n, pa.int64()) if dst is None else pa.array(dst)]
        columns.append(pa.nulls(n, pa.float64()) if lack is None else pa.array(lack))
        return pa.record_batch(columns, names=["src", "dst", "lack"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = True
        for (tree, prefix, doc, size, sketch, root, parity), last in _regions(batches):
            n = len(doc)
            new = (tree[1:] != tree[:-1]) | (prefix[1:, :MIN_DEPTH] != prefix[:-1, :MIN_DEPTH]).any(axis=1)
            region = np.concatenate([[0], np.cumsum(new)])
            shared = np.zeros(n, int)

            def note(row: np.ndarray, other: np.ndarray | int) -> None:
                same = np.logical_and.accumulate(prefix[row] == prefix[other], axis=1).sum(axis=1)
                shared[row] = np.maximum(shared[row], same)

            # Rows beyond the ends of this part of the tree are not seen.
            if first and not whole:
                note(np.flatnonzero(region == 0), 0)
            if last and not whole:
                note(np.flatnonzero(region == region[-1]), n - 1)
            first = False
            found, held = [], 0
            for step in (-1, 1):
                # Going back from every row meets each pair of a region that is no larger than the reach.
                rows = np.arange(n) if step < 0 else np.flatnonzero(np.bincount(region)[region] > reach + 1)
                for gap, (row, at) in enumerate(_walk(rows, root, region, step)):
                    if gap == reach:
                        note(row, at)
                        break
                    near = 100 * np.minimum(size[at], size[row]) >= percent * np.maximum(size[at], size[row])
                    row, at = row[near], at[near]
                    # At the threshold this many shingles are in one set only, and no more bits differ than that.
                    apart = np.bitwise_count(parity[at] ^ parity[row]).sum(axis=1, dtype=np.int64)
                    near = (100 + percent) * apart <= (100 - percent) * (size[at] + size[row])
                    row, at = row[near], at[near]
                    alike = (sketch[at] == sketch[row]).mean(axis=1)
                    near = alike >= least
                    found.append((row[near], at[near], alike[near]))
                    held += int(near.sum())
                    if best is None and held > 1 << 18:
                        a, b = (doc[np.concatenate(x)] for x in list(zip(*found))[:2])
                        yield batch_of(np.minimum(a, b), np.maximum(a, b))
                        found, held = [], 0
            if held:
                row, at, alike = (np.concatenate(x) for x in zip(*found))
                if best is not None:
                    order = np.lexsort((-alike, row))
                    row, at = row[order], at[order]
                    top = np.arange(len(row)) - np.searchsorted(row, row) < best
                    row, at = row[top], at[top]
                a, b = doc[row], doc[at]
                yield batch_of(np.minimum(a, b), np.maximum(a, b))
            crowded = np.flatnonzero(shared >= MIN_DEPTH)
            if best is None and len(crowded):
                yield batch_of(doc[crowded], None, _miss(share, shared[crowded] + 1) - _miss(share, MIN_DEPTH))

    return run


def shingle_arrays(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles): the full set of each text as an array of 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                shingles, begins = shingle_sets(data, offsets)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(row, len(offsets) - 1).cast(pa.int64()),
                        pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(shingles.view(np.int64))),
                    ],
                    names=["doc_id", "shingles"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def _neighbours(
    classes: DataFrame, percent: int, trees: int, best: int | None, reach: int, order: np.ndarray, whole: bool
) -> DataFrame:
    """(src, dst, lack) of ``_neighbour_pairs`` over the forest of ``classes``."""
    forest = classes.select("rep", "n_shingles", "signature", "root", "parity").mapInArrow(
        _tree_rows(trees, order), "tree int, prefix binary, doc_id long, n_shingles long, sketch binary, root long, parity binary"
    )
    if whole:
        dealt = forest.repartition("tree", F.substring("prefix", 1, 4 * MIN_DEPTH))
    else:
        dealt = forest.repartitionByRange("tree", "prefix")
    return dealt.sortWithinPartitions("tree", "prefix").mapInArrow(
        _neighbour_pairs(percent, best, reach, whole), "src long, dst long, lack double"
    )


def _confirmed(docs: DataFrame, pairs: DataFrame, percent: int, workdir: str) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    wanted = materialize(pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct(), f"{workdir}/compared")
    possible, _ = split_by_keys(docs.select("doc_id", "text"), wanted, "doc_id")
    sets = materialize(shingle_arrays(possible.join(wanted, "doc_id", "left_semi")), f"{workdir}/sets")
    shared = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("a")), "src")
        .join(sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("b")), "dst")
        .where(100 * shared >= percent * (F.size("a") + F.size("b") - shared))
        .select("src", "dst")
    )


def _with_roots(classes: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``classes`` with the component of each representative, its own where nothing is linked to it."""
    if roots is None:
        return classes.withColumn("root", F.col("rep"))
    found = classes.join(roots.withColumnRenamed("node", "rep"), "rep", "left")
    return found.withColumn("root", F.coalesce("root", "rep"))


def near_duplicate_documents(docs: DataFrame, workdir: str, percent: int = 85) -> DataFrame:
    """Per document row: doc_id, n_shingles, component_id and kept.

    Documents are linked when their shingle sets have a Jaccard similarity of at
    least ``percent`` hundredths. ``component_id`` is the least ``doc_id``
    reachable over links; ``kept`` marks the row that stands for its component.
    """
    sigs = materialize(signatures(docs), f"{workdir}/signatures")
    usable = sigs.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    keys = ["n_shingles", "key_a", "key_b"]
    classes = usable.groupBy(*keys).agg(F.min(F.struct("doc_id", "signature", "parity")).alias("first"))
    classes = materialize(
        classes.select(*keys, F.col("first.doc_id").alias("rep"), "first.signature", "first.parity"), f"{workdir}/classes"
    )
    classes = classes.withColumn("chance", F.lit(0.0))
    roots, compared, current, step, reach = None, None, classes.withColumn("root", F.col("rep")), 0, NEIGHBOURS
    waiting = current
    while step < 3 or not waiting.isEmpty():
        step += 1
        here = f"{workdir}/pass-{step}"
        # The most alike neighbours join most of a large group; then every neighbour of another component is compared.
        trees, best = {1: (FIRST_TREES, 1), 2: (TREES, BEST)}.get(step, (TREES, None))
        order = np.random.default_rng(step).permutation(TREES * DEPTH)
        # So few rows that each can be compared with all others: one task may hold a region.
        whole = step > 3 and waiting.count() <= reach
        found = _neighbours(waiting, percent, trees, best, reach, order, whole)
        if best is None:
            found = materialize(found, f"{here}/neighbours")
        pairs = found.where("src < dst").select("src", "dst").distinct()
        if compared is not None:
            # A pair that failed once is not compared again.
            pairs = pairs.join(compared, ["src", "dst"], "left_anti")
        pairs = materialize(pairs, f"{here}/candidates")
        if not pairs.isEmpty():
            compared = pairs if compared is None else compared.union(pairs)
            with scratch_folder(docs.sparkSession, here) as scratch:
                links = materialize(_confirmed(docs, pairs, percent, scratch), f"{here}/links")
            if not links.isEmpty():
                if roots is not None:
                    links = links.union(roots.select("root", "node"))
                roots = connected_components(links, f"{here}/components")
        if best is None:
            # Rows in crowded regions are sorted by new orders and look further, until a partner is hardly missed.
            lacks = found.where("dst IS NULL").groupBy(F.col("src").alias("rep")).agg(F.sum("lack").alias("lack"))
            chance = F.col("chance") + F.lit(float(TREES * _miss(percent / 100, MIN_DEPTH))) + F.coalesce("lack", F.lit(0.0))
            waiting = waiting.drop("root").join(lacks, "rep", "left").withColumn("chance", chance).drop("lack")
            waiting = materialize(waiting.where(F.col("chance") > float(np.log(MISSED))), f"{here}/waiting")
            reach *= 16
        else:
            waiting = classes
        current, waiting = (_with_roots(x, roots) for x in (classes, waiting))
    component = current.select(*keys, F.col("root").alias("component"))
    out = sigs.join(component, keys, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
