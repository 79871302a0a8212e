"""Groups of spelling variants: words that differ by one letter, led by the common form.

Words and their counts come from whole texts. To find the words one edit away, a
frontier of states (word, position, node, edits) walks down a trie whose edges are a
distributed table, one level per join. A state without an edit follows the word's own
letters or spends its edit on any other edge; a state with an edit only follows. A
state that has used its edit and ends at a word has found a neighbour.

An edit in the second half of a word leaves its first half whole, so the walk starts at
the node of that half. Edits in the first half are found the same way in the trie of
reversed words. No walk starts near a root, where all words would meet.

Words longer than LONGEST letters would need as many levels. They are joined on the
words that arise by deleting one letter from each instead.

Defined results: null and empty texts hold no words; rows that repeat a doc_id each count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.llm.word_arrays import text_chunks
from dinerlake.sources.tables import materialize

LETTER_RUNS = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST = 6
LEAST_COUNT = 5
# A common form has at least this many times the occurrences of its variant.
DOMINANCE = 5
LONGEST = 40
# Marks the start of a reversed word; no letter of a word.
REVERSED = "<"
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of the runs of Latin letters in all texts, with A-Z taken as a-z."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for _, data, offsets in text_chunks(batch.column(0)):
                raw, cuts = data.tobytes().translate(_LOWER), offsets.tolist()
                for a, b in zip(cuts, cuts[1:]):
                    counts.update(LETTER_RUNS.findall(raw[a:b].decode()))
            yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _bit(letter: str) -> str:
    """SQL for one bit per letter; two letters may share a bit."""
    return f"shiftleft(1L, ascii({letter}) % 64)"


def trie_edges(spelled: DataFrame) -> DataFrame:
    """(level, node, child, ends, following): nodes are beginnings of words, ``ends`` marks whole words."""
    begun = spelled.select("word", F.explode(F.sequence(F.lit(SHORTEST // 2 + 1), F.length("word"))).alias("depth"))
    begun = begun.select(
        F.expr("left(word, depth)").alias("child"),
        F.expr("depth = length(word)").alias("ends"),
        F.expr(f"IF(depth = length(word), 0L, {_bit('substring(word, depth + 1, 1)')})").alias("next"),
    )
    edges = begun.groupBy("child").agg(F.max("ends").alias("ends"), F.expr("bit_or(next)").alias("following"))
    return edges.withColumns({"level": F.length("child") - 1, "node": F.expr("left(child, length(child) - 1)")})


# What a state may do on an edge: follow its letter, replace it, or let the neighbour have one more.
_MOVES = """filter(array(
    IF(same, struct(position + 1 AS position, edits), NULL),
    IF(edits = 0 AND NOT same AND letter != '', struct(position + 1 AS position, 1 AS edits), NULL),
    IF(edits = 0, struct(position AS position, 1 AS edits), NULL)), m -> m IS NOT NULL)"""


def _walk_trie(words: DataFrame, workdir: str) -> DataFrame:
    """(word, near), with repeats, of words one edit apart."""
    spelled = words.select("word").union(words.select(F.concat(F.lit(REVERSED), F.reverse("word"))))
    edges = materialize(trie_edges(spelled).repartitionByRange("level", "node"), f"{workdir}/edges")
    # Starts after the first half, and in reversed words after the mark and all that lies behind that half.
    half = F.expr(f"IF(startswith(word, '{REVERSED}'), length(word) - (length(word) - 1) div 2, length(word) div 2)")
    starts = spelled.withColumn("position", half.cast("int"))
    starts = starts.withColumns({"node": F.expr("left(word, position)"), "edits": F.lit(0)})
    starts = materialize(starts, f"{workdir}/starts")
    first, last = starts.agg(F.min("position"), F.max(F.length("word"))).first()
    found, frontier = [], starts.where("false")
    for level in range(first or 0, last or 0):
        here = frontier.union(starts.where(F.col("position") == level))
        # The word has one letter more than its neighbour: the position moves on, the node stays.
        dropped = here.where("edits = 0 AND position < length(word)")
        here = here.union(dropped.withColumns({"position": F.expr("position + 1"), "edits": F.lit(1)}))
        here = here.withColumn("letter", F.expr("substring(word, position + 1, 1)"))
        met = here.join(edges.where(F.col("level") == level).drop("level"), "node")
        met = met.withColumn("same", F.expr("letter = right(child, 1)"))
        moved = met.select("word", "child", "ends", "following", F.inline(F.expr(_MOVES)))
        over = "position = length(word)"
        useful = f"edits = 0 OR IF({over}, ends, following & {_bit('substring(word, position + 1, 1)')} != 0)"
        moved = materialize(moved.where(useful), f"{workdir}/level-{level}")
        # A whole word reached with the edit, or without it one letter before the end.
        reached = moved.where(f"ends AND IF(edits = 1, {over}, position = length(word) - 1)")
        found.append(reached.select("word", F.col("child").alias("near")))
        frontier = moved.where(f"edits = 0 OR NOT {over}").select("word", "position", F.col("child").alias("node"), "edits")
    pairs = reduce(DataFrame.union, found, spelled.select("word", F.col("word").alias("near")).where("false"))
    turned = F.col("word").startswith(REVERSED)
    return pairs.select(*[F.when(turned, F.reverse(F.substr(c, F.lit(2)))).otherwise(F.col(c)).alias(c) for c in ("word", "near")])


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of what lies before and behind each letter, and before and behind each place between letters."""

    def sums(word: str) -> np.ndarray:
        steps = accumulate(map(ord, word), lambda a, b: (a * 1_000_003 + b) % ((1 << 61) - 1), initial=7)
        return np.fromiter(steps, np.int64, len(word) + 1)

    for batch in batches:
        for key, word in zip(*(c.to_pylist() for c in batch.columns)):
            before, behind, n = sums(word), sums(word[::-1])[::-1], len(word)
            columns = [np.full(2 * n + 1, key), np.concatenate([before[:n], before]), np.concatenate([behind[1:], behind]), np.arange(2 * n + 1) < n]
            yield pa.record_batch([pa.array(c) for c in columns], names=["key", "before", "behind", "without"])


def _join_cuts(words: DataFrame) -> DataFrame:
    """(word, near), with repeats, of long words one edit apart: equal once a letter is taken from one or both."""
    keyed = words.select(F.xxhash64("word").alias("key"), "word")
    cuts = keyed.mapInArrow(_cuts, "key long, before long, behind long, without boolean")
    other = cuts.select(F.col("key").alias("other"), "before", "behind", F.col("without").alias("other_without"))
    pairs = cuts.join(other, ["before", "behind"]).where("key != other AND (without OR other_without)")
    pairs = pairs.select("key", "other").distinct().join(keyed, "key")
    return pairs.join(keyed.select(F.col("key").alias("other"), F.col("word").alias("near")), "other").select("word", "near")


def _roots(forms: DataFrame, workdir: str) -> DataFrame:
    """(word, root): forms followed to the last, doubling the stride each round."""
    found = materialize(forms.select("word", F.col("form").alias("root")), f"{workdir}/roots-0")
    for k in count(1):
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = found.join(further, "root", "left")
        found = materialize(step.select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), f"{workdir}/roots-{k}")
        if found.where("moved").isEmpty():
            return found.drop("moved")
        found = found.drop("moved")


def spelling_variants(docs: DataFrame, workdir: str) -> DataFrame:
    """Per word of SHORTEST letters and LEAST_COUNT occurrences: word, n, n_near, form, form_n, root.

    ``n_near`` counts the words one inserted, deleted or replaced letter away. ``form``
    is the most frequent of them (ties: the first in code-point order) if it occurs at
    least DOMINANCE times as often as the word; ``root`` is the last form of the chain.
    """
    words = word_counts(docs).where((F.length("word") >= SHORTEST) & (F.col("n") >= LEAST_COUNT))
    words = materialize(words, f"{workdir}/words")
    near = _walk_trie(words.where(F.length("word") <= LONGEST), workdir)
    long = words.where(F.length("word") >= LONGEST)
    if not long.isEmpty():
        near = near.union(_join_cuts(long))
    other = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (
        near.distinct()
        .join(other, "near")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best"))
    )
    formed = F.col("best.near_n") >= DOMINANCE * F.col("n")
    grouped = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("best.near")).alias("form"),
        F.when(formed, F.col("best.near_n")).alias("form_n"),
    )
    grouped = materialize(grouped, f"{workdir}/forms")
    roots = _roots(grouped.where("form IS NOT NULL"), workdir)
    return grouped.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
