"""Deleting repeated runs of lines, with a suffix array over line ids.

Texts are sequences of line ids. Only lines that occur more than once can lie in
a repeated run, so the others are dropped first and cut the sequences into
islands. Prefix doubling then ranks the suffixes: the rank of 2^(k+1) lines is the
place of its two halves' ranks in their sorted order over the cluster. A run
counts when it holds ``min_words`` words, so ranks are only needed up to the
number of lines that reach them. Suffixes that agree over that many lines form an
interval of the suffix array with this common prefix; its first occurrence stays
and the others are deleted. Overlapping runs add up to the longest repeated ones.

All work is done by Spark's own functions. The first occurrence of a line, by
document id and line number, is never deleted.

Defined results: blank lines belong to no run; null texts stay null; rows equal
in doc_id and text are treated alike; a null doc_id comes after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.llm.key_filter import split_by_keys
from dinerlake.sources.tables import materialize, scratch_folder

MIN_WORDS = 50


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _lines(docs: DataFrame) -> DataFrame:
    """(text_key, doc_id, place, line, id, words) per non-blank line; ``place`` counts those only."""
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), F.trim(x).alias("line_text")))
    found = docs.select(
        _text_key().alias("text_key"),
        "doc_id",
        F.posexplode(F.filter(numbered, lambda x: x["line_text"] != "")).alias("place", "found"),
    )
    return found.select(
        "text_key",
        "doc_id",
        "place",
        F.col("found.line").alias("line"),
        F.xxhash64("found.line_text").alias("id"),
        F.size(F.split("found.line_text", r"\s+")).alias("words"),
    )


def _islands(docs: DataFrame, min_words: int) -> DataFrame:
    """Repeated lines with their island and ``span``: the lines from there that reach ``min_words``, or null."""
    lines = _lines(docs)
    repeated = lines.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    own = Window.partitionBy("text_key").orderBy("place")
    lines = lines.distinct().join(repeated, "id", "left_semi")
    lines = lines.withColumn("island", F.col("place") - F.row_number().over(own))
    island = Window.partitionBy("text_key", "island").orderBy("place")
    before = F.sum("words").over(island.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    lines = lines.withColumn("before", before)
    reach = Window.partitionBy("text_key", "island").orderBy("before").rangeBetween(0, min_words - 1)
    span = F.when(F.sum("words").over(reach) >= min_words, F.count(F.lit(1)).over(reach))
    return lines.withColumn("span", span).drop("before", "words")


def _ranked(suffixes: DataFrame, half: int, workdir: str) -> DataFrame:
    """``suffixes`` with the rank of twice ``half`` lines from each place; null where the island ends before."""
    ahead = F.lead("rank", half).over(Window.partitionBy("text_key", "island").orderBy("place"))
    pairs = materialize(suffixes.withColumn("next", ahead), f"{workdir}/pairs")
    order = pairs.where("rank IS NOT NULL AND next IS NOT NULL").select("rank", "next").distinct().sort("rank", "next")
    # Ids rise along the sorted order, so they are ranks; they need not be dense.
    order = materialize(order.withColumn("joint", F.monotonically_increasing_id()), f"{workdir}/order")
    return pairs.join(order, ["rank", "next"], "left").drop("rank", "next").withColumnRenamed("joint", "rank")


def repeated_lines(docs: DataFrame, workdir: str, min_words: int = MIN_WORDS) -> DataFrame:
    """(text_key, gone): per text the sorted numbers of the lines that repeat an earlier run."""
    suffixes = materialize(_islands(docs, min_words), f"{workdir}/islands")
    longest = suffixes.agg(F.max("span")).first()[0]
    suffixes = suffixes.withColumn("rank", F.col("id")).drop("id")
    found, half = None, 1
    island = Window.partitionBy("text_key", "island").orderBy("place")
    while longest and half <= longest:
        # Two overlapping runs of ``half`` lines cover any span from half to twice as long.
        ends = F.coalesce(
            *[F.when(F.col("span") == n, F.lead("rank", n - half).over(island)) for n in range(half, 2 * half)]
        )
        runs = suffixes.withColumn("last", ends).where(F.col("span").between(half, 2 * half - 1))
        runs = runs.select("text_key", "doc_id", "island", "place", "span", "rank", "last")
        runs = materialize(runs, f"{workdir}/runs-{half}")
        found = runs if found is None else found.unionByName(runs)
        if 2 * half <= longest:
            suffixes = materialize(_ranked(suffixes, half, f"{workdir}/by-{half}"), f"{workdir}/ranks-{2 * half}")
        half *= 2
    if found is None:
        return suffixes.select("text_key", F.array("line").alias("gone")).limit(0)
    here = F.struct(F.col("doc_id").isNull().alias("last_id"), "doc_id", "text_key", "place")
    first = found.groupBy("span", "rank", "last").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = (
        found.join(first.where("n > 1"), ["span", "rank", "last"])
        .where(~here.eqNullSafe(F.col("first")))
        .select("text_key", "island", "place", (F.col("place") + F.col("span")).alias("until"))
    )
    covered = suffixes.join(copies, ["text_key", "island", "place"], "left").withColumn(
        "until", F.max("until").over(island.rowsBetween(Window.unboundedPreceding, 0))
    )
    return covered.where("until > place").groupBy("text_key").agg(F.array_sort(F.collect_list("line")).alias("gone"))


def delete_repeated_lines(docs: DataFrame, workdir: str, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the later copies of repeated line runs cut from ``text``, and ``lines_deleted``."""
    with scratch_folder(docs.sparkSession, workdir) as scratch:
        gone = materialize(repeated_lines(docs.select("doc_id", "text"), scratch, min_words), f"{workdir}/gone")
    # The row travels as one value, so its columns may have any names.
    rows = docs.select(_text_key().alias("text_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    touched, whole = split_by_keys(rows, gone, "text_key")
    lines = F.when(F.col("gone").isNotNull(), F.split("row.text", "\n"))
    rows = touched.join(gone, "text_key", "left").withColumn("lines", lines)
    rows = rows.withColumn("edges", F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.size("lines"))))
    # What lies between two deleted lines stays.
    kept = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("gone") + 1),
            lambda j: F.slice("lines", F.get("edges", j - 1) + 2, F.get("edges", j) - F.get("edges", j - 1) - 1),
        )
    )
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    deleted = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))
    others = [c for c in docs.columns if c != "lines_deleted"]
    cut = rows.select(
        *[text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in others], deleted.alias("lines_deleted")
    )
    return cut.union(whole.select(*[F.col(f"row.`{c}`") for c in others], F.lit(0).alias("lines_deleted")))
