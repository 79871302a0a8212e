"""Likely duplicate names by trigram similarity, found with an exact similarity join.

Trigrams follow the usual trigram-index convention: the name is lower-cased
and split into words of letters and digits; each word is padded with two
spaces in front and one behind, and every three-character window of the
padded word is a trigram. Similarity is |shared| / |union| of the two
distinct trigram sets.

Instead of comparing all name pairs, candidates come from prefix filtering:
with trigrams ordered rarest first, two sets with similarity >= t must share
one of the first ``n - ceil(t n) + 1`` trigrams of each. Only those prefix
trigrams are joined, and the length filter ``t <= n_a / n_b <= 1 / t`` drops
impossible pairs before the exact similarity is checked. The result is exact,
not sampled; its cost follows the number of pairs that share a rare trigram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlake.context import new_workspace
from dinerlake.sources.tables import materialize


def trigrams(name: Column) -> Column:
    """Distinct padded-word trigrams of a text, as an array."""
    words = F.filter(F.split(F.lower(name), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)),
    )
    return F.array_distinct(F.flatten(grams))


def similar_name_pairs(
    golden: DataFrame, threshold: float = 0.8, name_col: str = "canonical_name", workdir: str | None = None
) -> DataFrame:
    """Pairs of distinct entity names with trigram similarity >= ``threshold``.

    One row per unordered pair (name_a < name_b in binary order) with the
    similarity and the number of entities carrying each name; entities are
    found by joining the names back to the golden table. The default 0.8
    keeps spelling and spacing variants of one name (an accent, a no-break
    space, an added word) and leaves out names that merely share words.

    Names get numeric ids so the candidate joins shuffle numbers, not texts;
    the numbered name table is stored once (under ``workdir``, else a fresh
    folder in the shared folder) so the ids stay fixed for every join that
    reads it.
    """
    names = (
        golden.where(F.col(name_col).isNotNull())
        .groupBy(F.col(name_col).alias("name"))
        .agg(F.count(F.lit(1)).alias("entities"))
        .withColumn("grams", trigrams(F.col("name")))
        .withColumn("n", F.size("grams"))
        .where(F.col("n") > 0)
        .withColumn("id", F.monotonically_increasing_id())
    )
    workdir = workdir or new_workspace(golden.sparkSession, "fuzzy")
    names = materialize(names, f"{workdir}/names")
    exploded = names.select("id", "n", F.explode("grams").alias("gram"))
    freq = exploded.groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    ranked = (
        exploded.join(freq, "gram")
        .groupBy("id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("freq", "gram"))).alias("ordered"))
    )
    prefix_len = F.col("n") - F.ceil(F.lit(threshold) * F.col("n")).cast("int") + 1
    prefixes = ranked.select(
        "id", "n", F.explode(F.slice("ordered", F.lit(1), prefix_len)).alias("g")
    ).select("id", "n", F.col("g.gram").alias("gram"))
    a = prefixes.select(F.col("id").alias("id_a"), F.col("n").alias("n_a"), "gram")
    b = prefixes.select(F.col("id").alias("id_b"), F.col("n").alias("n_b"), "gram")
    candidates = (
        a.join(b, "gram")
        .where(
            (F.col("id_a") < F.col("id_b"))
            & (F.col("n_a") >= F.lit(threshold) * F.col("n_b"))
            & (F.col("n_b") >= F.lit(threshold) * F.col("n_a"))
        )
        .select("id_a", "id_b")
        .distinct()
    )
    left = names.select(F.col("id").alias("id_a"), F.col("name").alias("name_a"), F.col("grams").alias("g_a"),
                        F.col("entities").alias("entities_a"))
    right = names.select(F.col("id").alias("id_b"), F.col("name").alias("name_b"), F.col("grams").alias("g_b"),
                         F.col("entities").alias("entities_b"))
    scored = (
        candidates.join(left, "id_a")
        .join(right, "id_b")
        .withColumn(
            "similarity",
            F.size(F.array_intersect("g_a", "g_b")) / F.size(F.array_union("g_a", "g_b")),
        )
        .where(F.col("similarity") >= F.lit(threshold))
    )
    a_first = F.col("name_a") < F.col("name_b")
    return scored.select(
        F.when(a_first, F.col("name_a")).otherwise(F.col("name_b")).alias("name_a"),
        F.when(a_first, F.col("name_b")).otherwise(F.col("name_a")).alias("name_b"),
        F.col("similarity").cast("double").alias("similarity"),
        F.when(a_first, F.col("entities_a")).otherwise(F.col("entities_b")).alias("entities_a"),
        F.when(a_first, F.col("entities_b")).otherwise(F.col("entities_a")).alias("entities_b"),
    )
