"""Patterns in the delivered data: values that occur together, and days on which quality changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.functions.rates import percent
from dinerlake.operators.feeds import utc_date
from dinerlake.operators.quality import defect_conditions
from dinerlake.sources.tables import materialize

WATCHED_DEFECTS = ("missing_phone", "missing_geo", "invalid_geo", "price_parse_failed")
# What a cut costs, in units of the logarithm of the number of days.
CUT_COST = 3.0


def common_attribute_sets(keyed: DataFrame, workdir: str, share: float = 0.01, least: int = 10) -> DataFrame:
    """(items, entities): sets of two or more categories, price bands and areas that many entities hold in full.

    A set is listed if ``share`` of all entities hold it, and at least ``least``. Spark's
    parallel frequent-pattern growth mines each item's conditional tree in its own group.
    """
    categories = F.transform(F.split("category", ","), lambda c: F.lower(F.regexp_replace(c, r"^[ \t-\r]+|[ \t-\r]+$", "")))
    items = F.concat(
        F.transform(F.filter(F.coalesce(categories, F.array()), lambda c: c != ""), lambda c: F.concat(F.lit("category="), c)),
        F.array_compact(F.array(F.concat(F.lit("price_band="), "price_band"), F.concat(F.lit("fsa="), "fsa"))),
    )
    held = keyed.select("match_key", F.explode_outer(items).alias("item")).groupBy("match_key")
    held = materialize(held.agg(F.array_sort(F.collect_set("item")).alias("items")), f"{workdir}/items")
    entities = held.count()
    needed = max(-(-entities * round(share * 1_000_000) // 1_000_000), least)
    if entities < needed:
        return held.select("items", F.lit(0).cast("long").alias("entities")).where("false")
    # Half a row less, so that rounding never asks for one more.
    found = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / entities).fit(held).freqItemsets
    return found.where(F.size("items") >= 2).select(F.array_sort("items").alias("items"), F.col("freq").alias("entities"))


def cheapest_cuts(rows: np.ndarray, defective: np.ndarray) -> list[int]:
    """Where to cut a series of days so that steady runs describe it best; ties go to fewer, then earlier cuts."""
    n, k = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (rows, defective))

    def cost(begin: np.ndarray, end: int) -> np.ndarray:
        total, bad = n[end] - n[begin], k[end] - k[begin]
        good = total - bad
        parts = [np.where(x > 0, x * np.log(np.maximum(x, 1) / total), 0.0) for x in (bad, good)]
        return -parts[0] - parts[1]

    step = CUT_COST * np.log(len(rows))
    best, cuts = np.zeros(len(rows) + 1), [[]]
    for end in range(1, len(rows) + 1):
        begin = np.arange(end)
        total = best[:end] + cost(begin, end) + step * (begin > 0)
        ties = np.flatnonzero(total <= total.min() + 1e-9)
        first = min(ties, key=lambda b: (len(cuts[b]) + (b > 0), cuts[b] + [b]))
        best[end] = total[first]
        cuts.append(cuts[first] + [int(first)] if first else [])
    return cuts[-1]


def _changes(series: pd.DataFrame) -> pd.DataFrame:
    """The runs on either side of each cut of one sender's series of one defect."""
    series = series.sort_values("day")
    rows, bad = series["rows"].to_numpy(), series["defective"].to_numpy()
    edges = [0, *cheapest_cuts(rows, bad), len(rows)]
    runs = [(int(rows[a:b].sum()), int(bad[a:b].sum())) for a, b in zip(edges, edges[1:])]
    found = [
        (series["sender"].iloc[0], series["defect"].iloc[0], series["day"].iloc[at], *before, *after)
        for at, before, after in zip(edges[1:-1], runs, runs[1:])
    ]
    return pd.DataFrame(found, columns=["sender", "defect", "changed_on", "n_before", "k_before", "n_after", "k_after"])


def sender_quality_changes(clean: DataFrame, manifest: DataFrame) -> DataFrame:
    """(sender, defect, changed_on, rate_before, rate_after): days on which a sender's defect rate changed.

    ``clean`` holds clean records with source_file and delivered_at. They are counted per
    sender and UTC day first, so a series has one row per day however much a sender
    delivers. Files missing from the manifest form one sender with a NULL name.
    """
    conditions = defect_conditions()
    counts = [F.count_if(conditions[d]).alias(d) for d in WATCHED_DEFECTS]
    per_file = clean.groupBy("source_file", utc_date("delivered_at").alias("day")).agg(F.count(F.lit(1)).alias("rows"), *counts)
    daily = per_file.join(manifest.select("source_file", "sender"), "source_file", "left")
    daily = daily.groupBy("sender", "day").agg(*[F.sum(c).alias(c) for c in ("rows", *WATCHED_DEFECTS)])
    series = daily.unpivot(["sender", "day", "rows"], list(WATCHED_DEFECTS), "defect", "defective")
    found = series.groupBy("sender", "defect").applyInPandas(
        _changes, "sender string, defect string, changed_on date, n_before long, k_before long, n_after long, k_after long"
    )
    rates = [percent(F.col(f"k_{side}"), F.col(f"n_{side}")).alias(f"rate_{side}") for side in ("before", "after")]
    return found.select("sender", "defect", "changed_on", *rates)
