"""Delivery-level operators on the raw feed: manifest checks, redelivery
removal, exact copies and approximate entity counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlake.sources.tables import LISTING_COLUMNS

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def feed_manifest_validation(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each delivered file against the manifest's declared row count.

    Both sides are reduced to one row per file (partial aggregation) before a
    full outer join on the exact file name. Status: 'ok', 'count_mismatch',
    'not_in_manifest' (rows, no manifest entry) or 'missing_file' (manifest
    entry, no rows).
    """
    loaded = feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded_rows"))
    declared = manifest.groupBy("source_file").agg(F.sum("declared_rows").cast("long").alias("declared_rows"))
    joined = declared.join(loaded.withColumn("_in_feed", F.lit(True)), "source_file", "full_outer")
    in_manifest = F.col("declared_rows").isNotNull()
    in_feed = F.col("_in_feed").isNotNull()
    return joined.select(
        "source_file",
        "declared_rows",
        F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("long").alias("loaded_rows"),
        F.when(in_manifest & in_feed & (F.col("declared_rows") == F.col("loaded_rows")), F.lit("ok"))
        .when(in_manifest & in_feed, F.lit("count_mismatch"))
        .when(in_feed, F.lit("not_in_manifest"))
        .otherwise(F.lit("missing_file"))
        .alias("status"),
    )


def quarantine_split(feed: DataFrame, validation: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) feed rows by their file's manifest status.

    The bad-file list is small relative to the feed (one row per file) but is
    still joined, not broadcast by force; Spark broadcasts it when its
    measured size allows.
    """
    bad = validation.where(F.col("status") != "ok").select("source_file", "status")
    quarantined = feed.join(bad, "source_file", "left_semi")
    accepted = feed.join(bad, "source_file", "left_anti")
    return accepted, quarantined


def feed_redelivery_dedup(feed: DataFrame) -> DataFrame:
    """One row per record_id, from its earliest delivery (ties: smallest file name).

    ``min_by`` over a (delivered_at, source_file) ordering key is a
    decomposable aggregate: each task keeps one candidate row per record, so a
    record sent many times never gathers all its copies in one place.
    """
    cols = [c for c in feed.columns if c != "record_id"]
    picked = feed.groupBy("record_id").agg(
        F.min_by(F.struct(*cols), F.struct("delivered_at", "source_file")).alias("row")
    )
    return picked.select("record_id", *[F.col("row")[c].alias(c) for c in cols])


def exact_duplicate_listings(feed: DataFrame) -> DataFrame:
    """Groups of rows equal in all nine listing fields (NULL equals NULL).

    Grouping treats NULLs as equal and compares decimals by value. Distinct
    record ids are counted with a two-level aggregation, never by collecting
    a group's ids.
    """
    per_record = feed.groupBy(*LISTING_COLUMNS, "record_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_record.groupBy(*LISTING_COLUMNS)
        .agg(F.sum("_rows").cast("long").alias("row_count"), F.count(F.lit(1)).alias("record_count"))
        .where(F.col("row_count") >= 2)
    )


def approx_distinct(col: str, lg_config_k: int = 16) -> Column:
    """Estimated distinct count of ``col`` from a DataSketches HLL sketch.

    Sketches are merged map-side, so no group's values are ever gathered.
    Small groups stay in the sketch's exact coupon list, and large ones use
    2^lg_config_k registers (relative standard error about 0.4% at 16).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k)).cast("double")


def approx_monthly_entities(keyed: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct match keys per UTC delivery month, estimated."""
    month = F.trunc(utc_date("delivered_at"), "month")
    return keyed.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        approx_distinct("match_key", lg_config_k).alias("entities_estimate"),
    )


def approx_fsa_entities(keyed: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct entities per forward sortation area (NULL area as one row), estimated."""
    return keyed.groupBy("fsa").agg(
        F.count(F.lit(1)).alias("record_count"),
        approx_distinct("restaurant_id", lg_config_k).alias("entities_estimate"),
    )


def approx_dedup_rate(keyed: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """The dedup rate from an estimated distinct count of match keys."""
    agg = keyed.agg(
        F.count(F.lit(1)).alias("raw_count"),
        approx_distinct("match_key", lg_config_k).alias("entities_estimate"),
    )
    return agg.select(
        "raw_count",
        "entities_estimate",
        F.when(
            F.col("raw_count") > 0,
            F.lit(100.0) * (F.lit(1.0) - F.col("entities_estimate") / F.col("raw_count")),
        )
        .otherwise(F.lit(0.0))
        .alias("dedup_rate_estimate"),
    )


def sender_coverage(keyed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per sender: its listing rows, and the entities it supplies, supplies alone and supplied first.

    Files missing from the manifest form one sender with a NULL name. Rows are
    counted per entity and file before any join, which reduces a chain's many rows.
    """
    per_file = keyed.groupBy("match_key", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("delivered_at").alias("at")
    )
    per_sender = (
        per_file.join(manifest.select("source_file", "sender"), "source_file", "left")
        .groupBy("match_key", "sender")
        .agg(F.sum("n").alias("n"), F.min(F.struct("at", "source_file")).alias("first"))
    )
    per_entity = per_sender.groupBy("match_key").agg(
        F.min_by("sender", "first").alias("sender"), F.count(F.lit(1)).alias("senders")
    )
    none = F.lit(0).cast("long")
    supplied = per_sender.groupBy("sender").agg(F.sum("n").alias("listing_rows"), F.count(F.lit(1)).alias("entities"))
    led = per_entity.groupBy("sender").agg(
        F.count_if(F.col("senders") == 1).alias("exclusive_entities"), F.count(F.lit(1)).alias("first_entities")
    )
    declared = manifest.select("sender").where(F.col("sender").isNotNull()).distinct()
    counts = ["listing_rows", "entities", "exclusive_entities", "first_entities"]
    parts = [
        part.select("sender", *[F.col(c) if c in part.columns else none.alias(c) for c in counts])
        for part in (declared, supplied, led)
    ]
    return parts[0].union(parts[1]).union(parts[2]).groupBy("sender").agg(*[F.sum(c).alias(c) for c in counts])
