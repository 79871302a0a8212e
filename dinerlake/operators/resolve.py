"""Entity resolution: match keys, deterministic entity ids and golden records.

Records merge when they share one match key (a valid phone, else a name and
address hash, else a name hash, else a row-id hash). The golden table is one
hash aggregation on that key: every survivorship rule is a decomposable
aggregate (max, min, count, distinct set), so Spark combines partial results
map-side and a hot key (a chain's shared phone) reaches the final stage as a
handful of partial rows rather than all of its records. The entity id is
hashed once per group, after the aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlake.context import RunContext
from dinerlake.functions.ids import uuid5
from dinerlake.functions.rates import percent

GOLDEN_COLUMNS = [
    "restaurant_id",
    "created_at",
    "updated_at",
    "canonical_name",
    "canonical_address",
    "canonical_phone_e164",
    "canonical_website_domain",
    "canonical_yelp_url",
    "canonical_latitude",
    "canonical_longitude",
    "categories",
    "price_band",
    "price_min",
    "price_max",
    "confidence_score",
    "source_count",
    "first_seen_at",
    "last_seen_at",
]

# Surviving attribute -> clean column it is the maximum of.
SURVIVOR_RULES = {
    "canonical_name": "name_clean",
    "canonical_address": "address_clean",
    "canonical_phone_e164": "phone_e164",
    "canonical_website_domain": "website_domain",
    "canonical_yelp_url": "yelp_business_id",
    "canonical_latitude": "latitude",
    "canonical_longitude": "longitude",
}

def match_tier_col() -> Column:
    return (
        F.when(F.col("phone_valid") & F.col("phone_e164").isNotNull(), F.lit(1))
        .when(F.col("name_clean").isNotNull() & F.col("address_clean").isNotNull(), F.lit(2))
        .when(F.col("name_clean").isNotNull(), F.lit(3))
        .otherwise(F.lit(4))
    )


def match_key_col() -> Column:
    """The dedup key: phone text, else MD5 hex of name|address, of name, of raw_id."""
    return (
        F.when(F.col("phone_valid") & F.col("phone_e164").isNotNull(), F.col("phone_e164"))
        .when(
            F.col("name_clean").isNotNull() & F.col("address_clean").isNotNull(),
            F.md5(F.concat(F.col("name_clean"), F.lit("|"), F.col("address_clean"))),
        )
        .when(F.col("name_clean").isNotNull(), F.md5(F.col("name_clean")))
        .otherwise(F.md5(F.col("raw_id").cast("string")))
    )


def match_key(clean: DataFrame) -> DataFrame:
    """Adds ``match_key`` and ``match_tier`` (1 to 4) to clean records."""
    return clean.withColumns({"match_key": match_key_col(), "match_tier": match_tier_col()})


def entity_id(df: DataFrame, key_col: str = "match_key", out: str = "restaurant_id") -> DataFrame:
    """Adds the UUIDv5 of the key in the nil namespace."""
    return df.withColumn(out, uuid5(F.col(key_col)))


def keyed_records(clean: DataFrame) -> DataFrame:
    """Clean records with ``match_key``, ``match_tier`` and ``restaurant_id``."""
    return entity_id(match_key(clean))


def _categories_agg(col: str = "category") -> list[Column]:
    return [
        F.array_sort(F.collect_set(F.col(col))).alias("_cats"),
        F.max(F.col(col).isNull()).alias("_has_null_cat"),
    ]


def _categories_col() -> Column:
    return F.when(
        F.col("_has_null_cat"),
        F.concat(F.col("_cats"), F.array(F.lit(None).cast("string"))),
    ).otherwise(F.col("_cats"))


def survive_attributes(records: DataFrame, key: str = "restaurant_id") -> DataFrame:
    """Per entity, each surviving attribute is its own maximum (NULLs ignored)."""
    return records.groupBy(key).agg(*[F.max(src).alias(dst) for dst, src in SURVIVOR_RULES.items()])


def collect_categories(records: DataFrame, key: str = "restaurant_id", col: str = "category") -> DataFrame:
    """Distinct categories sorted in binary order, one NULL element last if any
    record has none. The distinct set is combined map-side."""
    return (
        records.groupBy(key)
        .agg(*_categories_agg(col))
        .select(key, _categories_col().alias("categories"))
    )


def price_envelope(records: DataFrame, key: str = "restaurant_id") -> DataFrame:
    """Lowest minimum, highest maximum and greatest band label (as text)."""
    return records.groupBy(key).agg(
        F.max("price_band").alias("price_band"),
        F.min("price_min").alias("price_min"),
        F.max("price_max").alias("price_max"),
    )


def source_count(records: DataFrame, key: str = "restaurant_id") -> DataFrame:
    """Records merged into each entity, exact copies included."""
    return records.groupBy(key).agg(F.count(F.lit(1)).alias("source_count"))


def confidence_score_col() -> Column:
    """20 points each for name, address, phone, both coordinates, and domain or
    business id; presence only."""
    def pts(cond: Column) -> Column:
        return F.when(cond, F.lit(20)).otherwise(F.lit(0))

    return (
        pts(F.col("canonical_name").isNotNull())
        + pts(F.col("canonical_address").isNotNull())
        + pts(F.col("canonical_phone_e164").isNotNull())
        + pts(F.col("canonical_latitude").isNotNull() & F.col("canonical_longitude").isNotNull())
        + pts(F.col("canonical_website_domain").isNotNull() | F.col("canonical_yelp_url").isNotNull())
    ).cast("int")


def confidence_score(survivors: DataFrame, key: str = "restaurant_id") -> DataFrame:
    return survivors.select(key, confidence_score_col().alias("confidence_score"))


def entity_aggregates(records: DataFrame, *keys: str, more: Sequence[Column] = ()) -> DataFrame:
    """All per-entity aggregates of the golden table, and ``more``, in one aggregation on ``keys``, ``match_key`` if none is given."""
    return records.groupBy(*(keys or ["match_key"])).agg(
        *[F.max(src).alias(dst) for dst, src in SURVIVOR_RULES.items()],
        *_categories_agg(),
        F.max("price_band").alias("price_band"),
        F.min("price_min").alias("price_min"),
        F.max("price_max").alias("price_max"),
        F.count(F.lit(1)).alias("source_count"),
        *more,
    )


def golden_records(clean: DataFrame, ctx: RunContext) -> DataFrame:
    """One canonical row per entity (18 columns), from one aggregation.

    Grouping is on the match key; the id is derived once per group from it,
    which is the same as grouping on the id.
    """
    agg = entity_aggregates(match_key(clean))
    ts = F.lit(ctx.run_ts).cast("timestamp")
    return (
        agg.withColumns(
            {
                "restaurant_id": uuid5(F.col("match_key")),
                "categories": _categories_col(),
                "confidence_score": confidence_score_col(),
                "created_at": ts,
                "updated_at": ts,
                "first_seen_at": ts,
                "last_seen_at": ts,
            }
        )
        .select(*GOLDEN_COLUMNS)
    )


def explain_match_cols() -> dict[str, Column]:
    tier = match_tier_col()
    reason = F.when(tier == 1, F.lit("phone_exact")).when(tier == 2, F.lit("name_address_exact")).otherwise(
        F.lit("fallback_key")
    )
    score = (
        F.when(tier == 1, F.lit(Decimal("100.0")))
        .when(tier == 2, F.lit(Decimal("90.0")))
        .otherwise(F.lit(Decimal("50.0")))
        .cast("decimal(4,1)")
    )
    return {"merge_reason": reason, "similarity_score": score}


def explain_match(clean: DataFrame) -> DataFrame:
    """Merge reason and fixed similarity score of each record's match tier."""
    return clean.withColumns(explain_match_cols()).select("raw_id", "merge_reason", "similarity_score")


def record_crosswalk(clean: DataFrame, ctx: RunContext) -> DataFrame:
    """One row per clean record linking ``raw_id`` to its entity: a projection
    sharing the key and id functions of the golden table, so no join."""
    ts = F.lit(ctx.run_ts).cast("timestamp")
    return clean.select(
        "raw_id",
        uuid5(match_key_col()).alias("restaurant_id"),
        *[c.alias(n) for n, c in explain_match_cols().items()],
        ts.alias("merged_at"),
        ts.alias("created_at"),
    )


def entity_record_counts(clean: DataFrame) -> DataFrame:
    """Which distinct businesses the listings describe and how many records each has."""
    agg = match_key(clean).groupBy("match_key").agg(
        F.max("name_clean").alias("canonical_name"), F.count(F.lit(1)).alias("source_count")
    )
    return agg.select(uuid5(F.col("match_key")).alias("restaurant_id"), "canonical_name", "source_count")


def hot_match_keys(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` match keys holding the most records (ties by key, binary order).

    The per-key count is a partial aggregation; the top-n is taken by Spark's
    ``TakeOrderedAndProject``, which keeps only ``n`` rows per partition.
    """
    counts = match_key(clean).groupBy("match_key").agg(
        F.min("match_tier").alias("match_tier"), F.count(F.lit(1)).alias("record_count")
    )
    top = counts.orderBy(F.col("record_count").desc(), F.col("match_key").asc()).limit(n)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "match_key",
        F.col("match_tier").cast("int").alias("match_tier"),
        "record_count",
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.col("record_count").desc(), F.col("match_key").asc())


def entity_merge_audit(keyed: DataFrame) -> DataFrame:
    """Per entity: how many distinct names, addresses, phones and business ids
    were merged into it, to find entities that joined unrelated businesses
    (a shared central phone merges whole chains).

    Distinct counts are exact; Spark plans them as one expanded aggregation
    over (entity, value) pairs, pre-aggregated map-side, so a hot entity is
    spread over many tasks before its final count.
    """
    return keyed.groupBy("restaurant_id").agg(
        F.min("match_tier").cast("int").alias("match_tier"),
        F.count(F.lit(1)).alias("source_count"),
        F.countDistinct("name_clean").alias("distinct_names"),
        F.countDistinct("address_clean").alias("distinct_addresses"),
        F.countDistinct("phone_e164").alias("distinct_phones"),
        F.countDistinct("yelp_business_id").alias("distinct_business_ids"),
    )


MERGE_REASONS = ("phone_exact", "name_address_exact", "fallback_key")


def entity_match_accuracy(keyed: DataFrame) -> DataFrame:
    """Precision and recall of merging per merge reason, judged by listing-site business ids.

    Pairs are never formed: a group of n records holds n (n - 1) / 2 of them. Records
    without a business id are left out. Recall is over all pairs of one business.
    """
    business = F.split_part("yelp_business_id", F.lit("#"), F.lit(1))
    known = keyed.withColumns({"business": business, "merge_reason": explain_match_cols()["merge_reason"]})
    counts = (
        known.where(F.col("business") != "")
        .groupBy("restaurant_id", "merge_reason", "business")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = F.expr("n * (n - 1) div 2")
    merged = counts.groupBy("restaurant_id", "merge_reason").agg(F.sum(pairs).alias("correct"), F.sum("n").alias("n"))
    per_reason = (
        merged.select(F.explode(F.array("merge_reason", F.lit("all"))).alias("merge_reason"), pairs.alias("merged"), "correct")
        .groupBy("merge_reason")
        .agg(F.sum("merged").alias("merged"), F.sum("correct").alias("correct"))
    )
    same = counts.groupBy("business").agg(F.sum("n").alias("n")).agg(F.coalesce(F.sum(pairs), F.lit(0)).alias("true_pairs"))
    reasons = same.select(F.explode(F.array(*map(F.lit, (*MERGE_REASONS, "all")))).alias("merge_reason"), "true_pairs")
    out = reasons.join(per_reason, "merge_reason", "left").fillna(0, ["merged", "correct"])
    return out.select(
        "merge_reason",
        F.col("merged").alias("merged_pairs"),
        F.col("correct").alias("correct_pairs"),
        "true_pairs",
        percent(F.col("correct"), F.col("merged")).alias("precision_rate"),
        percent(F.col("correct"), F.col("true_pairs")).alias("recall_rate"),
    )
