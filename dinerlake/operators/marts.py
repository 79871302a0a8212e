"""Gold layer: the restaurant dimension and entity-level reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlake.context import RunContext
from dinerlake.operators.resolve import confidence_score_col, entity_aggregates, explain_match_cols, match_key

DIMENSION_COLUMNS = [
    "restaurant_id",
    "name",
    "category_primary",
    "categories",
    "price_band",
    "address",
    "latitude",
    "longitude",
    "city",
    "province",
    "phone_e164",
    "website_domain",
    "yelp_url",
    "yelp_rating",
    "yelp_review_count",
    "is_closed",
    "has_phone",
    "has_geo",
    "has_website",
    "confidence_score",
    "source_count",
    "first_seen_at",
    "last_updated_at",
    "created_at",
]


def attach_enrichment(golden: DataFrame, enriched: DataFrame, key: str = "restaurant_id") -> DataFrame:
    """Left equi-join of entities with their enrichment row.

    Unmatched entities keep NULL rating and count and get ``is_closed = false``;
    a matched row's values are kept as they are, NULL included.
    Both sides grow with the data, so no broadcast is forced; Spark picks the
    join from size statistics and AQE re-plans at runtime. The enriched side
    must hold at most one row per key (every enriched table built here does,
    and the declared unique check on it says so), so no entity is repeated.
    """
    right = enriched.select(key, "yelp_rating", "yelp_review_count", F.struct("is_closed").alias("_match"))
    return golden.join(right, key, "left").withColumn(
        "is_closed", F.when(F.col("_match").isNull(), False).otherwise(F.col("_match.is_closed"))
    ).drop("_match")


def primary_category_col(col: str = "categories") -> Column:
    """First element of the sorted category list (1-based), NULL when empty."""
    return F.try_element_at(F.col(col), F.lit(1))


def primary_category(df: DataFrame, col: str = "categories", key: str = "restaurant_id") -> DataFrame:
    return df.select(key, primary_category_col(col).alias("category_primary"))


def presence_flags_cols() -> dict[str, Column]:
    return {
        "has_phone": F.col("canonical_phone_e164").isNotNull(),
        "has_geo": F.col("canonical_latitude").isNotNull() & F.col("canonical_longitude").isNotNull(),
        "has_website": F.col("canonical_website_domain").isNotNull(),
    }


def presence_flags(golden: DataFrame) -> DataFrame:
    return golden.select("restaurant_id", *[c.alias(n) for n, c in presence_flags_cols().items()])


def entity_dimension(
    golden: DataFrame,
    enriched: DataFrame,
    ctx: RunContext,
    city: str = "Toronto",
    province: str = "ON",
) -> DataFrame:
    """The 24-column restaurant dimension: canonical attributes, enrichment,
    primary category, presence flags and city constants. Price bounds are left out."""
    ts = F.lit(ctx.run_ts).cast("timestamp")
    joined = attach_enrichment(golden, enriched)
    flags = presence_flags_cols()
    return joined.select(
        "restaurant_id",
        F.col("canonical_name").alias("name"),
        primary_category_col().alias("category_primary"),
        "categories",
        "price_band",
        F.col("canonical_address").alias("address"),
        F.col("canonical_latitude").alias("latitude"),
        F.col("canonical_longitude").alias("longitude"),
        F.lit(city).alias("city"),
        F.lit(province).alias("province"),
        F.col("canonical_phone_e164").alias("phone_e164"),
        F.col("canonical_website_domain").alias("website_domain"),
        F.col("canonical_yelp_url").alias("yelp_url"),
        "yelp_rating",
        "yelp_review_count",
        "is_closed",
        flags["has_phone"].alias("has_phone"),
        flags["has_geo"].alias("has_geo"),
        flags["has_website"].alias("has_website"),
        "confidence_score",
        "source_count",
        "first_seen_at",
        ts.alias("last_updated_at"),
        ts.alias("created_at"),
    )


def category_entity_counts(golden: DataFrame) -> DataFrame:
    """Entities and their records per category element, text as written; the
    NULL element is its own row. Each list holds distinct elements, so an
    entity counts once per category."""
    return (
        golden.select(F.explode("categories").alias("category"), "source_count")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("entity_count"), F.sum("source_count").cast("long").alias("record_count"))
    )


def confidence_distribution(clean: DataFrame) -> DataFrame:
    """Entities and records by (confidence score, merge reason).

    All records of an entity share their merge reason, so it joins the match key as a
    grouping key and one aggregation gives both."""
    entities = entity_aggregates(match_key(clean).withColumns(explain_match_cols()), "match_key", "merge_reason")
    return (
        entities.groupBy(confidence_score_col().alias("confidence_score"), "merge_reason")
        .agg(F.count(F.lit(1)).alias("entity_count"), F.sum("source_count").cast("long").alias("record_count"))
    )
