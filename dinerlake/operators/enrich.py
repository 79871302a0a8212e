"""Enrichment: placeholder attributes, status tables and the provider's response log.

The provider log is reduced per business id with a two-level aggregation:
rows are first grouped by (slug, response_id), which removes logged copies and
spreads a hot slug over many tasks, then by slug, which is combined map-side.
The latest response is picked with ``max_by`` over a (requested_at,
response_id) ordering key, a decomposable aggregate, so no window sorts whole
slug groups.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerlake.context import RunContext
from dinerlake.functions.rates import percent
from dinerlake.operators.feeds import utc_date

ENRICHED_COLUMNS = [
    "restaurant_id",
    "yelp_rating",
    "yelp_review_count",
    "is_closed",
    "last_enriched_at",
    "enrichment_source",
    "created_at",
]

STATUS_COLUMNS = [
    "restaurant_id",
    "status",
    "attempts",
    "last_enriched_at",
    "error_message",
    "created_at",
    "updated_at",
]

RESPONSE_FIELDS = [
    "response_id",
    "attempt",
    "status",
    "requested_at",
    "responded_at",
    "rating",
    "review_count",
    "is_closed",
    "error_message",
]


def id_prefix_hash(id_col: str = "restaurant_id") -> Column:
    """Sum of the character codes of the id's first four characters."""
    c = F.col(id_col).cast("string")
    return sum((F.ascii(F.substring(c, i, 1)) for i in range(1, 5)), F.lit(0))


def placeholder_attributes(df: DataFrame, ctx: RunContext, id_col: str = "restaurant_id") -> DataFrame:
    """Repeatable placeholder rating, review count and closed flag from the id.

    With ``h`` the id-prefix hash: rating ``3 + (h mod 200)/100`` rounded half up
    to one decimal in exact arithmetic, review count ``10 + h mod 490``,
    closed when ``h mod 20 = 0``. A projection: no shuffle.
    """
    h = id_prefix_hash(id_col)
    hundredths = h % 200
    tenths = F.lit(30) + F.call_function("div", hundredths + F.lit(5), F.lit(10))
    rating = (tenths.cast("decimal(3,0)") * F.lit(Decimal("0.1"))).cast("decimal(2,1)")
    ts = F.lit(ctx.run_ts).cast("timestamp")
    return df.select(
        F.col(id_col).alias("restaurant_id"),
        rating.alias("yelp_rating"),
        (F.lit(10) + h % 490).cast("int").alias("yelp_review_count"),
        ((h % 20) == 0).alias("is_closed"),
        ts.alias("last_enriched_at"),
        F.lit("mock").alias("enrichment_source"),
        ts.alias("created_at"),
    )


def enrichment_status(golden: DataFrame, ctx: RunContext) -> DataFrame:
    """One status row per entity: success on the first attempt, no error."""
    ts = F.lit(ctx.run_ts).cast("timestamp")
    return golden.select(
        "restaurant_id",
        F.lit("success").alias("status"),
        F.lit(1).alias("attempts"),
        ts.alias("last_enriched_at"),
        F.lit(None).cast("string").alias("error_message"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )


def _latest_key() -> Column:
    return F.struct("requested_at", "response_id")


def _response_struct() -> Column:
    return F.struct(*RESPONSE_FIELDS)


def distinct_responses(responses: DataFrame, key: str) -> DataFrame:
    """One row per (key, response_id); logged copies of a response are identical."""
    return responses.groupBy(key, "response_id").agg(
        *[F.first(c).alias(c) for c in RESPONSE_FIELDS if c != "response_id"]
    )


def latest_per_key(responses: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the latest response (greatest requested_at, then response_id),
    the count of distinct responses and the last success time."""
    distinct = distinct_responses(responses, key)
    return distinct.groupBy(key).agg(
        F.max_by(_response_struct(), _latest_key()).alias("latest"),
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(F.col("status") == "success", F.col("responded_at"))).alias("last_success_at"),
        F.max_by(
            F.when(F.col("status") == "success", _response_struct()),
            F.when(F.col("status") == "success", F.struct("responded_at", "response_id")),
        ).alias("latest_success"),
    )


def provider_latest_response(responses: DataFrame) -> DataFrame:
    """The latest response per non-NULL business id with the number of attempts."""
    agg = latest_per_key(responses.where(F.col("biz_slug").isNotNull()), "biz_slug")
    return agg.select(
        "biz_slug",
        *[F.col("latest")[c].alias(c) for c in RESPONSE_FIELDS],
        F.col("attempts").cast("long").alias("attempts"),
        "last_success_at",
    )


def entity_slugs(keyed: DataFrame) -> DataFrame:
    """Distinct (restaurant_id, slug) pairs: the business ids of each entity's records.

    ``keyed`` holds clean records with their ``restaurant_id`` (the crosswalk's
    id, derived from the same columns), so no join on record ids is needed.
    """
    return (
        keyed.where(F.col("yelp_business_id").isNotNull())
        .select("restaurant_id", F.col("yelp_business_id").alias("biz_slug"))
        .distinct()
    )


def entity_responses(keyed: DataFrame, responses: DataFrame) -> DataFrame:
    """Provider responses reduced per entity: latest, attempts, last success and
    latest success. A response belongs to every entity having its slug.

    Responses are reduced to one row per slug before the join, so its cost
    follows the number of slugs, not of requests.
    """
    per_slug = latest_per_key(responses.where(F.col("biz_slug").isNotNull()), "biz_slug")
    return (
        entity_slugs(keyed)
        .join(per_slug, "biz_slug")
        .groupBy("restaurant_id")
        .agg(
            F.max_by("latest", F.struct("latest.requested_at", "latest.response_id")).alias("latest"),
            F.sum("attempts").alias("attempts"),
            F.max("last_success_at").alias("last_success_at"),
            F.max_by(
                "latest_success",
                F.when(
                    F.col("latest_success").isNotNull(),
                    F.struct("latest_success.responded_at", "latest_success.response_id"),
                ),
            ).alias("latest_success"),
        )
    )


def provider_enrichment_status(
    golden: DataFrame, keyed: DataFrame, responses: DataFrame, ctx: RunContext
) -> DataFrame:
    """Per golden entity: latest provider status, attempts, last success and error;
    'pending' with 0 attempts when never requested. ``keyed`` holds the clean
    records with their entity ids (see ``resolve.keyed_records``)."""
    per_entity = entity_responses(keyed, responses)
    ts = F.lit(ctx.run_ts).cast("timestamp")
    joined = golden.select("restaurant_id").join(per_entity, "restaurant_id", "left")
    return joined.select(
        "restaurant_id",
        F.coalesce(F.col("latest.status"), F.lit("pending")).alias("status"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
        F.col("last_success_at").alias("last_enriched_at"),
        F.col("latest.error_message").alias("error_message"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )


def provider_enriched(keyed: DataFrame, responses: DataFrame, ctx: RunContext) -> DataFrame:
    """Enriched rows from the latest successful provider response of each entity
    (greatest responded_at, then response_id); entities without one are absent."""
    per_entity = entity_responses(keyed, responses).where(F.col("latest_success").isNotNull())
    ts = F.lit(ctx.run_ts).cast("timestamp")
    return per_entity.select(
        "restaurant_id",
        F.col("latest_success.rating").cast("decimal(2,1)").alias("yelp_rating"),
        F.col("latest_success.review_count").cast("int").alias("yelp_review_count"),
        F.col("latest_success.is_closed").alias("is_closed"),
        F.col("latest_success.responded_at").alias("last_enriched_at"),
        F.lit("provider").alias("enrichment_source"),
        ts.alias("created_at"),
    )


def enrichment_backlog(status: DataFrame) -> DataFrame:
    """Entities whose status is not exactly 'success' (never-requested ones are 'pending')."""
    return status.where(~F.col("status").eqNullSafe(F.lit("success"))).select(
        "restaurant_id", "status", "attempts", "error_message"
    )


LATENCY_PERCENTS = (50, 95, 99)


def provider_response_latency(responses: DataFrame) -> DataFrame:
    """Requests, answered requests, response-time percentiles and timeout share per UTC request day.

    A percentile is the least response time of the day that at least that share of
    them does not exceed. Counts per whole second show which second holds it; only
    the response times within that second are then ranked, so no task ever sorts a day.
    """
    once = responses.groupBy("response_id").agg(
        F.min(F.struct("requested_at", "responded_at", "status")).alias("r")
    )
    micros = F.unix_micros("r.responded_at") - F.unix_micros("r.requested_at")
    once = once.select(utc_date(F.col("r.requested_at")).alias("request_date"), "r.status", micros.alias("micros"))
    once = once.withColumn("second", F.floor(F.col("micros") / 1_000_000))
    slots = once.groupBy("request_date", "second").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("micros").alias("answered"),
        F.count_if(F.col("status") == "timeout").alias("timeouts"),
    )
    day = Window.partitionBy("request_date")
    up_to = F.sum("answered").over(day.orderBy("second"))
    ranked = slots.select(
        "request_date", "second", "answered", up_to.alias("up_to"), F.sum("answered").over(day).alias("total")
    ).select("*", F.explode(F.array(*map(F.lit, LATENCY_PERCENTS))).alias("percent"))
    place = F.expr("(percent * total + 99) div 100 - (up_to - answered)")
    wanted = ranked.withColumn("place", place).where((F.col("place") > 0) & (F.col("place") <= F.col("answered")))
    wanted = wanted.select("request_date", "second", "percent", "place")
    times = (
        once.join(wanted, ["request_date", "second"], "left_semi")
        .groupBy("request_date", "second", "micros")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("up_to", F.sum("n").over(Window.partitionBy("request_date", "second").orderBy("micros")))
    )
    found = times.join(wanted, ["request_date", "second"]).where("place > up_to - n AND place <= up_to")
    percentiles = found.groupBy("request_date").agg(
        *[(F.max(F.when(F.col("percent") == p, F.col("micros"))) / 1e6).alias(f"p{p}_seconds") for p in LATENCY_PERCENTS]
    )
    days = slots.groupBy("request_date").agg(*[F.sum(c).alias(c) for c in ("requests", "answered", "timeouts")])
    return days.join(percentiles, "request_date", "left").select(
        "request_date",
        "requests",
        "answered",
        *[f"p{p}_seconds" for p in LATENCY_PERCENTS],
        percent(F.col("timeouts"), F.col("requests")).alias("timeout_rate"),
    )


KNOWN_FIELDS = ["response_id", "responded_at", "rating", "review_count", "is_closed"]


def rating_at_delivery(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Per record, the provider's latest successful answer that had come when it was delivered.

    ``records`` holds record_id, delivered_at and biz_slug. An as-of join without pairs:
    records and answers of a slug are put in order of time, and the last answer is carried
    on. This happens per day, and only each day's last answer is carried to later days, so
    a slug with many rows is spread over tasks.
    """
    answer = F.struct(*KNOWN_FIELDS)
    answers = responses.where("status = 'success' AND responded_at IS NOT NULL").select(
        F.lit(None).cast("long").alias("record_id"), F.col("responded_at").alias("at"), "biz_slug", answer.alias("answer")
    )
    asked = records.select("record_id", F.col("delivered_at").alias("at"), "biz_slug", F.lit(None).cast(answers.schema["answer"].dataType).alias("answer"))
    # A record without a slug matches nothing and need not be sorted.
    events = asked.where("biz_slug IS NOT NULL").unionByName(answers).withColumn("day", utc_date("at"))
    order = F.when(F.col("answer").isNotNull(), F.struct("at", "answer.response_id"))
    days = events.groupBy("biz_slug", "day").agg(F.max_by("answer", order).alias("last"))
    earlier = Window.partitionBy("biz_slug").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("biz_slug", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    # An answer at the very time of delivery counts.
    within = Window.partitionBy("biz_slug", "day").orderBy("at", F.col("answer").isNull(), "answer.response_id")
    known = events.withColumn("known", F.last("answer", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    known = known.where("answer IS NULL").join(days, ["biz_slug", "day"])
    known = known.select("record_id", "at", "biz_slug", F.coalesce("known", "carried").alias("answer"))
    found = known.unionByName(asked.where("biz_slug IS NULL"))
    return found.select(
        "record_id",
        F.col("at").alias("delivered_at"),
        "biz_slug",
        *[f"answer.{c}" for c in KNOWN_FIELDS[:-1]],
        F.coalesce("answer.is_closed", F.lit(False)).alias("is_closed"),
    )
