"""Edge cases of the per-record rules, strict mode and the id functions."""

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dinerlake.operators.clean import with_clean_columns
from dinerlake.operators.enrich import entity_slugs, provider_enriched
from dinerlake.operators.resolve import keyed_records
from dinerlake.streaming.streams import PROVIDER_SCHEMA
from tests.fixture_rows import CTX, made_up_feed
from dinerlake.functions import text
from dinerlake.functions.ids import uuid5
from dinerlake.functions.rates import percent
from dinerlake.operators import clean as C
from dinerlake.operators import enrich as N
from dinerlake.operators import quality as Q
from dinerlake.operators import resolve as E
from tests.fixture_rows import BRONZE_SCHEMA, CTX, d


def one(spark, value, schema="c string"):
    return spark.createDataFrame([(value,)], schema)


@pytest.mark.parametrize(
    "price, lo, hi, band, kind",
    [
        ("$11–30", 11, 30, "$11-30", "range"),
        ("Under", None, None, None, "under"),
        ("Mid-range $11-30", None, None, None, "range"),
        ("$99999999999+", None, None, None, "plus"),
        ("Under $9.99", 0, 999, "Under $10", "under"),
        ("$60-31", 60, 31, "$60-31", "range"),
        ("$20-$45", None, None, None, "unparsed"),
        ("$61 +", None, None, None, "unparsed"),
        ("Above $61", None, None, None, "unparsed"),
        ("UNDER $15", 0, 15, "Under $10", "under"),
        ("$011-030", 11, 30, "$011-030", "range"),
        ("", None, None, None, "unparsed"),
        (None, None, None, None, "unparsed"),
    ],
)
def test_price_rules(spark, price, lo, hi, band, kind):
    df = one(spark, price).select(
        text.price_kind("c").alias("k"), *[c.alias(n) for n, c in zip(("lo", "hi"), text.price_bounds("c"))],
        text.price_band("c").alias("band"),
    )
    r = df.first()
    assert (r.k, r.lo, r.hi, r.band) == (kind, lo, hi, band)


@pytest.mark.parametrize(
    "phone, e164",
    [("416-555-0101 x2", None), ("0000000000", "+10000000000"), ("24165550101", None),
     ("1 416 555 0101", "+14165550101"), ("", None), (None, None), ("555-0199", None)],
)
def test_phone_rules(spark, phone, e164):
    assert one(spark, phone).select(text.phone_e164(text.digits_only("c"))).first()[0] == e164


@pytest.mark.parametrize(
    "site, domain",
    [("https://", None), ("/menu", None), ("a.example/b\nc", "a.example"), ("HTTP://X.example/", "http:"),
     ("a.example?x=1", "a.example?x=1"), ("https://WWW.A.example:8080/x", "www.a.example:8080")],
)
def test_website_rules(spark, site, domain):
    assert one(spark, site).select(text.website_domain("c")).first()[0] == domain


def test_business_id_and_url_validity(spark):
    df = spark.createDataFrame(
        [("https://www.YELP.ca/biz/a-b?x",), ("https://x.example/biz/",), ("/biz/q#h/r",), (None,)], "c string"
    ).select(text.business_id("c").alias("b"), text.listing_url_valid("c").alias("v"))
    assert [(r.b, r.v) for r in df.collect()] == [("a-b", True), (None, False), ("q#h", False), (None, False)]


def test_postal_and_fsa_have_no_word_boundaries(spark):
    df = spark.createDataFrame([("XM5V3A8Y",), ("unit b2c",), ("no code",), (None,)], "c string").select(
        text.postal_code("c").alias("p"), text.fsa("c").alias("f")
    )
    assert [(r.p, r.f) for r in df.collect()] == [("M5V 3A8", "M5V"), (None, "B2C"), (None, None), (None, None)]


def test_name_whitespace_and_idempotence(spark):
    names = ["  A\tB\u000bC  ", "Café Bar", "", "   ", None]
    df = spark.createDataFrame([(n,) for n in names], "c string").select(text.clean_name("c").alias("n"))
    once = [r.n for r in df.collect()]
    assert once == ["a b c", "café bar", "", "", None]
    twice = spark.createDataFrame([(n,) for n in once], "c string").select(text.clean_name("c")).collect()
    assert [r[0] for r in twice] == once


def test_coordinates(spark):
    rows = [(d("44.000000004"), d("-79.5")), (d("123.4"), d("-79.5")), (d("43.5"), d("-1234.5")), (d("43"), d("-80"))]
    df = spark.createDataFrame(rows, "lat decimal(38,18), lon decimal(38,18)").select(
        text.stored_latitude("lat").alias("la"), text.stored_longitude("lon").alias("lo"),
        text.geo_valid("lat", "lon").alias("v"),
    )
    got = [(r.la, r.lo, r.v) for r in df.collect()]
    assert got == [
        (Decimal("44.00000000"), Decimal("-79.50000000"), False),
        (None, Decimal("-79.50000000"), False),
        (Decimal("43.50000000"), None, False),
        (Decimal("43.00000000"), Decimal("-80.00000000"), True),
    ]


def test_strict_cleaning_names_the_bad_value(spark):
    base = [None] * 9
    rows = [("r1", *base[:4], "$11–30", *base[5:]), ("r2", *base[:4], "Under", *base[5:])]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    with pytest.raises(C.StrictCleaningError, match="Under"):
        C.clean_listings(df, CTX, strict=True)
    ok = spark.createDataFrame([rows[0]], BRONZE_SCHEMA)
    assert C.clean_listings(ok, CTX, strict=True).first().price_min == 11
    wide = spark.createDataFrame([("r3", *base[:7], d("123.4"), d("-79"))], BRONZE_SCHEMA)
    with pytest.raises(C.StrictCleaningError, match="latitude"):
        C.clean_listings(wide, CTX, strict=True)


def test_empty_name_with_address_uses_the_pair_key(spark):
    row = ("r1", None, "9 Elm St", "", None, None, None, None, None, None)
    clean = C.clean_listings(spark.createDataFrame([row], BRONZE_SCHEMA), CTX)
    xw = E.record_crosswalk(clean, CTX).first()
    assert (xw.merge_reason, xw.restaurant_id) == ("name_address_exact", "32e4f974-b3eb-562c-b025-938974f66207")


def test_uuid5_hashes_its_key_once(spark):
    plan = spark.range(1).select(uuid5(F.col("id").cast("string")).alias("u"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sha1(") == 1


def test_uuid5_matches_python(spark):
    keys = ["+14165550101", "", "ünïcode ✓", "a|b"] + [str(i) for i in range(200)]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k string").select("k", uuid5(F.col("k")).alias("u"))
    for r in df.collect():
        assert r.u == (None if r.k is None else str(uuid.uuid5(uuid.UUID(int=0), r.k)))


def test_rates_round_half_up(spark):
    df = spark.createDataFrame([(1, 32), (0, 0), (2, 3), (1, 8)], "n long, d long").select(percent(F.col("n"), F.col("d")).alias("p"))
    assert [r.p for r in df.collect()] == [Decimal("3.13"), Decimal("0.00"), Decimal("66.67"), Decimal("12.50")]


def test_status_rates_on_mixed_statuses(spark):
    status = spark.createDataFrame([(s,) for s in ["success", "success", "failed", "pending", "skipped"]], "status string")
    c = Q.status_counts(status).first()
    assert (c.total, c.success_count, c.failed_count, c.pending_count) == (5, 2, 1, 1)
    r = Q.enrichment_rates(status).first()
    assert (r.enrichment_success_rate, r.enrichment_failed_rate, r.enrichment_pending_count) == (Decimal("40.00"), Decimal("20.00"), 1)


def test_unique_and_not_null_checks(spark):
    df = spark.createDataFrame([(v,) for v in ["a", "a", "a", "b", None, None]], "v string")
    assert [(r.value, r.occurrences) for r in Q.check_unique(df, "v").collect()] == [("a", 3)]
    assert Q.check_not_null(df, "v").count() == 2
    assert Q.check_not_null(spark.createDataFrame([("",)], "v string"), "v").count() == 0


def test_categories_sorted_with_null_last(spark):
    rows = [("e1", "Pizza"), ("e1", " Pizza"), ("e1", None), ("e1", "Pizza"), ("e2", None), ("e3", "b, a")]
    df = spark.createDataFrame(rows, "restaurant_id string, category string")
    got = {r.restaurant_id: r.categories for r in E.collect_categories(df).collect()}
    assert got == {"e1": [" Pizza", "Pizza", None], "e2": [None], "e3": ["b, a"]}


def test_provider_latest_response_counts_copies_once(spark):
    rows = [
        (1, "s", 1, "2024-01-01 00:00:00", "2024-01-01 00:01:00", "failed", None, None, None, "boom"),
        (1, "s", 1, "2024-01-01 00:00:00", "2024-01-01 00:01:00", "failed", None, None, None, "boom"),
        (2, "s", 2, "2024-01-02 00:00:00", "2024-01-02 00:01:00", "success", "4.5", 10, False, None),
        (3, "s", 3, "2024-01-02 00:00:00", None, "pending", None, None, None, None),
        (4, None, 1, "2024-01-02 00:00:00", None, "pending", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "response_id long, biz_slug string, attempt int, requested_at string, responded_at string, "
                                     "status string, rating string, review_count int, is_closed boolean, error_message string").select(
        "response_id", "biz_slug", "attempt", F.col("requested_at").cast("timestamp").alias("requested_at"),
        F.col("responded_at").cast("timestamp").alias("responded_at"), "status",
        F.col("rating").cast("decimal(2,1)").alias("rating"), "review_count", "is_closed", "error_message")
    out = N.provider_latest_response(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.response_id, r.status, r.attempts, str(r.last_success_at)) == (3, "pending", 3, "2024-01-02 00:01:00")


def keyed_and_responses(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)  # plans are read whole
    keyed = keyed_records(with_clean_columns(made_up_feed(spark).withColumn("raw_id", F.col("record_id").cast("string")), CTX))
    return keyed, spark.createDataFrame([], PROVIDER_SCHEMA)


def test_entity_slugs_hash_each_key_once(spark):
    plan = entity_slugs(keyed_and_responses(spark)[0])._jdf.queryExecution().analyzed().toString()
    assert plan.count("sha1(") == 1

def test_provider_attributes_hash_each_key_once(spark):
    plan = provider_enriched(*keyed_and_responses(spark), CTX)._jdf.queryExecution().analyzed().toString()
    assert plan.count("sha1(") == 1
