"""The cleaning, matching, enrichment and KPI rules on a hand-worked fixture."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dinerlake.operators import clean as C
from dinerlake.operators import enrich as N
from dinerlake.operators import marts as D
from dinerlake.operators import quality as Q
from dinerlake.operators import resolve as E
from tests.fixture_rows import CTX, bronze


@pytest.fixture(scope="module")
def clean(spark):
    return C.clean_listings(bronze(spark), CTX).cache()


@pytest.fixture(scope="module")
def golden(spark, clean):
    return E.golden_records(clean, CTX).cache()


def by_id(df, key="raw_id"):
    return {r[key]: r for r in df.collect()}


EXPECTED_CLEAN = {
    # raw_id: name, postal, fsa, phone, min, max, band, domain, url valid, business id, geo valid, true flags
    "raw-01": ("pizza place", "M5V 3A8", "M5V", "+14165550101", 11, 30, "$11-30", "www.pizza.example", True, "pizza-place", True, set()),
    "raw-02": ("pizza place", "M5V 3A8", "M5V", "+14165550101", 0, 10, "Under $10", None, False, None, True, set()),
    "raw-03": ("pizza place express", None, None, "+14165550101", 61, None, "$61+", None, False, None, False, {"missing_geo", "invalid_geo"}),
    "raw-04": ("noodle bar", None, "M4W", None, 31, 60, "$31-60", "noodle.example", False, "noodle-bar", True, {"missing_phone", "invalid_phone", "bad_yelp_url"}),
    "raw-05": ("noodle bar", None, "M4W", None, None, None, None, None, True, None, False, {"missing_phone", "invalid_phone", "missing_geo", "invalid_geo", "price_parse_failed"}),
    "raw-06": ("noodle bar", None, "M4W", None, None, None, None, "http:", False, None, False, {"missing_phone", "invalid_phone", "invalid_geo", "price_parse_failed"}),
    "raw-07": ("corner cafe", None, None, None, 0, 15, "Under $10", None, False, None, False, {"missing_phone", "invalid_phone", "missing_geo", "invalid_geo"}),
    "raw-08": (None, None, None, None, None, None, None, None, False, None, False, {"missing_phone", "invalid_phone", "missing_geo", "invalid_geo", "price_parse_failed"}),
    "raw-09": ("sushi go", None, "B2C", "+16475550102", 75, None, "$61+", "sushi.example:8080?x=1", True, "sushi-go#top", True, set()),
}


def test_clean_table_matches_hand_worked_values(clean):
    rows = by_id(clean)
    assert clean.columns == C.CLEAN_COLUMNS
    for raw_id, exp in EXPECTED_CLEAN.items():
        r = rows[raw_id]
        flags = {k for k, v in r.dq_flags.asDict().items() if v}
        got = (r.name_clean, r.full_postal_code, r.fsa, r.phone_e164, r.price_min, r.price_max, r.price_band,
               r.website_domain, r.yelp_url_valid, r.yelp_business_id, r.geo_valid, flags)
        assert got == exp, raw_id
        assert r.phone_valid == (r.phone_e164 is not None)
        assert r.phone_country == "CA"


def test_address_keeps_case_and_joins_lines(clean):
    rows = by_id(clean)
    assert rows["raw-01"].address_clean == "10 King St W Toronto, ON M5V 3A8"
    assert rows["raw-02"].address_clean == "10 King St W Toronto, ON m5v3a8"


def test_coordinates_round_half_away_from_zero(clean):
    assert by_id(clean)["raw-09"].latitude == Decimal("43.12345679")


EXPECTED_ENTITIES = {
    "ba99b419-895a-5333-a1ef-e6971001c8a0": ("pizza place express", Decimal("43.65000000"), Decimal("-79.37000000"), ["Italian", "Pizza", None], "Under $10", 0, 30, 100, 3),
    "ffff8a75-228a-58fe-9fa6-c672313da977": ("noodle bar", Decimal("43.70000000"), Decimal("-79.00000000"), ["Noodles"], "$31-60", 31, 60, 80, 2),
    "a48aa448-0849-50e0-ad77-a48d25d4fec2": ("noodle bar", Decimal("45.50000000"), Decimal("-73.57000000"), ["Ramen"], None, None, None, 80, 1),
    "c4d71a1d-3da5-529d-8853-881be2751d0e": ("corner cafe", None, None, ["Cafe"], "Under $10", 0, 15, 20, 1),
    "ce78541b-2ffe-5f91-a64d-86ef271e6eeb": (None, None, None, [None], None, None, None, 0, 1),
    "c91a78bc-5596-5c54-8cc2-9763ee0e0af1": ("sushi go", Decimal("43.12345679"), Decimal("-79.50000000"), ["Sushi"], "$61+", 75, None, 100, 1),
}


def test_golden_entities(golden):
    rows = by_id(golden, "restaurant_id")
    assert golden.columns == E.GOLDEN_COLUMNS
    assert set(rows) == set(EXPECTED_ENTITIES)
    for rid, exp in EXPECTED_ENTITIES.items():
        r = rows[rid]
        got = (r.canonical_name, r.canonical_latitude, r.canonical_longitude, r.categories, r.price_band,
               r.price_min, r.price_max, r.confidence_score, r.source_count)
        assert got == exp, rid
    assert rows["ba99b419-895a-5333-a1ef-e6971001c8a0"].canonical_address.endswith("m5v3a8")


def test_crosswalk_reasons_and_ids(clean, golden):
    xw = by_id(E.record_crosswalk(clean, CTX))
    assert {r: (xw[r].merge_reason, xw[r].similarity_score) for r in ("raw-01", "raw-04", "raw-07")} == {
        "raw-01": ("phone_exact", Decimal("100.0")),
        "raw-04": ("name_address_exact", Decimal("90.0")),
        "raw-07": ("fallback_key", Decimal("50.0")),
    }
    assert {x.restaurant_id for x in xw.values()} == {r.restaurant_id for r in golden.collect()}


def test_placeholder_enrichment(golden):
    rows = by_id(N.placeholder_attributes(golden, CTX), "restaurant_id")
    expected = {
        "ba99b419-895a-5333-a1ef-e6971001c8a0": (Decimal("4.1"), 319),
        "ffff8a75-228a-58fe-9fa6-c672313da977": (Decimal("3.1"), 418),
        "a48aa448-0849-50e0-ad77-a48d25d4fec2": (Decimal("4.0"), 312),
        "c4d71a1d-3da5-529d-8853-881be2751d0e": (Decimal("4.1"), 316),
        "ce78541b-2ffe-5f91-a64d-86ef271e6eeb": (Decimal("4.1"), 321),
        "c91a78bc-5596-5c54-8cc2-9763ee0e0af1": (Decimal("4.0"), 312),
    }
    assert {k: (v.yelp_rating, v.yelp_review_count) for k, v in rows.items()} == expected
    assert not any(v.is_closed for v in rows.values())


def test_placeholder_edges(spark):
    df = spark.createDataFrame([("0008-x",), ("0003-x",)], "restaurant_id string")
    rows = by_id(N.placeholder_attributes(df, CTX), "restaurant_id")
    assert (rows["0008-x"].yelp_rating, rows["0008-x"].yelp_review_count, rows["0008-x"].is_closed) == (Decimal("3.0"), 210, True)
    assert (rows["0003-x"].yelp_rating, rows["0003-x"].yelp_review_count, rows["0003-x"].is_closed) == (Decimal("5.0"), 205, False)


def test_snapshot(spark, clean, golden):
    status = N.enrichment_status(golden, CTX)
    kpi = Q.quality_snapshot(bronze(spark), clean, golden, status, CTX).collect()
    assert len(kpi) == 1
    k = kpi[0]
    assert (k.raw_count, k.clean_count, k.golden_count, k.enrichment_pending_count) == (9, 9, 6, 0)
    assert [k.dedup_rate, k.missing_phone_rate, k.invalid_phone_rate, k.missing_geo_rate, k.invalid_geo_rate,
            k.price_parse_failed_rate, k.enrichment_success_rate, k.enrichment_failed_rate] == [
        Decimal(x) for x in ("33.33", "55.56", "0.00", "55.56", "22.22", "33.33", "100.00", "0.00")]
    assert str(k.kpi_date) == "2024-01-01" and k.run_id == "test-run"


def test_snapshot_on_empty_input(spark, clean, golden):
    empty_clean, empty_golden = clean.limit(0), golden.limit(0)
    kpi = Q.quality_snapshot(bronze(spark).limit(0), empty_clean, empty_golden,
                             N.enrichment_status(empty_golden, CTX), CTX).collect()
    assert len(kpi) == 1 and kpi[0].raw_count == 0 and kpi[0].dedup_rate == Decimal("0.00")


def test_dimension_keeps_unenriched_entities(golden):
    enriched = N.placeholder_attributes(golden, CTX).where(~F.col("restaurant_id").startswith("c"))
    dim = by_id(D.entity_dimension(golden, enriched, CTX), "restaurant_id")
    assert len(dim) == 6
    r = dim["c4d71a1d-3da5-529d-8853-881be2751d0e"]
    assert (r.yelp_rating, r.yelp_review_count, r.is_closed) == (None, None, False)
    assert dim["ba99b419-895a-5333-a1ef-e6971001c8a0"].category_primary == "Italian"
    assert dim["ce78541b-2ffe-5f91-a64d-86ef271e6eeb"].category_primary is None
    assert (r.city, r.province) == ("Toronto", "ON")


def test_checks_report_the_missing_name(spark, clean, golden):
    tables = {
        "bronze_restaurants_raw": bronze(spark),
        "silver_restaurants_clean": clean,
        "silver_restaurants_golden": golden,
        "silver_restaurants_map_raw_to_golden": E.record_crosswalk(clean, CTX),
        "silver_restaurants_enriched": N.placeholder_attributes(golden, CTX),
        "enrichment_status": N.enrichment_status(golden, CTX),
        "gold_restaurant_dim": D.entity_dimension(golden, N.placeholder_attributes(golden, CTX), CTX),
        "gold_quality_kpi": Q.quality_snapshot(bronze(spark), clean, golden, N.enrichment_status(golden, CTX), CTX),
    }
    suite_rows = [
        (1, "bronze_restaurants_raw", "raw_id", "unique"), (2, "bronze_restaurants_raw", "raw_id", "not_null"),
        (3, "bronze_restaurants_raw", "restaurant_name", "not_null"), (4, "silver_restaurants_clean", "raw_id", "unique"),
        (5, "silver_restaurants_clean", "raw_id", "not_null"), (6, "silver_restaurants_clean", "name_clean", "not_null"),
        (7, "silver_restaurants_golden", "restaurant_id", "unique"), (8, "silver_restaurants_golden", "restaurant_id", "not_null"),
        (9, "silver_restaurants_golden", "canonical_name", "not_null"), (10, "silver_restaurants_map_raw_to_golden", "raw_id", "unique"),
        (11, "silver_restaurants_map_raw_to_golden", "raw_id", "not_null"), (12, "silver_restaurants_map_raw_to_golden", "restaurant_id", "not_null"),
        (13, "silver_restaurants_enriched", "restaurant_id", "unique"), (14, "silver_restaurants_enriched", "restaurant_id", "not_null"),
        (15, "enrichment_status", "restaurant_id", "unique"), (16, "enrichment_status", "restaurant_id", "not_null"),
        (17, "gold_restaurant_dim", "restaurant_id", "unique"), (18, "gold_restaurant_dim", "restaurant_id", "not_null"),
        (19, "gold_restaurant_dim", "name", "not_null"), (20, "gold_quality_kpi", "kpi_date", "not_null"),
    ]
    suite = spark.createDataFrame(suite_rows, "check_id bigint, table_name string, column_name string, check_type string")
    report = {r.check_id: (r.failures, r.passed) for r in Q.run_checks(tables, suite).collect()}
    assert len(report) == 20
    assert {cid for cid, (f, _) in report.items() if f} == {3, 6, 9, 19}
    assert all(report[c] == (1, False) for c in (3, 6, 9, 19))
    only_golden = Q.run_checks(tables, suite, select="silver_restaurants_golden").collect()
    assert sorted(r.check_id for r in only_golden) == [7, 8, 9]
    assert Q.run_checks(tables, suite, select="Silver_Restaurants_Golden").count() == 0


def test_merge_audit_counts_distinct_attributes(clean):
    audit = by_id(E.entity_merge_audit(E.keyed_records(clean)), "restaurant_id")
    pizza = audit["ba99b419-895a-5333-a1ef-e6971001c8a0"]
    assert (pizza.match_tier, pizza.source_count, pizza.distinct_names, pizza.distinct_addresses,
            pizza.distinct_phones, pizza.distinct_business_ids) == (1, 3, 2, 2, 1, 1)
    nobody = audit["ce78541b-2ffe-5f91-a64d-86ef271e6eeb"]
    assert (nobody.match_tier, nobody.distinct_names, nobody.distinct_addresses) == (4, 0, 0)
