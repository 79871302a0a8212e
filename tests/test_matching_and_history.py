"""Learned matching of records to businesses, and the history of published attributes."""

import datetime as dt
import os

import pytest

from tests.fixture_rows import made_up_feed
from dinerlake import jobs
from dinerlake.operators import matching
from dinerlake.operators.feeds import feed_redelivery_dedup
from dinerlake.operators.resolve import golden_records
from dinerlake.sources.tables import FEED_SCHEMA


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_matching_finds_businesses_it_did_not_learn_from(spark, odd):
    groups = jobs.learned_business_matching(spark, odd)
    records = feed_redelivery_dedup(spark.read.parquet(f"{odd}/listing_feed.parquet"))
    assert groups.count() == groups.select("record_id").distinct().count() == records.count()
    judged = records.select("record_id", matching.known_business().alias("business")).where("md5(business) >= '8'")
    (got,) = matching.matching_accuracy(groups, judged).collect()
    pairs = groups.join(judged, "record_id").collect()
    by_group, by_business, by_both = {}, {}, {}
    for r in pairs:
        for counts, key in ((by_group, r.group_id), (by_business, r.business), (by_both, (r.group_id, r.business))):
            counts[key] = counts.get(key, 0) + 1
    total = [sum(n * (n - 1) // 2 for n in c.values()) for c in (by_group, by_business, by_both)]
    assert [got.grouped_pairs, got.true_pairs, got.correct_pairs] == total
    assert got.precision_rate >= 90 and got.recall_rate >= 80


def feed(spark, rows):
    """Made-up listings: (record_id, delivered, name, address, phone, category, url)."""
    full = []
    for i, at, name, address, phone, category, url in rows:
        full.append((i, f"f{at}", f"b{at}", at, at, category, address, name, phone, None, None, url, None, None))
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_a_shared_phone_does_not_join_branches(spark, tmp_path):
    day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for b in range(40):
        for r in range(4):
            address = f"{100 + b} Oak{b} St, Toronto" if r else None
            phone = "416-555-0000" if b < 20 else f"416-555-{1000 + b}"
            rows.append((b * 10 + r, day, f"Grill {b}", address, phone, "Pizza", f"https://yelp.example/biz/b{b}"))
    rows.append((999, day, None, None, None, "Pizza", None))
    rows.append((998, day, "", "", "", None, "https://yelp.example/biz/b1"))
    records = feed(spark, rows)
    labels = records.select("record_id", matching.known_business().alias("business")).where("business < 'b3'")
    got = dict(tuple(r) for r in matching.match_businesses(records, labels, str(tmp_path)).collect())
    assert got == {i: i // 10 * 10 if i < 900 else i for i in got} and len(got) == len(rows)


def test_matching_stores_only_compared_columns(spark, tmp_path):
    made_up_feed(spark).write.parquet(str(tmp_path / "listing_feed.parquet"))
    groups = jobs.learned_business_matching(spark, str(tmp_path))
    assert groups.count() == 9
    records = spark.read.parquet(groups.inputFiles()[0].rsplit("/groups/", 1)[0] + "/records")
    assert not {"category", "restaurant_price_range", "batch_id", "observed_at"} & set(records.columns)
