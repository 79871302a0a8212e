"""Manifest validation, quarantine and redelivery removal on made-up deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from dinerlake.operators.feeds import (
    exact_duplicate_listings,
    feed_manifest_validation,
    feed_redelivery_dedup,
    quarantine_split,
)
from tests.fixture_rows import made_up_feed

UTC = dt.timezone.utc


def test_manifest_statuses_and_quarantine(spark):
    feed = made_up_feed(spark)
    # Made-up manifest: f1 declares its true count, f2 one row too many, f3 is
    # missing from it, and f4 was announced but never delivered.
    counts = {r.source_file: r["count"] for r in feed.groupBy("source_file").count().collect()}
    manifest = spark.createDataFrame(
        [
            ("f1.csv", "b1", dt.datetime(2024, 1, 10, tzinfo=UTC), counts["f1.csv"], "partner-a"),
            ("f2.csv", "b2", dt.datetime(2024, 1, 20, tzinfo=UTC), counts["f2.csv"] + 1, "partner-a"),
            ("f4.csv", "b4", dt.datetime(2024, 2, 9, tzinfo=UTC), 5, "partner-b"),
        ],
        "source_file string, batch_id string, delivered_at timestamp, declared_rows bigint, sender string",
    )
    report = {r.source_file: (r.declared_rows, r.loaded_rows, r.status)
              for r in feed_manifest_validation(feed, manifest).collect()}
    assert report == {
        "f1.csv": (counts["f1.csv"], counts["f1.csv"], "ok"),
        "f2.csv": (counts["f2.csv"] + 1, counts["f2.csv"], "count_mismatch"),
        "f3.csv": (None, counts["f3.csv"], "not_in_manifest"),
        "f4.csv": (5, 0, "missing_file"),
    }
    accepted, quarantined = quarantine_split(feed, feed_manifest_validation(feed, manifest))
    assert {r.source_file for r in accepted.select("source_file").distinct().collect()} == {"f1.csv"}
    assert quarantined.count() == counts["f2.csv"] + counts["f3.csv"]


def test_redelivery_keeps_the_earliest_copy(spark):
    feed = made_up_feed(spark)
    out = feed_redelivery_dedup(feed)
    assert out.count() == feed.select("record_id").distinct().count()
    assert out.where(F.col("record_id") == 1).first().source_file == "f2.csv"
    groups = exact_duplicate_listings(feed).collect()
    # The exact copy of record 0 and the redelivered record 1 form the two groups.
    assert sorted((g.row_count, g.record_count) for g in groups) == [(2, 1), (2, 1)]
