"""Jobs over tables stored as folders of part files, and what they leave on disk."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from fixture_rows import made_up_feed
from pyspark.sql import functions as F

from dinerlake import jobs
from dinerlake.operators.clean import StrictCleaningError
from dinerlake.streaming.streams import PROVIDER_SCHEMA


def stored(spark, folder):
    """The feed as three part files, with an empty provider log."""
    made_up_feed(spark).repartition(3).write.parquet(f"{folder}/listing_feed.parquet")
    spark.createDataFrame([], PROVIDER_SCHEMA).write.parquet(f"{folder}/provider_responses.parquet")
    return str(folder)


def files_below(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_streams_read_every_part_file(spark, tmp_path):
    folder, n = stored(spark, tmp_path), made_up_feed(spark).count()
    assert jobs.stream_bronze_ingest(spark, folder).count() == n
    assert jobs.stream_entity_source_counts(spark, folder).selectExpr("sum(source_count)").first()[0] == n
    daily = jobs.stream_daily_listing_counts(spark, folder)
    assert daily.selectExpr("sum(accepted_count + late_count)").first()[0] == n


def test_one_pass_reports_store_no_copy_of_the_feed(spark, tmp_path):
    folder = stored(spark, tmp_path)
    before = files_below(spark.conf.get("spark.checkpoint.dir"))
    for job in (jobs.defect_counts, jobs.approx_dedup_rate, jobs.survive_attributes):
        assert job(spark, folder).count() > 0
    assert files_below(spark.conf.get("spark.checkpoint.dir")) == before


def with_unnamed_listings(spark, folder):
    """The feed with two listings that have a URL but no name or phone, and one answer for that URL (made up for the test)."""
    feed = made_up_feed(spark)
    unnamed = feed.where("restaurant_name IS NULL").limit(1).crossJoin(spark.range(2)).drop("id")
    unnamed = unnamed.withColumn("restaurant_yelp_url", F.lit("https://www.yelp.ca/biz/no-name"))
    feed.unionByName(unnamed).write.parquet(f"{folder}/listing_feed.parquet")
    at = dt.datetime(2024, 1, 5)
    answer = {"response_id": 1, "biz_slug": "no-name", "attempt": 1, "status": "success", "requested_at": at,
              "responded_at": at, "rating": Decimal("4.5"), "review_count": 7, "is_closed": True}
    rows = [tuple(answer.get(name) for name in spark.createDataFrame([], PROVIDER_SCHEMA).columns)]
    spark.createDataFrame(rows, PROVIDER_SCHEMA).write.parquet(f"{folder}/provider_responses.parquet")
    return str(folder)


def stored_feeds(spark):
    return {f for f in files_below(spark.conf.get("spark.checkpoint.dir")) if "/stamped/" in f}


def test_provider_status_of_unnamed_listings_needs_no_copy_of_the_feed(spark, tmp_path):
    folder = with_unnamed_listings(spark, tmp_path)
    before = stored_feeds(spark)
    status = jobs.provider_enrichment_status(spark, folder)
    assert sorted((r.status, r.attempts) for r in status.collect()) == [("pending", 0)] * 6 + [("success", 1)] * 2
    assert stored_feeds(spark) == before


def test_provider_dimension_of_unnamed_listings_needs_no_copy_of_the_feed(spark, tmp_path):
    folder = with_unnamed_listings(spark, tmp_path)
    before = stored_feeds(spark)
    rated = jobs.provider_entity_dimension(spark, folder).where("yelp_rating IS NOT NULL").collect()
    assert [(r.yelp_url, r.yelp_review_count, r.is_closed) for r in rated] == [("no-name", 7, True)] * 2
    assert stored_feeds(spark) == before


def test_strict_cleaning_writes_nothing(spark, tmp_path):
    feed = made_up_feed(spark).withColumn("restaurant_price_range", F.lit("Under"))
    feed.write.parquet(f"{tmp_path}/listing_feed.parquet")
    before = files_below(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(StrictCleaningError):
        jobs.clean_listings_strict(spark, str(tmp_path))
    assert files_below(spark.conf.get("spark.checkpoint.dir")) == before
