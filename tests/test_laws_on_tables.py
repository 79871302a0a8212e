"""Laws the jobs without reference SQL must satisfy on the delivered tables."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from dinerlake import jobs
from dinerlake.operators.components import linked_components
from dinerlake.plans.build import ListingBuild
from dinerlake.reference_sql import CLEAN_FEED_CTE


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def feed_count(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/listing_feed.parquet").count()


@pytest.fixture(scope="module")
def exact(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW listing_feed AS SELECT * FROM read_parquet('{data_dir}/listing_feed.parquet')")
    keyed = "WITH " + CLEAN_FEED_CTE + ", k AS (SELECT *, coalesce(match_key, 'row:' || CAST(row_number() OVER () AS VARCHAR)) AS ekey FROM keyed) "
    months = dict(con.execute(keyed + "SELECT date_trunc('month', delivered_at AT TIME ZONE 'UTC')::DATE, count(DISTINCT ekey) FROM k GROUP BY 1").fetchall())
    fsas = dict(con.execute(keyed + "SELECT fsa, count(DISTINCT ekey) FROM k GROUP BY 1").fetchall())
    total = con.execute(keyed + "SELECT count(DISTINCT ekey), count(*) FROM k").fetchone()
    return months, fsas, total


def test_approximate_counts_stay_within_bounds(spark, data_dir, exact):
    months, fsas, (entities, rows) = exact
    for r in jobs.approx_monthly_entities(spark, data_dir).collect():
        assert abs(r.entities_estimate - months[r.month]) <= 0.02 * months[r.month]
    for r in jobs.approx_fsa_entities(spark, data_dir).collect():
        assert abs(r.entities_estimate - fsas[r.fsa]) <= 0.05 * fsas[r.fsa]
    d = jobs.approx_dedup_rate(spark, data_dir).first()
    assert d.raw_count == rows
    assert abs(d.entities_estimate - entities) <= 0.02 * entities
    exact_rate = 100 * (1 - entities / rows)
    assert abs(d.dedup_rate_estimate - exact_rate) <= 0.02 * exact_rate


def test_entity_counts_sum_to_the_feed(spark, data_dir, feed_count):
    counts = jobs.entity_record_counts(spark, data_dir)
    assert counts.agg(F.sum("source_count")).first()[0] == feed_count
    assert counts.select("restaurant_id").distinct().count() == counts.count()
    golden = jobs.golden_records(spark, data_dir)
    assert golden.agg(F.sum("source_count")).first()[0] == feed_count
    assert golden.count() == counts.count()


def test_reconciliation_passes_on_a_refresh(spark, data_dir):
    report = {r.check_name: (r.failures, r.passed) for r in jobs.crosswalk_reconciliation(spark, data_dir).collect()}
    assert report == {
        "raw_ids_match": (0, True),
        "crosswalk_ids_in_golden": (0, True),
        "golden_ids_in_crosswalk": (0, True),
        "source_count_matches": (0, True),
    }


def test_components_follow_the_links(spark, data_dir, feed_count):
    build = ListingBuild.from_dir(spark, data_dir)
    comps = linked_components(build.keyed, build.path("components"))
    assert comps.count() == feed_count
    joined = comps.join(build.keyed, "raw_id")
    phones = joined.where("phone_valid").groupBy("phone_e164").agg(F.countDistinct("component_id").alias("c"))
    assert phones.where("c > 1").count() == 0
    pairs = joined.where(F.col("name_clean").isNotNull() & F.col("address_clean").isNotNull()).groupBy(
        "name_clean", "address_clean").agg(F.countDistinct("component_id").alias("c"))
    assert pairs.where("c > 1").count() == 0
    # A component holds at least every record sharing its phone.
    biggest_phone = joined.where("phone_valid").groupBy("phone_e164").count().agg(F.max("count")).first()[0]
    assert comps.agg(F.max("component_size")).first()[0] >= biggest_phone


def test_provider_backlog_is_the_non_success_part_of_the_status(spark, data_dir):
    status = jobs.provider_enrichment_status(spark, data_dir)
    total = status.count()
    assert status.select("restaurant_id").distinct().count() == total
    never = status.where(F.col("status") == "pending").where(F.col("attempts") == 0).count()
    assert never > 0
    success = status.where(F.col("status") == "success").count()
    backlog = jobs.enrichment_backlog(spark, data_dir)
    assert backlog.count() == total - success
