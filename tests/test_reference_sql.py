"""Each job with reference SQL returns exactly what DuckDB computes from the same tables."""

import os

import duckdb
import pytest

from dinerlake import jobs
from dinerlake.reference_sql import CLEAN_FEED_CTE, GOLDEN_FIXED_ENTITIES_SQL, REFERENCE_SQL
from tests.compare import diff

JOB_OF = {"read_table": jobs.read_table_job, "write_table": jobs.write_table_job}
TABLES = ["listing_feed", "feed_files", "provider_responses", "check_suite"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, duck, name):
    job = JOB_OF.get(name) or getattr(jobs, name)
    df = job(spark, data_dir)
    got = df.collect()
    cur = duck.execute(REFERENCE_SQL[name])
    cols = [c[0] for c in cur.description]
    want = cur.fetchall()
    assert df.columns == cols
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)


def test_golden_entities_with_fixed_ids_match_reference_sql(spark, data_dir, duck):
    cur = duck.execute(GOLDEN_FIXED_ENTITIES_SQL)
    cols = [c[0] for c in cur.description]
    want = cur.fetchall()
    golden = jobs.golden_records(spark, data_dir)
    fixed_ids = {r[0] for r in want}
    got = [r for r in golden.select(*cols).collect() if r.restaurant_id in fixed_ids]
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)
    # Every other entity is one record keyed by its random row id.
    others = golden.where(~golden.restaurant_id.isin(list(fixed_ids)))
    assert others.where("source_count != 1").count() == 0
    tier4 = duck.execute("WITH " + CLEAN_FEED_CTE + "SELECT count(*) FROM keyed WHERE match_tier = 4").fetchone()[0]
    assert others.count() == tier4


PROVIDER_RATINGS_SQL = "WITH " + CLEAN_FEED_CTE + """
, ent AS (SELECT DISTINCT match_key, yelp_business_id AS biz_slug FROM keyed WHERE match_tier < 4),
responses AS (SELECT DISTINCT ON (response_id) * FROM provider_responses WHERE status = 'success'),
ranked AS (
  SELECT e.match_key, r.rating, r.review_count, r.is_closed,
         row_number() OVER (PARTITION BY e.match_key ORDER BY r.responded_at DESC NULLS LAST, r.response_id DESC) AS rn
  FROM ent e JOIN responses r USING (biz_slug)),
entities AS (SELECT DISTINCT match_key FROM keyed WHERE match_tier < 4)
SELECT e.match_key, r.rating, r.review_count,
       CASE WHEN r.match_key IS NULL THEN false ELSE r.is_closed END AS is_closed
FROM entities e LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r USING (match_key)
"""


def test_provider_dimension_takes_the_latest_success(spark, data_dir, duck):
    from pyspark.sql import functions as F

    from dinerlake.functions.ids import uuid5

    want = duck.execute(PROVIDER_RATINGS_SQL).fetchall()
    keys = spark.createDataFrame([(r[0],) for r in want], "match_key string").select(
        "match_key", uuid5(F.col("match_key")).alias("restaurant_id"))
    ids = {r.restaurant_id: r.match_key for r in keys.collect()}
    dim = jobs.provider_entity_dimension(spark, data_dir)
    got = [(ids[r.restaurant_id], r.yelp_rating, r.yelp_review_count, r.is_closed)
           for r in dim.select("restaurant_id", "yelp_rating", "yelp_review_count", "is_closed").collect()
           if r.restaurant_id in ids]
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)
