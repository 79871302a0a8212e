"""CSV loading, table writes and the full and selective refresh."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from dinerlake.plans import refresh as R
from dinerlake.sources.tables import load_listing_csv, read_table, write_table
from tests.fixture_rows import CTX, ROWS, BRONZE_SCHEMA


def test_csv_keeps_line_breaks_quotes_and_precision(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # A made-up delivered file with a quoted multi-line cell and doubled quotes.
    content = (
        'Category,Restaurant Address,Restaurant Name,Restaurant Phone,Restaurant Price Range,'
        'Restaurant Website,Restaurant Yelp URL,Restaurant Latitude,Restaurant Longitude\n'
        '"Pizza","10 King St\r\nToronto, ON","Joe\'s ""Best"" Pizza","","null","x.example",,'
        '"43.123456789012345678","-79.5"\n'
        '"Cafe","1 Elm  St\nUnit 2","  Cafe  ",,"$11-30",,"",,\n'
    )
    with open(os.path.join(folder, "listings.csv"), "w", newline="") as f:
        f.write(content)
    rows = load_listing_csv(spark, folder).collect()
    assert len(rows) == 2
    a, b = rows
    assert a.restaurant_address == "10 King St\r\nToronto, ON"
    assert a.restaurant_name == 'Joe\'s "Best" Pizza'
    assert (a.restaurant_phone, a.restaurant_price_range, a.restaurant_yelp_url) == (None, None, None)
    assert a.restaurant_latitude == Decimal("43.123456789012345678")
    assert b.restaurant_address == "1 Elm  St\nUnit 2" and b.restaurant_name == "  Cafe  "
    assert b.restaurant_latitude is None


def test_write_table_replaces_whole_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="wt-"), "t")
    write_table(spark.range(5), path)
    write_table(spark.range(2).withColumn("x", F.lit("a")), path)
    assert sorted((r.id, r.x) for r in read_table(spark, path).collect()) == [(0, "a"), (1, "a")]
    assert read_table(spark, path, ["x"]).columns == ["x"]


def test_refresh_all_and_selected(spark):
    feed = spark.createDataFrame(ROWS, BRONZE_SCHEMA).drop("raw_id").withColumn("source_file", F.lit("f.csv"))
    out = tempfile.mkdtemp(prefix="refresh-")
    counts = {r.table_name: r.row_count for r in R.refresh_all(spark, feed, out, CTX).collect()}
    assert counts == {
        R.BRONZE: 9, R.CLEAN: 9, R.GOLDEN: 6, R.CROSSWALK: 9, R.ENRICHED: 6, R.STATUS: 6, R.DIMENSION: 6, R.KPI: 1,
    }
    tables = R.stored_tables(spark, out)
    xw_ids = {r.restaurant_id for r in tables[R.CROSSWALK].collect()}
    assert xw_ids == {r.restaurant_id for r in tables[R.GOLDEN].collect()}
    bronze_before = sorted(tuple(r) for r in tables[R.BRONZE].collect())
    later = CTX.__class__("second-run", dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    sel = {r.table_name: r.row_count for r in R.refresh_selected(spark, [R.DIMENSION, R.KPI], out, later).collect()}
    assert sel == {R.DIMENSION: 6, R.KPI: 1}
    tables = R.stored_tables(spark, out)
    assert sorted(tuple(r) for r in tables[R.BRONZE].collect()) == bronze_before
    assert tables[R.KPI].first().run_id == "second-run"
    assert {r.created_at for r in tables[R.GOLDEN].collect()} == {dt.datetime(2024, 1, 1)}
