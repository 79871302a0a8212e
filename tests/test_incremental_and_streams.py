"""File-by-file loading, restart safety and the streaming jobs on small made-up feeds."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dinerlake.context import RunContext
from dinerlake.operators.clean import clean_listings
from dinerlake.operators.enrich import provider_latest_response
from dinerlake.operators.resolve import golden_records
from dinerlake.plans.history import HISTORY_SCHEMA, append_history, daily_snapshots
from dinerlake.operators.resolve import keyed_records
from dinerlake.operators.clean import with_clean_columns
from dinerlake.streaming import streams
from tests.fixture_rows import made_up_feed

UTC = dt.timezone.utc


def bronze_multiset(df):
    return Counter(tuple(r) for r in df.drop("raw_id", "load_batch_id", "ingested_at").collect())


def backlog(spark, copies=20):
    """The made-up feed delivered ``copies`` times under other file names: three files each."""
    name = F.concat("source_file", F.lit("-"), F.col("id").cast("string"))
    return made_up_feed(spark).crossJoin(spark.range(copies)).withColumn("source_file", name).drop("id")


def test_kpi_history_is_cumulative_and_replaces_rerun_days(spark):
    feed = made_up_feed(spark).withColumn("raw_id", F.col("record_id").cast("string"))
    ctx = RunContext("hist", dt.datetime(2024, 3, 1, tzinfo=UTC))
    keyed = keyed_records(with_clean_columns(feed, ctx))
    path = os.path.join(tempfile.mkdtemp(prefix="hist-"), "history")
    append_history(daily_snapshots(keyed, ctx), path)
    rows = sorted(spark.read.schema(HISTORY_SCHEMA).parquet(path).collect(), key=lambda r: r.kpi_date)
    assert [r.raw_count for r in rows] == [4, 7, 11]
    assert rows[-1].golden_count == 6
    rerun = RunContext("again", ctx.run_ts)
    append_history(daily_snapshots(keyed, rerun), path, days=[rows[1].kpi_date])
    after = {r.kpi_date: r.run_id for r in spark.read.schema(HISTORY_SCHEMA).parquet(path).collect()}
    assert len(after) == 3 and after[rows[1].kpi_date] == "again" and after[rows[0].kpi_date] == "hist"


def stage_files(spark, df, folder, column="source_file"):
    for (name,) in df.select(column).distinct().collect():
        df.where(F.col(column) == name).write.mode("overwrite").parquet(os.path.join(folder, name.replace(".", "_")))


def test_stream_bronze_restarts_without_loss_or_copies(spark):
    feed = made_up_feed(spark)
    root = tempfile.mkdtemp(prefix="stream-bronze-")
    landing = os.path.join(root, "landing")
    stage_files(spark, feed.where("source_file = 'f1.csv'"), landing)
    streams.stream_bronze(spark, landing + "/*", f"{root}/bronze", f"{root}/cp")
    stage_files(spark, feed.where("source_file != 'f1.csv'"), landing)
    streams.stream_bronze(spark, landing + "/*", f"{root}/bronze", f"{root}/cp")
    streams.stream_bronze(spark, landing + "/*", f"{root}/bronze", f"{root}/cp")
    out = spark.read.parquet(f"{root}/bronze")
    assert out.count() == feed.count() and out.select("raw_id").distinct().count() == feed.count()


def test_stream_daily_counts_do_not_depend_on_arrival_order(spark):
    feed = made_up_feed(spark)
    want = None
    for order in (["f1.csv", "f2.csv", "f3.csv"], ["f3.csv", "f1.csv", "f2.csv"]):
        root = tempfile.mkdtemp(prefix="stream-daily-")
        landing = os.path.join(root, "landing")
        for f in order:
            stage_files(spark, feed.where(F.col("source_file") == f), landing)
            counter = streams.stream_daily_counts(spark, landing + "/*", root)
        got = {r.observed_date: (r.accepted_count, r.late_count) for r in counter.result().collect()}
        want = want or got
        assert got == want
    assert sum(a + b for a, b in want.values()) == feed.count()
    # The row observed 30 days early and the redelivery in the last file are late.
    assert sum(b for _, b in want.values()) == 2


def test_stream_provider_latest_equals_batch(spark):
    rows = []
    for i in range(12):
        at = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=i)
        status = "success" if i % 3 == 0 else "failed"
        rows.append((i, f"slug-{i % 4}", i // 4 + 1, at, at + dt.timedelta(seconds=5), status, None, None, None, None))
    rows.append(rows[5])
    df = spark.createDataFrame(rows, streams.PROVIDER_SCHEMA)
    root = tempfile.mkdtemp(prefix="stream-provider-")
    landing = os.path.join(root, "landing")
    for part in range(3):
        df.where(F.col("response_id") % 3 == part).union(df.where(F.col("response_id") == 5)).write.mode(
            "overwrite").parquet(os.path.join(landing, f"p{part}"))
        streams.stream_latest_response(spark, landing + "/*", f"{root}/latest", f"{root}/cp")
    got = Counter(tuple(r) for r in spark.read.parquet(f"{root}/latest").collect())
    assert got == Counter(tuple(r) for r in provider_latest_response(df).collect())


def test_stream_entity_counts_sum_to_the_feed(spark):
    feed = made_up_feed(spark)
    root = tempfile.mkdtemp(prefix="stream-entities-")
    landing = os.path.join(root, "landing")
    stage_files(spark, feed, landing)
    streams.stream_entity_counts(spark, landing + "/*", f"{root}/counts", f"{root}/cp")
    streams.stream_entity_counts(spark, landing + "/*", f"{root}/counts", f"{root}/cp")
    counts = spark.read.parquet(f"{root}/counts")
    assert counts.agg(F.sum("source_count")).first()[0] == feed.count()
