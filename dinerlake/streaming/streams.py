"""Structured Streaming jobs over the delivered feed and the provider log.

Each job reads a Parquet folder as a file stream and keeps its progress in a
checkpoint folder, so a stopped query restarts where it left off:

* bronze ingestion appends to a file sink, whose commit log makes each
  micro-batch land exactly once;
* running entity counts and the latest provider response are streaming
  aggregations whose state lives in the checkpoint; the full result table is
  rewritten by each micro-batch, so a replayed batch writes the same rows;
* daily listing counts keep one small state row per day that is still open
  for on-time rows, emit a day once arrivals have passed its lateness bound,
  and drop its state. Rows arriving after that are emitted as increments, so
  no row is lost whatever the arrival order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerlake.context import RunContext
from dinerlake.operators.clean import with_clean_columns
from dinerlake.operators.enrich import RESPONSE_FIELDS
from dinerlake.operators.feeds import utc_date
from dinerlake.operators.ingest import BRONZE_COLUMNS
from dinerlake.operators.resolve import keyed_records
from dinerlake.sources.tables import FEED_SCHEMA

LATENESS_DAYS = 7

PROVIDER_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("biz_slug", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("responded_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rating", T.DecimalType(2, 1)),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("is_closed", T.BooleanType()),
        T.StructField("error_message", T.StringType()),
    ]
)


def _stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """A Parquet file stream over a folder of part files, or over one file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A plain path must be a folder; the same path as a pattern may also be one file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if path[-1].isalnum() else path)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# --- bronze -------------------------------------------------------------------------


def stream_bronze(
    spark: SparkSession, feed_path: str, sink_path: str, checkpoint: str, max_files: int | None = None,
):
    """Ingest the feed folder into an append-only bronze sink, exactly once
    across restarts; processes what is available and stops."""
    rows = _stream(spark, feed_path, FEED_SCHEMA, max_files).select(
        F.uuid().alias("raw_id"),
        F.col("batch_id").alias("load_batch_id"),
        F.current_timestamp().alias("ingested_at"),
        *[c for c in BRONZE_COLUMNS if c not in ("raw_id", "load_batch_id", "ingested_at")],
    )
    return _run(
        rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink_path)
        .outputMode("append")
    )


# --- running per-entity counts ------------------------------------------------------------


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_entity_counts(
    spark: SparkSession, feed_path: str, sink_path: str, checkpoint: str, max_files: int | None = None,
):
    """Running record counts per entity; each row is cleaned and keyed as it arrives."""
    rows = _stream(spark, feed_path, FEED_SCHEMA, max_files).withColumn("raw_id", F.uuid())
    keyed = keyed_records(with_clean_columns(rows, RunContext.from_session(spark)))
    counts = keyed.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("source_count"))
    return _run(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_sink(sink_path))
    )


# --- latest provider response -------------------------------------------------------------


def stream_latest_response(
    spark: SparkSession, responses_path: str, sink_path: str, checkpoint: str, max_files: int | None = None,
):
    """Latest response per business id from the response stream; a repeated
    response id is counted once whenever it arrives."""
    rows = (
        _stream(spark, responses_path, PROVIDER_SCHEMA, max_files)
        .where(F.col("biz_slug").isNotNull())
        .dropDuplicates(["response_id"])
    )
    latest = rows.groupBy("biz_slug").agg(
        F.max_by(F.struct(*RESPONSE_FIELDS), F.struct("requested_at", "response_id")).alias("latest"),
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(F.col("status") == "success", F.col("responded_at"))).alias("last_success_at"),
    )
    flat = latest.select(
        "biz_slug",
        *[F.col("latest")[c].alias(c) for c in RESPONSE_FIELDS],
        F.col("attempts").cast("long").alias("attempts"),
        "last_success_at",
    )
    return _run(
        flat.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_sink(sink_path))
    )


# --- daily counts with a lateness bound -------------------------------------------------------

PROGRESS_SCHEMA = "max_arrival timestamp, batch_id bigint"


def _day_bound(observed_date) -> F.Column:
    # Midnight UTC starting day D + 8, as an instant, independent of the session time zone.
    days = F.unix_date(observed_date) + F.lit(LATENESS_DAYS + 1)
    return F.timestamp_micros(days.cast("long") * F.lit(86_400_000_000))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


DAY_COUNTS_SCHEMA = "observed_date date, accepted_count bigint, late_count bigint"


class DailyCounter:
    """State and output folders of the daily-count stream.

    Every micro-batch writes three things under its own batch-id folder,
    replacing them on a replay: the days it emits, the days still open, and
    its progress (the latest arrival time seen). The next batch starts from
    the open days and progress of the batch before it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.state_path = f"{root}/open_days"
        self.progress_path = f"{root}/progress"
        self.emitted_path = f"{root}/emitted"

    def _last_batch(self, before: int | None = None) -> tuple[int | None, object]:
        progress = _read_or_empty(self.spark, self.progress_path, PROGRESS_SCHEMA)
        if before is not None:
            progress = progress.where(F.col("batch_id") < before)
        row = progress.orderBy(F.col("batch_id").desc()).limit(1).collect()
        return (row[0].batch_id, row[0].max_arrival) if row else (None, None)

    def _open_days(self, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], DAY_COUNTS_SCHEMA)
        return _read_or_empty(self.spark, f"{self.state_path}/batch_id={batch_id}", DAY_COUNTS_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            utc_date("observed_at").alias("observed_date"),
            "delivered_at",
        ).withColumn("is_late", F.col("delivered_at") > _day_bound(F.col("observed_date")))
        per_day = rows.groupBy("observed_date").agg(
            F.count_if(~F.col("is_late")).cast("long").alias("accepted_count"),
            F.count_if(F.col("is_late")).cast("long").alias("late_count"),
            F.max("delivered_at").alias("_arrival"),
        )
        per_day = per_day.persist()
        prev_batch, prev_max = self._last_batch(before=batch_id)
        batch_max = per_day.agg(F.max("_arrival")).first()[0]
        new_max = max([t for t in (prev_max, batch_max) if t is not None], default=None)
        merged = (
            self._open_days(prev_batch)
            .unionByName(per_day.drop("_arrival"))
            .groupBy("observed_date")
            .agg(
                F.sum("accepted_count").cast("long").alias("accepted_count"),
                F.sum("late_count").cast("long").alias("late_count"),
            )
        )
        if new_max is None:
            closed = F.lit(False)
        else:
            closed = _day_bound(F.col("observed_date")) < F.lit(new_max).cast("timestamp")
        tagged = merged.withColumn("_closed", closed).persist()
        tagged.where("_closed").drop("_closed").write.mode("overwrite").parquet(
            f"{self.emitted_path}/batch_id={batch_id}"
        )
        tagged.where("NOT _closed").drop("_closed").write.mode("overwrite").parquet(
            f"{self.state_path}/batch_id={batch_id}"
        )
        tagged.unpersist()
        per_day.unpersist()
        progress = self.spark.createDataFrame([(new_max, batch_id)], PROGRESS_SCHEMA)
        progress.write.mode("overwrite").parquet(f"{self.progress_path}/batch_id={batch_id}")

    def result(self) -> DataFrame:
        """Per observed day: everything emitted plus the days still open."""
        last, _ = self._last_batch()
        progress = _read_or_empty(self.spark, self.progress_path, PROGRESS_SCHEMA)
        done = progress.select("batch_id")
        emitted = (
            _read_or_empty(self.spark, self.emitted_path, DAY_COUNTS_SCHEMA + ", batch_id bigint")
            .join(done, "batch_id", "left_semi")
            .drop("batch_id")
        )
        return (
            emitted.unionByName(self._open_days(last))
            .groupBy("observed_date")
            .agg(
                F.sum("accepted_count").cast("long").alias("accepted_count"),
                F.sum("late_count").cast("long").alias("late_count"),
            )
        )


def stream_daily_counts(
    spark: SparkSession, feed_path: str, root: str, max_files: int | None = None,
) -> DailyCounter:
    """Run the daily-count stream over what is available; returns its folders."""
    counter = DailyCounter(spark, root)
    rows = _stream(spark, feed_path, FEED_SCHEMA, max_files).select("observed_at", "delivered_at")
    _run(rows.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(counter.process))
    return counter
