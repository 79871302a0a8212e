"""Daily KPI history: one quality snapshot per delivery day, cumulative.

Instead of re-running the snapshot once per day, every cumulative figure is
a running sum over per-day counts:

* raw, clean and defect counts: each record counts from its delivery day on;
* golden count: each match key counts from the first day any of its records
  was delivered (one grouped minimum over the keys);
* the status table of a day's entities is all 'success', one row per entity.

The per-day table has one row per delivery day (bounded by the calendar, not
by the data), so the running sums over it are cheap. The history is stored
partitioned by ``kpi_date`` and written with dynamic partition overwrite: a
rerun replaces exactly the days it computes and no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.context import RunContext
from dinerlake.functions.rates import percent
from dinerlake.operators.feeds import utc_date
from dinerlake.operators.quality import DEFECTS, SNAPSHOT_COLUMNS, dedup_rate_col, defect_conditions
from dinerlake.sources.tables import replace_partitions


def daily_snapshots(keyed: DataFrame, ctx: RunContext) -> DataFrame:
    """Cumulative snapshot rows, one per UTC delivery date.

    ``keyed`` holds clean records with ``delivered_at`` and ``match_key``.
    """
    day = utc_date("delivered_at").alias("day")
    records = keyed.select(day, "match_key", *[c.alias(n) for n, c in defect_conditions().items()])
    per_day = records.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col(n)).cast("long").alias(n) for n in DEFECTS],
    )
    first_seen = records.groupBy("match_key").agg(F.min("day").alias("day"))
    new_keys = first_seen.groupBy("day").agg(F.count(F.lit(1)).alias("new_entities"))
    days = per_day.join(new_keys, "day", "left").fillna(0, ["new_entities"])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = days.select(
        "day",
        F.sum("records").over(running).cast("long").alias("raw_count"),
        F.sum("new_entities").over(running).cast("long").alias("golden_count"),
        *[F.sum(n).over(running).cast("long").alias(n) for n in DEFECTS],
    )
    return cum.select(
        F.col("day").alias("kpi_date"),
        F.lit(ctx.run_id).alias("run_id"),
        "raw_count",
        F.col("raw_count").alias("clean_count"),
        "golden_count",
        dedup_rate_col(F.col("raw_count"), F.col("golden_count")).alias("dedup_rate"),
        *[percent(F.col(n), F.col("raw_count")).alias(f"{n}_rate") for n in DEFECTS],
        percent(F.col("golden_count"), F.col("golden_count")).alias("enrichment_success_rate"),
        percent(F.lit(0), F.col("golden_count")).alias("enrichment_failed_rate"),
        F.lit(0).cast("long").alias("enrichment_pending_count"),
        F.lit(ctx.run_ts).cast("timestamp").alias("calculated_at"),
    ).select(*SNAPSHOT_COLUMNS)


def append_history(snapshots: DataFrame, history_path: str, days: list | None = None) -> None:
    """Write snapshot rows into the history table, replacing only their days."""
    if days is not None:
        snapshots = snapshots.where(F.col("kpi_date").isin(days))
    replace_partitions(snapshots, history_path, ["kpi_date"])


HISTORY_SCHEMA = (
    "run_id string, raw_count bigint, clean_count bigint, golden_count bigint, dedup_rate decimal(5,2), "
    "missing_phone_rate decimal(5,2), invalid_phone_rate decimal(5,2), missing_geo_rate decimal(5,2), "
    "invalid_geo_rate decimal(5,2), price_parse_failed_rate decimal(5,2), enrichment_success_rate decimal(5,2), "
    "enrichment_failed_rate decimal(5,2), enrichment_pending_count bigint, calculated_at timestamp, kpi_date date"
)
