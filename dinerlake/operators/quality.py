"""Data-quality reports: layer counts, defect and enrichment rates, the KPI
snapshot and the declared unique / not-null checks.

Every report is a global or grouped aggregation whose conditional counts are
computed in a single ``agg`` per table, so each table is scanned once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlake.context import RunContext
from dinerlake.functions.rates import percent

DEFECTS = ["missing_phone", "invalid_phone", "missing_geo", "invalid_geo", "price_parse_failed"]

SNAPSHOT_COLUMNS = [
    "kpi_date",
    "run_id",
    "raw_count",
    "clean_count",
    "golden_count",
    "dedup_rate",
    "missing_phone_rate",
    "invalid_phone_rate",
    "missing_geo_rate",
    "invalid_geo_rate",
    "price_parse_failed_rate",
    "enrichment_success_rate",
    "enrichment_failed_rate",
    "enrichment_pending_count",
    "calculated_at",
]

CHECK_REPORT_COLUMNS = ["check_id", "table_name", "column_name", "check_type", "failures", "passed"]


def _count() -> Column:
    return F.count(F.lit(1))


def defect_conditions() -> dict[str, Column]:
    """The snapshot's defect definitions (not the per-record flags)."""
    return {
        "missing_phone": ~F.col("phone_valid"),
        "invalid_phone": F.col("phone_e164").isNotNull() & ~F.col("phone_valid"),
        "missing_geo": ~F.col("geo_valid"),
        "invalid_geo": F.col("latitude").isNotNull() & ~F.col("geo_valid"),
        "price_parse_failed": F.col("price_min").isNull() & F.col("price_max").isNull(),
    }


def defect_count_aggs() -> list[Column]:
    return [F.count_if(c).cast("long").alias(n) for n, c in defect_conditions().items()]


def defect_rate_cols(count_col: str = "clean_count") -> list[Column]:
    return [percent(F.col(n), F.col(count_col)).alias(f"{n}_rate") for n in DEFECTS]


def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(_count().alias(name))


def layer_counts(bronze: DataFrame, clean: DataFrame, golden: DataFrame) -> DataFrame:
    """Row counts of bronze, clean and golden (three one-row aggregates)."""
    return (
        row_count(bronze, "raw_count")
        .crossJoin(row_count(clean, "clean_count"))
        .crossJoin(row_count(golden, "golden_count"))
    )


def defect_counts(clean: DataFrame) -> DataFrame:
    """Clean row count and the five snapshot defect counts in one scan; zeros on empty input."""
    return clean.agg(_count().alias("clean_count"), *defect_count_aggs())


def status_counts(status: DataFrame) -> DataFrame:
    """Total, success, failed and pending status rows (exact, case-sensitive)."""
    return status.agg(
        _count().alias("total"),
        *[
            F.count_if(F.col("status") == s).cast("long").alias(f"{s}_count")
            for s in ("success", "failed", "pending")
        ],
    )


def dedup_rate_col(raw: Column, golden: Column) -> Column:
    """100 x (1 - golden / raw) from the exact ratio, rounded half up; 0 for no records."""
    return percent(raw - golden, raw)


def dedup_rate(bronze: DataFrame, golden: DataFrame) -> DataFrame:
    counts = row_count(bronze, "raw_count").crossJoin(row_count(golden, "golden_count"))
    return counts.select(dedup_rate_col(F.col("raw_count"), F.col("golden_count")).alias("dedup_rate"))


def defect_rates(clean: DataFrame) -> DataFrame:
    return defect_counts(clean).select(*defect_rate_cols())


def enrichment_rates(status: DataFrame) -> DataFrame:
    return status_counts(status).select(
        percent(F.col("success_count"), F.col("total")).alias("enrichment_success_rate"),
        percent(F.col("failed_count"), F.col("total")).alias("enrichment_failed_rate"),
        F.col("pending_count").alias("enrichment_pending_count"),
    )


def quality_snapshot(
    bronze: DataFrame, clean: DataFrame, golden: DataFrame, status: DataFrame, ctx: RunContext
) -> DataFrame:
    """The one-row KPI snapshot of a run.

    Four one-row aggregates (one scan per table) joined by cross joins whose
    sides are exactly one row each, so the join is bounded by construction.
    Empty inputs still give one row of zeros.
    """
    one = (
        row_count(bronze, "raw_count")
        .crossJoin(defect_counts(clean))
        .crossJoin(row_count(golden, "golden_count"))
        .crossJoin(status_counts(status))
    )
    return one.select(
        F.lit(ctx.run_date).alias("kpi_date"),
        F.lit(ctx.run_id).alias("run_id"),
        "raw_count",
        "clean_count",
        "golden_count",
        dedup_rate_col(F.col("raw_count"), F.col("golden_count")).alias("dedup_rate"),
        *defect_rate_cols(),
        percent(F.col("success_count"), F.col("total")).alias("enrichment_success_rate"),
        percent(F.col("failed_count"), F.col("total")).alias("enrichment_failed_rate"),
        F.col("pending_count").alias("enrichment_pending_count"),
        F.lit(ctx.run_ts).cast("timestamp").alias("calculated_at"),
    )


def fsa_quality_rates(clean: DataFrame) -> DataFrame:
    """The snapshot's defect rates per forward sortation area (NULL area as one row)."""
    return (
        clean.groupBy("fsa")
        .agg(_count().alias("clean_count"), *defect_count_aggs())
        .select("fsa", "clean_count", *defect_rate_cols())
    )


def batch_quality_kpi(keyed: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Per delivery batch: records, distinct entities, dedup rate and defect rates
    of the batch's own records.

    Distinct entities are counted with a two-level aggregation: (batch, entity)
    first, which spreads a batch over many tasks and pre-aggregates map-side,
    then per batch.
    """
    per_entity = keyed.groupBy(batch_col, "restaurant_id").agg(
        _count().alias("_rows"), *[F.sum(F.when(c, 1).otherwise(0)).alias(n) for n, c in defect_conditions().items()]
    )
    per_batch = per_entity.groupBy(batch_col).agg(
        F.sum("_rows").cast("long").alias("raw_count"),
        _count().alias("golden_count"),
        *[F.sum(n).cast("long").alias(n) for n in DEFECTS],
    )
    return per_batch.select(
        batch_col,
        "raw_count",
        "golden_count",
        dedup_rate_col(F.col("raw_count"), F.col("golden_count")).alias("dedup_rate"),
        *defect_rate_cols("raw_count"),
    )


# --- declared checks -------------------------------------------------------------


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value occurring more than once, with its count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(_count().alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is NULL (an empty string is not NULL)."""
    return df.where(F.col(col).isNull())


def run_checks(
    tables: Mapping[str, DataFrame],
    suite: DataFrame,
    select: str | None = None,
) -> DataFrame:
    """Run the declared unique and not-null checks; one report row per check.

    ``suite`` holds (check_id, table_name, column_name, check_type); it is a
    small, fixed declaration list, so it is read to the driver to plan the
    checks. Each table gets one aggregation for all its not-null checks, and
    one grouped count per unique check. No table is modified. ``select``
    restricts the run to one table's checks (exact name).
    """
    if select is not None:
        suite = suite.where(F.col("table_name") == F.lit(select))
    spark = suite.sparkSession
    rows = suite.select("check_id", "table_name", "column_name", "check_type").collect()
    by_table: dict[str, list[tuple[int, str, str]]] = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append((r.check_id, r.column_name, r.check_type))

    parts: list[DataFrame] = []
    for table_name, checks in by_table.items():
        if table_name not in tables:
            raise KeyError(f"no table named {table_name!r} to check")
        df = tables[table_name]
        not_null = [(cid, col) for cid, col, kind in checks if kind == "not_null"]
        if not_null:
            parts.append(
                df.agg(
                    F.array(
                        *[
                            F.struct(
                                F.lit(cid).cast("long").alias("check_id"),
                                F.count_if(F.col(col).isNull()).cast("long").alias("failures"),
                            )
                            for cid, col in not_null
                        ]
                    ).alias("r")
                ).select(F.explode("r").alias("r")).select("r.*")
            )
        for cid, col, kind in checks:
            if kind == "unique":
                parts.append(
                    check_unique(df, col).agg(_count().alias("failures")).select(
                        F.lit(cid).cast("long").alias("check_id"), "failures"
                    )
                )
            elif kind != "not_null":
                raise ValueError(f"unknown check type {kind!r}")
    if not parts:
        return spark.createDataFrame([], "check_id bigint, table_name string, column_name string, "
                                     "check_type string, failures bigint, passed boolean")
    failures = parts[0]
    for p in parts[1:]:
        failures = failures.unionByName(p)
    return (
        suite.select("check_id", "table_name", "column_name", "check_type")
        .join(failures, "check_id")
        .select(*CHECK_REPORT_COLUMNS[:5], (F.col("failures") == 0).alias("passed"))
    )


def crosswalk_reconciliation(
    bronze: DataFrame, clean: DataFrame, crosswalk: DataFrame, golden: DataFrame
) -> DataFrame:
    """Checks that the layers agree on records and entities; one row per invariant.

    raw_ids_match: raw_ids present in some but not all of bronze, clean and
    crosswalk. crosswalk_ids_in_golden: crosswalk rows whose entity is not in
    golden. golden_ids_in_crosswalk: golden rows without a crosswalk row.
    source_count_matches: golden rows whose source_count differs from their
    crosswalk row count.
    """
    ids = (
        bronze.select("raw_id", F.lit(1).alias("b"), F.lit(0).alias("c"), F.lit(0).alias("x"))
        .unionByName(clean.select("raw_id", F.lit(0).alias("b"), F.lit(1).alias("c"), F.lit(0).alias("x")))
        .unionByName(crosswalk.select("raw_id", F.lit(0).alias("b"), F.lit(0).alias("c"), F.lit(1).alias("x")))
        .groupBy("raw_id")
        .agg(F.max("b").alias("b"), F.max("c").alias("c"), F.max("x").alias("x"))
    )
    raw_ids = ids.agg(F.count_if((F.col("b") + F.col("c") + F.col("x")) < 3).cast("long").alias("failures"))

    per_entity = crosswalk.groupBy("restaurant_id").agg(_count().alias("xw_rows"))
    golden_ids = golden.select("restaurant_id", "source_count", F.lit(True).alias("in_golden"))
    both = per_entity.join(golden_ids, "restaurant_id", "full_outer")
    entity_checks = both.agg(
        F.sum(F.when(F.col("in_golden").isNull(), F.col("xw_rows")).otherwise(0)).cast("long").alias("xw_not_in_golden"),
        F.count_if(F.col("in_golden") & F.col("xw_rows").isNull()).cast("long").alias("golden_not_in_xw"),
        F.count_if(F.col("in_golden") & ~F.col("source_count").eqNullSafe(F.coalesce(F.col("xw_rows"), F.lit(0))))
        .cast("long")
        .alias("count_mismatch"),
    )
    report = raw_ids.crossJoin(entity_checks)
    stacked = report.select(
        F.explode(
            F.array(
                F.struct(F.lit("raw_ids_match").alias("check_name"), F.col("failures").alias("failures")),
                F.struct(F.lit("crosswalk_ids_in_golden").alias("check_name"), F.col("xw_not_in_golden").alias("failures")),
                F.struct(F.lit("golden_ids_in_crosswalk").alias("check_name"), F.col("golden_not_in_xw").alias("failures")),
                F.struct(F.lit("source_count_matches").alias("check_name"), F.col("count_mismatch").alias("failures")),
            )
        ).alias("r")
    ).select("r.*")
    return stacked.select(
        "check_name", F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures")
    ).withColumn("passed", F.col("failures") == 0)
