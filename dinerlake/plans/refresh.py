"""The full and selective refresh of the eight published tables.

Each table is written whole under an output folder and every later table
reads the stored earlier ones, as the layers are materialized one by one.
Bronze is stored before anything reads it, so its random row ids are fixed
once for every downstream table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from dinerlake.context import RunContext
from dinerlake.operators.clean import clean_listings
from dinerlake.operators.enrich import enrichment_status, placeholder_attributes
from dinerlake.operators.ingest import bronze_rows
from dinerlake.operators.marts import entity_dimension
from dinerlake.operators.quality import quality_snapshot
from dinerlake.operators.resolve import golden_records, record_crosswalk
from dinerlake.sources.tables import read_table, write_table

BRONZE = "bronze_restaurants_raw"
CLEAN = "silver_restaurants_clean"
GOLDEN = "silver_restaurants_golden"
CROSSWALK = "silver_restaurants_map_raw_to_golden"
ENRICHED = "silver_restaurants_enriched"
STATUS = "enrichment_status"
DIMENSION = "gold_restaurant_dim"
KPI = "gold_quality_kpi"

# Build order, with the stored tables each one reads.
TABLE_INPUTS: dict[str, tuple[str, ...]] = {
    BRONZE: (),
    CLEAN: (BRONZE,),
    GOLDEN: (CLEAN,),
    CROSSWALK: (CLEAN,),
    ENRICHED: (GOLDEN,),
    STATUS: (GOLDEN,),
    DIMENSION: (GOLDEN, ENRICHED),
    KPI: (BRONZE, CLEAN, GOLDEN, STATUS),
}
TABLES = list(TABLE_INPUTS)


def table_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def _builders(ctx: RunContext) -> dict[str, Callable[..., DataFrame]]:
    return {
        CLEAN: lambda bronze: clean_listings(bronze, ctx),
        GOLDEN: lambda clean: golden_records(clean, ctx),
        CROSSWALK: lambda clean: record_crosswalk(clean, ctx),
        ENRICHED: lambda golden: placeholder_attributes(golden, ctx),
        STATUS: lambda golden: enrichment_status(golden, ctx),
        DIMENSION: lambda golden, enriched: entity_dimension(golden, enriched, ctx),
        KPI: lambda bronze, clean, golden, status: quality_snapshot(bronze, clean, golden, status, ctx),
    }


def build_table(
    spark: SparkSession, name: str, out_dir: str, ctx: RunContext, source: DataFrame | None = None
) -> int:
    """Rebuild one table from its stored inputs (bronze from ``source``), replace
    it whole and return its stored row count."""
    path = table_path(out_dir, name)
    if name == BRONZE:
        if source is None:
            raise ValueError("bronze is built from the delivered listings; pass source")
        df = bronze_rows(source, ctx)
    else:
        inputs = [read_table(spark, table_path(out_dir, t)) for t in TABLE_INPUTS[name]]
        df = _builders(ctx)[name](*inputs)
    write_table(df, path)
    return read_table(spark, path).count()


def refresh_all(spark: SparkSession, source: DataFrame, out_dir: str, ctx: RunContext) -> DataFrame:
    """Rebuild all eight tables in dependency order; one row per table with its
    stored row count. Each table is a separate write job reading the stored
    tables before it."""
    counts = [(name, build_table(spark, name, out_dir, ctx, source)) for name in TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_selected(
    spark: SparkSession, select: Iterable[str], out_dir: str, ctx: RunContext
) -> DataFrame:
    """Rebuild only the named tables, in dependency order, from the stored
    versions of their inputs; every other table is left untouched."""
    wanted = set(select)
    unknown = wanted - set(TABLES) - {BRONZE}
    if unknown:
        raise KeyError(f"unknown tables: {sorted(unknown)}")
    if BRONZE in wanted:
        raise ValueError("bronze is rebuilt from the delivered listings; use refresh_all")
    counts = [(name, build_table(spark, name, out_dir, ctx)) for name in TABLES if name in wanted]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def stored_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The eight stored tables of a refresh, by name."""
    return {name: read_table(spark, table_path(out_dir, name)) for name in TABLES}
