"""Scans and sinks: stored tables, delivered CSV files and the raw feed layout."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine listing columns as named in bronze, in delivered order.
LISTING_COLUMNS = [
    "category",
    "restaurant_address",
    "restaurant_name",
    "restaurant_phone",
    "restaurant_price_range",
    "restaurant_website",
    "restaurant_yelp_url",
    "restaurant_latitude",
    "restaurant_longitude",
]

# The CSV header of a delivered listing file, mapped to the bronze names.
CSV_HEADER_TO_COLUMN = {
    "Category": "category",
    "Restaurant Address": "restaurant_address",
    "Restaurant Name": "restaurant_name",
    "Restaurant Phone": "restaurant_phone",
    "Restaurant Price Range": "restaurant_price_range",
    "Restaurant Website": "restaurant_website",
    "Restaurant Yelp URL": "restaurant_yelp_url",
    "Restaurant Latitude": "restaurant_latitude",
    "Restaurant Longitude": "restaurant_longitude",
}

COORDINATE_TYPE = T.DecimalType(38, 18)

LISTING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LISTING_COLUMNS[:7]]
    + [T.StructField(c, COORDINATE_TYPE) for c in LISTING_COLUMNS[7:]]
)

# The delivered feed: lineage columns followed by the nine listing columns.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("observed_at", T.TimestampType()),
    ]
    + LISTING_SCHEMA.fields
)

# Cell texts that a delivered CSV uses for a missing value.
CSV_NULL_TOKENS = ("", "null")


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a stored Parquet table, whole or projected to ``columns`` in that order.

    The projection reaches the Parquet reader, so only the named columns are read.
    """
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace the table at ``path`` in full.

    Spark's commit protocol publishes task output only when the whole job
    commits; a failed job leaves no new rows visible. The plan must not read
    ``path`` itself.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` holds rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path`` and return the stored table.

    Used wherever later steps must see one fixed version of rows that carry
    random ids, and to cut long lineages.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new folder under ``parent`` for tables that nothing reads after the block; removed at its end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{parent}/scratch-{uuid.uuid4().hex}")
    try:
        yield path.toString()
    finally:
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename delivered CSV headers to bronze names; other columns pass through."""
    mapping = mapping if mapping is not None else CSV_HEADER_TO_COLUMN
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def _null_token_to_null(c: Column) -> Column:
    return F.when(~c.isin(*CSV_NULL_TOKENS), c)


def load_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load delivered listing CSV files into the typed nine-column listing table.

    Files have a header, quoted cells with doubled inner quotes, and cells that
    may span lines. Every cell is read as text against the declared header,
    never inferred; a malformed record fails the read instead of being split.
    Empty cells and the bare word ``null`` become NULL; coordinates are then
    cast to decimal(38,18) keeping their full written precision.

    Records end with LF; a CR or CRLF inside a quoted cell is kept as written.
    ``multiLine`` files cannot be split inside, so parallelism comes from the
    number of files.
    """
    text_schema = T.StructType([T.StructField(h, T.StringType()) for h in CSV_HEADER_TO_COLUMN])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("lineSep", "\n")
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("nullValue", "\u0000never\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    renamed = rename_columns(raw)
    cols = []
    for name in LISTING_COLUMNS:
        c = _null_token_to_null(F.col(name))
        if name in ("restaurant_latitude", "restaurant_longitude"):
            c = c.cast(COORDINATE_TYPE)
        cols.append(c.alias(name))
    return renamed.select(*cols)
