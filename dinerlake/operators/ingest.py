"""Bronze layer: lineage stamping of delivered listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.context import RunContext
from dinerlake.functions.ids import random_uuid
from dinerlake.sources.tables import LISTING_COLUMNS

BRONZE_COLUMNS = ["raw_id", "load_batch_id", "ingested_at", "source_file", *LISTING_COLUMNS]


def stamp_ingestion(
    df: DataFrame,
    ctx: RunContext,
    id_col: str | None = None,
    batch_col: str | None = None,
) -> DataFrame:
    """Append ``raw_id``, ``load_batch_id`` and ``ingested_at`` to every row.

    ``raw_id`` is a fresh random version-4 UUID per row, or the text of
    ``id_col`` when given. ``load_batch_id`` is the run id, or ``batch_col``'s
    value when given. A narrow projection: no shuffle.
    """
    raw_id = F.col(id_col).cast("string") if id_col else random_uuid()
    batch = F.col(batch_col) if batch_col else F.lit(ctx.run_id)
    return df.withColumns(
        {
            "raw_id": raw_id,
            "load_batch_id": batch,
            "ingested_at": F.lit(ctx.run_ts).cast("timestamp"),
        }
    )


def bronze_rows(df: DataFrame, ctx: RunContext, batch_col: str | None = None) -> DataFrame:
    """Stamped feed rows in the 13-column bronze layout (values untouched)."""
    return stamp_ingestion(df, ctx, batch_col=batch_col).select(*BRONZE_COLUMNS)
