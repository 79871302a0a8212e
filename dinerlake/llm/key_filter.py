"""Sparing rows a shuffle when the other side of a join surely lacks their key.

The keys are hashed into a bitmap of fixed size, stored as at most ``SLOTS / 64``
rows, so it may be broadcast however many keys there are. With more keys more rows
pass as possible matches; the join that follows decides, so results never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be in ``keys``, and those whose key surely is not.

    Both keep the columns of ``rows``. Rows with a null key may be in either part.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    words = (
        keys.select(slot.alias("slot"))
        .groupBy(F.expr("slot div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))").alias("bits"))
    )
    marked = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), slot.alias("slot"))
    marked = marked.withColumn("word", F.expr("slot div 64")).join(F.broadcast(words), "word", "left")
    possible = F.expr("coalesce(getbit(bits, CAST(slot % 64 AS INT)) = 1, false)")
    columns = [F.col(f"row.`{c}`").alias(c) for c in rows.columns]
    return marked.where(possible).select(*columns), marked.where(~possible).select(*columns)
