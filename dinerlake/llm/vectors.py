"""Which rows of an embeddings table hold a usable vector."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable() -> Column:
    """Whether a row has a vec_id and an ``embedding`` that can be compared; never null."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(embeddings: DataFrame, *columns: str) -> DataFrame:
    """(vec_id, vector array<double>, ``columns``) of rows that can be compared.

    Null, empty and zero vectors and those with a null or non-finite component are left
    out, as are rows without vec_id. Shorter vectors are filled up with zeros.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.where(is_usable()).select("vec_id", vector.alias("vector"), *columns)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of vectors of one length as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))
