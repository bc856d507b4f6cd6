"""Attach one-row results (statistics, bounds, a reference instant) to every row.

A global aggregate has exactly one row. It is computed once, its row is
fetched to the driver (bounded by construction: one row of a few numbers) and
attached as a struct of constants, so the main plan has no join and no
subquery that later optimisations could copy and re-run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _constant(value, data_type: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, T.TimestampNTZType) and isinstance(value, datetime):
        return F.lit(value.isoformat(sep=" ")).cast(data_type)
    return F.lit(value).cast(data_type)


def one_row(one_row_df: DataFrame) -> Column:
    """The single row of ``one_row_df`` as a struct of typed constants."""
    rows = one_row_df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one row, got {len(rows)}")
    row = rows[0]
    return F.struct(*[_constant(row[f.name], f.dataType).alias(f.name) for f in one_row_df.schema.fields])


def with_one_row(df: DataFrame, one_row_df: DataFrame, name: str) -> DataFrame:
    """Add column ``name``: a struct of ``one_row_df``'s values, the same on every row."""
    return df.withColumn(name, one_row(one_row_df))
