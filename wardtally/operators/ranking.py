"""Top-k operators. Each reduces a partition to its local top rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. The window runs on those rows only."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark turns the filter into a per-group limit before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's maximum row by ``order``. Nulls sort lowest; other columns break ties."""
    tiebreak_cols = [
        name for name in df.columns if name not in keys and name not in order
    ]
    max_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *tiebreak_cols)).alias("_row")
    )
    return max_df.select(*keys, "_row.*").select(*df.columns)
