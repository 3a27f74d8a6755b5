"""Skew detection: find hot keys, which have too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardtally import settings
from wardtally.workspace import materialize

# Hot keys are hashed into a fixed number of slots to bound the broadcast size.
HASH_SLOTS = 1 << 20
# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 200


@dataclass(frozen=True)
class HotKeys:
    """The hash slots of hot keys, each with the number of splits to spread a key's rows over.

    Null is treated as a regular key. A key whose slot collides with a hot key's is treated as hot,
    which adds minor overhead but does not affect results. ``pieces`` is the overall split count.
    """

    keys: StructType
    slots: DataFrame
    pieces: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a DataFrame into rows with a hot key and all remaining rows."""
        return self._join(df, "left_semi"), self._join(df, "left_anti")

    def with_pieces(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the number of splits for each row's key: 1 unless the key is hot."""
        num_splits = F.coalesce("_pieces", F.lit(1)).alias(output_col)
        return self._join(df, "left").select(*df.columns, num_splits)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(F.broadcast(self.slots), _slot(self.keys) == F.col("_slot"), how)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Estimate group sizes from a small sample and return the hot keys, or ``None`` if none exist.

    Sampling only selects which of two exact strategies handles a key; it never affects results.
    """
    spark = df.sparkSession
    threshold = settings.hot_group_rows(spark)
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    # A few splits per shuffle partition offset uneven hash distribution; more would not help.
    max_splits = 4 * settings.shuffle_partitions(spark)
    keys_df = df.select(*keys)
    hot_keys_df = (
        keys_df.sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / (threshold * sample_fraction)).alias("_times_limit"))
        .where("_times_limit > 1")
        .withColumn(
            "_pieces", F.least(F.lit(max_splits), F.ceil(2 * F.col("_times_limit")))
        )
    )
    total_splits = hot_keys_df.agg(F.sum("_pieces")).first()[0]
    if total_splits is None:
        return None
    slots = hot_keys_df.groupBy(_slot(keys_df.schema).alias("_slot"))
    slots = materialize(slots.agg(F.max("_pieces").alias("_pieces")))
    return HotKeys(keys_df.schema, slots, min(max_splits, total_splits))


def _slot(key_schema: StructType) -> Column:
    return F.pmod(
        F.xxhash64(*(F.col(key.name).cast(key.dataType) for key in key_schema)),
        F.lit(HASH_SLOTS),
    )
