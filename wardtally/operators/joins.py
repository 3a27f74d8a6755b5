"""Skew-resistant joins that broadcast small tables and salt hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from wardtally import settings
from wardtally.functions.text import quoted_name
from wardtally.operators.frames import estimated_bytes
from wardtally.operators.hot_keys import HotKeys, find_hot_keys
from wardtally.workspace import materialize


class Lookup:
    """A materialized lookup table of measured size, with one row or a bounded few per key.

    Spark cannot know the size of an aggregate in advance, so it would shuffle the large side
    before finding out that a broadcast was enough.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self.rows = materialize(rows)
        self.size_bytes = _estimate_hash_table_bytes(self.rows)

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= settings.broadcast_bytes(self.rows.sparkSession)

    def join_to(
        self,
        fact_df: DataFrame,
        how: str = "left",
        may_be_skewed: bool = True,
        sizes_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``fact_df`` to the table: ``left``, ``inner``, ``left_semi`` or ``left_anti``.

        A small table is broadcast. A large one is shuffled, salting the hot keys of ``fact_df``.
        ``sizes_from`` is an optional DataFrame that is cheaper to sample for hot keys.
        """
        if self.is_small:
            return fact_df.join(F.broadcast(self.rows), self.keys, how)
        sizing_df = fact_df if sizes_from is None else sizes_from
        hot_keys = (
            find_hot_keys(sizing_df, self.keys)
            if may_be_skewed and not fact_df.isStreaming
            else None
        )
        if hot_keys is None:
            return fact_df.join(self.rows, self.keys, how)
        fact_df, lookup_df = _salt(hot_keys, fact_df, self.rows, "_salt")
        return fact_df.join(lookup_df, [*self.keys, "_salt"], how).drop("_salt")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    **hints,
) -> DataFrame:
    """Join to a single-use :class:`Lookup`, forwarding ``hints`` to ``join_to``."""
    if _is_auto_broadcastable(lookup_df):
        return fact_df.join(lookup_df, list(keys), how)
    return Lookup(lookup_df, keys).join_to(fact_df, how, **hints)


def many_to_many_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, handling hot keys on either or both sides."""
    join_keys = list(keys)
    if _is_auto_broadcastable(left_df) or _is_auto_broadcastable(right_df):
        return left_df.join(right_df, join_keys)
    left_hot_keys = find_hot_keys(left_df, keys)
    right_hot_keys = find_hot_keys(right_df, keys)
    if left_hot_keys:
        left_df, right_df = _salt(left_hot_keys, left_df, right_df, "_left_salt")
        join_keys.append("_left_salt")
    if right_hot_keys:
        right_df, left_df = _salt(right_hot_keys, right_df, left_df, "_right_salt")
        join_keys.append("_right_salt")
    return left_df.join(right_df, join_keys).drop("_left_salt", "_right_salt")


def _salt(
    hot_keys: HotKeys, skewed_df: DataFrame, other_df: DataFrame, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys on the skewed side and replicate the other side's rows once per salt value.

    The salt is derived from the source partition id. Unlike a row hash, this also spreads duplicate
    rows; unlike a random salt, it is deterministic across task retries.
    """
    num_salts = F.col(salt_col)
    return (
        hot_keys.with_pieces(skewed_df, salt_col).withColumn(
            salt_col, F.spark_partition_id() % num_salts
        ),
        hot_keys.with_pieces(other_df, salt_col).withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
    )


def _is_auto_broadcastable(df: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within Spark's auto-broadcast threshold."""
    return estimated_bytes(df) <= settings.auto_broadcast_bytes(df.sparkSession)


def _estimate_hash_table_bytes(rows: DataFrame) -> int:
    """Estimate hash table size: 8 bytes per field, plus variable-length data and row overhead."""
    size_exprs = [
        _cell_bytes(quoted_name(field.name), field.dataType) for field in rows.schema
    ]
    return rows.selectExpr(f"coalesce(sum(24L + {' + '.join(size_exprs)}), 0)").first()[
        0
    ]


def _cell_bytes(name: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, StructType):
        size_exprs = (
            _cell_bytes(f"{name}.{quoted_name(field.name)}", field.dataType)
            for field in data_type
        )
        return " + ".join(["16", *size_exprs])
    if isinstance(data_type, AtomicType):
        return "8"
    raise TypeError(f"Cannot measure the nested column {name} of a lookup table")
