"""Duplicate, key and referential integrity checks. Hot keys are pre-aggregated to avoid skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardtally.functions.text import quoted_name
from wardtally.operators.hot_keys import find_hot_keys
from wardtally.operators.profiling import Tables, aggregate_columns, cells, columns_of
from wardtally.workspace import materialize

_WORD_BITS = 64
# Number of consecutive ids sent to one task. Their rows tend to be similar and compress well.
_RANGE_IDS = 1024


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Summarize exact duplicates in one row, comparing full values rather than hashes."""
    return _copies(df).selectExpr(
        "nvl(sum(_copies), 0) AS row_count",
        "count(*) AS distinct_rows",
        "nvl(sum(_copies - 1), 0) AS duplicate_rows",
        "count_if(_copies > 1) AS repeated_groups",
        "nvl(max(_copies), 0) AS max_copies",
    )


def key_summary(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Summarize key validity in one row. A duplicate key is conflicting if its rows differ."""
    # Rows with a null key column are only counted, so their other values need not be shuffled.
    has_key = F.expr(_all_not_null(key))
    value_cols = [F.col(quoted_name(name)) for name in df.columns if name not in key]
    masked_df = df.select(
        *key, *(F.when(has_key, c).alias(f"_{i}") for i, c in enumerate(value_cols))
    )
    key_stats_df = _aggregate_by_key(masked_df, key).select(
        "_rows", "_differ", has_key.alias("has_key")
    )
    return key_stats_df.selectExpr(
        "nvl(sum(if(has_key, 0, _rows)), 0) AS null_key_rows",
        "count_if(has_key) AS distinct_keys",
        "count_if(has_key AND _rows > 1) AS repeated_keys",
        "count_if(has_key AND _differ) AS conflicting_keys",
    ).withColumn("is_key", F.expr("null_key_rows = 0 AND repeated_keys = 0"))


def relationship_summary(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Summarize referential integrity between a child and a parent table in one row.

    Both sides are unioned and aggregated by key in place of a full outer join.
    """
    union_df = child_df.select(*key, F.lit(True).alias("_is_child")).union(
        parent_df.select(*key, F.lit(False))
    )
    key_stats_df = (
        union_df.groupBy(*key)
        .agg(
            F.expr("count_if(_is_child) AS _rows"),
            F.expr("bool_or(NOT _is_child) AS _known"),
        )
        .selectExpr(
            "_rows AS children", "_known AS known", f"{_all_not_null(key)} AS has_key"
        )
    )
    is_child_key = "has_key AND children > 0"
    is_matched = "has_key AND children > 0 AND known"
    return key_stats_df.selectExpr(
        "nvl(sum(children), 0) AS child_rows",
        "nvl(sum(if(has_key, 0, children)), 0) AS null_key_rows",
        "nvl(sum(if(has_key AND NOT known, children, 0)), 0) AS orphan_rows",
        f"count_if({is_child_key}) AS child_keys",
        f"count_if({is_matched}) AS matched_keys",
        f"try_divide(count_if({is_matched}), count_if({is_child_key})) AS containment",
        "count_if(has_key AND children = 0) AS unused_parent_keys",
    )


def find_inclusion_dependencies(
    tables: Tables, data_type: str, min_containment: float
) -> DataFrame:
    """Find cross-table pairs of ``data_type`` columns whose containment meets ``min_containment``.

    Avoids pairwise joins. One shuffle builds, for each distinct value, a bitset of the columns
    that contain it. Summing those bits per column gives its overlap with every other column.
    """
    columns = columns_of(tables, data_type)
    bitset_exprs = {
        f"word{word}": f"bit_or(if(id div {_WORD_BITS} = {word}, 1L << id % {_WORD_BITS}, 0))"
        for word in range(columns[-1].id // _WORD_BITS + 1)
    }
    bit_exprs = [
        f"getbit(word{c.id // _WORD_BITS}, {c.id % _WORD_BITS})" for c in columns
    ]
    overlaps_df = (
        cells(tables, columns)
        .where("value IS NOT NULL")
        .groupBy("value")
        .agg(*(F.expr(sql).alias(name) for name, sql in bitset_exprs.items()))
        .groupBy(*bitset_exprs)
        .agg(F.count("*").alias("n"))
        .selectExpr("*", f"posexplode(array({', '.join(bit_exprs)})) AS (id, held)")
        .where("held = 1")
        .groupBy("id")
        .agg(
            F.expr(
                f"array({', '.join(f'sum(n * {bit})' for bit in bit_exprs)}) AS shared"
            )
        )
    )
    # From here on the data is small: one row per column or column pair.
    column_stats_df = materialize(
        overlaps_df.join(aggregate_columns(tables, columns, non_null="count({})"), "id")
    )
    children_df = column_stats_df.selectExpr(
        "table_name AS child_table",
        "column_name AS child_column",
        "shared[id] AS child_values",
        "posexplode(shared) AS (parent, shared_values)",
    )
    parents_df = column_stats_df.selectExpr(
        "id AS parent",
        "table_name AS parent_table",
        "column_name AS parent_column",
        "shared[id] AS parent_values",
        "shared[id] = non_null AS parent_unique",
    )
    return (
        children_df.join(F.broadcast(parents_df), "parent")
        .withColumn("containment", F.col("shared_values") / F.col("child_values"))
        .where(
            F.expr("child_table != parent_table")
            & (F.col("containment") >= min_containment)
        )
        .select(
            "child_table",
            "child_column",
            "parent_table",
            "parent_column",
            "child_values",
            "parent_values",
            "shared_values",
            "containment",
            "parent_unique",
        )
    )


def _aggregate_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's row count (``_rows``) and whether its rows conflict (``_differ``)."""
    # Spark can group by maps, but cannot order them.
    if any("map<" in dtype for _, dtype in rows.dtypes):
        return _count_distinct_rows_per_key(rows, key)
    first_key = quoted_name(key[0])
    is_integral = isinstance(rows.schema[key[0]].dataType, IntegralType)
    rows = rows.withColumn(
        "_range", F.expr(f"{first_key} div {_RANGE_IDS}" if is_integral else first_key)
    )
    hot_keys = find_hot_keys(rows, ["_range"])
    if hot_keys is None:
        return _by_extremes(rows, key)
    hot_df, regular_df = hot_keys.split(rows)
    return _by_extremes(regular_df, key).union(
        _count_distinct_rows_per_key(hot_df, key)
    )


def _by_extremes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Detect conflicts by comparing each key's min and max row, after one shuffle on ``_range``.

    Repartitioning comes first because partial aggregation would shuffle nearly every row as both
    a min and a max.
    """
    values = F.struct(*rows.drop(*key, "_range").columns)
    return (
        rows.repartition("_range")
        .groupBy(*key, "_range")
        .agg(
            F.count("*").alias("_rows"),
            (F.min(values) != F.max(values)).alias("_differ"),
        )
        .drop("_range")
    )


def _count_distinct_rows_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count each key's distinct rows, which takes two shuffles but spreads a key over all tasks."""
    return (
        _copies(rows)
        .groupBy(*key)
        .agg(F.sum("_copies").alias("_rows"), (F.count("*") > 1).alias("_differ"))
    )


def _copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(quoted_name, df.columns)).agg(F.count("*").alias("_copies"))


def _all_not_null(key: Sequence[str]) -> str:
    return " AND ".join(f"{quoted_name(name)} IS NOT NULL" for name in key)
