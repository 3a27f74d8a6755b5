"""Outlier detection with the sigma rule, in a single pass or by iterative sigma clipping."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.operators.frames import alias_columns, union_all
from wardtally.operators.hot_keys import find_hot_keys
from wardtally.operators.joins import lookup_join
from wardtally.workspace import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGMAS = 3.0
# Floating-point tolerance so that a value exactly on the threshold is never an outlier.
_TIE_MARGIN = 1 + 1e-12

_CLIP_RESULT_TYPES = {
    "kept": "bigint",
    "passes": "int",
    "mean": "double",
    "stddev": "double",
    "min_value": "double",
    "max_value": "double",
}


def moments(column: str = "value") -> list[Column]:
    """Build the aggregates ``n``, ``mean`` and sample ``stddev`` (exactly 0 for equal values)."""
    has_variance = f"min({column}) < max({column})"
    return alias_columns(
        n=F.count(column),
        mean=F.expr(f"if({has_variance}, avg({column}), min({column}))"),
        stddev=F.expr(
            f"if({has_variance}, stddev_samp({column}), if(count({column}) > 1, 0D, NULL))"
        ),
    )


def exceeds_sigmas(deviation: Column, sigmas: float = SIGMAS) -> Column:
    """Check that ``stddev`` is positive and the absolute deviation exceeds ``sigmas * stddev``."""
    stddev = F.col("stddev")
    return (stddev > 0) & (F.abs(deviation) > stddev * (sigmas * _TIE_MARGIN))


def outliers(df: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Return outliers in ``value`` with their ``side``. Requires the :func:`moments` columns."""
    outliers_df = df.where(exceeds_sigmas(F.expr("value - mean"), sigmas))
    return outliers_df.withColumn("side", F.expr("if(value < mean, 'low', 'high')"))


def sigma_clip(
    weighted_df: DataFrame, keys: Sequence[str], sigmas: float = SIGMAS
) -> DataFrame:
    """Remove outliers from each group of weighted values until convergence and summarize the rest.

    ``passes`` counts the passes that removed values. Groups with few enough distinct values are
    clipped in memory in one task. Larger groups use one distributed aggregation per pass.
    """
    hot_keys = find_hot_keys(weighted_df, keys)
    if hot_keys is None:
        return _clip_in_memory(weighted_df, keys, sigmas)
    hot_df, regular_df = hot_keys.split(weighted_df)
    return _clip_in_memory(regular_df, keys, sigmas).unionByName(
        _clip_distributed(hot_df, keys, sigmas)
    )


def _clip_in_memory(
    weighted_df: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    def clip_group(group: pa.Table) -> pa.Table:
        stats = _clip_values(
            group["value"].to_numpy(), group["weight"].to_numpy(), sigmas
        )
        return pa.table({**{key: group[key].slice(0, 1) for key in keys}, **stats})

    fields = [*weighted_df.select(*keys).dtypes, *_CLIP_RESULT_TYPES.items()]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields)
    return weighted_df.groupBy(*keys).applyInArrow(clip_group, schema)


def _clip_values(
    values: np.ndarray, weights: np.ndarray, sigmas: float
) -> dict[str, Sequence]:
    passes = 0
    while True:
        row_count = int(weights.sum())
        if len(values) == 1:
            mean = values[0]
            stddev = 0.0 if row_count > 1 else None
            break
        mean = np.sum(weights * values) / row_count
        stddev = np.sqrt(np.sum(weights * (values - mean) ** 2) / (row_count - 1))
        is_outlier = np.abs(values - mean) > stddev * (sigmas * _TIE_MARGIN)
        if not (stddev > 0 and is_outlier.any()):
            break
        values = values[~is_outlier]
        weights = weights[~is_outlier]
        passes = passes + 1
    return {
        "kept": [row_count],
        "passes": pa.array([passes], pa.int32()),
        "mean": [mean],
        "stddev": pa.array([stddev], pa.float64()),
        "min_value": [values.min()],
        "max_value": [values.max()],
    }


def _clip_distributed(
    weighted_df: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    """Clip by narrowing each group's ``low`` and ``high`` bounds, without rewriting the values.

    Sums are centred on the previous pass's mean. If that is far from the new mean, as after an
    extreme outlier is removed, they lose precision and the pass is repeated around the new mean.
    """
    values_df = materialize(
        weighted_df.select(F.struct(*keys).alias("group"), "value", "weight")
    )
    initial_cols = alias_columns(
        low=F.lit(-math.inf), high=F.lit(math.inf), centre=F.lit(0.0), passes=F.lit(0)
    )
    bounds_df = values_df.select("group").distinct().select("group", *initial_cols)

    mean = F.col("mean")
    threshold = F.col("stddev") * (sigmas * _TIE_MARGIN)
    needs_recentring = F.expr(
        "min_value < max_value AND total * total / kept > 0.9 * squares"
    )
    has_outliers = (F.col("min_value") < mean - threshold) | (
        F.col("max_value") > mean + threshold
    )
    should_clip = (
        ~needs_recentring & (threshold > 0) & (threshold < math.inf) & has_outliers
    )
    should_continue = (needs_recentring | should_clip).eqNullSafe(True)

    converged_dfs = []
    while True:
        stats_df = materialize(_describe_ranges(values_df, bounds_df))
        converged_dfs.append(
            stats_df.where(~should_continue).select("group.*", *_CLIP_RESULT_TYPES)
        )
        bounds_df = stats_df.where(should_continue).select(
            "group",
            F.greatest("low", F.when(should_clip, mean - threshold)).alias("low"),
            F.least("high", F.when(should_clip, mean + threshold)).alias("high"),
            mean.alias("centre"),
            (F.col("passes") + should_clip.cast("int")).alias("passes"),
        )
        if bounds_df.isEmpty():
            return union_all(converged_dfs)


def _describe_ranges(values_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    sums_df = (
        lookup_join(values_df, bounds_df, ["group"], "inner")
        .where("value BETWEEN low AND high")
        .groupBy(*bounds_df.columns)
        .agg(
            F.expr("sum(weight) AS kept"),
            F.expr("sum(weight * (value - centre)) AS total"),
            F.expr("sum(weight * (value - centre) * (value - centre)) AS squares"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )
    sum_of_squares_sql = (
        "if(min_value < max_value, greatest(squares - total * total / kept, 0), 0)"
    )
    return sums_df.selectExpr(
        "*",
        "if(min_value < max_value, centre + total / kept, min_value) AS mean",
        f"sqrt(try_divide({sum_of_squares_sql}, kept - 1)) AS stddev",
    )
