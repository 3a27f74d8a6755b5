"""Exact descriptive statistics of a numeric column, overall or per group.

Spark's exact ``percentile`` holds all of a group's values in the memory of one task. Here rows are
first aggregated to distinct values weighted by frequency. The cumulative weight then gives the
range of ranks that each value covers, so any quantile can be computed as a regular aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardtally.functions.numbers import zero_if_null
from wardtally.operators.frames import alias_columns
from wardtally.operators.joins import lookup_join
from wardtally.operators.ordered import GroupTotal, RunningTotal, add_window_measures
from wardtally.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Maximum box plot whisker length, as a multiple of the interquartile range (IQR).
WHISKER_IQR_MULTIPLIER = 1.5


def weighted_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Materialize one row per group and distinct ``value``, with its row count as ``weight``.

    Nulls and NaN are dropped. Parameters named ``weighted_df`` expect this schema.
    """
    values_df = df.select(*keys, F.col(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    return materialize(
        values_df.groupBy(*keys, "value").agg(F.count("*").alias("weight"))
    )


def add_cumulative_weights(weighted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the inclusive cumulative weight as ``through``, plus the group's ``n`` and ``mean``."""
    weight = F.col("weight")
    totals_df = add_window_measures(
        weighted_df,
        keys,
        ["value"],
        through=RunningTotal(weight),
        n=GroupTotal(weight),
        value_sum=GroupTotal(weight * F.col("value")),
    )
    return totals_df.withColumn("mean", F.expr("value_sum / n")).drop("value_sum")


def quantile(probability: Column | float) -> Column:
    """Build an aggregate that linearly interpolates the value at ``probability * (n - 1)``.

    Applies to the output of :func:`add_cumulative_weights`.
    """
    position = F.expr("n - 1") * probability
    lower, upper = (
        F.min(F.when(F.col("through") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def describe(cumulative_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``stddev``, min, max and quartiles per group.

    Expects the output of :func:`add_cumulative_weights`.
    """
    # Special-case constant groups: floating-point sums would not give an exact mean or zero stddev.
    has_variance = "min(value) < max(value)"
    stddev_sql = "sqrt(try_divide(sum(weight * pow(value - mean, 2)), max(n) - 1))"
    agg_exprs = alias_columns(
        n=F.max("n"),
        mean=F.expr(f"if({has_variance}, max(mean), min(value))"),
        stddev=F.expr(
            f"CASE WHEN {has_variance} THEN {stddev_sql} WHEN max(n) > 1 THEN 0D END"
        ),
        min_value=F.min("value"),
        **{name: quantile(probability) for name, probability in QUARTILES.items()},
        max_value=F.max("value"),
    )
    return cumulative_df.groupBy(*keys).agg(*agg_exprs)


def describe_column(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the :func:`describe` statistics for a column of unaggregated rows."""
    return describe(
        add_cumulative_weights(weighted_values(df, keys, column), keys), keys
    )


def within_fences() -> Column:
    """Check whether ``value`` lies within the Tukey fences derived from ``q1`` and ``q3``."""
    q1, q3 = F.col("q1"), F.col("q3")
    return F.col("value").between(
        q1 - (q3 - q1) * WHISKER_IQR_MULTIPLIER, q3 + (q3 - q1) * WHISKER_IQR_MULTIPLIER
    )


def box_plot(weighted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the extremes within the fences) and outlier count per group."""
    quartiles_df = describe(add_cumulative_weights(weighted_df, keys), keys).select(
        *keys, "n", *QUARTILES
    )
    inlier_value = F.when(within_fences(), F.col("value"))
    return (
        lookup_join(weighted_df, quartiles_df, keys, "inner")
        .groupBy(*quartiles_df.columns)
        .agg(
            F.least(F.min(inlier_value), "q1").alias("whisker_low"),
            F.greatest(F.max(inlier_value), "q3").alias("whisker_high"),
            zero_if_null(F.sum(F.when(~within_fences(), F.col("weight")))).alias(
                "outliers"
            ),
        )
    )


def letter_values(cumulative_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the lower and upper quantiles at tail probabilities 1/4, 1/8, ... per group.

    Expects the output of :func:`add_cumulative_weights`. Levels stop at depth
    ``floor(log2 n) - 3``, where only a few values remain in the tails
    (Hofmann, Wickham and Kafadar, "Letter-Value Plots", 2017).
    """
    floor_log2 = "length(bin(n)) - 1"
    tail = F.col("tail")
    levels_df = (
        cumulative_df.withColumn(
            "level", F.explode(F.expr(f"sequence(1, greatest(1, {floor_log2} - 3))"))
        )
        .withColumn("tail", F.expr("1 / shiftleft(2L, level)"))
        .where(
            _is_quantile_candidate(tail)
            | _is_quantile_candidate(0.5)
            | _is_quantile_candidate(1 - tail)
        )
    )
    count_below_sql = "min(if(through > ceil(tail * (n - 1)), through - weight, NULL))"
    count_above_sql = (
        "max(if(through > floor((1 - tail) * (n - 1)), n - through, NULL))"
    )
    return levels_df.groupBy(*keys, "level").agg(
        F.max("n").alias("n"),
        F.max(tail).alias("tail"),
        quantile(tail).alias("lower_value"),
        quantile(1 - tail).alias("upper_value"),
        quantile(0.5).alias("median"),
        F.expr(f"{count_below_sql} + {count_above_sql}").alias("beyond"),
    )


def histogram(weighted_df: DataFrame, bins: int) -> DataFrame:
    """Count values in equal-width bins, including empty ones. The last bin is right-inclusive."""
    stats = _compute_summary_stats(weighted_df)
    low, high = stats.low, stats.high
    if low == high:
        low, high = low - 0.5, high + 0.5
    # Multiply before dividing to avoid rounding errors for integers on a bin edge.
    bin_index = F.least(
        F.floor((F.col("value") - low) * bins / (high - low)), F.lit(bins - 1)
    )
    all_bins_df = weighted_df.sparkSession.range(
        0, bins if stats.n else 0, numPartitions=1
    )
    counts_df = (
        weighted_df.select(bin_index.cast("int").alias("bin"), "weight")
        .union(all_bins_df.selectExpr("int(id)", "0L"))
        .groupBy("bin")
        .agg(F.sum("weight").alias("n"))
    )
    return counts_df.select(
        "bin",
        (F.col("bin") * (high - low) / bins + low).alias("bin_start"),
        ((F.col("bin") + 1) * (high - low) / bins + low).alias("bin_end"),
        "n",
        F.lit(stats.mean).alias("mean"),
    )


def density_curve(weighted_df: DataFrame, points: int, bins: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth at evenly spaced points.

    ``scaled_count`` is the density scaled to a histogram with the given number of ``bins``. The
    result is empty if there are fewer than two distinct values.
    """
    n, low, high, mean = _compute_summary_stats(weighted_df)
    value, weight = F.col("value"), F.col("weight")
    if low == high:
        weighted_df = weighted_df.where(F.lit(False))
        bandwidth = 1.0
    else:
        sum_of_squares = weighted_df.agg(F.sum(weight * (value - mean) ** 2)).first()[0]
        bandwidth = math.sqrt(sum_of_squares / (n - 1)) * n**-0.2
    grid_x = F.col("point") * (high - low) / (points - 1) + low
    kernel = F.exp(((grid_x - value) / bandwidth) ** 2 / -2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        weighted_df.withColumn(
            "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
        )
        .groupBy("point")
        .agg(F.try_divide(F.sum(weight * kernel), F.lit(n)).alias("density"))
        .select("point", grid_x.alias("value"), "density")
        .withColumn("scaled_count", F.col("density") * n * (high - low) / bins)
    )


def _is_quantile_candidate(probability: Column | float) -> Column:
    """Check whether an :func:`add_cumulative_weights` row could contribute to the quantile."""
    return (F.expr("n - 1") * probability).between(
        F.expr("through - weight - 1"), F.col("through")
    )


def _compute_summary_stats(weighted_df: DataFrame) -> Row:
    """Return the count, min, max and mean of all values, or zeros for empty input."""
    return weighted_df.selectExpr(
        "coalesce(sum(weight), 0) AS n",
        "coalesce(min(value), 0) AS low",
        "coalesce(max(value), 0) AS high",
        "coalesce(sum(weight * value) / sum(weight), 0) AS mean",
    ).first()
