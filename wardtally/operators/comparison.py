"""Exact correlation and two-sample statistics. All functions take pre-aggregated counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.operators.distribution import add_cumulative_weights
from wardtally.operators.joins import lookup_join
from wardtally.operators.ordered import GroupTotal, RunningTotal, add_window_measures
from wardtally.workspace import materialize


def correlate(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations and the linear regression of y on x per group.

    ``points`` has ``(x, y, weight)`` rows. Spearman uses average ranks for ties. Statistics that
    are undefined because a variable is constant are null.
    """
    points = materialize(
        points.withColumns({axis: F.col(axis).cast("double") for axis in "xy"})
    )
    marginals = (
        points.unpivot([*keys, "weight"], ["x", "y"], "axis", "value")
        .groupBy(*keys, "axis", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    cumulative = add_cumulative_weights(materialize(marginals), [*keys, "axis"])
    for axis in "xy":
        centred = cumulative.where(F.col("axis") == axis).select(
            *keys,
            F.col("value").alias(axis),
            F.expr("if(weight = n, 0, value - mean)").alias(f"d{axis}"),
            F.expr("through - (weight + n) / 2").alias(f"r{axis}"),
        )
        points = lookup_join(points, centred, [*keys, axis], "inner")

    def sum_products(left: str, right: str) -> str:
        return f"sum({left} * {right} * weight)"

    def build_correlation_sql(a: str, b: str) -> str:
        return f"try_divide({sum_products(a, b)}, sqrt({sum_products(a, a)} * {sum_products(b, b)}))"

    slope = f"try_divide({sum_products('dx', 'dy')}, {sum_products('dx', 'dx')})"
    return points.groupBy(*keys).agg(
        F.sum("weight").alias("n"),
        F.expr(build_correlation_sql("dx", "dy")).alias("pearson"),
        F.expr(build_correlation_sql("rx", "ry")).alias("spearman"),
        F.expr(slope).alias("slope"),
        F.expr(f"(sum(y * weight) - {slope} * sum(x * weight)) / sum(weight)").alias(
            "intercept"
        ),
    )


def ks_distance(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov ``distance`` for groups that have both samples.

    ``value_counts`` has one row per group and ``value``, with per-sample counts in ``a`` and ``b``.
    """
    return (
        _add_cumulative_counts(value_counts, keys)
        .groupBy(*keys, "a_total", "b_total")
        .agg(
            F.expr("max(abs(a_through / a_total - b_through / b_total))").alias(
                "distance"
            )
        )
    )


def probability_of_superiority(
    value_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``chance``, the probability that a value from sample ``a`` exceeds one from ``b``.

    Ties count as half. For scores of positive and negative cases this is the area under the ROC
    curve. See :func:`ks_distance` for the schema of ``value_counts``.
    """
    return (
        _add_cumulative_counts(value_counts, keys)
        .groupBy(*keys)
        .agg(F.expr("sum(a / a_total * (b_through - b / 2) / b_total)").alias("chance"))
    )


def _add_cumulative_counts(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    totals = add_window_measures(
        materialize(value_counts),
        keys,
        ["value"],
        a_through=RunningTotal(a),
        b_through=RunningTotal(b),
        a_total=GroupTotal(a),
        b_total=GroupTotal(b),
    )
    return totals.where("a_total > 0 AND b_total > 0")
