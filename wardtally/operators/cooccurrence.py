"""Co-occurrence aggregates for item pairs, such as diagnoses within the same admission.

A self-join would produce a row for every pair in every basket. Treating the data as a sparse
basket-by-item matrix X, the aggregates are the product X'X, which is a sum over blocks of baskets.
Each task multiplies its own blocks in bounded-memory steps and emits only partial aggregates per
matrix cell, which Spark then merges. Shuffle size grows with the number of distinct items, not with
the number or size of baskets.

Items are 64-bit ids. Callers first filter out items below their minimum support. This does not
affect the results, and bounds basket size by the number of frequent items regardless of row count.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardtally import settings
from wardtally.operators.hot_keys import HotKeys
from wardtally.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ENTRIES = 1 << 20
STEP_PRODUCTS = 1 << 21
# Maximum number of wide baskets that are probed for candidate pairs instead of fully expanded.
MAX_DEFERRED_BASKETS = 100

# Maps each aggregate's column definition to its value for a single basket with entries a and b.
_COUNTS = {"n bigint": "1L"}
_MOMENTS = {
    **_COUNTS,
    **dict.fromkeys(["mean_a double", "min_a double", "max_a double"], "a.value"),
    **dict.fromkeys(["mean_b double", "min_b double", "max_b double"], "b.value"),
    **dict.fromkeys(["squares_a double", "squares_b double", "products double"], "0D"),
}


def build_baskets(entries: DataFrame, basket_col: str, *fields: str) -> DataFrame:
    """Materialize one row per ``basket`` with its distinct ``entries``, this module's input format.

    Each entry has an ``item`` and, for correlations, a ``value`` field. An item must have at most
    one value per basket.
    """
    return materialize(_collect_entries(entries, basket_col, *fields))


def build_max_value_baskets(
    entries: DataFrame, basket_col: str, hot: HotKeys | None
) -> DataFrame:
    """Like :func:`build_baskets`, but keep the maximum value when an item repeats in a basket.

    Only ``hot`` baskets need an extra shuffle. The rest are deduplicated within their arrays.
    """
    entries = entries.select(basket_col, "item", "value")
    if hot:
        hot_entries, other_entries = hot.split(entries)
        entries = other_entries.union(
            hot_entries.groupBy(basket_col, "item").agg(F.max("value"))
        )
    dedup_sql = (
        "filter(entries, (entry, i) -> NOT entry.item <=> get(entries, i + 1).item)"
    )
    baskets = _collect_entries(entries, basket_col, "value")
    return materialize(baskets.withColumn("entries", F.expr(dedup_sql)))


def item_counts(baskets: DataFrame) -> DataFrame:
    """Return the number ``n`` of baskets that contain each ``item``."""
    return (
        baskets.select(F.inline("entries")).groupBy("item").agg(F.count("*").alias("n"))
    )


def pair_counts(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose basket count ``n`` is at least ``min_support``."""
    partials = _partial_pair_totals(baskets, min_support, _count_block_pairs, _COUNTS)
    return _merge_partial_counts(partials, min_support)


def pair_correlations(baskets: DataFrame, min_support: int) -> DataFrame:
    """Like :func:`pair_counts`, plus the ``pearson`` correlation of values in shared baskets.

    The correlation is null if either side is constant. Each block's sums are centred on its own
    means to avoid precision loss when the mean is large relative to the spread.
    """
    partials = _partial_pair_totals(
        baskets, min_support, _compute_block_moments, _MOMENTS
    )
    # Each window partition holds one row per block.
    pair_window = Window.partitionBy("item_a", "item_b")
    n = F.col("n")
    shifts = {
        f"shift_{side}": mean
        - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)
        for side, mean in (("a", F.col("mean_a")), ("b", F.col("mean_b")))
    }
    pearson = """
        try_divide(
            sum(products + n * shift_a * shift_b),
            sqrt(sum(squares_a + n * shift_a * shift_a))
                * sqrt(sum(squares_b + n * shift_b * shift_b)))"""
    both_vary = F.expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b)")
    return (
        partials.withColumns(shifts)
        .groupBy("item_a", "item_b")
        .agg(F.sum(n).alias("n"), F.when(both_vary, F.expr(pearson)).alias("pearson"))
        .where(n >= min_support)
    )


def _collect_entries(entries: DataFrame, basket_col: str, *fields: str) -> DataFrame:
    sorted_entries = F.sort_array(F.collect_set(F.struct("item", *fields))).alias(
        "entries"
    )
    return entries.groupBy(F.col(basket_col).alias("basket")).agg(sorted_entries)


def _partial_pair_totals(
    baskets: DataFrame,
    min_support: int,
    aggregate_fn: Callable,
    aggregates: dict[str, str],
) -> DataFrame:
    """Compute partial aggregates that merge to exact totals for pairs meeting ``min_support``.

    A few very wide baskets, such as a placeholder's, are deferred instead of expanded into pairs.
    They are too few to make a pair frequent on their own, so they are only probed for candidate
    pairs that can still reach the threshold. Other wide baskets are sliced across tasks.
    """
    spark = baskets.sparkSession
    size = F.size("entries")
    split_threshold = math.isqrt(2 * settings.hot_group_rows(spark))
    cutoff, num_deferred = _choose_basket_size_cutoff(
        baskets, split_threshold, min_support
    )
    schema = ", ".join(["item_a bigint", "item_b bigint", *aggregates])
    small_baskets = baskets.where(size.between(2, split_threshold)).select("entries")
    partials = small_baskets.mapInArrow(aggregate_fn, schema)
    if cutoff > split_threshold:
        slices = _split_wide_baskets(
            baskets.where(size.between(split_threshold + 1, cutoff)), split_threshold
        )
        partials = partials.union(slices.mapInArrow(aggregate_fn, schema))
    if not num_deferred:
        return partials

    partials = materialize(partials)
    deferred = baskets.where(size > cutoff).select(
        "basket", F.explode("entries").alias("entry")
    )
    a, b = (
        deferred.selectExpr("basket", f"entry.item AS item_{s}", f"entry AS {s}")
        for s in "ab"
    )
    candidates = _merge_partial_counts(partials, min_support - num_deferred)
    matches = candidates.join(a, "item_a").join(b, ["basket", "item_b"])
    return partials.union(matches.selectExpr("item_a", "item_b", *aggregates.values()))


def _split_wide_baskets(wide: DataFrame, stride: int) -> DataFrame:
    """Split baskets into suffixes where only the first ``stride`` entries (``lead``) start pairs."""
    suffix_starts = wide.selectExpr(
        "entries", f"explode(sequence(1, size(entries) - 1, {stride})) AS first"
    )
    suffix = F.slice("entries", "first", F.size("entries"))
    flagged_suffix = F.transform(
        suffix, lambda entry, i: entry.withField("lead", i < stride)
    )
    num_partitions = settings.shuffle_partitions(wide.sparkSession)
    return suffix_starts.select(flagged_suffix.alias("entries")).repartition(
        num_partitions
    )


def _choose_basket_size_cutoff(
    baskets: DataFrame, cutoff: int, min_support: int
) -> tuple[int, int]:
    """Return a size cutoff and the number of larger baskets, which is below ``min_support``."""
    max_deferred = min(min_support - 1, MAX_DEFERRED_BASKETS)
    wide = baskets.select(F.size("entries").alias("size")).where(F.col("size") > cutoff)
    sizes = [row.size for row in wide.orderBy(F.desc("size")).take(max_deferred + 1)]
    if len(sizes) > max_deferred:
        cutoff = sizes[-1]
    return cutoff, sum(size > cutoff for size in sizes)


def _merge_partial_counts(partials: DataFrame, min_support: int) -> DataFrame:
    counts = partials.groupBy("item_a", "item_b").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_support)


def _count_block_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        for cells, _, _, _ in _iter_sparse_product(block):
            yield pa.record_batch(cells)


def _compute_block_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        values = block.flatten().field("value").to_numpy()
        for cells, starts, left, right in _iter_sparse_product(block):
            deviations = []
            for side, side_values in (("a", values[left]), ("b", values[right])):
                cells[f"mean_{side}"] = (
                    np.add.reduceat(side_values, starts) / cells["n"]
                )
                cells[f"min_{side}"] = np.minimum.reduceat(side_values, starts)
                cells[f"max_{side}"] = np.maximum.reduceat(side_values, starts)
                deviations.append(
                    side_values - np.repeat(cells[f"mean_{side}"], cells["n"])
                )
            a, b = deviations
            for name, terms in (
                ("squares_a", a * a),
                ("squares_b", b * b),
                ("products", a * b),
            ):
                cells[name] = np.add.reduceat(terms, starts)
            yield pa.record_batch(cells)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """Combine small Arrow batches of baskets into blocks to emit fewer partial aggregates."""
    buffer, num_entries = [], 0
    for batch in batches:
        buffer.append(batch.column(0))
        num_entries += len(buffer[-1].flatten())
        if num_entries >= BLOCK_ENTRIES:
            yield pa.concat_arrays(buffer)
            buffer, num_entries = [], 0
    if num_entries:
        yield pa.concat_arrays(buffer)


def _iter_sparse_product(
    block: pa.ListArray,
) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Iterate over the upper triangle of a block's X'X row by row (Gustavson, 1978).

    Each step yields a batch of non-zero cells with their counts, the start offset of each cell's
    terms, and the indices of each term's left and right factors in the block's entries.
    """
    unique_items, codes = np.unique(
        block.flatten().field("item").to_numpy(), return_inverse=True
    )
    sizes = block.value_lengths().to_numpy()
    pairs_per_entry = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes)) - 1
    if block.type.value_type.get_field_index("lead") >= 0:
        pairs_per_entry *= block.flatten().field("lead").to_numpy(zero_copy_only=False)
    item_order = np.argsort(codes, kind="stable")
    item_order = item_order[pairs_per_entry[item_order] > 0]
    step_ids = np.cumsum(pairs_per_entry[item_order]) // STEP_PRODUCTS
    for entry_idx in np.split(item_order, np.flatnonzero(np.diff(step_ids)) + 1):
        counts = pairs_per_entry[entry_idx]
        left = np.repeat(entry_idx, counts)
        right = (
            left
            + 1
            + np.arange(len(left))
            - np.repeat(np.cumsum(counts) - counts, counts)
        )
        cell_ids = codes[left] * len(unique_items) + codes[right]
        cell_order = np.argsort(cell_ids)
        left, right = left[cell_order], right[cell_order]
        starts = np.flatnonzero(np.diff(cell_ids[cell_order], prepend=-1))
        cells = {
            "item_a": unique_items[codes[left[starts]]],
            "item_b": unique_items[codes[right[starts]]],
            "n": np.diff(starts, append=len(cell_ids)),
        }
        yield cells, starts, left, right
