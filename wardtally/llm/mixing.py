"""Mix sources to target weights by systematic sampling, using only DataFrame functions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally import settings
from wardtally.llm.corpus import row_hash, apply_copy_counts, text_or_empty
from wardtally.operators.frames import create_local_df
from wardtally.operators.joins import lookup_join
from wardtally.operators.ordered import (
    GroupTotal,
    RunningTotal,
    add_window_measures,
    add_sliced_window_measures,
)
from wardtally.workspace import stage

Weights = Mapping[str | None, float] | Sequence[float]

# Fixed-point scale for expected copy counts, so that their sums are exact in any order.
_COPY_SCALE = 1 << 24
# Weights are quantised to integers for the same reason. The largest weight uses this many bits.
_WEIGHT_BITS = 32


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute per-document copy counts so that each source's share of words matches its weight.

    ``weights`` is either a mapping from source to weight, with unlisted sources defaulting to 0, or
    a sequence assigned round-robin to the sources in code point order, nulls last. The mix targets
    ``budget`` times the corpus word count. Each source is capped at ``max_epochs`` times its own
    word count, and any shortfall is redistributed to the other sources by weight.

    All documents in a source have the same expected copy count. Systematic sampling takes a running
    total of these counts, adds one random offset per source, and gives a document one copy for each
    integer boundary it crosses. This rounds its expected count up or down without bias. The running
    total is ordered by ascending size, which keeps a source's word count within one document of its
    target. It is computed in slices, so the work is spread over tasks for both large sources and
    high-cardinality ones, such as the hosts of a crawl. Results are deterministic regardless of
    input partitioning.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size``, the source's
    ``target``, ``taken`` (size times copies), ``source``, ``copies`` and ``row_hash``.

    Null is treated as a separate source. Null and blank texts have size 0, and a source without
    words is not sampled. Ties on size are broken by a seeded hash. Duplicate rows and rows with a
    null id are treated like any other. Empty input gives empty output. Other columns are ignored.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )
    doc_id = F.col("doc_id").cast("bigint")
    doc_sizes = stage(
        docs.select(doc_id, row_hash("source"), "source", word_count.alias("size"))
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(sources, weights, budget, max_epochs)

    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("key")
    targets = targets.select(join_key, "source_size", "target")
    df = lookup_join(doc_sizes.select(join_key, "*"), targets, ["key"]).drop("key")
    expected_copies = F.expr(
        f"bigint(round(coalesce(try_divide(target, source_size), 0) * {_COPY_SCALE}))"
    )
    df = df.withColumns(
        {"expected": expected_copies, "lot": F.xxhash64(F.lit(seed), "row_hash")}
    )
    n_slices = settings.shuffle_partitions(docs.sparkSession)
    running_total = RunningTotal(F.col("expected"))
    with_totals = add_sliced_window_measures(
        df, ["source"], ["size", "lot", "doc_id"], n_slices, sum=running_total
    )

    offset_total = F.col("sum") + F.pmod(
        F.xxhash64(F.lit(seed), "source"), F.lit(_COPY_SCALE)
    )
    copies = F.expr(
        f"reached div {_COPY_SCALE} - (reached - expected) div {_COPY_SCALE}"
    )
    plan = with_totals.withColumn("reached", offset_total).withColumn("copies", copies)
    return plan.withColumn("taken", F.expr("size * copies")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "row_hash",
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Resample rows using the copy counts from :func:`plan_mix`, preserving all columns."""
    return apply_copy_counts(
        docs, plan_mix(docs, weights, **options), F.sum("copies"), ["source"]
    )


def compute_source_targets(
    sources: DataFrame, weights: Weights, budget: float = 1.0, max_epochs: float = 3
) -> DataFrame:
    """Add a ``target`` word count, given one row per ``source`` with its ``source_size``.

    Uses water-filling: sources reach their epoch cap in order of words per unit weight. For each
    source, assuming that all earlier ones are capped gives a candidate allocation of words per unit
    weight for the rest. The correct allocation is the maximum of these candidates.
    """
    # All sources form a single window partition, which is sliced if it is large.
    sources = stage(sources.select("source", "source_size", F.lit(0).alias("mix")))
    weighted_sources = _with_weight(sources, weights)
    eligible_size = F.expr("if(weight > 0, source_size, 0)")
    totals_by_demand = add_window_measures(
        weighted_sources.withColumn(
            "demand", F.expr("weight / greatest(source_size, 1e-30)")
        ),
        ["mix"],
        ["demand", "source"],
        sizes_from=sources,
        corpus_size=GroupTotal(F.col("source_size")),
        drawn_size=GroupTotal(eligible_size),
        size_left=RunningTotal(eligible_size),
        weight_left=RunningTotal(F.col("weight")),
    )
    capped_words = F.expr("drawn_size - size_left") * float(max_epochs)
    remaining_words = F.col("corpus_size") * float(budget) - capped_words
    (words_per_weight,) = totals_by_demand.agg(
        F.max(F.try_divide(remaining_words, "weight_left"))
    ).first()
    target = F.least(
        F.col("source_size") * float(max_epochs),
        F.col("weight") * (words_per_weight or 0.0),
    )
    return weighted_sources.select("source", "source_size", target.alias("target"))


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    quantised = _quantise_weights(list(weights.values() if is_mapping else weights))
    if is_mapping:
        weights_df = create_local_df(
            sources.sparkSession, zip(weights, quantised), "source string, weight long"
        )
        keyed_sources = sources.withColumn("key", F.struct("source"))
        weight_lookup = weights_df.select(F.struct("source").alias("key"), "weight")
        return lookup_join(
            keyed_sources, weight_lookup, ["key"], may_be_skewed=False
        ).fillna({"weight": 0})
    with_null_flag = sources.withColumn("is_null", F.isnull("source"))
    row_number = RunningTotal(F.lit(1))
    ranked = add_window_measures(
        with_null_flag, ["mix"], ["is_null", "source"], turn=row_number
    )
    weight_array = F.lit(quantised).cast("array<bigint>")
    return ranked.withColumn(
        "weight",
        F.get(weight_array, ((F.col("turn") - 1) % len(quantised)).cast("int")),
    )


def _quantise_weights(weights: Sequence[float]) -> list[int]:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("A mix needs finite weights, and none may be negative")
    _, exponent = math.frexp(max(weights))
    return [
        math.ceil(math.ldexp(weight, _WEIGHT_BITS - exponent)) for weight in weights
    ]
