"""Near-duplicate detection with MinHash LSH, without capping buckets or materialising all pairs.

A bucket only needs processing while its members span multiple connected components. The search
finds cheap edges first, drops resolved buckets, and runs the costlier steps only on the rest:

1. Link documents with identical shingle sets and keep one representative of each set.
2. Compare every bucket member with a pivot, the bucket's smallest id. This takes linear time and
   resolves a cluster of near duplicates of any size.
3. Prune documents that share too few shingles with all other components combined to match any of
   them. This shrinks the hot buckets caused by boilerplate or templates. While a hot bucket remains,
   repeat steps 2 and 3, pivoting on the member with the fewest unshared shingles.
4. Compare the remaining candidates in tiles of bounded size, skipping pairs in the same component.
   Each tile emits only the edges needed to connect its members.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.llm.batches import lengths_to_offsets, expand_ranges
from wardtally.llm.corpus import select_id_and_text, row_hash, apply_copy_counts
from wardtally.llm.minhash import MinHash
from wardtally.operators.graphs import connected_components
from wardtally.operators.joins import Lookup, lookup_join
from wardtally.workspace import stage, working_folder

# A document takes one tile slot per this many shingles, so long documents count as several.
_SHINGLES_PER_SLOT = 4096
# Retry with new pivots while a bucket's non-anchor members exceed this multiple of the tile size.
_CROWDED = 4


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile: int = 256
) -> DataFrame:
    """Cluster documents into connected components of near-duplicate texts.

    Candidate pairs that share a bucket are filtered by signature, then verified on their full
    shingle sets, so there are no false positives. Components are computed with alternating
    large-star and small-star steps. ``tile`` is the side length of the blocks used for pairwise
    comparison and does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the component), ``kept`` (whether the two ids are equal) and ``row_hash``.

    Null and blank texts have no shingles and match nothing. Long texts are not truncated. The
    similarity threshold is inclusive. Rows with the same id count as one document, which can match
    on any of their texts. Rows with a null id match nothing and are kept. Empty input gives empty
    output. Other columns are ignored.
    """
    rows = select_id_and_text(docs).select("*", row_hash())
    with working_folder(docs.sparkSession) as folder:
        sketches = minhash.sketch(rows, f"{folder}/sketches")
        roots = _EdgeSearch(rows, sketches, minhash, tile, folder).roots()
        labelled = _with_component(
            sketches.select("doc_id", "n_shingles", "row_hash"), roots
        )
        is_kept = F.expr("doc_id <=> component AS kept")
        component_id = F.col("component").alias("component_id")
        return stage(
            labelled.select("doc_id", "n_shingles", component_id, is_kept, "row_hash")
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one copy of each row kept by :func:`find_near_duplicates`, preserving all columns."""
    return apply_copy_counts(
        docs, find_near_duplicates(docs, minhash), F.bool_or("kept")
    )


class _EdgeSearch:
    """Finds near-duplicate edges, tracking the current components and candidate shingle sets."""

    def __init__(
        self,
        rows: DataFrame,
        sketches: DataFrame,
        minhash: MinHash,
        tile: int,
        folder: str,
    ) -> None:
        self._minhash = minhash
        self._tile = tile
        self._folder = folder
        eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        with_min_id = lookup_join(
            eligible,
            _find_shared_keys(eligible, "set_digest", "doc_id"),
            ["set_digest"],
        )
        self._roots = with_min_id.where("least < doc_id").selectExpr(
            "doc_id AS node", "least AS root"
        )

        distinct_sets = with_min_id.where("least IS NULL OR least = doc_id")
        banded = distinct_sets.select(
            F.explode(minhash.buckets()).alias("bucket"), "doc_id"
        )
        collisions = lookup_join(
            banded, _find_shared_keys(banded, "bucket", "doc_id"), ["bucket"], "inner"
        )
        self._members = stage(collisions.withColumnRenamed("least", "pivot"), folder)

        candidates = self._members.select("doc_id").distinct()
        texts = lookup_join(
            rows, candidates, ["doc_id"], "left_semi", sizes_from=sketches
        )
        texts = texts.dropDuplicates(["doc_id", "row_hash"])
        self._sets = minhash.sketch(texts, f"{folder}/sets", with_shingles=True)

    def roots(self) -> DataFrame:
        """Return each linked ``node`` with the smallest id in its component as ``root``."""
        members = self._members
        prev_max_non_anchor = math.inf
        while True:
            non_pivots = members.where("doc_id != pivot")
            self._merge(
                self._alike(
                    non_pivots.selectExpr("doc_id", "pivot AS partner").distinct()
                )
            )
            members = self._described(self._able_to_join(self._unsettled(non_pivots)))
            max_non_anchor = members.agg(F.max("outsiders")).first()[0] or 0
            if (
                max_non_anchor <= _CROWDED * self._tile
                or max_non_anchor > prev_max_non_anchor / 2
            ):
                break
            prev_max_non_anchor = max_non_anchor
        if max_non_anchor:
            edges = stage(self._links_in_tiles(members), self._folder)
            if not edges.isEmpty():
                self._merge(edges)
        return self._roots

    def _merge(self, edges: DataFrame) -> None:
        self._roots = connected_components(
            self._roots.union(edges).toDF("a", "b"), self._folder
        )

    def _alike(self, pairs: DataFrame) -> DataFrame:
        """Filter ``(doc_id, partner)`` pairs by signature, then by exact Jaccard similarity."""
        match_count = F.expr(
            "size(filter(zip_with(own, other, (a, b) -> a = b), same -> same))"
        )
        with_signatures = self._with_both(pairs, "signature")
        candidates = with_signatures.where(match_count >= self._minhash.least_agreement)
        overlap = F.size(F.array_intersect("own", "other")).cast("bigint")
        is_similar = self._minhash.is_alike(
            overlap, F.size("own").cast("bigint") + F.size("other")
        )
        return (
            self._with_both(candidates, "shingles")
            .where(is_similar)
            .select("doc_id", "partner")
        )

    def _with_both(self, pairs: DataFrame, column: str) -> DataFrame:
        """Join ``column`` onto both sides of each pair.

        The skewed join on ``partner`` runs last, so Spark splits it by actual partition sizes.
        """
        left = self._sets.select("doc_id", F.col(column).alias("own"))
        right = left.toDF("partner", "other")
        return (
            pairs.select("doc_id", "partner")
            .join(left, "doc_id")
            .join(right, "partner")
        )

    def _sets_of(self, candidates: DataFrame, keys: list[str]) -> DataFrame:
        """Join shingle sets onto ``candidates``, avoiding a shuffle of the other sets if possible."""
        return lookup_join(self._sets, candidates, keys, "inner", may_be_skewed=False)

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Add each member's ``component`` and keep only buckets that span multiple components."""
        labelled = _with_component(members.select("bucket", "doc_id"), self._roots)
        unresolved = _find_shared_keys(labelled, "bucket", "component").select("bucket")
        return stage(
            lookup_join(labelled, unresolved, ["bucket"], "left_semi").distinct(),
            self._folder,
        )

    def _able_to_join(self, members: DataFrame) -> DataFrame:
        """Keep members with enough shingles ``shared`` with other components to reach the threshold.

        This is an upper bound on Jaccard similarity: a pair's intersection contains only shared
        shingles, while its union also includes the partner's unshared ones.
        """
        shingle_sets = self._sets_of(
            members.select("doc_id", "component").distinct(), ["doc_id"]
        )
        key_cols = ["doc_id", "row_hash", "n_shingles"]
        shingles = shingle_sets.select(
            *key_cols, "component", F.explode("shingles").alias("shingle")
        )
        shared_shingles = Lookup(
            _find_shared_keys(shingles, "shingle", "component").select("shingle"),
            ["shingle"],
        )
        counts = shared_shingles.join_to(shingles, "left_semi").groupBy(*key_cols)
        counts = counts.agg(F.count("*").alias("shared"))
        percent = self._minhash.percent
        candidates = counts.where(f"100 * shared >= {percent} * n_shingles")
        members = stage(members.join(candidates, "doc_id"), self._folder)

        min_unshared = members.groupBy("bucket").agg(
            F.expr("min(n_shingles - shared) AS least_own")
        )
        members = lookup_join(members, min_unshared, ["bucket"], "inner")
        return members.where(f"100 * shared >= {percent} * (n_shingles + least_own)")

    def _described(self, members: DataFrame) -> DataFrame:
        """Drop resolved buckets and add ``pivot``, ``anchor`` and ``outsiders`` to the rest.

        ``anchor`` is the bucket's largest component, and ``outsiders`` counts the non-anchor members.
        """
        best_pivot = F.min(F.struct(F.expr("n_shingles - shared"), "doc_id")).alias(
            "plainest"
        )
        bucket_stats = (
            members.groupBy("bucket", "component")
            .agg(F.count("*").alias("part"), best_pivot)
            .groupBy("bucket")
            .agg(
                F.min("plainest").doc_id.alias("pivot"),
                F.min(F.struct(-F.col("part"), "component")).component.alias("anchor"),
                (F.sum("part") - F.max("part")).alias("outsiders"),
            )
        )
        return lookup_join(
            members, bucket_stats.where("outsiders > 0"), ["bucket"], "inner"
        )

    def _links_in_tiles(self, members: DataFrame) -> DataFrame:
        """Return enough edges between components to connect all similar members.

        Buckets with the same anchor are processed together, since they mostly contain the same
        documents. Each tile compares a block of non-anchor members (rows) with a block of all
        members (columns), so the work is linear for a huge component with few non-anchor members.
        """
        key_cols = ["doc_id", "row_hash"]
        members = members.select(
            "anchor", *key_cols, "component", "n_shingles", "shared"
        ).distinct()
        members = stage(members, self._folder)
        is_non_anchor = F.col("component") != F.col("anchor")
        slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)
        block_counts = members.groupBy("anchor").agg(
            F.ceil(F.sum(F.when(is_non_anchor, slots)) / self._tile).alias(
                "row_blocks"
            ),
            F.ceil(F.sum(slots) / self._tile).alias("column_blocks"),
        )
        members = self._sets_of(
            lookup_join(members, block_counts, ["anchor"]), [*key_cols, "n_shingles"]
        )

        def assign_block(axis: str) -> Column:
            return F.pmod(F.xxhash64("row_hash"), F.col(f"{axis}_blocks")).alias(axis)

        def explode_blocks(axis: str) -> Column:
            return F.expr(f"explode(sequence(0, {axis}_blocks - 1)) AS `{axis}`")

        row_members = members.where(is_non_anchor).withColumn("is_row", F.lit(True))
        column_members = members.withColumn("is_row", F.lit(False))
        tiles = row_members.select(
            "*", assign_block("row"), explode_blocks("column")
        ).union(
            column_members.select("*", explode_blocks("row"), assign_block("column"))
        )
        minhash = self._minhash
        return tiles.groupBy("anchor", "row", "column").applyInArrow(
            lambda tile: _find_edges_in_tile(tile, minhash), "a bigint, b bigint"
        )


def _find_shared_keys(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return keys with multiple distinct values of ``value_col``, with the minimum as ``least``."""
    bounds = rows.groupBy(key).agg(
        F.min(value_col).alias("least"), F.max(value_col).alias("greatest")
    )
    return bounds.where("least < greatest").drop("greatest")


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _find_edges_in_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Compare a tile's rows and columns, linking each component to the smallest connected id."""
    col_names = "is_row", "component", "anchor", "n_shingles", "shared"
    is_row, components, anchors, sizes, shared = (
        tile[name].to_numpy() for name in col_names
    )
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(sizes), -1)
    )
    encoded = tile["shingles"].combine_chunks().flatten().dictionary_encode()
    shingles = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(sizes)

    roots = components.copy()
    for row in np.flatnonzero(is_row):
        # Compare each non-anchor pair only once, from the side with the larger component id.
        should_compare = ~is_row & (
            (components < components[row]) | (components == anchors)
        )
        can_match = minhash.is_alike(
            np.minimum(shared, shared[row]), sizes + sizes[row]
        )
        candidates = np.flatnonzero(should_compare & can_match & (roots != roots[row]))
        match_counts = np.count_nonzero(
            signatures[candidates] == signatures[row], axis=1
        )
        candidates = candidates[match_counts >= minhash.least_agreement]
        if len(candidates):
            shingle_mask = np.zeros(len(encoded.dictionary), bool)
            shingle_mask[shingles[offsets[row] : offsets[row + 1]]] = True
            hits = shingle_mask[
                shingles[expand_ranges(offsets[candidates], sizes[candidates])]
            ]
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matched_roots = roots[
                [
                    row,
                    *candidates[
                        minhash.is_alike(overlaps, sizes[candidates] + sizes[row])
                    ],
                ]
            ]
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    merged_components, first_indices = np.unique(
        components[roots != components], return_index=True
    )
    return pa.table(
        {"a": merged_components, "b": roots[roots != components][first_indices]}
    )
