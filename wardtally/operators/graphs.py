"""Connected components and shortest distances. Each iteration is staged in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.operators.frames import union_all
from wardtally.operators.joins import lookup_join
from wardtally.workspace import stage, working_folder


def connected_components(
    links_df: DataFrame, staging_dir: str | None = None
) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to ``root``, the minimum node in its component.

    Roots get no row of their own. Uses the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    grows, and a path of length n converges in about log2(n) iterations. A node's neighbours are
    only ever aggregated to their minimum, so high-degree nodes do not cause task skew.
    Intermediate and final results are staged in ``staging_dir`` if given, and otherwise kept
    until the application ends.
    """
    edges_df = stage(_orient_edges(links_df, "a", "b").distinct(), staging_dir)
    while not _is_forest_of_stars(edges_df):
        with working_folder(links_df.sparkSession) as temp_dir:
            edges_df = stage(
                _small_star(stage(_large_star(edges_df), temp_dir)), staging_dir
            )
    return edges_df


def _orient_edges(edges_df: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return edges_df.where(F.col(src) != F.col(dst)).select(*endpoints)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_root_df = edges_df.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return lookup_join(edges_df, min_root_df, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_root_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    joined_df = lookup_join(edges_df, min_root_df, ["node"], "inner")
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Check for convergence: every node that points to a root appears in no other edge."""
    endpoints_df = edges_df.unpivot([], ["node", "root"], "role", "id")
    status_df = endpoints_df.groupBy("id").agg(
        F.expr("count(*) > 1 AND bool_or(role = 'node') AS unsettled")
    )
    return status_df.where("unsettled").isEmpty()


def bfs_distances(memberships_df: DataFrame, start_link: str) -> DataFrame:
    """Compute breadth-first distances, treating nodes that share a link as neighbours.

    ``memberships_df`` has rows ``(node, link)``, where a null link connects nothing. Nodes with
    ``start_link`` are 0 ``hops`` away, and ``via`` is the minimum link that a node shares with the
    previous frontier. Both are null for unreachable nodes. The search traverses the bipartite
    node-link graph, so it never generates node pairs.
    """
    memberships_df = stage(memberships_df.distinct())
    frontier_df = memberships_df.where(F.col("link") == start_link).selectExpr(
        "node", "string(NULL) AS via"
    )
    frontiers = [frontier_df]
    while not frontier_df.isEmpty():
        links_df = (
            memberships_df.join(frontier_df, "node", "left_semi")
            .select("link")
            .distinct()
        )
        matched_df = lookup_join(memberships_df, links_df, ["link"], "left_semi")
        neighbours_df = matched_df.groupBy("node").agg(F.min("link").alias("via"))
        # An already visited neighbour can only be in the current or the previous frontier.
        frontier_df = stage(
            neighbours_df.join(union_all(frontiers[-2:]), "node", "left_anti")
        )
        frontiers.append(frontier_df)
    visited_df = union_all(
        frontier_df.withColumn("hops", F.lit(hops))
        for hops, frontier_df in enumerate(frontiers)
    )
    nodes_df = memberships_df.select("node").distinct()
    return nodes_df.join(visited_df, "node", "left").select("node", "hops", "via")
