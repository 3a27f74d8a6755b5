"""Test connected components and BFS distances against reference results."""

import random
from itertools import pairwise

from tests.support import assert_rows_equal, create_df
from wardtally.operators.graphs import connected_components, bfs_distances


def roots(edges):
    """Return (node, root) for each non-root node, where root is its component's minimum node."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]


def test_connected_components_on_paths_stars_cycles_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(range(1000, 1600)),
        *pairwise(rng.sample(range(2000, 2300), 300)),
        *((3500, leaf) for leaf in range(3000, 3500)),
        *((rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(220)),
        *[(4001, 4002), (4002, 4003), (4003, 4001), (4001, 4002), (4004, 4004)],
    ]
    assert_rows_equal(
        connected_components(create_df(spark, edges, "a long, b long")), roots(edges)
    )


def test_bfs_has_no_depth_limit_and_breaks_ties_by_smallest_link(spark):
    path_edges = [
        (f"n{hops}", f"k{link}") for hops in range(18) for link in (hops, hops + 1)
    ]
    extra_edges = [
        *[("two ways", "k2"), ("two ways", "k1"), ("two ways", "k1")],
        *[("n1", "j"), ("second way", "j"), ("second way", "k2")],
        *[("island", "x"), ("other island", "x"), ("no link", None), ("n0", None)],
    ]
    result_df = bfs_distances(
        create_df(spark, path_edges + extra_edges, "node string, link string"), "k0"
    )
    assert_rows_equal(
        result_df,
        [
            ("n0", 0, None),
            *((f"n{hops}", hops, f"k{hops}") for hops in range(1, 18)),
            ("two ways", 1, "k1"),
            ("second way", 2, "j"),
            *((node, None, None) for node in ("island", "other island", "no link")),
        ],
    )
