"""Connected components, from all edges at once or edge by edge."""

import random

from quarry.llm.components import components, joined_components


def roots(edges):
    """The smallest node of each node's component, by merging sets."""
    of = {x: {x} for e in edges for x in e}
    for a, b in edges:
        both = of[a] | of[b]
        of |= dict.fromkeys(both, both)
    return {x: min(s) for x, s in of.items()}


def frame(spark, edges):
    return spark.createDataFrame(edges, "a long, b long")


def test_components_of_paths_stars_and_random_edges(spark):
    pick = random.Random(1)
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(90, 120) if i != 100] + [(pick.randrange(200, 300), pick.randrange(300, 400)) for _ in range(80)]
    assert dict(components(frame(spark, edges)).collect()) == roots(edges)


def test_new_links_join_components_without_their_old_links(spark):
    old, new = [(1, 5), (5, 9), (2, 6), (3, 7)], [(9, 6), (20, 7), (30, 31), (1, 9)]
    found = joined_components(components(frame(spark, old)), frame(spark, new)).collect()
    assert len(found) == len(roots(old + new)) and dict(found) == roots(old + new)
