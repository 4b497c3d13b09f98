import random
from itertools import pairwise

from starloom.operators.components import find_connected_components
from tests.support.frames import create_dataframe, collect_sorted_rows


def compute_expected_components(edges):
    components = {}
    for src, dst in edges:
        component = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(component, component))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_long_chains_stars_and_cycles_resolve_to_minimum_node_id():
    rng = random.Random(2)
    chain_edges = pairwise(rng.sample(range(100), 100))
    star_edges = ((500, leaf) for leaf in range(400, 460))
    random_edges = (
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)
    )
    edges = [*chain_edges, *star_edges, *random_edges, (600, 600), (-5, -9), (-9, -5)]
    edges_df = create_dataframe("one bigint, other bigint", [*edges, (None, 3)])
    assert collect_sorted_rows(
        find_connected_components(edges_df)
    ) == compute_expected_components(edges)


def test_empty_graph_has_no_components():
    assert find_connected_components(
        create_dataframe("one bigint, other bigint", [])
    ).isEmpty()
