"""Test the graph algorithms against brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from shoptrail.graph import queries
from shoptrail.graph.attribution import compute_removal_attribution
from shoptrail.graph.communities import find_communities
from shoptrail.graph.components import connected_components
from shoptrail.graph.links import build_product_links
from shoptrail.graph.pagerank import pagerank
from shoptrail.sources.tables import shop_events
from tests.comparing import assert_rows, load_events, to_rows
from tests.made_up import make_event, make_dataframe, table

EDGE_SCHEMA = "src BIGINT, dst BIGINT, weight BIGINT"


@pytest.fixture(params=["states_broadcast", "states_shuffled"])
def any_graph_size(request, monkeypatch):
    if request.param == "states_shuffled":
        monkeypatch.setattr("shoptrail.graph.links.MOST_BROADCAST_NODES", 0)


def compute_edge_weights(data_dir: str) -> Counter:
    sessions = defaultdict(list)
    for row in load_events(data_dir, "user_session", "event_time", "product_id"):
        if row.event_type == "view":
            sessions[row.user_session].append((row.event_time, row.product_id))
    transitions = (
        pair for views in sessions.values() for pair in pairwise(sorted(views))
    )
    return Counter((src, dst) for (_, src), (_, dst) in transitions if src != dst)


def compute_reference_pagerank(edges: Counter) -> dict[int, float]:
    nodes = {node for edge in edges for node in edge}
    out_weights = Counter()
    for (src, _), weight in edges.items():
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        contributions = Counter()
        for (src, dst), weight in edges.items():
            contributions[dst] += 0.85 * scores[src] * weight / out_weights[src]
        teleport_share = (1 - contributions.total()) / len(nodes)
        scores = {node: contributions[node] + teleport_share for node in nodes}
    return scores


def test_product_links_connect_consecutive_views(spark, awkward_shop, any_skew):
    expected = [
        (*edge, weight) for edge, weight in compute_edge_weights(awkward_shop).items()
    ]
    assert_rows(build_product_links(shop_events(spark, awkward_shop)), expected)


@pytest.mark.parametrize("shop", ["awkward_shop", "small_shop"])
def test_pagerank_converges_to_reference_scores(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    scores = dict(to_rows(queries.product_pagerank(spark, data_dir)))
    assert scores == pytest.approx(
        compute_reference_pagerank(compute_edge_weights(data_dir)), rel=1e-8
    )


def test_pagerank_handles_dangling_node_and_closed_cycle(spark, any_graph_size):
    edges = Counter({(1, 2): 3, (1, 3): 1, (3, 4): 1, (4, 3): 1})
    scores = pagerank(
        table(spark, EDGE_SCHEMA, [(*edge, weight) for edge, weight in edges.items()])
    )
    assert dict(to_rows(scores)) == pytest.approx(
        compute_reference_pagerank(edges), rel=1e-8
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(5).sample(range(100, 400), 300)
    edges = [*pairwise(chain), *((50, spoke) for spoke in range(10, 60))]
    nodes = table(
        spark, "node BIGINT", [(node,) for node in [*chain, *range(10, 60), 7]]
    )
    expected = [(node, 100, 300) for node in chain] + [
        (node, 10, 50) for node in range(10, 60)
    ]
    components = connected_components(
        nodes, table(spark, "src BIGINT, dst BIGINT", edges)
    )
    assert_rows(components, [*expected, (7, 7, 1)])


def test_loosely_connected_cliques_form_separate_communities(spark, any_graph_size):
    cliques = [range(start, start + 6) for start in (0, 10, 20)]
    edges = [(*pair, 5) for clique in cliques for pair in combinations(clique, 2)] + [
        (5, 10, 1)
    ]
    result = find_communities(table(spark, EDGE_SCHEMA, edges)).select(
        "node", "community", "size"
    )
    assert_rows(result, [(node, clique[0], 6) for clique in cliques for node in clique])


@pytest.mark.parametrize(
    ("shop", "least_modularity"),
    [("awkward_shop", 0), ("small_shop", 0.35), ("large_shop", 0.55)],
)
def test_communities_are_connected_and_meet_min_modularity(
    request, spark, shop, least_modularity
):
    data_dir = request.getfixturevalue(shop)
    rows = to_rows(queries.product_communities(spark, data_dir))
    edges = compute_edge_weights(data_dir)
    labels = {product: community for product, community, _, _ in rows}
    degrees = Counter()
    volumes = Counter()
    components = {product: {product} for product in labels}
    for (src, dst), weight in edges.items():
        for node in (src, dst):
            degrees[node] += weight
            volumes[labels[node]] += weight
        if labels[src] == labels[dst] and components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))

    assert sorted(rows) == sorted(
        (product, min(components[product]), len(components[product]), degree)
        for product, degree in degrees.items()
    )
    internal_weight = sum(
        weight for (src, dst), weight in edges.items() if labels[src] == labels[dst]
    )
    expected_fraction = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert internal_weight / edges.total() - expected_fraction >= least_modularity


def build_conversion_paths(data_dir: str) -> list[list]:
    """Return session paths: a start state (None), the viewed categories and a conversion flag."""
    sessions = defaultdict(list)
    for row in load_events(data_dir, "user_session", "event_time"):
        sessions[row.user_session].append(row)
    paths = []
    for rows in sessions.values():
        purchase_times = [
            row.event_time for row in rows if row.event_type == "purchase"
        ]
        views = sorted(
            (row.event_time, row.category_code)
            for row in rows
            if row.event_type == "view" and row.category_code is not None
        )
        if codes := [
            code
            for time, code in views
            if not purchase_times or time <= min(purchase_times)
        ]:
            paths.append([None, *codes, bool(purchase_times)])
    return paths


def compute_conversion_probability(
    paths: list[list], removed_state: str | bool = False
) -> float:
    transitions = Counter(pair for path in paths for pair in pairwise(path))
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    probabilities = Counter()
    for _ in range(600):
        next_probabilities = Counter({True: 1.0})
        for (src, dst), count in transitions.items():
            if dst != removed_state:
                next_probabilities[src] += (
                    probabilities[dst] * count / outgoing_counts[src]
                )
        probabilities = next_probabilities
    return probabilities[None]


def test_removal_effects_match_brute_force_reference(spark, awkward_shop, any_skew):
    paths = build_conversion_paths(awkward_shop)
    session_counts = Counter(code for path in paths for code in set(path[1:-1]))
    baseline = compute_conversion_probability(paths)
    effects = {
        code: 1 - compute_conversion_probability(paths, code) / baseline
        for code in session_counts
    }
    total = sum(effects.values())
    expected = [
        (code, session_counts[code], effect, effect / total)
        for code, effect in effects.items()
    ]
    assert_rows(queries.category_removal_attribution(spark, awkward_shop), expected)


def test_attribution_is_null_without_converting_paths(spark):
    events = [
        make_event(category_code="buy"),
        make_event(kind="purchase", user_session="no views"),
    ]
    assert_rows(
        compute_removal_attribution(make_dataframe(spark, events)),
        [("buy", 1, None, None)],
    )
