"""Tests comparing root resolution, cycle detection and connected components with naive reference implementations."""

import random

import pytest

from idmend.operators import chains, clusters
from idmend.operators.components import connected_components
from tests.helpers import (
    to_multiset,
    collect_multiset,
    conversions,
    march,
    match,
    matches,
    collect_rows,
    make_conversion,
)


def make_chain(prefix, length, end):
    ids = [f"{prefix}{n}" for n in range(length)]
    random.Random(length).shuffle(ids)
    return dict(zip(ids, [*ids[1:], ids[0] if end == "circle" else end]))


PARENT_POINTERS = {
    **make_chain("long", 300, "uncovered"),
    **make_chain("null", 3, None),
    **make_chain("pair", 2, "circle"),
    **make_chain("even", 64, "circle"),
    **make_chain("odd", 37, "circle"),
    **make_chain("tail", 600, "odd5"),
    **{f"spoke{n}": "hub" for n in range(400)},
    "hub": "",
    "": "",
}


def trace_path(pointers, start):
    """Return the ids on the path from `start` and whether the path ends at a root."""
    path, visited = [start], {start}
    while (parent := pointers.get(path[-1])) not in (None, path[-1]):
        if parent in visited:
            return path, False
        path.append(parent)
        visited.add(parent)
    return path, True


def root_and_hops(pointers, start):
    path, has_root = trace_path(pointers, start)
    return (path[-1], len(path) - 1) if has_root else (None, None)


@pytest.fixture
def graph(spark):
    return matches(
        spark,
        [
            match(customer, identity, 1)
            for customer, identity in PARENT_POINTERS.items()
        ],
    )


def test_root_identities_resolves_long_chains_and_returns_null_for_cycles(graph):
    expected = [
        (
            start,
            *root_and_hops(PARENT_POINTERS, start),
            not trace_path(PARENT_POINTERS, start)[1],
        )
        for start in PARENT_POINTERS
    ]
    assert collect_multiset(chains.root_identities(graph, march(1))) == to_multiset(
        expected
    )


def test_identity_cycles_excludes_ids_leading_into_a_cycle(graph):
    paths = {start: trace_path(PARENT_POINTERS, start)[0] for start in PARENT_POINTERS}
    expected = [
        (start, path[1], min(path), len(path))
        for start, path in paths.items()
        if len(path) > 1 and PARENT_POINTERS.get(path[-1]) == start
    ]
    assert len(expected) == 2 + 64 + 37
    assert collect_multiset(chains.identity_cycles(graph, march(1))) == to_multiset(
        expected
    )


def reference_connected_components():
    components = {
        node: {node} for edge in PARENT_POINTERS.items() for node in edge if node
    }
    for a, b in PARENT_POINTERS.items():
        if a and b and components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def test_identity_clusters_match_reference_components(graph):
    expected = [
        (node, min(component), len(component))
        for node, component in reference_connected_components().items()
    ]
    assert collect_multiset(clusters.identity_clusters(graph)) == to_multiset(expected)


def test_each_component_is_labeled_with_a_member_id(graph):
    edges = graph.selectExpr("customer_id AS a", "og_customer_id AS b").filter(
        "a <> '' AND b <> ''"
    )
    labels = dict(collect_rows(connected_components(edges)))
    components = reference_connected_components()
    assert labels.keys() == components.keys()
    assert all(
        labels[node] in component and labels[node] == labels[min(component)]
        for node, component in components.items()
    )


@pytest.mark.parametrize("busy_pointers", [0, 2, chains.HOT_POINTER_THRESHOLD])
def test_conversion_roots_are_resolved_as_of_sale_date(spark, salted, busy_pointers):
    rng, spans = random.Random(5), []
    for n in range(40):
        spans.append((f"C{n}", f"C{n + 1}", rng.randrange(0, 3), rng.randrange(25, 30)))
        start = rng.randrange(3, 30)
        spans.append(
            (
                f"C{n}",
                rng.choice([None, f"C{n}", f"C{rng.randrange(40)}"]),
                start,
                start + n % 2,
            )
        )
    sales = [(f"C{n}", day) for n in range(42) for day in range(32)]

    expected = []
    for seq, (customer, day) in enumerate(sales):
        pointers = {
            child: parent
            for child, parent, start_day, end_day in spans
            if start_day <= day <= end_day
        }
        root, hops = (
            root_and_hops(pointers, customer) if customer in pointers else (None, None)
        )
        status = (
            "uncovered"
            if customer not in pointers
            else "resolved" if root else "looped"
        )
        expected.append((seq, customer, march(day), status, root, hops))
    assert {row[3] for row in expected} == {"uncovered", "resolved", "looped"}

    actual = chains.resolve_conversion_roots(
        conversions(
            spark,
            [
                make_conversion(seq, customer, sold=day)
                for seq, (customer, day) in enumerate(sales)
            ],
        ),
        matches(spark, [match(*span) for span in spans]),
        busy_pointers,
    )
    assert collect_multiset(actual) == to_multiset(expected)
