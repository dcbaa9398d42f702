import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import tableferry as ferry
from tests.helpers import create_df

MALFORMED_EDGES = [
    ("A", "F"),
    ("C", "A"),
    (" B ", "A "),
    ("E", "C"),
    ("D", "B"),
    ("F", "C"),
    ("E", "B"),
    ("Z", " "),
    ("Y", "Z"),
    ("M", "gone"),
    ("N", "M"),
    ("P", "Q"),
    ("Q", "P"),
    ("R", "Q"),
    ("S", "S"),
]


def build_hierarchy(spark, edges, root="A"):
    edges_df = create_df(
        spark,
        "id INT, kid STRING, boss STRING",
        [(i, *edge) for i, edge in enumerate(edges)],
    )
    return ferry.Hierarchy(edges_df, root, child="kid", parent="boss", entry_order="id")


def compute_nested_set_bounds(edges, root) -> dict[str, tuple[int, int]]:
    """Compute the nested set bounds of a valid tree with an iterative depth-first traversal."""
    children = defaultdict(list)
    for child, parent in sorted(edges, reverse=True):
        children[parent].append(child)
    bounds = defaultdict(tuple)
    stack = [root]
    counter = 0
    while stack:
        node, counter = stack.pop(), counter + 1
        if not bounds[node]:
            stack += [node, *children[node]]
        bounds[node] += (counter,)
    return bounds


def test_nested_sets_handle_malformed_edges(spark):
    nested_sets_df = build_hierarchy(spark, MALFORMED_EDGES).nested_sets("lft", "rgt")
    reachable_bounds = {
        "A": (1, 12),
        "B": (2, 7),
        "D": (3, 4),
        "E": (5, 6),
        "C": (8, 11),
        "F": (9, 10),
    }
    assert nested_sets_df.columns == ["id", "kid", "boss", "lft", "rgt"]
    assert sorted(nested_sets_df.collect()) == [
        (i, child, parent, *reachable_bounds.get(child.strip(), (1, 1)))
        for i, (child, parent) in enumerate(MALFORMED_EDGES)
    ]


def test_traversal_starts_at_any_node(spark):
    assert sorted(
        build_hierarchy(spark, MALFORMED_EDGES, "B").traverse().collect()
    ) == [
        ("B", 1, 1, None, False),
        ("D", 2, 2, "B", True),
        ("E", 3, 2, "B", True),
    ]


def test_root_does_not_require_its_own_row(spark):
    assert build_hierarchy(spark, []).traverse().collect() == [("A", 1, 1, None, True)]
    assert build_hierarchy(spark, [("", "A")]).nested_sets().collect() == [
        (0, "", "A", 2, 3)
    ]


def test_validation_classifies_nodes_and_reports_parent_problems(spark):
    hierarchy = build_hierarchy(spark, MALFORMED_EDGES)
    results = {row.node: row for row in hierarchy.validate().collect()}
    expected_statuses = {
        "ABCDEF": "ok",
        "YZ": "other_root",
        "MN": "missing_parent",
        "PQRS": "cycle",
    }
    assert {node: row.fate for node, row in results.items()} == {
        node: status for nodes, status in expected_statuses.items() for node in nodes
    }
    assert (
        results["E"].listings,
        results["E"].parent_count,
        results["Z"].parent_count,
    ) == (2, 2, 0)
    expected_problems = [("E", "B", True, False), ("M", "gone", False, True)]
    assert sorted(hierarchy.parent_problems().collect()) == expected_problems


@pytest.mark.parametrize("length", [1, 3, 4, 5, 6, 24, 25, 26])
@pytest.mark.parametrize("top, fate", [("A", "ok"), ("gone", "missing_parent")])
def test_chain_of_any_length_is_not_reported_as_cycle(spark, length, top, fate):
    chain = [(f"n{i}", f"n{i - 1}" if i else top) for i in range(length)]
    results = (
        build_hierarchy(spark, [*chain, ("P", "Q"), ("Q", "P")]).validate().collect()
    )
    assert {row.fate for row in results if row.node.startswith("n")} == {fate}


def test_deep_and_wide_trees_match_reference_traversal(spark, like_a_cluster):
    rng = random.Random(3)
    names = [f"{rng.choice('aBé未😀～')}{n}" for n in range(900)]
    chain = list(zip(names[:300], ["A", *names]))
    star = [(name, names[5]) for name in names[300:600]]
    random_edges = [
        (name, rng.choice(names[:i])) for i, name in enumerate(names[600:], 600)
    ]
    edges = chain + star + random_edges
    expected = compute_nested_set_bounds(edges, "A")
    actual = build_hierarchy(spark, edges).nested_sets().collect()
    assert {row.kid: (row.left_no, row.right_no) for row in actual} == {
        name: expected[name] for name in names
    }


def test_random_graphs_match_reference_implementation(spark):
    rng = random.Random(4)
    names = ["A", *map(str, range(14))]
    parent_maps = [
        {n: rng.choice([*names * 2, None, "gone"]) for n in names} for _ in range(150)
    ]

    def classify_node(parents, node):
        for _ in names:
            if node == "A" or node not in parents or parents[node] is None:
                return {"A": "ok", "gone": "missing_parent"}.get(node, "other_root")
            node = parents[node]
        return "cycle"

    rows = [
        (tree_id, *edge)
        for tree_id, parents in enumerate(parent_maps)
        for edge in parents.items()
    ]
    hierarchy = ferry.Hierarchy(
        create_df(spark, "t INT, child STRING, parent STRING", rows), "A", tree="t"
    )
    statuses = {(row.t, row.node): row.fate for row in hierarchy.validate().collect()}
    assert statuses == {
        (tree_id, node): classify_node(parent_maps[tree_id], node)
        for tree_id, node, _ in rows
    }
    expected_bounds = [
        compute_nested_set_bounds(
            [edge for edge in parents.items() if edge[0] != "A"], "A"
        )
        for parents in parent_maps
    ]
    assert set(hierarchy.nested_sets().collect()) == {
        (tree_id, node, parent, *expected_bounds[tree_id].get(node, (1, 1)))
        for tree_id, node, parent in rows
    }


def test_nested_sets_are_computed_per_version(spark):
    rows = [(1, 2, 1), (1, 3, 2), (2, 2, 3), (2, 3, 1)]
    edges_df = create_df(spark, "version INT, child INT, parent INT", rows)
    nested_sets_df = ferry.Hierarchy(edges_df, "1", tree="version").nested_sets()
    assert [row[3:] for row in sorted(nested_sets_df.collect())] == [
        (2, 5),
        (3, 4),
        (3, 4),
        (2, 5),
    ]


def test_roll_up_counts_every_fact_once_per_ancestor(spark):
    sales = [
        ("D", 5),
        ("D", 5),
        ("E", None),
        ("A", 1),
        (" D", 100),
        ("P", 100),
        (None, 100),
    ]
    facts_df = create_df(spark, "unit STRING, amount BIGINT", sales)
    totals_df = build_hierarchy(spark, MALFORMED_EDGES).roll_up(
        facts_df, "unit", n=F.count("*"), sum=F.sum("amount")
    )
    assert {
        row.node: (row.own_n, row.total_n, row.total_sum) for row in totals_df.collect()
    } == {
        "A": (1, 4, 11),
        "B": (0, 3, 10),
        "C": (0, 0, 0),
        "D": (2, 2, 10),
        "E": (1, 1, 0),
        "F": (0, 0, 0),
    }
