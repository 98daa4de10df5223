from collections import defaultdict
from random import Random

import pytest

from snapmart.operators.graph import connected_components, group_by_shared_values
from snapmart.operators.unlocking import compute_earliest_steps
from snapmart.sources.scratch import ScratchDirectory
from tests.support.frames import assert_same_rows, rows

LINK_SCHEMA = "node bigint, item bigint, gives boolean"


def make_chain(length):
    return [(node, node, True) for node in range(length)] + [
        (node, node - 1, False) for node in range(1, length)
    ]


def test_long_chain_and_large_star_form_two_components(spark):
    nodes = Random(2).sample(range(1_000), 300)
    edges = [
        *zip(nodes, nodes[1:], strict=False),
        *((5_000, leaf) for leaf in range(2_000, 2_500)),
        (9_000, 9_000),
    ]
    components = defaultdict(set)
    for node, root in rows(
        connected_components(
            spark.createDataFrame(edges, "node bigint, neighbour bigint")
        )
    ):
        components[root].add(node)
    assert sorted(components.values(), key=len) == [
        set(nodes),
        {5_000, *range(2_000, 2_500)},
    ]


def test_group_by_shared_values_is_transitive_and_ignores_nulls(spark):
    member_values = [
        (3, "a"),
        (2, "a"),
        (2, "b"),
        (1, "b"),
        (1, "b"),
        (4, None),
        (5, None),
        (5, "c"),
    ]
    groups = group_by_shared_values(
        spark.createDataFrame(member_values, "member int, value string"),
        "member",
        "value",
    )
    assert_same_rows(
        rows(groups),
        [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0), (5, 5, 1, 1)],
    )


@pytest.fixture
def written(monkeypatch):
    """Record the row count of each intermediate DataFrame written to scratch storage."""
    row_counts = []
    original_save = ScratchDirectory.save

    def save_and_count(scratch, df):
        saved = original_save(scratch, df)
        row_counts.append(saved.count())
        return saved

    monkeypatch.setattr(ScratchDirectory, "save", save_and_count)
    return row_counts


def test_cycles_without_entry_point_are_unreachable(spark):
    unreachable_cycles = [
        (node, node + offset, offset == 0)
        for node in range(100, 120)
        for offset in (0, 1 - node % 2 * 2)
    ]
    reachable_cycle = [
        (50, 50, True),
        (50, 11, False),
        (51, 11, True),
        (51, 50, False),
        (51, 51, True),
    ]
    multi_prerequisite_edges = [
        (60, 0, False),
        (60, 10, False),
        (60, 12, False),
        (60, 60, True),
    ]
    edges = spark.createDataFrame(
        make_chain(13)
        + unreachable_cycles
        + reachable_cycle
        + multi_prerequisite_edges,
        LINK_SCHEMA,
    )
    expected = {**{item: item + 1 for item in range(13)}, 50: 13, 51: 14, 60: 14}
    assert_same_rows(rows(compute_earliest_steps(edges)), list(expected.items()))


def test_long_chain_converges_in_logarithmic_iterations(spark, written):
    steps = compute_earliest_steps(
        spark.createDataFrame(make_chain(3_000), LINK_SCHEMA)
    )
    assert_same_rows(rows(steps), [(item, item + 1) for item in range(3_000)])
    assert len(written) < 25


def test_shorter_path_found_later_updates_downstream_steps(spark):
    prerequisites = {40: [0, 1], 41: [0, 40], 42: [0, 41], 50: [0, 29], 51: [1, 50]}
    edges = [
        (node, item, False) for node, items in prerequisites.items() for item in items
    ]
    edges += [
        *make_chain(30),
        *((node, node, True) for node in prerequisites),
        (42, 29, True),
    ]
    expected = {
        **{item: item + 1 for item in range(29)},
        40: 3,
        41: 4,
        42: 5,
        29: 5,
        50: 6,
        51: 7,
    }
    assert_same_rows(
        rows(compute_earliest_steps(spark.createDataFrame(edges, LINK_SCHEMA))),
        list(expected.items()),
    )
