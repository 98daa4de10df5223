from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from snapmart.operators.joins import many_to_many_join, filter_not_in, salted_join
from snapmart.operators.overlap import match_by_max_overlap, count_unmet_requirements
from tests.support.frames import assert_same_rows, rows, settings

pytestmark = pytest.mark.usefixtures("nothing_fits_a_broadcast")


@pytest.fixture
def sides(spark):
    left = [(1, number) for number in range(200)] + [(2, 0), (2, 0), (3, 0), (None, 0)]
    right = [(1, "a"), (1, "b"), (1, "b"), (1, None), (2, "c"), (4, "d"), (None, "e")]
    return spark.createDataFrame(left, "key int, number int"), spark.createDataFrame(
        right, "key int, text string"
    )


def get_largest_task_share(df):
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(rows(df, spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_salted_join_matches_builtin_join(sides, how):
    left, right = sides
    assert_same_rows(
        rows(salted_join(left, right, ["key"], how)), rows(left.join(right, "key", how))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_matches_builtin_join(sides, how):
    left, right = sides
    joined = many_to_many_join(left, right, ["key"], how, partners_per_task=2)
    assert_same_rows(rows(joined), rows(left.join(right, "key", how)))


def test_skewed_key_on_either_side_is_spread_across_partitions(spark):
    skewed = spark.createDataFrame(
        [(1, number) for number in range(2_000)], "key int, number int"
    )
    single_row = spark.createDataFrame([(1, "a")], "key int, text string")
    assert get_largest_task_share(skewed.join(single_row, "key")) == 1
    assert get_largest_task_share(salted_join(skewed, single_row, ["key"])) < 0.3
    assert (
        get_largest_task_share(
            many_to_many_join(single_row, skewed, ["key"], partners_per_task=100)
        )
        < 0.3
    )


@pytest.mark.parametrize(
    ("listed", "kept"),
    [([], [1, 2, None]), ([1, 1], [2]), ([1, None], []), ([None], []), ([3], [1, 2])],
)
def test_filter_not_in_follows_sql_null_semantics(spark, listed, kept):
    candidates, values = (
        spark.createDataFrame([(key,) for key in keys], "key int")
        for keys in ([1, 2, None], listed)
    )
    assert_same_rows(
        rows(filter_not_in(candidates, values, "key")), [(key,) for key in kept]
    )


@pytest.mark.parametrize("rare_up_to", [0, 3, 1_000])
def test_max_overlap_is_exact_across_frequency_thresholds(spark, rare_up_to):
    rng = Random(5)
    items = [0, 1, 2] * 12 + list(range(60))
    query_sets = {
        query_id: set(rng.sample(items, rng.randint(1, 7))) for query_id in range(80)
    }
    candidate_sets = {
        candidate_id: set(rng.sample(items, rng.randint(1, 6)))
        for candidate_id in range(-5, 20)
    }
    expected = [
        (
            query_id,
            min(
                candidate_sets,
                key=lambda key: (-len(candidate_sets[key] & query_items), key),
            ),
        )
        for query_id, query_items in query_sets.items()
        if any(
            query_items & candidate_items for candidate_items in candidate_sets.values()
        )
    ]
    queries, candidates = (
        spark.createDataFrame(
            [(key, item) for key, item_set in sets.items() for item in item_set],
            f"{name} int, item int",
        )
        for name, sets in (("seeker", query_sets), ("holder", candidate_sets))
    )
    assert_same_rows(
        rows(
            match_by_max_overlap(
                queries, candidates, "seeker", "holder", "item", rare_up_to
            )
        ),
        expected,
    )


@pytest.mark.parametrize("narrow_up_to", [0, 10, 1_000])
def test_unmet_requirements_are_exact_across_degree_thresholds(spark, narrow_up_to):
    rng = Random(6)
    degrees = {node: 30 if node < 3 else rng.randint(1, 8) for node in range(30)}
    edges = {
        (node, rng.randrange(40), rng.random() < 0.5)
        for node, degree in degrees.items()
        for _ in range(degree)
    }
    members = {
        (group, rng.choice([0, 1, 2] * 3 + list(degrees)))
        for group in range(80)
        for _ in range(1 + group % 9)
    }
    expected = []
    for group in range(80):
        required, provided = (
            {
                item
                for node, item, provides in edges
                if provides is flag and (group, node) in members
            }
            for flag in (False, True)
        )
        expected.append(
            (
                group,
                len(required),
                len(required - provided),
                min(required - provided, default=None),
            )
        )
    result = count_unmet_requirements(
        spark.createDataFrame(members, "team int, node int"),
        spark.createDataFrame(edges, "node int, item int, gives boolean"),
        "team",
        narrow_up_to,
    )
    assert_same_rows(rows(result), expected)
