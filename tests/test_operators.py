"""Tests that compare the distributed operators with brute-force implementations on inputs with hot keys."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, last, lit, spark_partition_id

from tests.brute_force import find_components, edit_distance, exact_pagerank
from tests.support import assert_rows_equal, physical_plan, collect_rows
from tillworks.operators.components import connected_components
from tillworks.operators.itemsets import find_frequent_itemsets
from tillworks.operators.lookup import lookup_join
from tillworks.operators.near_texts import SHORT_TEXT_LENGTH, find_similar_text_pairs
from tillworks.operators.ordered import SLICE, OrderedGroups
from tillworks.operators.overlap import find_overlapping_pairs
from tillworks.operators.pagerank import pagerank
from tillworks.operators.pairs import generate_pairs_within_groups
from tillworks.scratch import Intermediate, materialize
from tillworks.session import session_settings


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.fixture
def stored(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_matches_plain_join(stored, cluster_like, dice, how):
    facts_df = stored(
        [(dice.choice([1, 1, None, dice.randrange(500)]), n) for n in range(2000)],
        "key bigint, n int",
    )
    dimension_df = stored(
        [(1, -1), (None, -2), *((key, key) for key in range(300))],
        "key bigint, value int",
    )
    joined_df = lookup_join(facts_df, dimension_df, "key", how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_rows_equal(joined_df, facts_df.join(dimension_df, "key", how))


def test_salted_lookup_spreads_identical_hot_key_rows_across_partitions(
    spark, cluster_like
):
    facts_df = spark.range(0, 90_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 1, if(id % 3 = 1, NULL, id)) AS id"
    )
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        assert (
            largest_partition_share(lookup_join(facts_df, spark.range(90_000), "id"))
            < 0.06
        )


def test_small_dimension_is_broadcast(spark):
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(spark.range(10**9), spark.range(100), "id")
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "global"])
def test_ordered_groups_match_window_functions(stored, dice, keys):
    null_range = range(300, 901)
    df = stored(
        [
            (
                dice.choice([1, 1, 1, None, dice.randrange(40)]),
                n,
                None if n in null_range else dice.choice([None, n - 99]),
            )
            for n in range(1000)
        ],
        "key int, place int, value bigint",
    )
    groups = OrderedGroups(keys, ["place"])
    value = col("value")
    sliced_df = groups.slice(df)
    assert max(row["count"] for row in sliced_df.groupBy(SLICE).count().collect()) < 200

    window = Window.partitionBy(*keys).orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    for scan, expected in [
        (groups.total_before, coalesce(F.sum(value).over(preceding), lit(0))),
        (groups.greatest_before, F.max(value).over(preceding)),
        (groups.last_before, last(value, ignorenulls=True).over(preceding)),
        (groups.first_after, first(value, ignorenulls=True).over(following)),
    ]:
        assert_rows_equal(
            scan(sliced_df, result=value).drop(SLICE), df.withColumn("result", expected)
        )


def test_pairs_are_generated_exactly_once_across_tiles(stored):
    groups = {"big": range(60), None: range(3), "alone": range(1)}
    df = stored(
        [(group, n) for group, members in groups.items() for n in members],
        "name string, n int",
    )
    assert_rows_equal(
        generate_pairs_within_groups(df, ["name"], "n", tile=7).select(
            "name", "a.n", "b.n"
        ),
        [("big", *pair) for pair in combinations(range(60), 2)],
    )


@pytest.mark.parametrize("crowded_above", [0, 6, 100])
@pytest.mark.parametrize(
    "qualifies",
    [
        lambda overlap, size_a, size_b: overlap >= 7,
        lambda overlap, size_a, size_b: overlap * 6 >= size_a + size_b,
    ],
    ids=["count", "similarity"],
)
def test_overlaps_are_exact_for_any_large_group_threshold(
    stored, dice, qualifies, crowded_above
):
    sample_sizes = [dice.randint(1, 6) for _ in range(150)] + [
        dice.randint(10, 40) for _ in range(9)
    ]
    groups = [
        set(dice.choices(range(40), [1 / (2 + n) for n in range(40)], k=size))
        for size in sample_sizes
    ]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if min(item_counts[a], item_counts[b]) >= 4
        and qualifies(n, item_counts[a], item_counts[b])
    ]
    memberships_df = stored(
        [(n, item) for n, group in enumerate(groups) for item in group],
        "n int, item bigint",
    )
    assert len(expected) > 5
    assert_rows_equal(
        find_overlapping_pairs(memberships_df, ["n"], 4, qualifies, crowded_above),
        expected,
    )


def test_group_with_all_items_is_counted_without_generating_its_pairs(spark):
    items_df = spark.range(200_000).toDF("item")
    # Self-joining group -1 would produce 20 billion pairs. Items 2k and 2k + 1 also share two small groups.
    memberships_df = materialize(
        items_df.selectExpr(
            "explode(array(-1, item div 2, 1000000 + item div 2)) AS n", "item"
        )
    )
    pairs_df = find_overlapping_pairs(
        memberships_df, ["n"], 3, lambda overlap, *_: overlap >= 3
    )
    assert_rows_equal(
        pairs_df.groupBy(pairs_df.item_b - pairs_df.item_a, "shared").count(),
        [(1, 3, 100_000)],
    )


@pytest.mark.parametrize("crowded_above", [0, 10_000], ids=["signed", "compared"])
def test_similar_text_pairs_match_brute_force(stored, dice, crowded_above):
    def apply_random_edits(text: str) -> str:
        for _ in range(dice.randint(0, 2)):
            position = dice.randint(0, len(text))
            text = (
                text[:position]
                + dice.choice(["", *"ab😀é"])
                + text[position + dice.randint(0, 1) :]
            )
        return text

    lengths = [0, 1, 2, 5, 12, *range(SHORT_TEXT_LENGTH - 2, SHORT_TEXT_LENGTH + 5), 70]
    base_texts = ["".join(dice.choices("abc😀é", k=length)) for length in lengths]
    texts = sorted(
        {apply_random_edits(base_text) for base_text in base_texts for _ in range(25)}
    )
    expected = [
        (1, a, b, distance)
        for a, b in combinations(texts, 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    df = stored(
        [(1, text) for text in texts] + [(2, texts[0])], "block int, text string"
    )
    assert_rows_equal(find_similar_text_pairs(df, ["block"], crowded_above), expected)


def test_connected_components_on_long_paths_and_large_star_graphs(
    stored, cluster_like, dice
):
    edges = [
        *((n, n + 1) for n in range(300)),
        *((2**40, 1000 + n) for n in range(300)),
        *((dice.randrange(2000, 2300), dice.randrange(2000, 2300)) for _ in range(150)),
        *[(-5, -6), (-6, -5), (-9, -9)],
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(stored(edges, "node bigint, other bigint"))
    ):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        sorted(nodes) for nodes in find_components(edges) if len(nodes) > 1
    )


def test_pagerank_with_dangling_nodes_cycles_and_isolated_nodes(
    stored, cluster_like, dice
):
    edges = {
        (dice.randrange(20), dice.randrange(30)): dice.randint(1, 9) for _ in range(90)
    }
    edges |= {(40, 41): 1, (41, 40): 1}
    nodes = list(range(45))
    scores_df = pagerank(
        stored([(node,) for node in nodes], "node bigint"),
        stored(
            [(*edge, weight) for edge, weight in edges.items()],
            "source bigint, target bigint, weight bigint",
        ),
        damping=0.5,
    )
    actual = [score for _, score in sorted(collect_rows(scores_df))]
    np.testing.assert_allclose(actual, exact_pagerank(nodes, edges, 0.5), rtol=1e-7)


def test_pagerank_with_loosely_connected_communities(stored, dice):
    edges = {
        (offset + dice.randrange(12), offset + dice.randrange(12)): 50
        for offset in (0, 20, 40)
        for _ in range(70)
    }
    edges |= {(0, 20): 1, (20, 40): 9, (41, 1): 2}
    nodes = sorted({node for edge in edges for node in edge})
    scores_df = pagerank(
        stored([(node,) for node in nodes], "node bigint"),
        stored(
            [(*edge, weight) for edge, weight in edges.items()],
            "source bigint, target bigint, weight bigint",
        ),
    )
    actual = [score for _, score in sorted(collect_rows(scores_df))]
    np.testing.assert_allclose(actual, exact_pagerank(nodes, edges, 0.85), rtol=1e-7)


def test_finds_frequent_itemsets_of_any_size(stored, dice):
    baskets = [dice.sample("abcdefghij", dice.randint(1, 5)) for _ in range(200)] + [
        list("abcdez")
    ] * 6
    counts = Counter(
        items
        for basket in baskets
        for n in range(1, 7)
        for items in combinations(sorted(basket), n)
    )
    memberships_df = stored(
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "n int, item string",
    )
    assert_rows_equal(
        find_frequent_itemsets(memberships_df, ["n"], 6),
        [(list(items), n) for items, n in counts.items() if n >= 6],
    )


def test_pagerank_iterations_do_not_broadcast(spark, monkeypatch):
    def record_plan(df):
        plans.append(physical_plan(df))
        return Intermediate(df)

    plans: list[str] = []
    monkeypatch.setattr("tillworks.operators.pagerank.Intermediate", record_plan)
    edges_df = spark.createDataFrame(
        [(0, 1, 1)], "source long, target long, weight long"
    )
    assert_rows_equal(
        pagerank(spark.range(2).toDF("node"), edges_df),
        [(0, 1 / 2.85), (1, 1.85 / 2.85)],
    )
    assert plans and not any("Broadcast" in plan for plan in plans)
