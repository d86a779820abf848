"""Tests for the basket and graph operators, using low thresholds to exercise the large-input code paths."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.jobs import check_job
from tests.support.samples import frame, plan_of, sale
from tests.support.shop import write_dataset
from tillstream.analytics.baskets import pair_rules
from tillstream.analytics.network import related_products_rank
from tillstream.operators import cooccurrence, itemsets
from tillstream.operators.components import find_connected_components
from tillstream.operators.cooccurrence import (
    choose_block_count,
    find_frequent_pairs,
    assign_tiles,
)
from tillstream.operators.groups import compute_lower_median
from tillstream.operators.itemsets import (
    generate_candidate_prefixes,
    find_frequent_itemsets,
)
from tillstream.schema import LINE_SCHEMA


def generate_baskets(num_baskets, num_items):
    rng = random.Random(5)
    weights = [1 / rank for rank in range(1, num_items + 1)]
    return [
        sorted(set(rng.choices(range(num_items), weights, k=rng.randrange(1, 9))))
        for _ in range(num_baskets)
    ]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return frame(spark, rows, "basket bigint, item bigint")


@pytest.mark.parametrize(("min_baskets", "tallies_per_task"), [(5, 150), (1, 10_000)])
def test_frequent_pairs_match_brute_force_counts(
    spark, monkeypatch, min_baskets, tallies_per_task
):
    monkeypatch.setattr(cooccurrence, "LEAST_BLOCK_ITEMS", 8)
    baskets = generate_baskets(200, 40) + [
        list(range(start, 40)) for start in (0, 5, 10, 20, 25, 30)
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, count, support[a], support[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    pairs, total_baskets = find_frequent_pairs(
        make_basket_items_df(spark, baskets), min_baskets, tallies_per_task
    )
    assert_same_rows(pairs, expected)
    assert total_baskets == len(baskets)


def test_full_catalogue_basket_is_counted_without_pair_explosion(spark):
    full_catalogue_basket = spark.range(60_000).selectExpr(
        "-1L AS basket", "id AS item"
    )
    two_item_baskets = spark.range(240_000).selectExpr(
        "id DIV 2 AS basket", "id % 60000 AS item"
    )
    pairs, _ = find_frequent_pairs(
        full_catalogue_basket.union(two_item_baskets), min_baskets=5
    )
    assert_same_rows(pairs, [(item, item + 1, 5, 5, 5) for item in range(0, 60_000, 2)])


def test_tile_receives_only_basket_items_in_its_blocks(spark):
    # 20 blocks produce 210 tiles. A 100-item basket spans nearly all of them, but each item is replicated to only 20.
    basket_items = spark.range(3000).selectExpr("id DIV 100 AS basket", "id AS number")
    tile_count, replication_factor = (
        assign_tiles(basket_items, 20)
        .selectExpr("count(DISTINCT tile)", "sum(size(numbers)) / 3000")
        .first()
    )
    assert tile_count == 210
    assert replication_factor <= 20
    assert (
        choose_block_count(items=5000, tallies=1e6),
        choose_block_count(items=5000, tallies=1e15),
    ) == (1, 10)


def test_reading_tiles_needs_no_extra_shuffle_or_sort(spark):
    plan = plan_of(
        assign_tiles(
            spark.range(300).selectExpr("id DIV 10 AS basket", "id % 40 AS number"), 3
        )
    )
    assert "Exchange" not in plan
    assert "Sort [" not in plan


@pytest.mark.parametrize(("tallies_per_task", "shuffles"), [(10_000, 1), (150, 2)])
def test_pair_counts_are_shuffled_only_when_tile_is_split_across_tasks(
    spark, tallies_per_task, shuffles
):
    pairs, _ = find_frequent_pairs(
        make_basket_items_df(spark, generate_baskets(200, 40)), 5, tallies_per_task
    )
    assert plan_of(pairs).count("Exchange hashpartitioning") == shuffles


def test_pair_rules_ignore_duplicates_and_null_keys_but_keep_empty_keys(spark):
    invoices = ("", "1", "2", "3", "4", "5", None)
    codes = ("", "A", "A", None)
    lines = [
        sale(0)._replace(invoice_no=invoice, stock_code=code)
        for invoice in invoices
        for code in codes
    ]
    assert_same_rows(
        pair_rules(frame(spark, [*lines, sale(6)], LINE_SCHEMA)),
        [("", "A", 6, 1.0, 6 / 7, 1.0)],
    )


def test_large_candidate_prefix_group_is_split_across_tasks(spark):
    frequent_itemsets = spark.range(600).selectExpr(
        "array(-1L) AS prefix", "id AS item", "9L AS baskets"
    )
    prefixes, _ = generate_candidate_prefixes(
        frequent_itemsets, candidates_per_task=10_000
    )
    candidate_counts = [
        count
        for _, count in collect_rows(
            prefixes.selectExpr("share", "explode(endings)").groupBy("share").count()
        )
    ]
    assert sum(candidate_counts) == 600 * 599 // 2
    assert max(candidate_counts) < 20_000


@pytest.mark.parametrize("candidates_per_task", [40, 1_000_000])
def test_frequent_itemsets_match_brute_force_counts(
    spark, monkeypatch, candidates_per_task
):
    monkeypatch.setattr(itemsets, "ITEMS_PER_TASK", candidates_per_task)
    baskets = generate_baskets(300, 15) + [[1, 3, 5, 7, 9]] * 12
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 9)
        for subset in combinations(basket, size)
    )
    expected = [
        (list(subset), count) for subset, count in counts.items() if count >= 12
    ]
    assert max(len(items) for items, _ in expected) == 5
    assert_same_rows(
        find_frequent_itemsets(
            make_basket_items_df(spark, baskets), 12, candidates_per_task
        ),
        expected,
    )


def test_long_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(6).sample(range(400), 400)
    star = range(1000, 1300)
    edges = [(max(endpoints), min(endpoints)) for endpoints in pairwise(chain)] + [
        (star[-1], node) for node in star[:-1]
    ]
    expected = [(node, 0) for node in range(1, 400)] + [
        (node, 1000) for node in star[1:]
    ]
    roots = find_connected_components(frame(spark, edges, "node int, smaller int"))
    assert_same_rows(roots, expected)
    # A size estimate that compounds with each iteration would quickly stall the query planner.
    assert roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1_000_000


def test_related_product_scores_stay_accurate_for_distant_nodes(spark, tmp_path):
    purchases = [
        (f"P{edge + endpoint:02}", f"C{edge}")
        for edge in range(7)
        for endpoint in (0, 1)
    ] + [("APART", "hermit")]
    lines = [
        (*sale(1)._replace(stock_code=code, customer_id=customer), "hour", "file")
        for code, customer in purchases
    ]
    check_job(spark, related_products_rank, write_dataset(tmp_path, landed_lines=lines))


def test_lower_median_applies_row_weights(spark):
    rows = [
        ("even", 1.0, 1),
        ("even", 9.0, 1),
        ("heavy", 1e-9, 2),
        ("heavy", 1e300, 3),
        ("alone", 0.0, 1),
    ]
    df = frame(spark, rows, "key string, value double, weight int")
    medians = compute_lower_median(df, ["key"], "value", "median", weight="weight")
    assert_same_rows(medians, [("even", 1.0), ("heavy", 1e300), ("alone", 0.0)])
