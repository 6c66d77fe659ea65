"""Tests for market basket analyses against brute-force references, across bulk size thresholds."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tests.support import make_dataframe, make_order_line, collect_sorted_rows
from tradehouse.analytics import centrality
from tradehouse.analytics.baskets import Baskets, sku_companions
from tradehouse.analytics.bundles import frequent_sku_sets
from tradehouse.queries import analyses
from tradehouse.session import materialize
from tradehouse.sources.inputs import InputFolder

_random = random.Random(11)
ORDERS = [
    *(
        {int(_random.paretovariate(0.6)) % 25 for _ in range(1 + n % 6)}
        for n in range(90)
    ),
    *(set(_random.sample(range(-4, 30), 11)) for _ in range(4)),
    *[set(range(100, 108))] * 3,
    {-(2**63), 2**63 - 1},
    {999},
]


def shared_orders(orders: list[set[int]]) -> dict[int, Counter]:
    pair_counts = defaultdict(Counter)
    for basket in orders:
        for sku, other_sku in permutations(basket, 2):
            pair_counts[sku][other_sku] += 1
    return pair_counts


def assert_matches_pagerank(actual_df, orders: list[set[int]], iterations: int) -> None:
    pair_counts = shared_orders(orders)
    scores = dict.fromkeys(pair_counts, 1 / len(pair_counts))
    for _ in range(iterations):
        contributions = {
            sku: scores[sku] / neighbours.total()
            for sku, neighbours in pair_counts.items()
        }
        scores = {
            sku: 0.15 / len(pair_counts)
            + 0.85
            * sum(
                contributions[other_sku] * weight
                for other_sku, weight in neighbours.items()
            )
            for sku, neighbours in pair_counts.items()
        }
    assert collect_sorted_rows(actual_df) == [
        (sku, len(pair_counts[sku]), pytest.approx(scores[sku], rel=1e-9))
        for sku in sorted(pair_counts)
    ]


def make_order_lines_df(spark, orders: list[set[int]]):
    """Build order lines, duplicating each to check that a SKU counts only once per order."""
    return make_dataframe(
        spark,
        [
            make_order_line(n, sku=sku)
            for n, basket in enumerate(orders)
            for sku in basket
        ]
        * 2,
    )


@pytest.fixture(
    scope="module", params=[2, 14, 512], ids=["all bulk", "some bulk", "no bulk"]
)
def baskets(request, spark) -> Baskets:
    return Baskets(make_order_lines_df(spark, ORDERS), bulk_size=request.param)


def test_top_copurchased_skus_match_brute_force(baskets):
    order_counts = Counter(sku for basket in ORDERS for sku in basket)
    expected = [
        (
            sku,
            rank,
            other_sku,
            pair_count,
            pytest.approx(pair_count / order_counts[sku]),
            pytest.approx(
                pair_count / order_counts[sku] / order_counts[other_sku] * len(ORDERS)
            ),
        )
        for sku, neighbours in sorted(shared_orders(ORDERS).items())
        for rank, (other_sku, pair_count) in enumerate(
            sorted(neighbours.items(), key=lambda item: (-item[1], item[0]))[:5],
            start=1,
        )
    ]
    assert collect_sorted_rows(sku_companions(baskets)) == expected


def test_frequent_itemsets_match_brute_force(baskets):
    itemset_counts = Counter(
        itemset
        for basket in ORDERS
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (",".join(map(str, skus)), len(skus), n)
        for skus, n in itemset_counts.items()
        if n >= 3
    ]
    assert max(size for _, size, _ in expected) == 8
    assert collect_sorted_rows(
        frequent_sku_sets(baskets, one_in=40, at_least=2)
    ) == sorted(expected)


def test_pagerank_with_split_high_degree_nodes(baskets, monkeypatch):
    monkeypatch.setattr(centrality, "EDGES_PER_PART", 4)
    assert_matches_pagerank(
        centrality.sku_copurchase_rank(baskets, iterations=6), ORDERS, 6
    )


def test_pagerank_on_sample_data(spark, data_root):
    folder = str(data_root / "sf0.01")
    orders = defaultdict(set)
    for order_id, sku in collect_sorted_rows(
        InputFolder(spark, folder).events(), "order_id", "sku_id"
    ):
        orders[order_id].add(sku)
    assert_matches_pagerank(
        analyses.sku_copurchase_rank(spark, folder), list(orders.values()), 20
    )


@pytest.mark.parametrize("orders", [[], [{1}, {2}]], ids=["no lines", "single SKUs"])
def test_pagerank_is_empty_without_copurchases(spark, orders):
    assert (
        centrality.sku_copurchase_rank(
            Baskets(make_order_lines_df(spark, orders))
        ).count()
        == 0
    )


def test_full_catalogue_order_is_not_expanded_into_pairs(spark):
    sku_count = 100_000
    baskets = Baskets(
        spark.range(sku_count).selectExpr("1L AS order_id", "id AS sku_id")
    )
    assert collect_sorted_rows(
        baskets.partner_counts().select("partners").distinct()
    ) == [(sku_count - 1,)]
    copurchases_df = sku_companions(baskets).where("sku_id = 2")
    assert collect_sorted_rows(copurchases_df, "companion_sku_id") == [
        (0,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    assert frequent_sku_sets(baskets).count() == 0


def test_overlapping_bulk_orders_give_exact_counts_without_materializing_pairs(
    spark, monkeypatch
):
    orders = [set(random.Random(seed).sample(range(600), 300)) for seed in range(20)]
    materialized_dfs = []
    monkeypatch.setattr(
        "tradehouse.analytics.baskets.materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    top_pairs_df = Baskets(make_order_lines_df(spark, orders)).top_partners(1)
    assert collect_sorted_rows(top_pairs_df, "sku_id", "other_id", "shared_orders") == [
        (sku, *min(neighbours.items(), key=lambda item: (-item[1], item[0])))
        for sku, neighbours in sorted(shared_orders(orders).items())
    ]
    assert max(df.count() for df in materialized_dfs) <= 20 * 300
