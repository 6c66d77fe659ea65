"""Tests for connected components and row numbering."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, when

from tests.support import collect_sorted_rows, session_settings
from tradehouse.operators.graph import connected_components
from tradehouse.operators.ranking import number_rows

_random = random.Random(5)
GRAPHS = {
    "shuffled chain": list(pairwise(_random.sample(range(-150, 150), 300))),
    "hub with the greatest id": [(999, spoke) for spoke in range(200)] * 2,
    "sparse": [(_random.randrange(200), _random.randrange(200)) for _ in range(120)]
    + [(777, 777)],
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_components_match_brute_force(spark, links):
    components: dict[int, frozenset[int]] = {}
    for src, dst in links:
        if src != dst:
            merged = frozenset(
                {src, dst}.union(components.get(src, ()), components.get(dst, ()))
            )
            components |= dict.fromkeys(merged, merged)
    result = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert collect_sorted_rows(result) == sorted(
        (node, min(members)) for node, members in components.items()
    )


def test_components_converge_on_long_chain(spark):
    result = connected_components(
        spark.range(20_000).selectExpr("id", "id + 1 AS next")
    )
    assert collect_sorted_rows(result.groupBy("root").count()) == [(0, 20_001)]


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000).select(
        when(col("id") < 7, "small").otherwise("hot").alias("kind"),
        (-col("id")).alias("value"),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = collect_sorted_rows(number_rows(df, "kind", ["value"], "position"))
    assert [position for _, _, position in numbered] == [*range(1, 2994), *range(1, 8)]
