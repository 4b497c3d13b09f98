import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starloom.operators.pairs import find_frequent_pairs
from tests.support.frames import create_dataframe, collect_sorted_rows


@pytest.mark.parametrize(("min_baskets", "tile_size"), [(1, 4), (3, 4), (3, 64)])
def test_frequent_pairs_match_brute_force_enumeration(min_baskets, tile_size):
    rng = random.Random(min_baskets)
    basket_sizes = [60, 40, 25, 12, 9, *(rng.randint(1, 5) for _ in range(60))]
    rows = [
        (basket, rng.randrange(30))
        for basket, n in enumerate(basket_sizes)
        for _ in range(n)
    ]
    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[basket].add(item)
    support = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )

    df = create_dataframe("basket int, item int", [*rows, (0, None), (None, 1)])
    assert collect_sorted_rows(
        find_frequent_pairs(df, "basket", "item", min_baskets, tile_size)
    ) == [
        (
            a,
            b,
            n,
            support[a],
            support[b],
            pytest.approx(n * len(baskets) / support[a] / support[b]),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n >= min_baskets
    ]


def test_large_baskets_avoid_quadratic_pair_expansion(spark):
    """Expanding the two baskets that contain every item would generate 2.5 billion pairs."""
    items_df = spark.range(50_000).toDF("item")
    small_basket_id = F.floor(F.col("item") / 2)
    df = items_df.withColumn(
        "basket", F.explode(F.array(F.lit(-1), F.lit(-2), small_basket_id))
    )
    pairs_df = find_frequent_pairs(df, "basket", "item", min_baskets=3)
    summary_df = pairs_df.groupBy(F.col("item_b") - F.col("item_a"), "baskets").count()
    assert collect_sorted_rows(summary_df) == [(1, 3, 25_000)]
