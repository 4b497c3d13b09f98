"""Exact frequent-pair mining for market basket analysis.

Pair generation is quadratic in basket size, so one huge basket would dominate the job with pairs
that occur nowhere else. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids this. With
baskets ordered by size, a pair that co-occurs in ``n`` baskets must share one that is not among
either item's ``n - 1`` largest. Each item's entries in its largest baskets are therefore
*deferred*: excluded from candidate generation and only probed later for the candidates found.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.lookup import lookup
from starloom.operators.ranges import expand_range
from starloom.storage.scratch import pin

# Baskets are split into tiles of about this many items. Single-tile baskets defer no entries.
TILE_SIZE = 64


def find_frequent_pairs(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_baskets`` baskets.

    Output columns: ``item_a`` < ``item_b``; ``baskets``, the pair's support count; ``baskets_a``
    and ``baskets_b``, each item's support count; and ``lift``, the ratio of observed
    co-occurrences to those expected if the items were independent.
    """
    basket_items = df.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    ).dropna()
    entries = pin(basket_items.distinct())
    tile_counts = entries.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    large_baskets = lookup(entries, tile_counts.where("tiles > 1"), "basket", "inner")
    large_baskets = pin(_flag_deferred_entries(large_baskets, min_baskets - 1))
    small_baskets = lookup(
        entries, large_baskets.select("basket").distinct(), "basket", "left_anti"
    )

    blocks = _build_untiled_blocks(small_baskets).union(
        _build_tiled_blocks(large_baskets.where(~F.col("is_held")))
    )
    pairs = _add_deferred_counts(_count_pairs(blocks), large_baskets, min_baskets)
    support = entries.groupBy("item").count()
    for side in ("a", "b"):
        pairs = lookup(
            pairs, support.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    basket_count = entries.agg(F.count_distinct("basket")).scalar()
    support_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.withColumn(
        "lift", F.col("baskets").cast("double") * basket_count / support_product
    )


def _flag_deferred_entries(entries: DataFrame, max_per_item: int) -> DataFrame:
    """Add ``is_held``, which flags each item's entries in its ``max_per_item`` largest baskets."""
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    largest_first = Window.partitionBy("item").orderBy(F.desc("tiles"), "basket")
    ranked = entries.withColumn("place", F.row_number().over(largest_first))
    deferred = ranked.where(F.col("place") <= max_per_item).drop("tiles")
    joined = entries.join(deferred, ["basket", "item"], "left")
    return joined.select(*entries.columns, F.isnotnull("place").alias("is_held"))


def _build_untiled_blocks(entries: DataFrame) -> DataFrame:
    """Build one block per basket, pairing its ``items`` array with itself."""
    baskets = entries.groupBy("basket").agg(F.collect_list("item").alias("items"))
    return baskets.select(
        "items", F.col("items").alias("others"), F.lit(True).alias("is_own")
    )


def _build_tiled_blocks(entries: DataFrame) -> DataFrame:
    """Pair each tile with itself and all later tiles, distributing a basket across tasks."""
    tile = F.pmod(F.xxhash64("item"), "tiles").alias("tile")
    tiles = entries.groupBy("basket", "tiles", tile).agg(
        F.collect_list("item").alias("items")
    )
    left_tiles = expand_range(tiles, "host", F.col("tile"), F.col("tiles") - 1)
    right_tiles = tiles.toDF("basket", "tiles", "host", "others")
    # Force a sort-merge join: Spark underestimates the exploded tiles and might broadcast them.
    blocks = left_tiles.hint("merge").join(right_tiles, ["basket", "tiles", "host"])
    return blocks.select(
        "items", "others", (F.col("tile") == F.col("host")).alias("is_own")
    )


def _count_pairs(blocks: DataFrame) -> DataFrame:
    return (
        blocks.select(F.explode("items").alias("one"), "others", "is_own")
        .select("one", F.explode("others").alias("other"), "is_own")
        .where(~F.col("is_own") | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )


def _add_deferred_counts(
    candidates: DataFrame, large_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Add co-occurrences in deferred baskets and keep the candidates that reach ``min_baskets``."""
    deferred = (
        large_baskets.where("is_held")
        .groupBy("item")
        .agg(F.collect_list("basket").alias("held"))
    )
    for side in ("a", "b"):
        candidates = lookup(
            candidates, deferred.toDF(f"item_{side}", f"held_{side}"), f"item_{side}"
        )
    deferred_baskets = F.coalesce(
        F.array_union("held_a", "held_b"), "held_a", "held_b", F.array()
    )
    viable_pairs = candidates.where(
        F.col("baskets") + F.size(deferred_baskets) >= min_baskets
    )

    probes = viable_pairs.select(
        "item_a", "item_b", "baskets", F.explode_outer(deferred_baskets).alias("basket")
    )
    for side in ("a", "b"):
        members = large_baskets.select("basket", "item", F.lit(1)).toDF(
            "basket", f"item_{side}", side
        )
        probes = probes.join(members, ["basket", f"item_{side}"], "left")
    support = F.max("baskets") + F.count_if(F.isnotnull("a") & F.isnotnull("b"))
    pairs = probes.groupBy("item_a", "item_b").agg(support.alias("baskets"))
    return pairs.where(F.col("baskets") >= min_baskets)
