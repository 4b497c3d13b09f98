"""Recommend products by customer category affinity and product popularity within each category.

The probability that a customer's next new product is ``p`` is modelled as

    share of p's category in the customer's purchases * share of p in that category's purchases

where the first share is smoothed towards the global share, so new customers get best-sellers.

This avoids a cross join of customers and products. Within a ranking group (the ``shelf`` column:
one category or the full catalogue), products rank the same for every customer. If a customer has
bought ``k`` products in a group, its top ``n`` new products are therefore among the first
``k + n``, and the overall top ``n`` come from groups the customer has bought from. The result is
exact at linear cost.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.lookup import lookup
from starloom.operators.ordered import OrderedGroups, row_number
from starloom.operators.ranges import expand_range
from starloom.storage.scratch import pin

# Pseudo-count of purchases used to smooth a customer's category shares towards the global shares.
PRIOR_PURCHASES = 8.0

_ALL_CATEGORIES = "all"
_NO_CATEGORY = "none"


def recommend_products(
    order_lines: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each customer's ``top_n`` products from ``order_lines`` that they have not bought."""
    customer_products = (
        order_lines.select("customer_id", "product_id").dropna().distinct()
    )
    purchases = pin(
        lookup(
            customer_products,
            products.select("product_id", "category_id"),
            "product_id",
        )
    )
    group_purchases = purchases.select(
        "customer_id", "product_id", F.explode(_ranking_groups()).alias("shelf")
    )
    ranking = pin(_rank_by_popularity(group_purchases))
    group_sizes = ranking.groupBy("shelf").agg(
        F.count("*").alias("shelf_products"), F.sum("buyers").alias("shelf_purchases")
    )
    purchase_counts = group_purchases.groupBy("customer_id", "shelf").agg(
        F.count("*").alias("owned")
    )

    customer_affinity = F.when(
        F.col("shelf") != _ALL_CATEGORIES, F.col("owned") / F.col("shelf_purchases")
    )
    prior_affinity = PRIOR_PURCHASES / max(purchases.count(), 1)
    affinities = lookup(purchase_counts, group_sizes, "shelf", "inner").select(
        "customer_id",
        "shelf",
        (F.zeroifnull(customer_affinity) + prior_affinity).alias("taste"),
        (F.col("owned") + top_n).alias("depth"),
        "shelf_products",
    )
    # Score past purchases as infinity, so one aggregation both deduplicates and excludes them.
    purchase_sentinels = purchases.select(
        "customer_id", "product_id", F.lit(math.inf).alias("score")
    )
    scored = (
        _score_candidates(affinities, ranking)
        .union(purchase_sentinels)
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .where(F.col("score") < math.inf)
    )
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    ranked = scored.withColumn("rank_no", F.row_number().over(rank_window))
    return ranked.where(F.col("rank_no") <= top_n).select(
        "customer_id", "rank_no", "product_id"
    )


def _score_candidates(affinities: DataFrame, ranking: DataFrame) -> DataFrame:
    """Score each group's top ``depth`` products per customer, pruning those that cannot qualify.

    A group has enough new products scoring at least as high as the one at rank ``depth``, so the
    maximum of that score across groups is a lower bound for every recommended product.
    """
    score = F.col("taste") * F.col("buyers")
    cutoff_products = affinities.withColumn("place", F.col("depth")).join(
        ranking, ["shelf", "place"]
    )
    thresholds = cutoff_products.groupBy("customer_id").agg(F.max(score).alias("bar"))
    max_rank = F.least("depth", "shelf_products")
    return (
        expand_range(
            lookup(affinities, thresholds, "customer_id"), "place", F.lit(1), max_rank
        )
        .join(ranking, ["shelf", "place"])
        .where(score >= F.zeroifnull("bar"))
        .select("customer_id", "product_id", score.alias("score"))
    )


def _ranking_groups() -> Column:
    category = F.ifnull(F.col("category_id").cast("string"), F.lit(_NO_CATEGORY))
    return F.array(category, F.lit(_ALL_CATEGORIES))


def _rank_by_popularity(group_purchases: DataFrame) -> DataFrame:
    """Count each product's ``buyers`` and rank it (``place``) within each group, most buyers first."""
    buyer_counts = pin(
        group_purchases.groupBy("shelf", "product_id").agg(F.count("*").alias("buyers"))
    )
    with_sort_key = buyer_counts.withColumn("best_first", -F.col("buyers"))
    groups = OrderedGroups.of(with_sort_key, "shelf", ["best_first", "product_id"])
    return groups.with_columns(place=row_number()).rows().drop("best_first")
