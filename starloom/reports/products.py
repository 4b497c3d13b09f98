"""Product reports: revenue rankings, ABC classes, market basket analysis and return rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import REPORT_MONEY_TYPE, money_sum, ratio
from starloom.operators.ordered import OrderedGroups, row_number, running_sum, total
from starloom.operators.pairs import find_frequent_pairs

# A product gets the first class whose threshold exceeds the revenue % of all products ranked above.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def product_revenue(lines: DataFrame) -> DataFrame:
    """Sum revenue per product, excluding lines with a null ``product_id``."""
    valid_lines = lines.where(F.isnotnull("product_id"))
    return valid_lines.groupBy("product_id").agg(
        money_sum("line_total").alias("revenue")
    )


def top_per_category(lines: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """Return each category's top silver products by revenue, with their share of its revenue."""
    sales = product_revenue(lines).join(products, "product_id")
    totals = sales.groupBy("category_name").agg(
        F.sum("revenue").alias("category_revenue")
    )
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    rank_window = Window.partitionBy("category_name").orderBy(
        F.desc("revenue"), "product_id"
    )
    ranked = sales.withColumn("rank_no", F.row_number().over(rank_window))
    return (
        ranked.where(F.col("rank_no") <= top)
        .join(totals, "category_name")
        .select(
            "category_name",
            "rank_no",
            "product_id",
            "product_name",
            "revenue",
            ratio("revenue", "category_revenue").alias("revenue_share"),
        )
    )


def classify_abc(lines: DataFrame) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C by cumulative revenue share."""
    revenue = F.col("revenue")
    products = product_revenue(lines).withColumn("best_first", -revenue)
    ranked = (
        OrderedGroups.single(products, ["best_first", "product_id"])
        .with_columns(
            rank_no=row_number(),
            cumulative=running_sum(revenue),
            overall=total(revenue),
        )
        .rows()
    )
    preceding_revenue = F.col("cumulative").cast(REPORT_MONEY_TYPE) - revenue
    total_revenue = F.col("overall").cast(REPORT_MONEY_TYPE)
    classes = (
        F.when(preceding_revenue * 100 < total_revenue * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "product_id",
        "revenue",
        "rank_no",
        ratio("cumulative", "overall").alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def bought_together(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    return find_frequent_pairs(lines, "order_id", "product_id", min_orders).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )


def return_rate_by_category(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the share of each category's orders that have a return.

    Returns have no product id, so an order counts in every category that it has lines in.
    """
    returned_orders = (
        returns.select("order_id").distinct().withColumn("returned", F.lit(True))
    )
    return (
        lines.select("order_id", "category_name")
        .distinct()
        .join(returned_orders, "order_id", "left")
        .groupBy("category_name")
        .agg(
            F.count("*").alias("order_count"),
            F.count("returned").alias("returned_orders"),
        )
        .withColumn("return_rate", ratio("returned_orders", "order_count"))
    )
