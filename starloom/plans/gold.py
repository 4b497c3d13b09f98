"""Gold layer: a star schema with an order-line fact table and three dimensions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.keys import date_key, compact_key, surrogate_key
from starloom.functions.numbers import ORDER_MONEY_TYPE, money_sum, coalesce_zero
from starloom.operators.key_set import with_matched_key
from starloom.operators.lookup import lookup
from starloom.plans.silver import line_total
from starloom.storage.layout import Layout

_SATURDAY = 5
# Each task sorts the fact lines it writes, at about 250 bytes per line.
_MIN_LINES_PER_TASK = 20_000
_MAX_LINES_PER_TASK = 500_000


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(f"{self.last_day} lies before {self.first_day}")

    def __len__(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def covers(self, date_col: str) -> Column:
        """Return whether ``date_col`` falls within the range."""
        return F.col(date_col).between(self.first_day, self.last_day)


DEFAULT_DATE_RANGE = Calendar(date(2026, 1, 1), date(2026, 12, 31))


def is_weekend(date_col: str) -> Column:
    """Return whether ``date_col`` falls on a Saturday or Sunday."""
    return F.weekday(date_col) >= _SATURDAY


def build_dim_customer(customers: DataFrame) -> DataFrame:
    """Return the current state of each silver customer with a stable surrogate key."""
    return _build_dimension(customers, "customer", "name", "city", "is_city_missing")


def build_dim_product(products: DataFrame) -> DataFrame:
    """Return the current state of each silver product with a stable surrogate key."""
    return _build_dimension(
        products, "product", "product_name", "category_id", "category_name"
    )


def build_dim_date(
    spark: SparkSession, date_range: Calendar = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Build the date dimension with one row per day in ``date_range``."""
    date_expr = F.date_add(F.lit(date_range.first_day), F.col("id").cast("int"))
    return _select_date_attributes(
        spark.range(len(date_range), numPartitions=1), date_expr
    )


def dim_date_for_orders(orders: DataFrame) -> DataFrame:
    """Build a date dimension covering every year with an order, so no date key is orphaned."""
    years = orders.select(F.trunc("order_date", "year").alias("new_year")).distinct()
    dates = F.sequence("new_year", F.last_day(F.add_months("new_year", 11)))
    return _select_date_attributes(years, F.explode(dates))


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Aggregate silver payments into a total, count and latest update time per order."""
    return payments.groupBy("order_id").agg(
        money_sum("amount", ORDER_MONEY_TYPE).alias("total_paid"),
        F.count("*").alias("payment_count"),
        F.max("updated_at").alias("last_paid_at"),
    )


def with_total_paid(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``total_paid`` to order-grain rows, defaulting to zero for orders without payments."""
    payment_totals = payments.groupBy("order_id").agg(
        F.sum("amount").alias("total_paid")
    )
    joined = orders.join(payment_totals, "order_id", "left")
    return joined.withColumn(
        "total_paid", coalesce_zero("total_paid", ORDER_MONEY_TYPE)
    )


def build_fact_orders(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """Build the fact table with one row per silver item that has a matching silver order.

    A surrogate key is null while its dimension row is missing. ``total_paid`` is an order-level
    measure repeated on every line, so it must be summed via :func:`aggregate_fact_by_order`.
    """
    return with_surrogate_keys(
        join_fact_lines(orders, items, payments, dim_customer, dim_product)
    )


def join_fact_lines(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """Return fact lines with the natural keys matched in the dimensions instead of surrogate keys.

    A surrogate key hashes its natural key, so shuffles can carry 8 bytes instead of 64 characters.
    """
    customers = dim_customer.select(
        "customer_id", F.col("customer_id").alias("known_customer")
    )
    products = dim_product.select(
        "product_id", F.col("product_id").alias("known_product")
    )
    headers = lookup(
        with_total_paid(orders, payments), customers, "customer_id"
    ).select(
        "order_id",
        "known_customer",
        date_key("order_date").alias("order_date_sk"),
        "status",
        "total_paid",
    )
    return lookup(lookup(items, headers, "order_id", "inner"), products, "product_id")


def join_fact_lines_in_order(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """Return the lines of :func:`join_fact_lines`, with consecutive fact key ranges in each task.

    Items are shuffled once, directly to the task that writes them, and each order is replicated to
    the ranges containing its items. Inputs are scanned for sizing first, so should be cheap to read.
    """
    spark = items.sparkSession
    line_count = items.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, line_count // _MIN_LINES_PER_TASK
    )
    task_count = max(parallelism, line_count // _MAX_LINES_PER_TASK + 1)
    layout = Layout.by_key(spark, "order_item_id")
    partition_col = layout.folder_column
    items_with_partition = layout.with_folder_column(items)

    orders = with_matched_key(orders, dim_customer, "customer_id", "known_customer")
    order_date_sk = date_key("order_date").alias("order_date_sk")
    header = F.struct("known_customer", order_date_sk, "status", "total_paid").alias(
        "header"
    )
    order_partitions = items_with_partition.select(partition_col, "order_id").distinct()
    # Spark underestimates distinct rows of compressed files and would broadcast millions of them.
    headers = with_total_paid(orders, payments).join(
        order_partitions.hint("merge"), "order_id"
    )
    lines = with_matched_key(
        items_with_partition, dim_product, "product_id", "known_product"
    )

    order_window = (
        Window.partitionBy(partition_col, "order_id")
        .orderBy("order_item_id")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    line_cols = ("order_id", "order_item_id", "known_product", "qty", "price")
    return (
        lines.select(partition_col, *line_cols)
        .unionByName(
            headers.select(partition_col, "order_id", header), allowMissingColumns=True
        )
        .repartitionByRange(task_count, partition_col)
        .withColumn(
            "own_header", F.first("header", ignorenulls=True).over(order_window)
        )
        .where(F.isnull("header") & F.isnotnull("own_header"))
        .select(*line_cols, "own_header.*")
    )


def with_surrogate_keys(lines: DataFrame) -> DataFrame:
    """Select the fact columns, deriving surrogate keys and line totals last to keep shuffles small."""
    return lines.select(
        "order_id",
        "order_item_id",
        surrogate_key("known_customer").alias("customer_sk"),
        surrogate_key("known_product").alias("product_sk"),
        "order_date_sk",
        "status",
        "qty",
        "price",
        line_total().alias("line_total"),
        "total_paid",
    )


def flatten_star(
    fact_orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Denormalize fact lines with attributes from all three dimensions, null where unmatched."""
    customer_cols = ("customer_id", "name", "city")
    product_cols = ("product_id", "product_name", "category_name")
    join_keys = {
        f"{entity}_key": compact_key(f"{entity}_sk")
        for entity in ("customer", "product")
    }
    lines = fact_orders.withColumns(join_keys)
    for key, dimension, attributes in (
        ("customer_key", dim_customer, customer_cols),
        ("product_key", dim_product, product_cols),
    ):
        lines = lookup(
            lines, dimension.select(join_keys[key].alias(key), *attributes), key
        )
    # The date dimension is safe to broadcast: one row per day, regardless of the fact table's size.
    lines = lines.join(
        F.broadcast(dim_date), F.col("order_date_sk") == F.col("date_sk"), "left"
    )
    line_cols = (
        "order_item_id",
        "order_id",
        "order_date_sk",
        "status",
        "qty",
        "line_total",
    )
    return lines.select(
        *line_cols, *customer_cols, *product_cols, *dim_date.drop("date_sk").columns
    )


def aggregate_fact_by_order(fact: DataFrame) -> DataFrame:
    """Roll up the fact table to order grain, where every measure is additive."""
    return fact.groupBy("order_id", "order_date_sk").agg(
        F.count("*").alias("line_count"),
        F.count_if(lacks_dimension_key()).alias("unmatched_lines"),
        money_sum("line_total").alias("revenue"),
        F.max("total_paid").alias("total_paid"),
    )


def lacks_dimension_key() -> Column:
    """Return whether a fact line is missing its customer or product surrogate key."""
    return F.isnull("customer_sk") | F.isnull("product_sk")


def _build_dimension(df: DataFrame, entity: str, *attributes: str) -> DataFrame:
    natural_key = f"{entity}_id"
    return df.select(
        surrogate_key(natural_key).alias(f"{entity}_sk"), natural_key, *attributes
    )


def _select_date_attributes(df: DataFrame, date_expr: Column) -> DataFrame:
    return df.select(date_expr.alias("full_date")).select(
        date_key("full_date").alias("date_sk"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.day("full_date").alias("day"),
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        is_weekend("full_date").alias("is_weekend"),
    )
