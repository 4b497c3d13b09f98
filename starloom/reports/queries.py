"""Entry points for running reports on a data folder.

The folder holds either source tables or a warehouse, in which case its stored layers are read.
Change history reports need source tables, because a warehouse keeps only current rows. The
``calendar`` defaults to a warehouse's stored date dimension, or to 2026 for source tables.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.warehouse import resolve_artifact_warehouse, open_layers
from starloom.plans.gold import DEFAULT_DATE_RANGE, Calendar
from starloom.reports import (
    customers,
    fulfilment,
    inventory,
    payments,
    products,
    revenue,
)
from starloom.sources.folder import FolderSource
from starloom.sources.schemas import INVENTORY_LOG, ORDERS, RETURNS, SHIPMENTS
from starloom.storage.pointer import retry_when_overtaken

DEFAULT_YEAR = DEFAULT_DATE_RANGE.first_day.year


def revenue_by_category_month(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Return revenue, units and orders per product category and month."""
    lines = open_layers(spark, data_dir)["categorised_lines"]
    return revenue.by_category_month(
        lines, calendar or resolve_artifact_warehouse(spark, data_dir).calendar
    )


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers, orders, revenue and amount paid per customer city."""
    layers = open_layers(spark, data_dir)
    return revenue.by_city(
        layers["sold_orders"], layers["silver_payments"], layers["silver_customers"]
    )


def daily_revenue_calendar(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Return revenue for every calendar day, with seven-day and year-to-date totals."""
    sold_orders = open_layers(spark, data_dir)["sold_orders"]
    return revenue.daily_revenue(
        sold_orders, calendar or resolve_artifact_warehouse(spark, data_dir).calendar
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Return revenue by category, order status and weekend flag, with all subtotals."""
    lines = open_layers(spark, data_dir)["categorised_lines"]
    return revenue.cube(
        lines, calendar or resolve_artifact_warehouse(spark, data_dir).calendar
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of order value per month."""
    return revenue.order_value_quantiles(open_layers(spark, data_dir)["sold_orders"])


def top_products_per_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each category's top products by revenue, with their share of its revenue."""
    layers = open_layers(spark, data_dir)
    return products.top_per_category(
        layers["order_lines"], layers["silver_products"], top
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C."""
    return products.classify_abc(open_layers(spark, data_dir)["order_lines"])


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return pairs of products frequently bought together, with their lift."""
    return products.bought_together(
        open_layers(spark, data_dir)["order_lines"], min_orders
    )


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each category's orders that have a return."""
    layers = open_layers(spark, data_dir)
    return products.return_rate_by_category(
        layers["categorised_lines"], layers[RETURNS]
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order date range, order and product counts, revenue and total paid."""
    layers = open_layers(spark, data_dir)
    return customers.lifetime_value(
        layers["silver_customers"],
        layers["sold_orders"],
        layers["order_lines"],
        layers["silver_payments"],
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(open_layers(spark, data_dir)["sold_orders"])


def approx_buyers_by_category_month(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Estimate distinct buyers per category by month and year, overwriting ``buyer_sketches``.

    The result includes a ``year`` column only if the calendar spans multiple years.
    """
    warehouse = resolve_artifact_warehouse(spark, data_dir)
    lines = open_layers(spark, data_dir)["categorised_lines"]
    calendar = calendar or warehouse.calendar
    sketch_table = warehouse.table("buyer_sketches")
    sketches = customers.build_buyer_sketches(
        lines.where(calendar.covers("order_date"))
    )
    stored_sketches = sketch_table.read(
        retry_when_overtaken(sketch_table.overwrite)(sketches)
    )
    buyers = customers.estimate_buyers(stored_sketches)
    return (
        buyers.drop("year")
        if calendar.first_day.year == calendar.last_day.year
        else buyers
    )


def order_payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order totals against payments: empty, settled, unpaid, underpaid or overpaid."""
    layers = open_layers(spark, data_dir)
    return payments.order_balances(
        layers["silver_orders"], layers["silver_order_items"], layers["silver_payments"]
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's share of the amount paid per order month."""
    layers = open_layers(spark, data_dir)
    return payments.method_mix(layers["silver_orders"], layers["silver_payments"])


def net_receipts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments net of refunds per order month."""
    return payments.net_receipts(open_layers(spark, data_dir)["order_receipts"])


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between each pair of statuses, with the mean hours to transition."""
    return fulfilment.status_transitions(FolderSource(spark, data_dir).read(ORDERS))


def order_status_month_end(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count orders by status as of each month end in ``year``."""
    return fulfilment.status_at_month_ends(
        FolderSource(spark, data_dir).read(ORDERS), year
    )


def carrier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and 95th percentile of days from order to shipment, per carrier."""
    layers = open_layers(spark, data_dir)
    return fulfilment.carrier_lead_times(layers[SHIPMENTS], layers[ORDERS])


def inventory_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily inflow, outflow and closing stock."""
    return inventory.daily_balance(open_layers(spark, data_dir)[INVENTORY_LOG])


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each product was out of stock."""
    return inventory.stockout_periods(open_layers(spark, data_dir)[INVENTORY_LOG])
