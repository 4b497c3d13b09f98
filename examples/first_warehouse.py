"""Build a warehouse from sample shop data in the session catalog, then load changes incrementally.

python -m examples.first_warehouse
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.publish import create_views
from starloom.jobs.run import run_warehouse, set_up
from starloom.jobs.warehouse import Warehouse
from starloom.session import build_session
from starloom.sources.catalog import CatalogSource

DAY_ONE_ROWS = {
    "src_categories": "(1, 'Lighting', now()), (2, ' Garden ', now())",
    "src_products": "(10, 'Desk lamp', 1, now()), (11, 'Rake', 2, now())",
    "src_customers": "(7, 'ilse VARGA', 'port vey', now())",
    "src_orders": "(100, 7, DATE '2026-03-09', 'placed', now())",
    "src_order_items": "(1, 100, 10, 2, 24.50, now()), (2, 100, 11, 1, 12.00, now())",
}
DAY_TWO_ROWS = {
    "src_orders": "(100, 7, DATE '2026-03-09', 'shipped', now())",
    "src_payments": "(1, 100, 61.00, 'card', now())",
}
ORDER_LINES_QUERY = """
    SELECT name, day_of_week, category_name, status, line_total, total_paid
    FROM fact_orders
    JOIN dim_customer USING (customer_sk)
    JOIN dim_product USING (product_sk)
    JOIN dim_date ON date_sk = order_date_sk
"""


def run_two_nightly_loads(spark: SparkSession) -> DataFrame:
    """Insert each day's source rows and load the warehouse, then query the star schema."""
    source = CatalogSource(spark, "example_shop")
    warehouse = Warehouse.temporary(spark)
    source.create_missing_tables()
    set_up(warehouse, source)
    for changes in (DAY_ONE_ROWS, DAY_TWO_ROWS):
        for table, rows in changes.items():
            spark.sql(f"INSERT INTO {source.namespace}.{table} VALUES {rows}")
        loads = run_warehouse(warehouse, source, merge=True).loads
        print(
            "pulled",
            {load.source_table: load.rows_loaded for load in loads if load.rows_loaded},
        )
    create_views(warehouse)
    return spark.sql(ORDER_LINES_QUERY)


if __name__ == "__main__":
    session = build_session("local[*]", {"spark.sql.warehouse.dir": tempfile.mkdtemp()})
    run_two_nightly_loads(session).show()
