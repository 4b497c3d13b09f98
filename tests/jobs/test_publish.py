from starloom.jobs.control import ControlEntry, build_default_control
from starloom.jobs.merge import merge_table
from starloom.jobs.publish import create_views, publish_layer
from starloom.jobs.run import set_up
from starloom.jobs.tiers import load_tier
from starloom.jobs.warehouse import Warehouse
from starloom.sources.schemas import CATEGORIES, ORDERS
from tests.support.frames import (
    assert_same_rows,
    day,
    create_dataframe,
    collect_sorted_rows,
    values,
)
from tests.support.shops import deliver

LINES_SCHEMA = "order_date_sk int, status string"


def test_published_views_show_snapshot_at_publish_time(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, partition_fact=True)
    fact = warehouse.table("fact_orders")
    empty_dimension = warehouse.table("dim_customer")
    fact.append(create_dataframe(LINES_SCHEMA, [(None, "PLACED")]))
    empty_dimension.overwrite(create_dataframe("customer_id bigint, name string", []))
    assert publish_layer(warehouse, "gold", "star") == [
        "star.dim_customer",
        "star.fact_orders",
    ]
    assert_same_rows(spark.table("star.dim_customer"), empty_dimension.read())

    fact.append(create_dataframe(LINES_SCHEMA, [(20260101, "SHIPPED")]))
    assert_same_rows(spark.table("star.fact_orders"), fact.read(fact.version(1)))
    publish_layer(warehouse, "gold", "star")
    assert_same_rows(spark.table("star.fact_orders"), fact.read())
    assert fact.current().number == 2


def test_jobs_keep_their_catalog_entries_up_to_date(spark, warehouse, source, landing):
    deliver(
        landing,
        ORDERS,
        [(1, 7, None, "placed", day(1)), (2, 7, None, "placed", day(1))],
    )
    set_up(
        warehouse, source, build_default_control(spark, [ORDERS]), catalog_prefix="live"
    )
    for status, updated_at in [("shipped", day(2)), ("returned", day(3))]:
        deliver(landing, ORDERS, [(2, 7, None, status, updated_at)])
        load_tier(warehouse, source, 2)
        merge_table(warehouse, "silver_orders")
        assert_same_rows(
            spark.table("live_bronze.orders"), warehouse.bronze(ORDERS).read()
        )
        assert values(spark.table("live_silver.orders"), "status") == [
            "PLACED",
            status.upper(),
        ]


def test_existing_catalog_table_keeps_name_and_format(
    spark, warehouse, source, landing
):
    existing_rows = [
        (1, "Home", day(1)),
        (1, "House", day(2)),
        (None, "keyless", day(2)),
    ]
    create_dataframe(CATEGORIES, existing_rows).write.saveAsTable(
        "default.aisles", format="orc"
    )
    deliver(landing, CATEGORIES, [*existing_rows, (2, "Garden", day(3))])
    warehouse.control.register(build_default_control(spark, []))
    entry = ControlEntry(
        CATEGORIES, "default.aisles", "updated_at", "category_id", day(2)
    )
    warehouse.control.add(entry)
    for rows_loaded in (1, 0):
        assert load_tier(warehouse, source, 1)[0].rows_loaded == rows_loaded
        assert collect_sorted_rows(spark.table("default.aisles")) == [
            existing_rows[1],
            (2, "Garden", day(3)),
        ]
    assert all(
        file.endswith(".orc") for file in spark.table("default.aisles").inputFiles()
    )
    assert collect_sorted_rows(warehouse.quarantine("takeover", CATEGORIES).read()) == [
        (*existing_rows[2], "null_id")
    ]


def test_temporary_views_exclude_bronze_metadata_columns(spark, warehouse):
    warehouse.bronze(CATEGORIES).upsert(
        create_dataframe(CATEGORIES, [(1, "Home", day(1))])
    )
    assert create_views(warehouse) == ["bronze_categories"]
    assert collect_sorted_rows(spark.table("bronze_categories")) == [
        (1, "Home", day(1))
    ]
