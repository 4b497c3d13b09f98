import json
from pathlib import Path

import pytest

from starloom.cli import main
from starloom.cli.commands import QUERIES
from starloom.plans.queries import fact_orders
from starloom.reports.queries import revenue_by_category_month, revenue_by_city
from starloom.sources.schemas import CATEGORIES, INVENTORY_LOG, TIERS
from tests.support.frames import (
    assert_same_rows,
    day,
    create_dataframe,
    collect_sorted_rows,
    values,
)
from tests.support.shops import deliver


@pytest.fixture
def starloom(warehouse, capsys):
    """Run a subcommand on the test's warehouse and return its parsed result."""

    def run(*arguments):
        assert main([*map(str, arguments), "--warehouse", warehouse.root]) == 0
        return json.loads(capsys.readouterr().out or "null")

    return run


def test_pipeline_stages_run_as_separate_commands(
    spark, starloom, warehouse, messy_dir, tmp_path
):
    source_args = ("--source", messy_dir)
    assert len(starloom("setup", *source_args)) == 10
    loads = [
        starloom("load-table", row, *source_args) for row in starloom("tier-tables", 1)
    ]
    assert {load["source_table"] for load in loads if load["rows_loaded"]} == set(
        TIERS[1]
    )
    assert len(starloom("load-tier", 2, *source_args, "--lookback", "72h")) == 3
    assert len(starloom("refresh-silver")) == 5
    assert (
        starloom("refresh-gold", "--calendar", "2025-01-01", "2027-12-31")["dim_date"]
        == 1095
    )

    fact_path = str(tmp_path / "fact")
    report_path = str(tmp_path / "report")
    starloom("sql", "SELECT * FROM fact_orders", "--output", fact_path)
    assert_same_rows(spark.read.parquet(fact_path), fact_orders(spark, messy_dir))
    assert (
        main(["query", "revenue_by_city", warehouse.root, "--output", report_path]) == 0
    )
    assert_same_rows(spark.read.parquet(report_path), revenue_by_city(spark, messy_dir))

    assert_same_rows(fact_orders(spark, warehouse.root), spark.read.parquet(fact_path))

    row_counts = starloom("merge")
    assert (row_counts["fact_orders"], row_counts["dim_date"]) == (
        spark.read.parquet(fact_path).count(),
        1095,
    )
    monthly_revenue_df = revenue_by_category_month(spark, warehouse.root)
    assert set(values(monthly_revenue_df, "year")) == {2025, 2026, 2027}
    assert starloom("flatten") == {"sales_wide": row_counts["fact_orders"]}
    assert starloom("merge-history", *source_args)["periods"] > 0
    assert all(starloom("quarantine", *source_args)["silver"].values())
    assert "shop_gold.dim_customer_history" in starloom(
        "publish-layer", "gold", "shop_gold"
    )


def test_loads_custom_table_from_schema_and_control_entry(
    starloom, warehouse, landing, tmp_path
):
    schema_ddl = "label string, code int, edited timestamp"
    rows = [("old", 1, day(1)), ("new", 1, day(2))]
    create_dataframe(schema_ddl, rows).write.parquet(f"{landing}/vouchers.parquet")
    schemas_path = tmp_path / "schemas.json"
    control_path = tmp_path / "control.json"
    schemas_path.write_text(json.dumps({"coupons": schema_ddl}))
    control_path.write_text(
        """[{"source_table": "coupons", "target_table": "bronze_coupons",
             "watermark_col": "edited", "primary_key": "code"}]"""
    )
    source_args = ("--source", landing)
    names_path = tmp_path / "names.json"
    names_path.write_text(json.dumps({"coupons": "vouchers"}))
    starloom(
        "setup",
        *source_args,
        "--control",
        control_path,
        "--schemas",
        schemas_path,
        "--names",
        names_path,
    )
    assert len(starloom("catch-up", "coupons", *source_args, "--span", "1d")) == 2
    assert collect_sorted_rows(warehouse.bronze("coupons").read()) == rows[1:]
    assert starloom("sync-deletes", "coupons", *source_args) == {"marks_changed": 0}

    entry = starloom("configure", "coupons", "--no-active", "--rewind-to", "2026-01-01")
    assert (entry["is_active"], entry["last_loaded_ts"]) == (
        False,
        "2026-01-01T00:00:00+00:00",
    )
    assert starloom("status") == [entry]

    new_entry = dict(
        entry, source_table="vouchers", target_table="bronze_vouchers", is_active=True
    )
    assert starloom("add-source", json.dumps(new_entry)) == [entry, new_entry]
    assert [load["target_rows"] for load in starloom("load-tier", 1, *source_args)] == [
        1
    ]


def test_follow_exits_after_processing_available_data(starloom, warehouse, landing):
    deliver(landing, INVENTORY_LOG, [(1, 7, 5, day(1)), (2, 7, -5, day(2))])
    starloom("follow", INVENTORY_LOG, "--landing", landing, "--derive", "stock_on_hand")
    assert collect_sorted_rows(warehouse.table("stock_on_hand").read()) == [
        (7, 0, 2, day(2), True)
    ]


@pytest.mark.parametrize(
    ("command", "layer", "table"),
    [
        (["follow-log", CATEGORIES], "logs", CATEGORIES),
        (["follow-history"], "gold", "dim_customer_history"),
        (["monitor-orders"], "gold", "hourly_order_changes"),
        (["monitor-payments"], "logs", "placements_and_payments"),
    ],
)
def test_streaming_command_populates_target_table(
    starloom, warehouse, messy_dir, command, layer, table
):
    starloom(*command, "--landing", messy_dir)
    assert warehouse.tables(layer)[table].current().row_count > 0


def test_expected_error_prints_message_and_exits_nonzero(warehouse, capsys):
    assert main(["configure", CATEGORIES, "--warehouse", warehouse.root]) == 1
    assert "no table has been written" in capsys.readouterr().err


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []


def test_rejects_invalid_lookback_duration(warehouse):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "--warehouse",
                warehouse.root,
                "--source",
                "shop",
                "--lookback",
                "soon",
            ]
        )
