from starloom.jobs.control import INITIAL_WATERMARK, build_default_control
from starloom.jobs.repair import repair_bronze
from starloom.sources.schemas import CATEGORIES
from tests.support.frames import day, create_dataframe, collect_sorted_rows
from tests.support.shops import deliver


def test_repair_applies_source_changes_even_if_they_would_lose_tiebreak(
    spark, warehouse, source, landing
):
    bronze_rows = [(1, "same", day(1)), (2, "old", day(1)), (3, "zebra", day(1))]
    source_rows = [
        bronze_rows[0],
        (2, "new", day(2)),
        (3, "ant", day(1)),
        (4, "late", day(0)),
    ]
    warehouse.control.register(build_default_control(spark))
    bronze = warehouse.bronze(CATEGORIES)
    bronze.upsert(create_dataframe(CATEGORIES, bronze_rows))
    deliver(landing, CATEGORIES, source_rows)

    assert collect_sorted_rows(
        repair_bronze(warehouse, source), "row_id", "fault", "changed_columns"
    ) == [
        (2, "stale", "category_name,updated_at"),
        (3, "altered", "category_name"),
        (4, "missing", None),
    ]
    repaired_version = bronze.table.current()
    assert collect_sorted_rows(bronze.read()) == source_rows
    assert repair_bronze(warehouse, source).isEmpty()
    assert bronze.table.current() == repaired_version
    assert warehouse.control.entry(CATEGORIES).last_loaded_ts == INITIAL_WATERMARK
