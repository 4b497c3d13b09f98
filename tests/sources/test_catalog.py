from starloom.jobs.control import ControlEntry
from starloom.sources.catalog import CatalogSource
from starloom.sources.schemas import CATEGORIES, SCHEMAS
from tests.support.frames import day, create_dataframe, collect_sorted_rows


def test_table_creation_is_idempotent_and_pull_is_isolated_from_later_writes(spark):
    source = CatalogSource(spark, "shop_source")
    source.create_missing_tables()
    create_dataframe(CATEGORIES, [(1, "Home", day(1))]).write.insertInto(
        f"shop_source.{CATEGORIES}"
    )
    source.create_missing_tables()
    for table in SCHEMAS:
        source.verify(table)

    pulled_df = source.pull(ControlEntry.standard(CATEGORIES).pending())
    create_dataframe(CATEGORIES, [(2, "Garden", day(2))]).write.insertInto(
        f"shop_source.{CATEGORIES}"
    )
    assert collect_sorted_rows(pulled_df) == [(1, "Home", day(1))]
    assert source.read(CATEGORIES).count() == 2
