"""Synthetic source data for tests. All people, places and products are fictional."""

import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from starloom.functions.instants import MICROSECOND
from starloom.jobs.control import CONTROL_COLUMNS, INITIAL_WATERMARK, ControlEntry
from starloom.sources.schemas import CATEGORIES, INVENTORY_LOG, ORDER_ITEMS, SCHEMAS
from tests.support.frames import create_arrow_table, day, sort_rows, nulls_first

SourceData = Mapping[str, list[tuple]]

WATERMARK = datetime(2026, 11, 20, 12, 30, 15, 250_000, tzinfo=UTC)

_BOUNDARY_TIMESTAMPS = [
    boundary + offset
    for boundary in (WATERMARK, day(0), day(59), day(334), day(365))
    for offset in (
        -MICROSECOND,
        timedelta(0),
        MICROSECOND,
        timedelta(hours=1),
        -timedelta(hours=30),
    )
]
_BOUNDARY_TIMESTAMPS += [
    datetime(1500, 3, 1, tzinfo=UTC),
    INITIAL_WATERMARK,
    datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    datetime(9999, 12, 31, 23, 30, tzinfo=UTC),
]
_ID_COUNTS = {"category_id": 6, "product_id": 25, "customer_id": 40, "order_id": 70}
_ROW_COUNTS = {CATEGORIES: 20, ORDER_ITEMS: 900}
_MONEY_VALUES = [
    *map(Decimal, ("0.00", "-3.10", "0.01", "0.07", "19.99", "250.00", "99999999.99"))
]
_VALUES_BY_COLUMN = {
    "name": [
        " ana o'BREL ",
        "Ana O'brel",
        "zu-ka  mo",
        "\tÉmile",
        "émile",
        "Иван",
        "",
        " ",
    ],
    "city": [
        "lowmoor",
        " LOWMOOR",
        "Port  Vey",
        "port vey",
        "Åsby",
        "Ebbing\n",
        "",
        "  ",
    ],
    "product_name": ["Lamp", " Lamp ", "lamp", "Desk\t", "", "茶壶"],
    "category_name": ["Home", " Home ", "home", "Garden", "Uncategorized", " "],
    "status": [
        "PLACED",
        " placed ",
        "Shipped",
        "DELIVERED",
        "cancelled",
        "RETURNED\t",
        "lost",
        "",
    ],
    "payment_method": ["card", " CARD ", "Cash", "crédit", "", "\tcard"],
    "carrier": ["swift", " Swift", "OX", ""],
    "reason": ["too small", "broken", ""],
    "qty": [1, 1, 2, 3, 7, 0, -1, 2**31 - 1],
    "change_qty": [5, 9, -4, -5, 0, 2**31 - 1, -(2**31)],
    "price": _MONEY_VALUES,
    "amount": _MONEY_VALUES,
    "order_date": [
        date(1500, 2, 28),
        date(2026, 10, 17),
        date(9999, 12, 31),
        *(
            day(number).date()
            for number in (-1, 0, 2, 3, 58, 59, 150, 250, 333, 334, 364, 365)
        ),
    ],
}
# An extra table outside the standard source schemas, with timezone-naive timestamps.
_EVENT_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,"
    " props string"
)
_EVENTS = [
    (1, datetime(2024, 1, 15, 23, 59), 7, "view", None, None),
    (2, datetime(2024, 1, 16), 7, "view", 1.0, "{}"),
    (2, datetime(2024, 1, 16), 7, None, 2.0, "{}"),
    (3, datetime(2024, 1, 2), 8, "click", 0.5, ""),
    (4, None, 8, "click", 0.5, ""),
    (5, datetime(2024, 3, 10, 2, 30), None, "view", 0.0, ""),
]


def generate_messy_source_data(seed: int = 1) -> SourceData:
    """Generate tables with nulls, duplicates, ties, orphaned keys, extreme amounts and hot keys."""
    rng = random.Random(seed)

    def generate_value(column: str) -> object:
        if rng.random() < 0.05:
            return None
        if column.endswith("_id"):
            key = (
                1
                if rng.random() < 0.3
                else rng.randrange(-1, _ID_COUNTS.get(column, 400))
            )
            return key if key % 2 else key * 2**33
        if column.endswith("_at"):
            return (
                rng.choice(_BOUNDARY_TIMESTAMPS)
                if rng.random() < 0.3
                else day(rng.uniform(-40, 375))
            )
        return rng.choice(_VALUES_BY_COLUMN[column])

    def generate_rows(table: str) -> list[tuple]:
        columns = SCHEMAS[table].names
        row_count = _ROW_COUNTS.get(table, 4 * _ID_COUNTS.get(columns[0], 60))
        rows = [tuple(map(generate_value, columns)) for _ in range(row_count)]
        return rows + rng.choices(rows, k=row_count // 10)

    return {table: generate_rows(table) for table in SCHEMAS}


def deliver(folder: Path, table: str, rows: Iterable[tuple]) -> None:
    """Append rows to a source table under ``folder`` as one new Parquet file."""
    table_folder = folder / f"{table}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(SCHEMAS[table], rows),
        table_folder / f"{uuid.uuid4().hex}.parquet",
    )


def write_source_data(folder: Path, source_data: SourceData) -> str:
    """Write all source tables (empty if not in ``source_data``), plus events and control tables."""
    for table in SCHEMAS:
        deliver(folder, table, source_data.get(table, []))
    events = create_arrow_table(
        StructType.fromDDL(_EVENT_SCHEMA), _EVENTS if source_data else []
    )
    pq.write_table(events, folder / "events.parquet")
    schema = StructType.fromDDL(CONTROL_COLUMNS)
    entries = (
        vars(ControlEntry.standard(table))
        | {"last_loaded_ts": WATERMARK, "is_active": table != INVENTORY_LOG}
        for table in SCHEMAS
    )
    control_rows = (tuple(entry[name] for name in schema.names) for entry in entries)
    pq.write_table(
        create_arrow_table(schema, control_rows), folder / "load_control.parquet"
    )
    return str(folder)


def get_latest_records(rows: Iterable[tuple]) -> list[tuple]:
    """Return the latest record per key without Spark, skipping null keys and timestamps."""
    valid_rows = (row for row in rows if row[0] is not None and row[-1] is not None)
    sorted_rows = sorted(valid_rows, key=lambda row: (row[-1], nulls_first(row)))
    return sort_rows({row[0]: row for row in sorted_rows}.values())


def split_into_random_batches(
    rows: Iterable[tuple], num_batches: int, seed: int = 1
) -> list[list[tuple]]:
    """Split rows into random batches so that versions of the same key arrive out of order."""
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    return [shuffled[start::num_batches] for start in range(num_batches)]
