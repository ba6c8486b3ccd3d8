"""Helpers for writing small synthetic shop datasets for tests."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.schema import FEEDS, TIMESTAMP, MONEY, STORED_TABLES, TEXT, Field

Record = dict[str, object]

TABLES = {table.name: table for table in (*STORED_TABLES, *FEEDS)}


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO date, with an optional time, as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_records(columns: str, *rows: tuple) -> list[Record]:
    """Build records from space-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_shop(folder: Path | str, **tables: Iterable[Record]) -> str:
    """Write all shop tables. Omitted tables are empty, and omitted columns get valid defaults."""
    for table_name in TABLES:
        append_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_file(folder: Path | str, table_name: str, rows: Iterable[Record]) -> None:
    """Atomically add a Parquet file to a table, so a running stream never reads a partial file."""
    table = TABLES[table_name]
    path = Path(folder, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    records = [
        {field.name: _field_value(field, row) for field in table.fields} for row in rows
    ]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
    part_path = path / f"part-{len(list(path.iterdir())):04d}.parquet"
    temp_path = path / ".arriving"
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(part_path)


def read_stored_records(folder: str, table_name: str) -> list[Record]:
    """Read a plain Parquet table without Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def _field_value(field: Field, row: Mapping[str, object]) -> object:
    value = row[field.name] if field.name in row else _placeholder_value(field, row)
    if field.type == MONEY and value is not None:
        return Decimal(value)
    return (
        utc_timestamp(value)
        if field.type == TIMESTAMP and isinstance(value, str)
        else value
    )


def _placeholder_value(field: Field, row: Mapping[str, object]) -> object:
    if not field.required:
        return None
    if field.type == TIMESTAMP:
        return "2024-01-01"
    if field.default is not None:
        return field.default
    if field.type == TEXT:
        return field.domain[0] if field.domain else f"{field.name} {row.get('id')}"
    return 1


def make_example_shop() -> dict[str, list[Record]]:
    """Build a valid shop dataset small enough to compute expected results by hand."""
    return {
        "categories": make_records(
            "id name parent_id",
            (1, "Tech", None),
            (2, "Phones", 1),
            (3, "Cases", 2),
            (4, "Home", None),
        ),
        "products": make_records(
            "id name category_id price cost stock",
            (1, "A", 2, 10, 4, 5),
            (2, "B", 2, 20, 8, 7),
            (3, "C", 2, 5, 2, 0),
            (4, "D", 4, 8, 3, 9),
        ),
        "customers": make_records(
            "id country",
            (1, "CO"),
            (2, "CO"),
            (3, "MX"),
            (4, None),
            (5, None),
            (6, "CO"),
        ),
        "sales_orders": make_records(
            "id customer_id status total ordered_at",
            (1, 1, "delivered", 40, "2024-01-10"),
            (2, 2, "pending", 20, "2024-02-01"),
            (3, 3, "cancelled", 20, "2024-03-01"),
            (4, 4, "paid", 0, "2024-04-15"),
            (5, 5, "shipped", 15, "2024-05-20"),
            (6, 1, "pending", 0, "2024-06-01"),
        ),
        "order_lines": make_records(
            "id order_id product_id quantity unit_price",
            (1, 1, 1, 4, 10),
            (2, 2, 2, 1, 20),
            (3, 3, 2, 1, 20),
            (4, 4, 3, 1, 0),
            (5, 5, 3, 3, 5),
        ),
        "payments": make_records("id order_id amount status", (1, 1, 40, "succeeded")),
        "stock_movements": make_records(
            "id product_id kind quantity order_id",
            (1, 1, "in", 10, None),
            (2, 1, "out", 4, 1),
            (3, 2, "in", 3, None),
        ),
        "reviews": make_records(
            "id product_id customer_id rating", (1, 1, 1, 5), (2, 4, 6, 2)
        ),
    }
