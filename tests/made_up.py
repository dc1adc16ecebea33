"""Builders for synthetic export tables used in tests. Required columns omitted from a row get default values."""

import json
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.sources.tables import SCHEMAS

NOON = "2024-06-01 12:00"

_DEFAULT_VALUES = {
    "pos_lines": dict(
        order_id=1,
        ts=NOON,
        product_id=1,
        label="Bag",
        qty=1,
        price_total=0,
        synced_at=NOON,
    ),
    "pos_orders": dict(
        ts=NOON,
        session_id=1,
        amount_total=0,
        state="done",
        company_id=1,
        synced_at=NOON,
    ),
    "pos_payments": dict(
        ts=NOON, method="Cash", order_id=1, amount=0, company_id=1, synced_at=NOON
    ),
    "pos_sessions": dict(till="Till 1", state="closed", company_id=1),
    "product_variants": dict(
        template_id=1,
        name="Bag",
        uom="Units",
        product_type="product",
        list_price=1,
        active=True,
    ),
    "attribute_values": {},
    "stock_quants": dict(
        product_id=1,
        label="Bag",
        location="SP/Stock",
        usage="internal",
        uom="Units",
        quantity=0,
    ),
    "stock_moves": dict(
        ts=NOON,
        product_id=1,
        label="Bag",
        src="SP/Stock",
        dst="Customers",
        qty=1,
        state="done",
        company_id=1,
        synced_at=NOON,
    ),
    "picture_files": dict(size_bytes=1, modified_at=NOON),
    "drive_files": dict(is_folder=False, trashed=False),
    "erp_responses": dict(fetched_at=NOON, model="pos.order", method="search_read"),
    "report_requests": dict(requested_at=NOON),
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,3)": pa.decimal128(18, 3),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}
_VALUE_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
    "decimal(18,3)": Decimal,
}


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table with the declared schema. A row without an ID gets its 1-based row number."""
    column_types = dict(re.findall(r"(\w+) (\S+?)(?:,\s|$)", SCHEMAS[table_name]))
    id_column = next(iter(column_types))
    records = [
        {id_column: row_num, **_DEFAULT_VALUES[table_name], **row}
        for row_num, row in enumerate(rows, start=1)
    ]
    assert all(
        row.keys() <= column_types.keys() for row in records
    ), f"{table_name} has no such column"

    def build_column(field: str, dtype: str) -> pa.Array:
        values = [row.get(field) for row in records]
        if dtype in _VALUE_PARSERS:
            values = [
                None if value is None else _VALUE_PARSERS[dtype](str(value))
                for value in values
            ]
        return pa.array(values, _ARROW_TYPES[dtype])

    return pa.table(
        {field: build_column(field, dtype) for field, dtype in column_types.items()}
    )


def write_tables(output_dir: Path, **rows) -> str:
    """Write all export tables as Parquet. Omitted tables are written empty; tables passed as None are skipped."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        if (table_rows := rows.get(table_name, [])) is not None:
            pq.write_table(
                make_arrow_table(table_name, table_rows),
                output_dir / f"{table_name}.parquet",
            )
    return str(output_dir)


def answer(*records, **columns) -> dict:
    """Build an `erp_responses` row for a search that returned the given records."""
    return {"body": json.dumps({"result": {"records": records}}), **columns}


def request(kind: str, start: str, end: str, **columns) -> dict:
    """A row of `report_requests` between two local times like `2024-06-01 9:00:00`."""
    (start_date, start_time), (end_date, end_time) = start.split(), end.split()
    period = dict(
        start_date=start_date,
        start_time=start_time,
        end_date=end_date,
        end_time=end_time,
    )
    return {"kind": kind, **period, **columns}
