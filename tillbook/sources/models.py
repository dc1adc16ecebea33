"""Mappings from the JSON fields of each ERP model to typed table columns."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit

from tillbook.functions.json_fields import (
    day,
    flag,
    integer,
    integer_list,
    get_json_field,
    money,
    quantity,
    real,
    relation_id,
    relation_name,
    text,
    timestamp,
)


@dataclass(frozen=True)
class Model:
    """An ERP model. `fields` maps each column to its JSON field and parser; `key` is the primary key column.

    `method` is the API method used to fetch its records.
    """

    name: str
    table: str
    key: str | None
    fields: Mapping[str, tuple[str, Callable[[Column], Column]]]
    method: str = "search_read"

    def column(self, name: str, record: Column) -> Column:
        """Extract one typed column from a JSON record."""
        json_field, parser = self.fields[name]
        return parser(get_json_field(record, f"$.{json_field}"))

    def columns(self, record: Column) -> list[Column]:
        """Extract all typed columns from a JSON record."""
        return [self.column(name, record).alias(name) for name in self.fields]


ORDERS = Model(
    name="pos.order",
    table="orders",
    key="order_id",
    fields={
        "order_id": ("id", integer),
        "ts": ("date_order", timestamp),
        "session_id": ("session_id", relation_id),
        "customer_id": ("partner_id", relation_id),
        "customer": ("partner_id", relation_name),
        "amount_total": ("amount_total", money),
        "state": ("state", text),
    },
)

PAYMENTS = Model(
    name="pos.payment",
    table="payments",
    key="payment_id",
    fields={
        "payment_id": ("id", integer),
        "ts": ("payment_date", timestamp),
        "method": ("payment_method_id", relation_name),
        "order_id": ("pos_order_id", relation_id),
        "amount": ("amount", money),
    },
)

MOVES = Model(
    name="stock.move.line",
    table="moves",
    key="move_id",
    fields={
        "move_id": ("id", integer),
        "ts": ("date", timestamp),
        "reference": ("reference", text),
        "product_id": ("product_id", relation_id),
        "label": ("product_id", relation_name),
        "src": ("location_id", relation_name),
        "dst": ("location_dest_id", relation_name),
        "qty": ("qty_done", quantity),
        "state": ("state", text),
    },
)

QUANTS = Model(
    name="stock.quant",
    table="quants",
    key="quant_id",
    fields={
        "quant_id": ("id", integer),
        "product_id": ("product_id", relation_id),
        "label": ("product_id", relation_name),
        "category": ("product_categ_id", relation_name),
        "location": ("location_id", relation_name),
        # Stock is only fetched for the retailer's internal locations, and the response omits the usage.
        "usage": ("location_id", lambda location: lit("internal")),
        "uom": ("product_uom_id", relation_name),
        "quantity": ("quantity", quantity),
        "inventory_date": ("inventory_date", day),
        "package_id": ("package_id", relation_id),
        "lot_id": ("lot_id", relation_id),
        "owner_id": ("owner_id", relation_id),
    },
)

VARIANTS = Model(
    name="product.product",
    table="variants",
    key="product_id",
    fields={
        "product_id": ("id", integer),
        "template_id": ("product_tmpl_id", relation_id),
        "name": ("name", text),
        "value_ids": ("product_template_variant_value_ids", integer_list),
        "category": ("categ_id", relation_name),
        "uom": ("uom_id", relation_name),
        "list_price": ("lst_price", money),
        "active": ("active", flag),
    },
)

TEMPLATES = Model(
    name="product.template",
    table="templates",
    key="template_id",
    fields={
        "template_id": ("id", integer),
        "name": ("name", text),
        "product_type": ("type", text),
        "variant_count": ("product_variant_count", integer),
        "variant_ids": ("product_variant_ids", integer_list),
    },
)

ATTRIBUTE_VALUES = Model(
    name="product.template.attribute.value",
    table="attribute_values",
    key="value_id",
    fields={"value_id": ("id", integer), "display_name": ("display_name", text)},
    method="read",
)

CATEGORIES = Model(
    name="product.category",
    table="categories",
    key="category_id",
    fields={"category_id": ("id", integer), "category": ("display_name", text)},
)

SESSIONS = Model(
    name="pos.session",
    table="sessions",
    key="session_id",
    fields={
        "session_id": ("id", integer),
        "till": ("config_id", relation_name),
        "start_at": ("start_at", timestamp),
        "stop_at": ("stop_at", timestamp),
        "state": ("state", text),
    },
)

# Grouped sales have no primary key: each response is the independent result of one report run.
GROUPED_SALES = Model(
    name="report.pos.order",
    table="grouped_sales",
    key=None,
    fields={
        "product_id": ("product_id", relation_id),
        "label": ("product_id", relation_name),
        "category": ("product_categ_id", relation_name),
        "qty": ("product_qty", quantity),
        "unit_price": ("average_price", real),
        "total_price": ("price_total", money),
    },
    method="read_group",
)

ALL_MODELS = (
    *(ORDERS, PAYMENTS, SESSIONS, GROUPED_SALES),
    *(MOVES, QUANTS),
    *(VARIANTS, TEMPLATES, ATTRIBUTE_VALUES, CATEGORIES),
)
