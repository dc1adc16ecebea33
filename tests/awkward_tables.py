"""Small tables of randomly sampled edge-case values. All data is synthetic, and the malformed JSON is intentional.

Values are sampled from short lists to produce key collisions, tied timestamps and rows exactly on period boundaries.
"""

import json
import random
from datetime import datetime, timedelta

TIMES = [
    "2023-12-31 23:30",
    "2024-01-01 00:00",
    "2024-02-29 23:00",
    "2024-03-01 00:00",
    "2024-03-01 07:59:59.999999",
    "2024-03-01 08:00",
    "2024-03-10 01:30",
    "2024-03-10 02:30",
    "2024-04-15 11:00",
    "2024-04-15 12:00",
    "2024-07-04 09:00",
    "2024-07-05 09:00:00.500",
    "2024-10-02 23:59:59",
    "2024-10-03 00:00",
    "2024-11-03 01:30",
    "2024-11-29 23:59:59",
    "2024-11-30 00:00",
    "2024-11-30 17:00",
    "2024-11-30 17:00:00.000001",
    "2024-12-02 00:00",
    "2024-12-31 23:30",
    "2025-01-01 00:00",
    "2025-02-01 10:00",
]
SAMPLE_DATES = [
    "2023-06-01",
    "2024-03-01",
    "2024-03-10",
    "2024-07-05",
    "2024-11-30",
    "2025-03-01",
    None,
]
CLOCK_TIMES = ["9:00:00", "18:0:0"] * 4 + [
    "0:30:0",
    "2:30:00",
    "10:00:00",
    "12:00:59",
    "24:00:00",
    "8:60:0",
    None,
]
PRODUCT_NAMES = [
    "LC1",
    "LC12",
    "lc1",
    "Soft LC2",
    "Bag",
    "Bag ()",
    "Étoile 100%",
    "a_b",
    "🌸x",
    "",
    " ",
    "(New) A Cap",
    "Hat ",
]
SUFFIXES = [
    "",
    "",
    "",
    " (Red)",
    " (Red)",
    " (Navy Blue)",
    " (SIZE: XL)",
    "(Red)",
    "  (Red)",
]
ATTRIBUTES = [
    "COLOUR: Red",
    "COLOUR: Navy Blue",
    "SIZE: XL",
    "COLOUR: ",
    None,
    "COLOUR: COLOUR: Red",
    "Colour: Red",
]
CATEGORIES = [
    "LACE",
    "LACE",
    "Lace",
    "SEGO",
    "ASO OKE",
    "3D NET-LACE",
    "men's / crêpe",
    "",
    None,
]
UNITS = ["Yards", "Yards", "yards", "Units", ""]
LOCATIONS = [
    "SP/Stock",
    "SP/Stock",
    "SP/Stock",
    "WH/Stock",
    "WH/Stock",
    "WH/Stock/Annex",
    "Customers",
    "Customers",
    "",
]
QUANTITIES = [
    "0",
    "1",
    "1",
    "2.5",
    "8",
    "15",
    "29.999",
    "0.005",
    "0.015",
    "-0.004",
    "-3",
    "-2.675",
    "1234567.125",
]
AMOUNTS = ["0", "0.01", "0.02", "-0.01", "100", "100", "-100", "250.50", "1234567.89"]
PAYMENT_METHODS = [
    "Cash",
    "Transfer",
    "POS",
    "POS ",
    "cash",
    "Customer Account",
    "Customer Account",
    "Customer Account",
]
CUSTOMERS = [
    "Ada",
    "TOTAL",
    "",
    " padded ",
    'say "hi", then',
    "two\nlines",
    "carriage\r\nreturn",
    "lone\rreturn",
    "back\\slash\\",
    '""',
    '"',
    "\\N",
    "null",
    "#1",
    "Ọ̀ṣun",
    "<b>&amp;",
    "\t",
    None,
]
FILE_NAMES = [
    "LC1.jpg",
    "lc12 (red).JPG",
    "LC1 (Red).png",
    "LC2.edit.jpg",
    "Bag (Red).jpg",
    "Bag",
    "Cab.jpg",
    "Caps 2.jpg",
    "ab.jpg",
    "a-b.jpg",
    "x.jpg",
    "🌸y.jpg",
    ".nomedia",
    "..jpg",
    "100% #2*.jpg",
    "_draft.jpg",
    "Hat.",
    "old",
]
FOLDERS = [
    "LACE/",
    "LACE/",
    "lace/",
    "SEGO/",
    "LACE/old/",
    "Unsorted/",
    "men's / crêpe/",
    "v1.2/",
    "/",
    "",
]
MALFORMED_BODIES = [
    None,
    "",
    " \n\t",
    "<html></html>",
    '{"result": {"records": [{"id": 1}',
    '{"result": []} and more',
    "[]",
    "7",
    '{"result": []}{"result": []}',
    '{"result": []}]',
    '{"error": null, "result": []}',
    '{"error": {"message": 5}}',
    '{"\\u0065rror": {"message": "session \\"expired\\""}}',
    '{"result": false}',
    '{"result": {"records": "[1]"}}',
    '{"Result": []}',
    '\n{"result": {"records": [],\n "error": 1}}\n',
    '{"result": []}',
    "{}",
]
JSON_TIMES = [(ts + ":00")[:19] for ts in TIMES] + [
    "2024-02-30 10:00:00",
    "2024-3-1 8:00:00",
    "2024-03-01T08:00:00",
]
JSON_NUMBERS = [0, 7, 2.675, -2.0005, 0.1 + 0.2, 1844.9999999999998, 37.5, 1e3, -100.0]
INVALID_VALUES = [
    False,
    False,
    None,
    True,
    "n/a",
    "7",
    7.5,
    [],
    [7],
    [7, False],
    {"id": 7},
    [1, None],
    ["1"],
    1e30,
]


def _many2one_values(names: list) -> list[list]:
    return [
        [record_id, name]
        for record_id in range(1, 9)
        for name in names
        if name is not None
    ]


# Candidate values for each field, by ERP model.
FIELD_VALUES = {
    "pos.order": {
        "date_order": JSON_TIMES,
        "session_id": _many2one_values(["POS/1"]),
        "partner_id": _many2one_values(CUSTOMERS),
        "amount_total": JSON_NUMBERS,
        "state": ["done"],
    },
    "pos.payment": {
        "payment_date": JSON_TIMES,
        "payment_method_id": _many2one_values(PAYMENT_METHODS),
        "pos_order_id": _many2one_values(["Order"]),
        "amount": JSON_NUMBERS,
    },
    "stock.move.line": {
        "date": JSON_TIMES,
        "reference": ["WH/1"],
        "product_id": _many2one_values(PRODUCT_NAMES),
        "location_id": _many2one_values(LOCATIONS),
        "location_dest_id": _many2one_values(LOCATIONS),
        "qty_done": JSON_NUMBERS,
        "state": ["done", "done", "done", "draft"],
    },
    "stock.quant": {
        "location_id": _many2one_values(LOCATIONS),
        "product_id": _many2one_values(PRODUCT_NAMES),
        "product_categ_id": _many2one_values(CATEGORIES),
        "lot_id": _many2one_values(["Lot"]),
        "package_id": [False, [1, "Box"]],
        "owner_id": [False],
        "quantity": JSON_NUMBERS,
        "product_uom_id": _many2one_values(UNITS),
        "inventory_date": [
            "2024-12-31",
            "2024-02-30",
            "2024-1-1",
            "2024-12-31 00:00:00",
        ],
    },
    "product.product": {
        "name": PRODUCT_NAMES[:2],
        "product_template_variant_value_ids": [[], [1], [2, 1]],
        "lst_price": [7, 7.0, 7.005],
        "categ_id": _many2one_values(CATEGORIES[:4]),
        "uom_id": _many2one_values(UNITS),
        "product_tmpl_id": _many2one_values(PRODUCT_NAMES),
        "active": [True, False],
    },
    "product.template": {
        "name": PRODUCT_NAMES,
        "type": ["product", "consu", "service"],
        "product_variant_count": [2],
        "product_variant_ids": [[], [3, 1]],
    },
    "product.category": {"display_name": CATEGORIES},
    "product.template.attribute.value": {"display_name": ATTRIBUTES},
    "report.pos.order": {
        "product_id": _many2one_values(PRODUCT_NAMES),
        "product_categ_id": _many2one_values(CATEGORIES),
        "product_qty": JSON_NUMBERS,
        "average_price": JSON_NUMBERS,
        "price_total": JSON_NUMBERS,
    },
}
NON_SEARCH_METHODS = {
    "product.template.attribute.value": "read",
    "report.pos.order": "read_group",
}


class RandomRowGenerator(random.Random):
    """Generates random rows for each table."""

    def up_to(self, max_value: int) -> int:
        return self.randint(1, max_value)

    def maybe(self, value):
        return self.choice([value, value, None])

    def product_id(self) -> int:
        """Return a product id skewed toward low values. The highest ids are missing from the catalog."""
        return self.up_to(self.up_to(34))

    def label(self) -> str:
        return self.choice(PRODUCT_NAMES) + self.choice(SUFFIXES)

    def exported(self, key: str, row_factory, count: int) -> list[dict]:
        """Generate rows with sequential ids and timestamps, including late-arriving and duplicate rows."""
        rows = []
        for row_id in range(1, count + 1):
            ts = datetime.fromisoformat(self.choice(TIMES))
            delay = timedelta(hours=self.choice([0, 0, 24, 25, 1000]))
            rows.append(
                {key: row_id, "ts": ts, "synced_at": ts + delay, **row_factory()}
            )
        return rows + self.choices(rows, k=count // 5)

    def line(self) -> dict:
        return dict(
            order_id=self.up_to(45),
            product_id=self.product_id(),
            label=self.label(),
            category=self.choice([*CATEGORIES, "NO VARIANT"]),
            qty=self.choice(QUANTITIES),
            unit_price=self.maybe(self.choice(AMOUNTS)),
            price_total=self.choice(AMOUNTS),
        )

    def order(self) -> dict:
        return dict(
            session_id=self.up_to(9),
            customer_id=self.maybe(self.up_to(8)),
            customer=self.choice(CUSTOMERS),
            amount_total=self.choice(AMOUNTS),
            state=self.choice(["done", "paid", "draft", "cancel"]),
            company_id=self.up_to(2),
        )

    def payment(self) -> dict:
        return dict(
            method=self.choice(PAYMENT_METHODS),
            order_id=self.up_to(48),
            amount=self.choice(AMOUNTS),
            company_id=self.up_to(3),
        )

    def session(self) -> dict:
        return dict(
            start_at=self.maybe(self.choice(TIMES[:12])),
            stop_at=self.maybe(self.choice(TIMES)),
        )

    def variant(self) -> dict:
        return dict(
            template_id=self.up_to(10),
            name=self.choice(PRODUCT_NAMES),
            value_ids=self.choice(
                [None, [], [], [None, 1], [1], [1, 3], [self.up_to(8)]]
            ),
            category=self.choice(CATEGORIES),
            uom=self.choice(UNITS),
            product_type=self.choice(["product", "consu", "service"]),
            list_price=self.choice(AMOUNTS),
            cost=self.maybe(self.choice(AMOUNTS)),
            active=self.random() < 0.8,
        )

    def quant(self) -> dict:
        return dict(
            product_id=self.product_id(),
            label=self.label(),
            category=self.choice(CATEGORIES),
            location=self.choice(LOCATIONS),
            usage="internal" if self.random() < 0.8 else "customer",
            uom=self.choice(UNITS),
            quantity=self.choice(QUANTITIES),
            inventory_date=self.choice(SAMPLE_DATES[-3:]),
            package_id=self.maybe(self.up_to(2)),
            lot_id=self.maybe(self.up_to(2)),
            owner_id=self.maybe(1),
        )

    def move(self) -> dict:
        return dict(
            reference=self.maybe("WH/1"),
            product_id=self.product_id(),
            label=self.label(),
            src=self.choice([*LOCATIONS, "Vendors"]),
            dst=self.choice(LOCATIONS),
            qty=self.choice(QUANTITIES),
            state=self.choice(["done"] * 6 + ["cancel", "Done", None]),
        )

    def drive_listing(self, folders: int, files: int) -> list[dict]:
        """Generate a drive listing with random parents, so some are missing, some are files and some form cycles."""
        entries = [
            dict(
                file_id=f"{self.choice('aZ_')}{index}",
                name=self.choice(
                    ["LACE", "LACE", "SEGO", "Lace", "", "a/b"]
                    if index < folders
                    else FILE_NAMES
                ),
                is_folder=index < folders,
                trashed=self.random() < 0.15,
                url=self.maybe(f"https://drive.example.invalid/{index}"),
                size_bytes=self.maybe(self.up_to(2)),
            )
            for index in range(folders + files)
        ]
        parent_ids = [
            None,
            "unlisted",
            *(entry["file_id"] for entry in entries[: folders + 2]),
        ]
        rows = [{**entry, "parent_id": self.choice(parent_ids)} for entry in entries]
        return rows + self.choices(rows, k=15)

    def request(self) -> dict:
        return dict(
            requested_at=self.choice(TIMES),
            kind=self.choice(
                [
                    "sales",
                    "sales",
                    "inventory",
                    "movement",
                    "movement",
                    "movement",
                    "Sales",
                    None,
                ]
            ),
            start_date=self.choice(SAMPLE_DATES[:4] + SAMPLE_DATES),
            start_time=self.choice(CLOCK_TIMES),
            end_date=self.choice(SAMPLE_DATES[2:-1] + SAMPLE_DATES),
            end_time=self.choice(CLOCK_TIMES),
            product=self.choice(
                [
                    self.label(),
                    self.label(),
                    self.choice(PRODUCT_NAMES),
                    "c",
                    "TOILE 1",
                    None,
                ]
            ),
            location=self.maybe(self.choice(LOCATIONS)),
            categories=self.maybe(self.choices(CATEGORIES, k=self.randint(0, 4))),
            shop=self.choice([True, False, None]),
            warehouse=self.choice([True, True, False, None]),
        )

    def record(self, model: str):
        if self.random() < 0.05:
            return self.choice([None, 7, "text", []])
        return {
            field: self.choice(INVALID_VALUES if self.random() < 0.08 else values)
            for field, values in {"id": range(1, 15), **FIELD_VALUES[model]}.items()
            if self.random() > 0.03
        }

    def response(self, model: str) -> dict:
        records = [self.record(model) for _ in range(self.randint(0, 14))]
        result = records if model in NON_SEARCH_METHODS else {"records": records}
        return dict(
            fetched_at=self.choice(TIMES[4:10]),
            model=model,
            method=NON_SEARCH_METHODS.get(model, "search_read"),
            body=json.dumps(
                {"result": result},
                indent=self.maybe(1),
                ensure_ascii=self.random() < 0.5,
            ),
        )


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = RandomRowGenerator(seed)
    paths = sorted({rng.choice(FOLDERS) + rng.choice(FILE_NAMES) for _ in range(50)})
    malformed_responses = [
        dict(model=rng.choice(list(FIELD_VALUES)), method=method, body=body)
        for body in MALFORMED_BODIES
        for method in ("search_read", "read")
    ]
    return {
        "pos_lines": rng.exported("line_id", rng.line, 400),
        "pos_orders": rng.exported("order_id", rng.order, 42),
        "pos_payments": rng.exported("payment_id", rng.payment, 200),
        "pos_sessions": [rng.session() for _ in range(8)],
        "product_variants": [rng.variant() for _ in range(30)],
        "attribute_values": [dict(display_name=name) for name in ATTRIBUTES],
        "stock_quants": [rng.quant() for _ in range(160)],
        "stock_moves": rng.exported("move_id", rng.move, 400),
        "picture_files": [dict(path=path, size_bytes=rng.up_to(2)) for path in paths],
        "drive_files": rng.drive_listing(folders=12, files=80),
        "erp_responses": malformed_responses
        + [rng.response(model) for model in FIELD_VALUES for _ in range(6)],
        "report_requests": [rng.request() for _ in range(250)],
    }
