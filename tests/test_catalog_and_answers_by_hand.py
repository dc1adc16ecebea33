"""Tests for catalog, report request and ERP response queries, using synthetic rows and hand-computed results."""

import json
from datetime import datetime

from tests.made_up import answer, request
from tillbook.plans import catalog, extracts, pictures, reports, responses


def make_variant_response(fetched_at: str, *prices, **fields) -> dict:
    records = (
        {"id": 1, "name": "Bag", "lst_price": price, **fields} for price in prices
    )
    return answer(*records, model="product.product", fetched_at=fetched_at)


def test_variant_history_versions_each_change_and_keeps_last_record_per_timestamp(
    answer_to,
):
    snapshots = [
        ("2024-01-01", 5),
        ("2024-02-01", 5),
        ("2024-03-01", 9),
        ("2024-03-01", 8, 7),
        ("2024-04-01", False),
    ]
    response_rows = [
        make_variant_response(*snapshot) for snapshot in [*snapshots, ("2024-05-01", 5)]
    ]
    january, march, may = (datetime(2024, month, 1) for month in (1, 3, 5))
    assert [
        row[1:]
        for row in answer_to(responses.variant_history, erp_responses=response_rows)
    ] == [
        (1, "Bag", None, 5, january, march),
        (2, "Bag", None, 7, march, may),
        (3, "Bag", None, 5, may, None),
    ]


def test_field_check_treats_false_and_null_as_present_and_scalars_as_missing_all_fields(
    answer_to,
):
    response = answer(
        dict(id=1, partner_id=False, amount_total=None),
        dict(id=2, partner_id=[], Amount_total=1),
        7,
    )
    rows = answer_to(
        responses.check_response_fields,
        erp_responses=[response, answer({}, model="other")],
    )
    assert [row[1:3] for row in rows] == [
        (2, "amount_total"),
        (3, "amount_total"),
        (3, "id"),
        (3, "partner_id"),
    ]


def test_ingest_records_returns_one_row_per_field(answer_to):
    record = dict(id=4, name="A", partner_id=[7, "Ada"], lines=[1, 2], note=False)
    assert [
        row[3:]
        for row in answer_to(extracts.ingest_records, erp_responses=[answer(record)])
    ] == [
        (4, "id", None, 4.0, None, None, None, None),
        (4, "lines", None, None, None, [1, 2], None, None),
        (4, "name", "A", None, None, None, None, None),
        (4, "note", None, None, False, None, None, None),
        (4, "partner_id", None, None, None, None, 7, "Ada"),
    ]


def test_takings_include_payments_without_order_but_deposits_require_customer(
    answer_to,
):
    payments = [
        ("Customer Account", 1, -5),
        ("Customer Account", 2, 9),
        ("Cash", 3, 4),
        ("POS", 1, False),
        ("cash", 1, 8),
    ]
    records = [
        dict(
            id=n,
            payment_method_id=[1, method],
            pos_order_id=[order_id, "o"],
            amount=amount,
        )
        for n, (method, order_id, amount) in enumerate(payments, start=1)
    ]
    response_rows = [
        answer(*records, model="pos.payment"),
        answer(dict(id=1, partner_id=[7, "Ada"]), dict(id=2)),
    ]
    assert answer_to(
        responses.payments_from_responses, erp_responses=response_rows
    ) == [
        ("deposit", "Ada", 1, 5, None, None),
        ("deposit_total", "TOTAL", None, 5, 0, None),
        *(
            ("takings", name, None, None, None, n)
            for name, n in dict(Cash=4, POS=0, TOTAL=4, Transfer=0).items()
        ),
    ]


def test_grouped_sales_are_sorted_but_not_reaggregated(answer_to):
    sales = [
        ("b", "LACE", 20),
        ("B", "LACE", 1),
        ("b", "LACE", 2),
        ("a", "lace", 1),
        ("a", "LACE", False),
    ]
    groups = [
        dict(product_id=[1, label], product_categ_id=[1, name], product_qty=qty)
        for label, name, qty in sales
    ]
    sales_response = dict(
        model="report.pos.order",
        method="read_group",
        body=json.dumps({"result": groups}),
    )
    variant_response = make_variant_response(
        "2024-01-01", 5, categ_id=[1, "LACE"], uom_id=[1, "Yards"]
    )
    rows = answer_to(
        responses.sales_from_responses, erp_responses=[sales_response, variant_response]
    )
    assert [(row.position, row.qty_text) for row in rows] == [
        (2, "1 Y"),
        (1, "1 B - 5 Y"),
        (3, "2 Y"),
    ]


def test_stockable_templates_uses_latest_record(answer_to):
    templates = [
        (1, "product"),
        (1, "service"),
        (2, "service"),
        (2, "consu"),
        (3, "Product"),
        ("4", "product"),
    ]
    records = [
        dict(id=key, type=kind, product_variant_count=9, product_variant_ids=[2, 1])
        for key, kind in templates
    ]
    rows = answer_to(
        responses.stockable_templates,
        erp_responses=[answer(*records, model="product.template")],
    )
    assert rows == [(2, None, "consu", 9, [2, 1])]


def test_sync_plan_compares_file_sizes_within_local_folders(answer_to):
    local_files = [
        dict(path=path)
        for path in ("A/same", "A/new", "A/twice", "A/unsized", "A/b/deep", "top")
    ]
    folders = [dict(file_id=name.lower(), name=name, is_folder=True) for name in "AB"]
    remote_files = [
        ("1", "same", 1),
        ("10", "twice", 1),
        ("9", "twice", 2),
        ("3", "unsized", None),
        ("4", "extra", 5),
    ]
    files = [
        dict(file_id=file_id, name=name, size_bytes=size, parent_id="a")
        for file_id, name, size in remote_files
    ]
    files += [
        dict(file_id="5", name="new", parent_id="a", trashed=True),
        dict(file_id="6", name="x", parent_id="b"),
    ]
    rows = answer_to(
        pictures.drive_sync_plan, picture_files=local_files, drive_files=folders + files
    )
    assert [row[1:] for row in rows] == [
        ("extra", "remote_only", None, "4", 5),
        ("new", "upload", 1, None, None),
        ("twice", "differs", 1, "9", 2),
        ("unsized", "differs", 1, "3", None),
    ]


def test_links_fall_back_to_local_files_without_drive_listing(answer_to):
    tables = dict(
        pos_lines=[dict(category="BAGS")],
        picture_files=[dict(path="BAGS/Bag.jpg")],
        drive_files=None,
    )
    (row,) = answer_to(pictures.resolve_picture_links, **tables)
    assert (row.source, row.link) == ("local", "file:///BAGS/Bag.jpg")


def test_category_uses_uom_of_variant_with_lowest_id(answer_to):
    uom_by_id = {3: "Yards", 1: "yards", 2: "Yards"}
    variants = [
        *(
            dict(product_id=key, uom=uom, category="LACE")
            for key, uom in uom_by_id.items()
        ),
        {},
    ]
    assert answer_to(catalog.category_unit_audit, product_variants=variants) == [
        ("LACE", "yards", 3, 2, 2)
    ]


def test_attribute_usage_counts_only_first_value_per_variant(answer_to):
    variants = [dict(value_ids=ids) for ids in ([1, 2], [1], [9], [None, 2], [], None)]
    values = [dict(display_name="COLOUR: Red"), dict(display_name="SIZE: XL")]
    rows = answer_to(
        catalog.attribute_values_in_use,
        product_variants=variants,
        attribute_values=values,
    )
    assert rows == [(1, 2, True, "COLOUR: Red"), (9, 1, False, None)]


def test_search_is_literal_case_insensitive_and_accent_sensitive(answer_to):
    names = ["LACE (red)", "100% a_b", "1000 ab", "Moiré", "Moire"]
    rows = answer_to(
        catalog.search_products, product_variants=[dict(name=name) for name in names]
    )
    expected = [
        *(("", key) for key in range(1, 6)),
        ("(RED", 1),
        ("100%", 2),
        ("_b", 2),
        ("lace", 1),
        ("É", 4),
    ]
    assert [row[:2] for row in rows] == expected


def test_unknown_product_search_suggests_shortest_match(answer_to):
    variants = [dict(name=name) for name in ("Big Bag", "Bagé", "Bags")]
    requests = [
        dict(kind="movement", product=text)
        for text in ("bag", "bag", "bag ", "Bags", "", None)
    ]
    rows = answer_to(
        catalog.search_unknown_products,
        product_variants=variants,
        report_requests=requests,
    )
    assert rows == [("bag", 3, 2, "Bagé"), ("bag ", 0, None, None)]


def test_request_validation_returns_first_matching_status(answer_to):
    reversed_period = "2024-06-02 23:59:59", "2024-06-01 0:0:0"
    invalid_times = "24:0:0", "8:60:0", "9:00"
    cases = [
        (dict(kind="Sales"), "unknown_kind"),
        ({}, "unknown_kind"),
        *(
            (
                request("sales", f"2024-06-01 {time_str}", reversed_period[0]),
                "bad_period",
            )
            for time_str in invalid_times
        ),
        (dict(kind="movement"), "bad_period"),
        (request("sales", *reversed_period), "ok"),
        (dict(kind="inventory", categories=[None], shop=True), "no_selection"),
        (dict(kind="inventory", categories=["X"], shop=False), "no_selection"),
        (dict(kind="inventory", categories=["X"], warehouse=True), "ok"),
        (request("movement", *reversed_period, product=""), "blank_product"),
        *(
            (request("movement", *reversed_period, product=text), "unknown_product")
            for text in (" ", "bag")
        ),
        (request("movement", *reversed_period, product="Bag", location="Moon"), "ok"),
    ]
    requests, expected = zip(*cases)
    rows = answer_to(
        reports.validate_report_requests,
        report_requests=requests,
        product_variants=[{}],
    )
    assert tuple(row.status for row in rows) == expected


def test_period_labels_handle_date_rollover_and_fall_back_to_report_date(answer_to):
    requests = [
        request("movement", "2024-03-01 0:30:0", "2024-03-05 12:5:9", product="Bag"),
        dict(kind="sales", end_date="2024-04-02", end_time="noon"),
        dict(kind="inventory", requested_at="2024-06-30 23:00"),
    ]
    utc_bounds = datetime(2024, 2, 29, 23, 30), datetime(2024, 3, 5, 11, 5, 9)
    assert answer_to(reports.request_period_labels, report_requests=requests) == [
        (
            1,
            *utc_bounds,
            "01 Mar 24_12-30 AM - 05 Mar 24_12-05 PM",
            "Mar 24",
            "Bag Movement (01 Mar 24 - 05 Mar 24)",
        ),
        (2, None, None, "02 Apr 24", "Apr 24", None),
        (3, None, None, "01 Jul 24", "Jul 24", "Inventory List"),
    ]
