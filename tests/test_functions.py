"""Tests for column expressions, using hand-computed expected values."""

import os.path
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, parse_json, struct

from tillbook.functions import json_fields, labels, numbers, packs, paths, times
from tillbook.settings import PackRule, Period


@pytest.fixture
def evaluate(spark):
    """Return a helper that casts each test case to the given types and evaluates a column function on it."""

    def apply(column_func, cases, *dtypes):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        names = [f"c{index}" for index in range(len(rows[0]))]
        input_df = spark.createDataFrame(
            rows, ", ".join(f"{name} string" for name in names)
        ).coalesce(1)
        columns = [
            col(name).cast(dtype)
            for name, dtype in zip(names, [*dtypes, *["string"] * len(names)])
        ]
        return dict(
            zip(
                cases,
                (row[0] for row in input_df.select(column_func(*columns)).collect()),
            )
        )

    return apply


def test_formats_quantities_in_pack_units(evaluate):
    expected = {
        ("37.5", "LACE", "Yards"): ("2 B - 7.5 Y", "2 Bundle(s) - 7.5 Yard(s)"),
        ("29.999", "LACE", "Yards"): ("1 B - 15 Y", "1 Bundle(s) - 15 Yard(s)"),
        ("15.005", None, "Yards"): ("1 B", "1 Bundle(s)"),
        ("0.015", None, "Yards"): ("0.02 Y", "0.02 Yard(s)"),
        ("-3", "LACE", "Yards"): ("-3.0 Yards", "-1 Bundle(s) - 12 Yard(s)"),
        ("17", "ASO OKE", "Yards"): ("2 Pck - 1 S", "2 Pack(s) - 1 Strand(s)"),
        ("16", "ASO OKE", "Units"): ("2 Pck", "2 Pack(s)"),
        ("0", "ASO OKE", "Units"): ("0 S", "0 Strand(s)"),
        ("2.5", "SEGO", "Units"): ("2 Pc", "2 Piece(s)"),
        ("0.5", "SEGO", "Units"): ("0.5 Pc", "0.5 Piece(s)"),
        ("5", "Sego", "yards"): ("5.0 yards", "5.0 yards"),
        ("12345678.125", "BAGS", "Units"): ("12345678.125 Units", "12345678.125 Units"),
        ("-0.004", "BAGS", "Units"): ("-0.0 Units", "-0.004 Units"),
    }

    def format_both_styles(*columns):
        return struct(
            *(
                packs.split_into_packs(*columns, style=style).text
                for style in ("short", "long")
            )
        )

    assert evaluate(format_both_styles, expected, numbers.QTY_TYPE) == expected


def test_pack_rules_are_configurable(evaluate):
    rules = [
        PackRule(
            category="BOTTLES", size=5, short=("pck", "pce"), long=("packs", "pieces")
        )
    ]
    expected = {
        ("11", "BOTTLES", "Units"): "2 pck - 1 pce",
        ("30", "LACE", "Yards"): "30.0 Yards",
    }
    assert (
        evaluate(
            lambda *cols: packs.split_into_packs(*cols, rules).text,
            expected,
            numbers.QTY_TYPE,
        )
        == expected
    )
    without_rules = evaluate(
        lambda *cols: packs.split_into_packs(*cols, []).text, expected, numbers.QTY_TYPE
    )
    assert list(without_rules.values()) == ["11.0 Units", "30.0 Yards"]


@pytest.mark.parametrize(
    "wrong",
    [dict(size=0, uom="m"), dict(size=2), dict(size=2, uom="m", category="LACE")],
)
def test_pack_rule_requires_positive_size_and_exactly_one_of_uom_or_category(wrong):
    with pytest.raises(ValueError):
        PackRule(short=("p", "u"), long=("pack", "unit"), **wrong)


def test_parses_short_label_base_name_and_colour(evaluate):
    expected = {
        "Bag": ("Bag", "Bag", None),
        "Bag (Black)": ("Bag (Black)", "Bag", "(Black)"),
        "(New) Bag": ("(New) Bag", "(New)", "Bag"),
        "[C1] Bag": ("Bag", "Bag", None),
        "Big Tote Bag": ("Bag", "Bag", None),
        "SWISS LC5 (Red)": ("LC5", "LC5", None),
        "Fine Soft LC5(Red)": ("Soft", "Soft", None),
        "LC1 (Navy Blue)": ("LC1", "LC1", None),
        "(New) Big Bag": ("", "", None),
        "Bag  (Red)": ("", "", None),
        "Bag ": ("", "", None),
        "Big\u00a0Bag": ("Big\u00a0Bag", "Big\u00a0Bag", None),
        None: (None, None, None),
    }

    def parse_label(label):
        product = labels.short_label(label)
        return struct(product, labels.base_name(product), labels.colour(product))

    assert evaluate(parse_label, expected) == expected


def test_formats_variant_labels(evaluate):
    expected = {
        ("Bag", "COLOUR: Red"): "Bag (Red)",
        ("Bag", "COLOUR: COLOUR: Red"): "Bag (Red)",
        ("Bag", "Colour: Red"): "Bag (Colour: Red)",
        ("Bag", "SIZE: XL"): "Bag (SIZE: XL)",
        ("Bag", "COLOUR: "): "Bag",
        ("Bag () 2", None): "Bag 2",
    }
    assert evaluate(labels.variant_label, expected) == expected


def test_section_titles_match_python_title_case(evaluate):
    categories = [
        "ASO OKE",
        "3D NET-LACE",
        "MEN'S SUITING",
        "beads & stones",
        "CRÊPE",
        "a_b1c",
        "",
    ]
    titles = evaluate(
        lambda category: labels.section_title(category, lit("Shop")), categories
    )
    assert titles == {category: f"{category.title()}-Shop" for category in categories}


def test_formats_numbers(evaluate):
    expected = {
        "-1234.5": "-1,234.50",
        "2.675": "2.68",
        "2.665": "2.66",
        "0": "0.00",
        "-0.004": "-0.00",
        None: "",
    }
    assert evaluate(numbers.number_text, expected, numbers.QTY_TYPE) == expected
    assert evaluate(numbers.number_or_dashes, ["0", "0.001"], numbers.QTY_TYPE) == {
        "0": "--",
        "0.001": "0.00",
    }


def test_mean_price_is_exact_without_double_rounding(evaluate):
    cases = [
        (f"{cents / 100:.2f}", str(count))
        for cents in range(-9, 10)
        for count in (1, 2, 3, 4)
    ]
    cases.append(("5000000000000.01", "1000000000000000"))
    expected = {case: f"{Decimal(case[0]) / int(case[1]):,.2f}" for case in cases}
    expected[None, "0"] = ""
    assert (
        evaluate(numbers.mean_text, expected, numbers.MONEY_SUM_TYPE, "bigint")
        == expected
    )


def test_parses_user_entered_times(evaluate):
    valid = {
        "9:30:0": (9, 30, 0),
        "00:00:00": (0, 0, 0),
        "23:59:59": (23, 59, 59),
        "2:30:00": (2, 30, 0),
    }
    invalid = [
        "24:00:00",
        "8:60:0",
        "1:1:60",
        "noon",
        "9:30",
        " 9:30:00",
        "9:30:00\n",
        "009:30:00",
        "٩:30:00",
        None,
    ]
    expected = {
        text: datetime(2024, 3, 10, *parts) for text, parts in valid.items()
    } | dict.fromkeys(invalid)
    assert (
        evaluate(
            lambda text: times.combine_date_and_time(lit(date(2024, 3, 10)), text),
            expected,
        )
        == expected
    )


@pytest.mark.parametrize("zone", [timedelta(hours=1), "Africa/Lagos", "Europe/London"])
def test_time_zone_conversion_handles_date_rollover(evaluate, zone):
    local = datetime(2022, 6, 1, 0, 30)
    utc = datetime(2022, 5, 31, 23, 30)
    assert evaluate(
        lambda ts: times.to_utc(ts, zone), [str(local)], "timestamp_ntz"
    ) == {str(local): utc}
    assert evaluate(
        lambda ts: times.to_local(ts, zone), [str(utc)], "timestamp_ntz"
    ) == {str(utc): local}
    assert Period.from_local(local, local, zone) == Period(utc, utc)


def test_headings_use_12_hour_format(evaluate):
    expected = {
        "2024-03-05 00:05": "05 Mar 24_12-05 AM",
        "2024-03-05 12:00": "05 Mar 24_12-00 PM",
        "2024-03-05 14:30": "05 Mar 24_02-30 PM",
        # This time falls in a DST gap in the test session's time zone.
        "2024-03-10 02:30": "10 Mar 24_02-30 AM",
    }
    assert evaluate(times.heading_text, expected, "timestamp_ntz") == expected


def test_splits_path_into_folder_stem_and_extension(evaluate):
    cases = [
        "LACE/old/LC1 (Red).edit.jpg",
        "v1.2/README",
        ".nomedia",
        "A/..jpg",
        "A/.hidden.jpg",
        "end.",
        "/x.y",
        "A/",
    ]

    def split_path(path):
        file_name = paths.file_name(path)
        return struct(
            paths.folder(path), paths.stem(file_name), paths.extension(file_name)
        )

    expected = {
        path: (path.rpartition("/")[0], *os.path.splitext(path.rpartition("/")[2]))
        for path in cases
    }
    assert evaluate(split_path, cases) == expected


@pytest.mark.parametrize(
    "reader, expected",
    [
        (json_fields.text, {'"a\\u00e9\\n"': "aé\n", '"false"': "false", "7": None}),
        (
            json_fields.integer,
            {
                "7": 7,
                "-4000000000": -4000000000,
                "7.0": None,
                '"7"': None,
                "9" * 20: None,
            },
        ),
        (
            json_fields.money,
            {
                "2.675": Decimal("2.68"),
                "-1e2": -100,
                "true": None,
                '"5"': None,
                "1e16": None,
            },
        ),
        (
            json_fields.quantity,
            {"1844.9999999999998": 1845, "0.0005": Decimal("0.001"), "[1]": None},
        ),
        (json_fields.real, {"0.30000000000000004": 0.1 + 0.2, "3": 3.0, "1e999": None}),
        (
            json_fields.day,
            {
                '"2024-02-29"': date(2024, 2, 29),
                '"2023-02-29"': None,
                '"2024-2-9"': None,
            },
        ),
        (
            json_fields.timestamp,
            {
                '"2024-03-10 02:30:00"': datetime(2024, 3, 10, 2, 30),
                '"2024-03-10"': None,
            },
        ),
        (
            json_fields.integer_list,
            {
                "[2, 1]": [2, 1],
                "[]": [],
                "[1, null]": None,
                '["1"]': None,
                "[1.5]": None,
            },
        ),
        (
            json_fields.relation_id,
            {'[7, "Ada"]': 7, "[7]": 7, "[]": None, "7": None, '["7", "Ada"]': None},
        ),
        (
            json_fields.relation_name,
            {'[7, "Ada"]': "Ada", "[7]": "7", "[]": None, "[7, false]": None},
        ),
    ],
)
def test_json_readers_return_null_on_type_mismatch(evaluate, reader, expected):
    expected = {**expected, "false": None, "null": None, "{}": None}
    assert evaluate(lambda text: reader(parse_json(text)), expected) == expected


def test_flag_reader_preserves_false_and_returns_null_for_non_booleans(evaluate):
    expected = {"false": False, "true": True, "0": None, '"true"': None}
    assert (
        evaluate(lambda text: json_fields.flag(parse_json(text)), expected) == expected
    )
