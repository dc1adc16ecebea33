"""Convert quantities to packs, e.g. 37.5 yards of lace to two bundles and 7.5 yards."""

from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    call_function,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    pmod,
    when,
)

from tillbook.functions.numbers import MONEY_TYPE, formatted
from tillbook.settings import PACK_RULES, PackRule

PackStyle = Literal["short", "long"]


class PackBreakdown(NamedTuple):
    """A quantity split into packs. `packs` and `rest` are null where no rule applies."""

    packs: Column
    rest: Column
    text: Column


def _first_matching_rule_value(
    category: Column,
    uom: Column,
    rules: Sequence[PackRule],
    get_value: Callable[[PackRule], int | str],
) -> Column:
    result = lit(None)
    for rule in reversed(rules):
        is_match = (
            uom == rule.uom if rule.category is None else category == rule.category
        )
        result = when(is_match, get_value(rule)).otherwise(result)
    return result


def pack_size(
    category: Column, uom: Column, rules: Sequence[PackRule] = PACK_RULES
) -> Column:
    """Return the units per pack from the first matching rule, or null if none matches."""
    return _first_matching_rule_value(
        category, uom, rules, lambda rule: rule.size
    ).cast("int")


def whole_packs(qty: Column, size: Column) -> Column:
    """Return the exact floor division of `qty` by `size`."""
    units = floor(qty).cast("bigint")
    return call_function("div", units - pmod(units, size), size)


def split_into_packs(
    qty: Column,
    category: Column,
    uom: Column,
    rules: Sequence[PackRule] = PACK_RULES,
    style: PackStyle = "short",
) -> PackBreakdown:
    """Split a quantity into whole packs and a remainder, and format both as text.

    The remainder is rounded to two decimal places and never carried into the pack count. With a pack size
    of 1, the text shows it only if there are no whole packs.
    The short style, used in reports, leaves negative quantities in their original unit.
    """
    if style not in ("short", "long"):
        raise ValueError(f"style must be 'short' or 'long', not {style!r}")
    size = pack_size(category, uom, rules)
    qty_text = formatted(qty, "0.0##")
    if style == "short":
        size = when(qty >= 0, size)
        qty_text = when(qty < 0, formatted(qty, "0.0#")).otherwise(qty_text)

    packs = whole_packs(qty, size)
    remainder = bround(qty - packs * size, 2).cast(MONEY_TYPE)
    pack_name = _first_matching_rule_value(
        category, uom, rules, lambda rule: getattr(rule, style)[0]
    )
    unit_name = _first_matching_rule_value(
        category, uom, rules, lambda rule: getattr(rule, style)[1]
    )
    packs_text = when(packs != 0, concat_ws(" ", packs, pack_name))
    remainder_text = when(
        (packs == 0) | ((remainder != 0) & (size > 1)),
        concat_ws(" ", formatted(remainder, "0.##"), unit_name),
    )
    text = when(
        size.isNull() | qty.isNull(), concat(qty_text, lit(" "), uom)
    ).otherwise(concat_ws(" - ", packs_text, remainder_text))
    return PackBreakdown(packs, remainder, text)


def format_pack_quantity(
    qty_col: str, rules: Sequence[PackRule] = PACK_RULES
) -> Column:
    """Format `qty_col` for reports, using the row's `category` and `uom` to select the pack rule."""
    return split_into_packs(col(qty_col), col("category"), col("uom"), rules).text
