"""Column expressions for product labels and section titles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    initcap,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    try_element_at,
    when,
)

# Prefix the ERP adds to colour names.
COLOUR_PREFIX = "COLOUR: "


def short_label(label: Column) -> Column:
    """Extract the short label used in reports and image file names.

    Returns the word before the first parenthesised word, or the last word if there are no parentheses:
    `Soft LC5 (Red)` and `Soft LC5` both give `LC5`. A label with parentheses and at most two words, such as
    `LC5 (Red)`, is returned unchanged. Every space is a delimiter, so consecutive spaces produce empty words.
    """
    prefix_tokens = split(substring_index(label, "(", 1), " ")
    return (
        when(~label.contains("("), substring_index(label, " ", -1))
        .when(substring_index(label, " ", 2) == label, label)
        .when(
            label.isNotNull(), coalesce(try_element_at(prefix_tokens, lit(-2)), lit(""))
        )
    )


def base_name(product: Column) -> Column:
    """Return the first word of a short label, e.g. `LC5` for `LC5 (Red)`."""
    return substring_index(product, " ", 1)


def colour(product: Column) -> Column:
    """Return the second word of a short label, including its parentheses, or null if there is none."""
    return get(split(product, " "), 1)


def variant_label(name: Column, attribute: Column) -> Column:
    """Build a variant's catalog label: `LC5 (Red)`, `LC5 (SIZE: XL)`, or `LC5` if it has no attribute."""
    attribute_text = replace(coalesce(attribute, lit("")), lit(COLOUR_PREFIX))
    return replace(concat(name, lit(" ("), attribute_text, lit(")")), lit(" ()"))


def title_case(text: Column) -> Column:
    """Capitalise each sequence of letters, including after a digit or hyphen, e.g. `3D Net-Lace`."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, initcap), "")


def section_title(category: Column, location_label: Column) -> Column:
    """Build an inventory section title, e.g. `Aso Oke-Shop`."""
    return concat(title_case(category), lit("-"), location_label)
