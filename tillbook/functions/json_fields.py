"""Extract typed values from the ERP's loosely typed JSON.

Each parser takes a `variant` column and returns null unless it holds the expected JSON type. A plain cast
is unsafe: the ERP encodes missing values as `false`, which would become the string 'false' or the number 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    forall,
    isnotnull,
    schema_of_variant,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

from tillbook.functions.numbers import MONEY_TYPE, QTY_TYPE

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def get_json_field(value: Column, path: str) -> Column:
    """Return the variant at a JSON path, or SQL null if it is missing. A JSON `null` is a non-null variant."""
    return try_variant_get(value, path, "variant")


def _cast_if_type(value: Column, data_type: str) -> Column:
    return when(schema_of_variant(value) == data_type, value.try_cast(data_type))


def text(value: Column) -> Column:
    """Parse a JSON string."""
    return _cast_if_type(value, "STRING")


def integer(value: Column) -> Column:
    """Parse a JSON integer that fits in 64 bits."""
    return _cast_if_type(value, "BIGINT")


def flag(value: Column) -> Column:
    """Parse a JSON boolean. This is the only parser that does not treat `false` as missing."""
    return _cast_if_type(value, "BOOLEAN")


def _cast_number(value: Column, data_type: DataType | str) -> Column:
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast(data_type)
    )


def money(value: Column) -> Column:
    """Parse a JSON number, rounding half-up to two decimal places."""
    return _cast_number(value, MONEY_TYPE)


def quantity(value: Column) -> Column:
    """Parse a JSON number, rounding half-up to three decimal places."""
    return _cast_number(value, QTY_TYPE)


def real(value: Column) -> Column:
    """Parse a finite JSON number as an unrounded double."""
    number = _cast_number(value, "double")
    return when(F.abs(number) < float("inf"), number)


def _cast_if_matches(value: Column, pattern: str, data_type: str) -> Column:
    string_value = value.try_cast("string")
    return when(string_value.rlike(rf"\A{pattern}\z"), string_value.try_cast(data_type))


def day(value: Column) -> Column:
    """Parse a valid `YYYY-MM-DD` date."""
    return _cast_if_matches(value, _DATE_PATTERN, "date")


def timestamp(value: Column) -> Column:
    """Parse a valid `YYYY-MM-DD HH:MM:SS` timestamp."""
    return _cast_if_matches(
        value, _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}", "timestamp_ntz"
    )


def integer_list(value: Column) -> Column:
    """Parse a JSON array that is empty or contains only integers."""
    items = value.try_cast("array<bigint>")
    is_integer_array = schema_of_variant(value).isin("ARRAY<BIGINT>", "ARRAY<VOID>")
    return when(is_integer_array & forall(items, isnotnull), items)


def relation_id(value: Column) -> Column:
    """Extract the ID from a relation, which the ERP encodes as `[id, "name"]`."""
    return integer(get_json_field(value, "$[0]"))


def relation_name(value: Column) -> Column:
    """Extract the name from a relation, falling back to its ID if the name is missing, as in `[7]`."""
    name = get_json_field(value, "$[1]")
    return when(name.isNull(), relation_id(value).cast("string")).otherwise(text(name))
