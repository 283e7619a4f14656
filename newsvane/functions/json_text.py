"""Strict JSON parsing."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from newsvane.functions.arrays import bind

# By default, the parser rejects strings longer than 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_STRING_OPTIONS,
}
_SENTINEL_FIELD = "_end_of_input"
_SENTINEL_VALUE = secrets.token_hex(16)


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse ``text`` into a struct; return null unless it is exactly one complete UTF-8 JSON object.

    ``from_json`` alone returns the leading fields of a truncated object and ignores trailing
    content. To detect both, the text is wrapped in an array whose second element is a sentinel,
    which the parser reaches only after one complete object. The sentinel is random, so the input
    cannot spoof it.
    """
    item_schema = StructType.fromDDL(f"{schema}, {_SENTINEL_FIELD} string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f', {{"{_SENTINEL_FIELD}": "{_SENTINEL_VALUE}"}}]')
    )
    items = F.from_json(
        F.when(F.is_valid_utf8(text), wrapped_json),
        ArrayType(item_schema),
        _STRICT_JSON_OPTIONS,
    )
    return bind(
        items,
        lambda parsed: F.when(
            F.get(parsed, 1)[_SENTINEL_FIELD] == _SENTINEL_VALUE, parsed[0]
        ),
    )


def json_string(value: Column) -> Column:
    """Cast a variant holding a JSON string to a string; return null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_strings(value: Column) -> Column:
    """Cast a variant array to strings; null for non-arrays. Elements are null unless all are strings."""
    is_string_array = F.schema_of_variant(value) == "ARRAY<STRING>"
    null_elements = F.array_repeat(
        F.lit(None), F.array_size(value.try_cast("array<variant>"))
    )
    return F.when(is_string_array, value.cast("array<string>")).otherwise(null_elements)
