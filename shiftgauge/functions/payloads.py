"""Strict parsing of JSON objects."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_MEMBER_PATTERN = (
    r'(\w"\s*+:\s*+)(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)'
)
# Use a random key so that a payload cannot spoof the wrapper object.
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def parse_json_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse JSON text for `extract_json_fields`. Store the result in a column to parse only once.

    This works around two `from_json` limitations. It converts fractional numbers to doubles, so
    numbers are quoted first to preserve precision. It ignores content after the first value, so
    the text is wrapped in an array under a sentinel key and must be followed by a sentinel object.
    """
    quoted = F.regexp_replace(text, _NUMERIC_MEMBER_PATTERN, '$1"$2"')
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['),
        quoted,
        F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
    )
    fields_ddl = ", ".join(f"`{name}`: string" for name in field_names)
    schema = f"{_SENTINEL_KEY} array<struct<{fields_ddl}, {_SENTINEL_KEY}: boolean>>, unread string"
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def extract_json_fields(parsed: Column) -> Column:
    """Return the requested top-level fields as a struct of strings.

    The result is null unless the input was exactly one JSON object. Numbers keep their original
    text, strings are unquoted, and missing or null fields are null. Booleans, arrays and objects
    are returned as JSON text.
    """
    values = parsed[_SENTINEL_KEY]
    is_valid = (
        parsed["unread"].isNull()
        & (F.size(values) == 2)
        & F.get(values, 1)[_SENTINEL_KEY]
    )
    return F.when(is_valid, F.get(values, 0))
