"""Strict, lossless JSON parsing built on ``from_json``.

By default, ``from_json`` ignores text after the first value, reformats numbers read as strings
(``10753985.0`` becomes ``1.0753985E7``), and doesn't distinguish ``true`` from ``"true"``.
:func:`is_single_json_value` handles the first problem. :func:`mark_scalars` handles the other two
by rewriting every key, string and number as a string prefixed with ``=``. After parsing, a field
with this marker is a string or number in its original form, and any other non-null field is a
boolean, array or object.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
    xxhash64,
)

from marginbook.schemas import to_ddl

SCALAR_MARKER = "="

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# By default the parser rejects strings over 20 million characters and numbers over 1,000 digits.
_UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(["maxStringLen", "maxNumLen"], str(2**31 - 1))
_SPACE = r"[ \t\n\r]*+"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER = r"(-?\d[\d.eE+-]*+)"


def parse(text: Column | str, schema: str, **options: str) -> Column:
    """Call ``from_json`` without the default length limits on strings and numbers."""
    return from_json(text, schema, _UNLIMITED_LENGTH_OPTIONS | options)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty, only whitespace, or the JSON literal ``null``."""
    return text.isNull() | text.rlike(rf"^{_SPACE}(?:null)?{_SPACE}\z")


def is_empty_array(text: Column) -> Column:
    """Check whether the text is an empty JSON array."""
    return text.rlike(rf"^{_SPACE}\[{_SPACE}\]{_SPACE}\z")


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether the text starts with ``bracket``: ``[`` for an array, ``{`` for an object."""
    return text.rlike(rf"^{_SPACE}\{bracket}")


def is_single_json_value(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON value.

    The text is wrapped in an array with its own hash appended as a sentinel. The sentinel parses
    as the second element only if the text is a single complete value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    return get(parse(wrapped, "array<string>", **_STRICT_JSON_OPTIONS), 1).eqNullSafe(
        sentinel
    )


def count_objects(text: Column) -> Column:
    """Count the elements of a single well-formed JSON array of objects; null for any other text.

    A sentinel is appended as in :func:`is_single_json_value`, so one parse validates both syntax
    and structure. The sentinel is a random key that won't occur in the input, because Spark
    tolerates malformed syntax in fields that it reads.
    """
    sentinel_key = f"seal_{uuid.uuid4().hex}"
    wrapped = concat(lit("["), text, lit(f',[{{"{sentinel_key}":true}}]]'))

    def count_if_valid(arrays: Column) -> Column:
        records = get(arrays, 0)
        sentinel = get(get(arrays, 1), 0)
        return when(
            sentinel[sentinel_key] & ~exists(records, isnull), array_size(records)
        )

    # Bind the parsed value to a lambda argument so it is evaluated once, not once per reference.
    parsed = parse(
        wrapped, f"array<array<struct<{sentinel_key} boolean>>>", **_STRICT_JSON_OPTIONS
    )
    return transform(array(parsed), count_if_valid)[0]


def mark_scalars(text: Column) -> Column:
    """Rewrite the keys, strings and numbers in well-formed JSON as marker-prefixed strings."""
    return regexp_replace(text, f"{_STRING}|{_NUMBER}", f'"{SCALAR_MARKER}$1$2"')


def mark_strings(text: Column) -> Column:
    """Prefix only keys and strings with the marker, so numbers remain distinguishable."""
    return regexp_replace(text, _STRING, f'"{SCALAR_MARKER}$1"')


def marked_struct_schema(field_names: Iterable[str], data_type: str = "string") -> str:
    """Build the DDL schema that selects the given fields from a marked object."""
    return (
        f"struct<{to_ddl({SCALAR_MARKER + name: data_type for name in field_names})}>"
    )


def get_field(marked_object: Column, name: str, data_type: str = "string") -> Column:
    """Extract a field from a marked object; null if it is missing or doesn't match the type."""
    return parse(marked_object, marked_struct_schema([name], data_type))[
        SCALAR_MARKER + name
    ]


def scalar_text(field: Column) -> Column:
    """Strip the marker from a marked string or number; null for any other value."""
    return when(
        field.startswith(SCALAR_MARKER), substr(field, lit(len(SCALAR_MARKER) + 1))
    )


def json_type(field: Column) -> Column:
    """Return the JSON type of a field parsed as a string after :func:`mark_strings`."""
    return (
        when(field.isNull(), "null")
        .when(field.startswith(SCALAR_MARKER), "string")
        .when(field.startswith("["), "array")
        .when(field.startswith("{"), "object")
        .when(field.isin("true", "false"), "boolean")
        .otherwise("number")
    )
