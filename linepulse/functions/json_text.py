"""Permissive parsing and strict validation of JSON strings.

Parsing never raises. Keys are case-sensitive; unknown keys and any text after the first value are
ignored. A missing or mistyped field becomes null without affecting its siblings. Input that is
null, empty, malformed or not an object yields null for every field.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from linepulse.functions.values import column, holds, let
from linepulse.schemas import schema_ddl

_CORRUPT_RECORD_COLUMN = "_faulty_text"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRICT_JSON_OPTIONS = {
    **_JSON_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Matches falsy JSON values: null, false, zero, and an empty string, array or object.
_FALSY_JSON_PATTERN = (
    r'\A\s*(null|false|-?0(\.0+)?([eE][+-]?[0-9]+)?|""|\[\s*\]|\{\s*\})\s*\z'
)


def decode(
    text: Column | str, fields: Mapping[str, str], only: Iterable[str] | None = None
) -> Column:
    """Parse a JSON string or UTF-8 bytes into a struct of `fields`, or the subset in `only`.

    Spark returns partial results both for a type mismatch and for a syntax error inside a nested
    value. Only corrupt records are parsed a second time, to distinguish the two cases.
    """
    selected_fields = [*(fields if only is None else only), _CORRUPT_RECORD_COLUMN]
    schema = schema_ddl({**fields, _CORRUPT_RECORD_COLUMN: "string"}, selected_fields)

    def null_if_malformed(parsed: Column) -> Column:
        corrupt_record = parsed[_CORRUPT_RECORD_COLUMN]
        return F.when(
            corrupt_record.isNull() | starts_with_json_object(corrupt_record),
            parsed.dropFields(_CORRUPT_RECORD_COLUMN),
        )

    return let(
        F.from_json(column(text).cast("string"), schema, _JSON_OPTIONS),
        null_if_malformed,
    )


def starts_with_json_object(text: Column, strict: bool = False) -> Column:
    """Return whether the text starts with a complete JSON object, ignoring leading whitespace."""
    parsed = F.from_json(
        text,
        f"{_CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS if strict else _JSON_OPTIONS,
    )
    return parsed.eqNullSafe(
        F.struct(F.lit(None).cast("string").alias(_CORRUPT_RECORD_COLUMN))
    )


def object_keys(text: Column) -> Column:
    """Return the top-level keys of the leading JSON object, or null if missing or incomplete."""
    return F.json_object_keys(text)


def is_single_json_value(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON value, with no trailing content.

    Spark's parsers stop at the end of the first value, so the text is parsed both as an array's
    only element and as an object member's value. No trailing content is valid in both contexts.
    """
    as_array = F.concat(F.lit("["), text, F.lit("]"))
    as_object = F.concat(F.lit('{"value":'), text, F.lit("}"))
    return holds(F.json_array_length(as_array) == 1) & starts_with_json_object(
        as_object, strict=True
    )


def is_falsy_json(text: Column) -> Column:
    return text.rlike(_FALSY_JSON_PATTERN)


def encode(message: Column) -> Column:
    """Serialize a struct to a JSON string, including null fields."""
    return F.to_json(message, {"ignoreNullFields": "false", "timeZone": "UTC"})
