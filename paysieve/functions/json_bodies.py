"""Strict reading of JSON message bodies with ``from_json``.

A body is readable if it is valid UTF-8 and exactly one JSON object; bare NaN and Infinity are allowed. Left to itself
``from_json`` is more forgiving in three ways that this module corrects:

* It stops after the first value, so it accepts trailing junk. An extra member, the seal, is therefore put in front of
  a body's last brace. The parser only sees the seal if the first object runs to the very end.
* It cannot say which type a value had, and when a repeated key ends on a mistyped value it keeps the earlier one.
  Where that matters, string values get a leading mark, numbers become strings with another mark, which also keeps
  their spelling, and everything is read as text.
* It takes ``+INF``, ``-INF`` and ``+Infinity`` for numbers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.feeds import Field

# Keys that no message can be expected to hold.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex[:12]}"
_CORRUPT_RECORD_FIELD = f"{_SENTINEL_FIELD}_fault"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}
_JSON_WHITE_SPACE = " \t\r\n"

_STRING_MARKER = "'"
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|"{_REST_OF_STRING}(?=\s*+:))*+")'
_NUMBER_MARKER = "#"
_NUMBER_VALUE = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+(?=\s*+[,\]}])"
_UP_TO_NUMBER = (
    rf'\G((?:[^"\d-]++|"{_REST_OF_STRING}|(?!{_NUMBER_VALUE})[\d-][^",\]}}]*+)*+)'
)
_UP_TO_MARKED_NUMBER = (
    rf'\G((?:[^"]++|"{_REST_OF_STRING}(?=:)|"{_STRING_MARKER}{_REST_OF_STRING})*+)'
)
_NONSTANDARD_INFINITY_PATTERN = (
    rf'\A(?:[^"+I]++|"{_REST_OF_STRING}|\+(?!I)|I(?!NF))*+[+I]'
)
# How a value read as text starts if it wasn't a string and may have been respelled. NaN and Infinity come in quotes.
_MAYBE_REFORMATTED_PATTERN = r'\A["{\[\d-]'


def parse_fields(body: Column, fields: Sequence[Field]) -> Column:
    """A struct with the top-level ``fields`` under their column names; null for an unreadable body.

    Numeric fields are doubles, null unless the value is a JSON number, and may be NaN or infinite. Text fields give
    any other value as its JSON text. Well-typed bodies, nearly all of them, are parsed once.
    """
    columns = [field.column for field in fields]
    texts = [field.column for field in fields if field.data_type == "string"]

    def struct_type(names: Sequence[str], number_type: str) -> str:
        types = ("string" if field.column in texts else number_type for field in fields)
        members = ", ".join(
            f"`{name}` {data_type}" for name, data_type in zip(names, types)
        )
        return f"struct<{members}, {_SENTINEL_FIELD} string, {_CORRUPT_RECORD_FIELD} string>"

    def parse(text: Column, number_type: str) -> Column:
        # The cast renames by position, which keeps Amount and amount apart in a case-insensitive session.
        sent = F.from_json(
            text, struct_type([field.name for field in fields], number_type), _OPTIONS
        )
        return sent.cast(struct_type(columns, number_type))

    def if_well_typed(record: Column) -> Column:
        is_plain = _is_valid_record(record)
        for name in texts:
            is_plain &= ~record[name].rlike(_MAYBE_REFORMATTED_PATTERN).eqNullSafe(True)
        return F.when(is_plain, record)

    def from_marked_text(record: Column) -> Column:
        values = (
            (
                _unmark_text(record[name])
                if name in texts
                else _parse_marked_number(record[name])
            )
            for name in columns
        )
        typed = F.struct(
            *values, record[_SENTINEL_FIELD], record[_CORRUPT_RECORD_FIELD]
        ).cast(struct_type(columns, "double"))
        return F.when(_is_valid_record(record), typed)

    sealed = _insert_sentinel(body)
    return F.coalesce(
        _let(parse(sealed, "double"), if_well_typed),
        _let(parse(_mark_values(sealed), "string"), from_marked_text),
    )


def parse_members(body: Column) -> Column:
    """All top-level members in order, as ``(key, value)`` structs for the functions below."""
    wrapped = F.concat(
        F.lit('{"body":'), _mark_values(_insert_sentinel(body)), F.lit("}")
    )

    def unsealed(parsed: Column) -> Column:
        members = parsed["body"]
        is_intact = (
            parsed[_CORRUPT_RECORD_FIELD].isNull()
            & members[_SENTINEL_FIELD].isNotNull()
        )
        return F.when(
            is_intact, F.slice(F.map_entries(members), 1, F.size(members) - 1)
        )

    return _let(
        F.from_json(
            wrapped,
            f"body map<string, string>, {_CORRUPT_RECORD_FIELD} string",
            _OPTIONS,
        ),
        unsealed,
    )


def deduplicate_members(members: Column) -> Column:
    """``members`` with each repeated key reduced to its last occurrence."""
    latest_first = F.reverse(members)
    keys = latest_first["key"]
    return F.when(
        F.size(F.array_distinct(members["key"])) == F.size(members), members
    ).otherwise(
        F.filter(
            latest_first,
            lambda member, index: F.array_position(keys, member["key"]) == index + 1,
        )
    )


def json_type(value: Column) -> Column:
    """The JSON type of a member's value. Bare NaN and Infinity are numbers."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def get_member_text(members: Column, key: str) -> Column:
    """The last value of ``key`` among ``members``, as text."""
    return _unmark_text(
        F.try_element_at(
            F.filter(members, lambda member: member["key"] == key), F.lit(-1)
        )["value"]
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def _insert_sentinel(body: Column) -> Column:
    """The body as text with the seal before its closing brace; null if it has no such brace or isn't UTF-8."""

    def before_brace(data: Column) -> Column:
        return F.when(
            F.substring(data, -1, 1) == F.lit(b"}"),
            F.substring(data, 1, F.length(data) - 1),
        )

    text = body.cast("string")
    trimmed = F.rtrim(text, F.lit(_JSON_WHITE_SPACE)).cast("binary")
    opening = F.try_validate_utf8(
        F.coalesce(before_brace(body), before_brace(trimmed)).cast("string")
    )
    separator = F.when(text.contains('"'), ",").otherwise("")
    has_odd_infinity = (text.contains("INF") | text.contains("+I")) & text.rlike(
        _NONSTANDARD_INFINITY_PATTERN
    )
    return F.when(
        ~has_odd_infinity,
        F.concat(opening, separator, F.lit(f'"{_SENTINEL_FIELD}":""}}')),
    )


def _is_valid_record(record: Column) -> Column:
    return record[_SENTINEL_FIELD].isNotNull() & record[_CORRUPT_RECORD_FIELD].isNull()


def _mark_values(text: Column) -> Column:
    strings_marked = F.regexp_replace(
        text, f"{_UP_TO_STRING_VALUE}({_REST_OF_STRING})", f"$1{_STRING_MARKER}$2"
    )
    return F.regexp_replace(
        strings_marked, f"{_UP_TO_NUMBER}({_NUMBER_VALUE})", f'$1"{_NUMBER_MARKER}$2"'
    )


def _parse_marked_number(value: Column) -> Column:
    return F.ltrim(value, F.lit(_NUMBER_MARKER)).try_cast("double")


def _unmark_text(value: Column) -> Column:
    numbers_restored = F.regexp_replace(
        value, f'{_UP_TO_MARKED_NUMBER}"{_NUMBER_MARKER}([^"]*+)"', "$1$2"
    )
    return (
        F.when(
            value.startswith(_STRING_MARKER) | value.startswith(_NUMBER_MARKER),
            F.substr(value, F.lit(2)),
        )
        .when(value.startswith('"'), F.btrim(value, F.lit('"')))
        .otherwise(
            F.regexp_replace(
                numbers_restored,
                f"{_UP_TO_STRING_VALUE}{_STRING_MARKER}?({_REST_OF_STRING})",
                "$1$2",
            )
        )
    )
