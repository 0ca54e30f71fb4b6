"""Column expressions for splitting CSV lines and parsing their cells.

Spark's CSV reader applies one schema to all files by position. Input files vary in their columns and column order,
and each rejected line must be reported with a reason, so lines are split and validated with these expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.numeric import finite, whole_number

# Strings that are treated as null.
NULL_VALUES = ("", "NA", "NaN", "null")

_CELL_AND_COMMA_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'
_SIMPLE_QUOTING_PATTERN = r'\A(?:(?:"[^",]*+"|[^",]*+)(?:,|\z))*+\z'
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
# Common number formats, limited in length so they can't overflow their type.
_PLAIN_NUMBER_PATTERNS = {
    "double": r"-?+\d{1,300}+(?:\.\d++)?+",
    "int": r"-?+\d{1,9}+(?:\.0++)?+",
}


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells, following RFC 4180. A stray quote is treated as literal text."""
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_AND_COMMA_PATTERN), 1
    )
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(
            line.rlike(_SIMPLE_QUOTING_PATTERN),
            F.split(F.replace(line, F.lit('"'), F.lit("")), ","),
        )
        .otherwise(F.transform(raw_cells, _unquote))
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted cell. Quotes only open at the start of a cell."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def parse_header(line: Column) -> Column:
    """Parse a header line into column names, stripping any byte order mark."""
    return split_cells(F.regexp_replace(line, r"\A\x{FEFF}", ""))


def is_missing(cell: Column) -> Column:
    """Check whether a cell is one of ``NULL_VALUES``."""
    return cell.isin(*NULL_VALUES)


def cast_cell(cell: Column, data_type: str) -> Column:
    """Cast a cell to ``string``, ``double`` or ``int``, returning null if it is missing or invalid for that type."""
    if data_type == "string":
        return F.when(~is_missing(cell), cell)
    number = F.when(cell.rlike(_DECIMAL_PATTERN), cell.try_cast("double"))
    return whole_number(number) if data_type == "int" else finite(number)


def are_plain_numbers(cells: Sequence[Column], data_types: Sequence[str]) -> Column:
    """Check cells against common number formats, as a fast path that covers most lines.

    True means every cell is a valid number of its type. False is inconclusive.
    """
    pattern = ",".join(_PLAIN_NUMBER_PATTERNS[data_type] for data_type in data_types)
    return F.concat_ws(",", *cells).rlike(rf"\A{pattern}\z")


def is_integer_text(cell: Column) -> Column:
    """Check whether a cell is a 64-bit integer written without a decimal point or exponent."""
    return (
        ~cell.contains(".")
        & cell.rlike(_INTEGER_PATTERN)
        & cell.try_cast("bigint").isNotNull()
    )


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1)
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)
