"""Profile, validate and parse delivered CSV files.

The input is a DataFrame of lines: ``file_name``, ``line_no`` and ``line_text``. A file's directory determines its feed.
Line 1 is the header, and all later non-blank lines are data lines. Lines are joined to their file's header and processed
in their input partitions, so one large file is parallelized as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.feeds import FEEDS, Feed, Field
from paysieve.functions.csv_cells import (
    are_plain_numbers,
    cast_cell,
    parse_header,
    is_integer_text,
    is_missing,
    split_cells,
)
from paysieve.operators.frames import literal_array, with_column_no_pushdown
from paysieve.operators.joins import Lookup

_REJECTED_COLUMNS = ("file_name", "line_no", "reason", "bad_field", "line_text")


def belongs_to_feed(feed: Feed) -> Column:
    """Check whether a line's file belongs to ``feed``."""
    return F.col("file_name").startswith(f"{feed.name}/")


def per_feed(
    build_expr: Callable[[Feed], Column], feeds: Sequence[Feed] = FEEDS
) -> Column:
    """Return ``build_expr(feed)`` for each line's feed, or null if its file belongs to none of ``feeds``."""
    return F.coalesce(
        *(F.when(belongs_to_feed(feed), build_expr(feed)) for feed in feeds)
    )


def profile_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's data line count, its columns, and whether it has all fields required by its feed."""
    return _files(lines_df).select(
        "file_name",
        "row_count",
        F.size("header").alias("column_count"),
        F.array_join("header", ", ").alias("column_names"),
        _has_required_fields().alias("is_complete"),
    )


def find_complete_files(lines_df: DataFrame) -> DataFrame:
    """Return the names of files whose header has all fields required by their feed. Only the headers are read."""
    return _extract_headers(lines_df).where(_has_required_fields()).select("file_name")


def rejected_files(lines_df: DataFrame) -> DataFrame:
    """Return the files rejected as ``unknown_feed``, or as ``incomplete_file`` with their ``missing_columns``."""
    reason = (
        F.when(_get_field_names().isNull(), "unknown_feed")
        .otherwise("incomplete_file")
        .alias("reason")
    )
    missing_columns = F.array_except(_get_field_names(), "header").alias(
        "missing_columns"
    )
    return (
        _files(lines_df)
        .where(~_has_required_fields())
        .select("file_name", reason, missing_columns)
    )


def compute_file_digests(lines_df: DataFrame) -> DataFrame:
    """Compute each file's ``last_line`` and a 128-bit ``digest`` of its numbered lines, independent of read order."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line_text")) for seed in range(2)
    )
    digest = F.format_string("%016x%016x", *hashes)
    return lines_df.groupBy("file_name").agg(
        digest.alias("digest"), F.max("line_no").alias("last_line")
    )


def preview_files(lines_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return each file's first ``num_rows`` data lines, exploded to one row per header column. Missing cells are null.

    Spark applies the limit within each task before the shuffle, which avoids sorting a whole large file.
    """
    file_window = Window.partitionBy("file_name").orderBy("line_no")
    numbered_df = _filter_data_lines(lines_df).withColumn(
        "row_no", F.row_number().over(file_window)
    )
    return (
        numbered_df.where(F.col("row_no") <= num_rows)
        .select("file_name", "row_no", split_cells(F.col("line_text")).alias("cells"))
        .join(_extract_headers(lines_df), "file_name")
        .select("*", F.posexplode("header").alias("index", "column_name"))
        .select(
            "file_name",
            "row_no",
            (F.col("index") + 1).alias("position"),
            "column_name",
            cast_cell(F.get("cells", F.col("index")), "string").alias("cell"),
        )
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (``bigint``, ``double`` or ``string``) that fits all values, per file and column.

    Only lines with as many cells as the header are examined. As in pandas, a missing cell widens integers to doubles.
    """
    headers = Lookup(_extract_headers(lines_df), ["file_name"])
    cell = F.col("cell")
    counts_df = (
        _split_data_lines(lines_df, headers)
        .where(F.size("cells") == F.size("header"))
        .select("file_name", F.posexplode("cells").alias("index", "cell"))
        .groupBy("file_name", "index")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(is_missing(cell)).alias("missing"),
            F.count_if(is_integer_text(cell)).alias("integers"),
            F.count_if(
                are_plain_numbers([cell], ["double"])
                | cast_cell(cell, "double").isNotNull()
            ).alias("numbers"),
        )
    )
    inferred_type = (
        F.when(F.col("integers") == F.col("cells"), "bigint")
        .when(F.col("numbers") + F.col("missing") == F.col("cells"), "double")
        .otherwise("string")
    )
    columns_df = headers.rows.select(
        "file_name", F.posexplode("header").alias("index", "column_name")
    )
    return columns_df.join(counts_df, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        "column_name",
        inferred_type.alias("inferred_type"),
        F.coalesce(F.col("cells") - F.col("missing"), F.lit(0)).alias("value_count"),
        F.coalesce("missing", F.lit(0)).alias("missing_count"),
    )


def validate_lines(
    lines_df: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    also: Sequence[Column] = (),
    headers: DataFrame | None = None,
) -> DataFrame:
    """Validate every data line. ``reason`` is null for a valid line, and otherwise names the first failed check:

    * ``unknown_feed``: the file belongs to no feed;
    * ``incomplete_file``: its header is missing one of the feed's fields;
    * ``cell_count``: the line has more or fewer cells than the header;
    * ``bad_number``: a numeric field is neither missing nor a valid number; ``bad_field`` names the leftmost one.

    The result contains typed values for the valid lines of ``feeds``, raw text for rejected lines, and the extra columns
    in ``also``. Materialize it, then pass it to ``select_valid_rows`` and ``rejected_lines``. If the header lines are
    already available, pass them as ``headers`` to avoid an extra scan of ``lines_df``.
    """
    extra_column_names = F.array_except(
        "header", F.array_append(_get_field_names(), "data_source")
    )
    layouts_df = _extract_headers(lines_df if headers is None else headers).select(
        "*",
        _has_required_fields().alias("is_complete"),
        F.transform(_get_field_names(), _get_header_index).alias("field_cells"),
        extra_column_names.alias("other_names"),
        F.transform(extra_column_names, _get_header_index).alias("other_cells"),
    )

    def get_index_if_invalid(index: Column, data_type: Column) -> Column:
        cell = F.get("cells", index)
        number = F.when(data_type == "int", cast_cell(cell, "int")).otherwise(
            cast_cell(cell, "double")
        )
        return F.when(
            (data_type != "string") & number.isNull() & ~is_missing(cell), index
        )

    def has_only_plain_numbers(feed: Feed) -> Column:
        numeric_types = {
            index: field.data_type
            for index, field in enumerate(feed.fields)
            if field.data_type != "string"
        }
        return are_plain_numbers(
            [_get_field_cell(position) for position in numeric_types],
            list(numeric_types.values()),
        )

    field_types = per_feed(
        lambda feed: literal_array([field.data_type for field in feed.fields])
    )
    schema_error = (
        F.when(field_types.isNull(), "unknown_feed")
        .when(~F.col("is_complete").eqNullSafe(True), "incomplete_file")
        .when(F.size("cells") != F.size("header"), "cell_count")
    )
    bad_field = F.get(
        "header",
        F.array_min(F.zip_with("field_cells", field_types, get_index_if_invalid)),
    )
    split_df = _split_data_lines(lines_df, Lookup(layouts_df, ["file_name"]))
    validated_df = with_column_no_pushdown(
        split_df,
        "bad_field",
        F.when(
            schema_error.isNull() & ~per_feed(has_only_plain_numbers, feeds), bad_field
        ),
    )
    is_valid = F.col("reason").isNull()
    return validated_df.withColumn(
        "reason", schema_error.when(F.col("bad_field").isNotNull(), "bad_number")
    ).select(
        *_REJECTED_COLUMNS[:-1],
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        *(
            F.when(is_valid & belongs_to_feed(feed), _cast_fields(feed)).alias(
                feed.table
            )
            for feed in feeds
        ),
        *also,
    )


def other_cells() -> Column:
    """Map columns outside the feed schema, except ``data_source``, to their text. For use with ``validate_lines``."""
    values = F.transform(
        "other_cells", lambda index: cast_cell(F.get("cells", index), "string")
    )
    return F.map_from_arrays("other_names", values)


def select_valid_rows(
    validated_df: DataFrame, feed: Feed, also: Sequence[str] = ()
) -> DataFrame:
    """Return the valid lines of ``feed`` as typed rows, with their source ``file_name`` and ``line_no``."""
    valid_df = validated_df.where(belongs_to_feed(feed) & F.col("reason").isNull())
    return valid_df.select(*also, f"{feed.table}.*", "file_name", "line_no")


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    return validated_df.where(F.col("reason").isNotNull()).select(*_REJECTED_COLUMNS)


def resolve_columns(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Standardize the time, amount and label columns, accepting either feed-specific or standard header names.

    Returns the standardized lines, with invalid numbers set to null, and the rejected files, each with
    the ``missing_columns`` not found in its header under either name.
    """
    column_types = {
        "transaction_time": "double",
        "transaction_amount": "double",
        "is_fraud": "int",
    }

    def resolve_cell_index(column: str) -> Column:
        source_name = per_feed(lambda feed: F.lit(feed.standard_fields[column].name))
        return F.when(
            source_name.isNotNull(),
            F.coalesce(
                _get_header_index(source_name), _get_header_index(F.lit(column))
            ),
        )

    missing_columns = F.array_compact(
        F.array(
            *(F.when(F.col(f"{name}_cell").isNull(), name) for name in column_types)
        )
    )
    indexes = (resolve_cell_index(name).alias(f"{name}_cell") for name in column_types)
    layouts = Lookup(
        _extract_headers(lines_df).select(
            "file_name", F.size("header").alias("width"), *indexes
        ),
        ["file_name"],
    )

    values = (
        cast_cell(F.get("cells", F.col(f"{name}_cell")), data_type).alias(name)
        for name, data_type in column_types.items()
    )
    resolved_df = (
        _split_data_lines(lines_df, layouts)
        .where((F.size(missing_columns) == 0) & (F.size("cells") == F.col("width")))
        .select(
            "file_name",
            "line_no",
            *values,
            per_feed(lambda feed: F.lit(feed.tag)).alias("data_source"),
        )
    )
    files_df = layouts.attach_to(lines_df.select("file_name").distinct())
    return resolved_df, files_df.where(F.size(missing_columns) > 0).select(
        "file_name", missing_columns.alias("missing_columns")
    )


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.trim("line_text") != "")


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(_is_data_line())


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(F.col("line_no") == 1).select(
        "file_name", parse_header(F.col("line_text")).alias("header")
    )


def _files(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``row_count`` and ``header``. A missing header becomes an empty array."""
    counts_df = lines_df.groupBy("file_name").agg(
        F.count_if(_is_data_line()).alias("row_count")
    )
    files_df = counts_df.join(_extract_headers(lines_df), "file_name", "left")
    return files_df.withColumn(
        "header", F.coalesce("header", literal_array([], "string"))
    )


def _split_data_lines(lines_df: DataFrame, layouts: Lookup) -> DataFrame:
    """Join each data line to its file's row in ``layouts`` and split it into ``cells``."""
    joined_df = layouts.attach_to(_filter_data_lines(lines_df))
    return with_column_no_pushdown(joined_df, "cells", split_cells(F.col("line_text")))


def _cast_fields(feed: Feed) -> Column:
    """Return a valid line's fields as a typed struct. Numbers are already validated, so a cast is enough."""

    def cast_field(position: int, field: Field) -> Column:
        text = cast_cell(_get_field_cell(position), "string")
        typed_value = (
            text
            if field.data_type == "string"
            else text.try_cast("double").try_cast(field.data_type)
        )
        return typed_value.alias(field.column)

    return F.struct(
        *(cast_field(position, field) for position, field in enumerate(feed.fields))
    )


def _get_field_cell(position: int) -> Column:
    """Return a validated line's cell for the feed field at ``position``."""
    return F.expr(f"get(cells, get(field_cells, {position}))")


def _get_header_index(name: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or null if it is absent."""
    position = F.array_position("header", name)
    return F.when(position > 0, position - 1).cast("int")


def _get_field_names() -> Column:
    return per_feed(lambda feed: literal_array([field.name for field in feed.fields]))


def _has_required_fields() -> Column:
    return F.array_size(F.array_except(_get_field_names(), "header")).eqNullSafe(0)
