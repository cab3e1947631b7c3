"""Detect problems that the permissive CSV reader silently ignores.

These functions take numbered raw lines ``(file_name, line_no, line_text)`` and use the same
tokeniser and parsers as the reader. A file's header is its first non-blank line. It is found by
aggregation, so no file is ever sorted or processed by a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.parsing import (
    PARSERS,
    ascii_lower,
    cell_count,
    is_unparseable,
    typed_purchase,
    with_cells,
)
from tillwatch.functions.stats import count_where
from tillwatch.schema import PURCHASE_COLUMNS
from tillwatch.workspace import broadcast_if_small


def _has_content() -> Column:
    return F.trim("line_text") != ""


def _split_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines, and split the remaining lines into string columns."""
    non_blank = lines.filter(_has_content())
    headers = non_blank.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return with_cells(
        non_blank.join(
            broadcast_if_small(headers), ["file_name", "line_no"], "left_anti"
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into ``file_name`` and the purchase columns, matching a direct read of the files."""
    return _split_data_lines(lines).select("file_name", *typed_purchase())


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return data lines with the wrong number of cells or with unparseable cells (``bad_columns``).

    Empty cells, unknown statuses and negative amounts are read without loss, so they are not reported.
    """
    bad_columns = F.concat_ws(
        ",", *(F.when(is_unparseable(name), name) for name in PARSERS)
    )
    return (
        _split_data_lines(lines)
        .select(
            *lines.columns,
            cell_count(F.col("line_text")).alias("cell_count"),
            bad_columns.alias("bad_columns")
        )
        .filter(
            (F.col("cell_count") != len(PURCHASE_COLUMNS))
            | (F.col("bad_columns") != "")
        )
    )


def audit_headers(lines: DataFrame) -> DataFrame:
    """Classify each file's header as ``ok``, ``reordered`` or ``missing``, and count the file's data lines.

    The reader maps columns by position and always skips the first line, so a reordered header swaps
    values and a missing header loses a row. The comparison ignores ASCII case.
    """
    header = ascii_lower(F.col("header_text"))
    actual = F.array(*PURCHASE_COLUMNS)
    expected = F.lit(list(PURCHASE_COLUMNS))
    header_state = (
        F.when(cell_count(header) != len(PURCHASE_COLUMNS), "missing")
        .when(actual == expected, "ok")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .otherwise("missing")
    )
    file_summaries = lines.groupBy("file_name").agg(
        F.min_by("line_text", F.when(_has_content(), F.col("line_no"))).alias(
            "header_text"
        ),
        F.greatest(count_where(_has_content()) - 1, F.lit(0)).alias("data_lines"),
    )
    parsed_headers = with_cells(file_summaries.withColumn("line_text", header))
    return parsed_headers.select(
        "file_name", "header_text", header_state.alias("header_state"), "data_lines"
    )
