"""Merge byte spans and remove them from texts. A span is a 0-based, half-open range ``[start, stop)``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbwatt.llm.frames import KEY
from kerbwatt.operators.relational import add_columns, window_clause, aggregate_by

# Matches a truncated UTF-8 sequence at either end of a text decoded as one character per byte (ISO-8859-1).
PARTIAL_UTF8_PATTERN = (
    r"^[\x80-\xBF]+|([\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one row per document, with a sorted ``removed`` array."""
    preceding_window = window_clause(
        *KEY, order="start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    flagged_df = add_columns(
        spans_df, opens=f"(max(stop) {preceding_window} >= start) IS NOT TRUE"
    )
    numbered_df = add_columns(
        flagged_df, run=f"count_if(opens) {window_clause(*KEY, order='start, stop')}"
    )
    merged_df = aggregate_by(
        numbered_df, [*KEY, "run"], start="min(start)", stop="max(stop)"
    )
    return aggregate_by(
        merged_df, KEY, removed="sort_array(collect_list(struct(start, stop)))"
    )


def remove_spans(texts_df: DataFrame, merged_spans_df: DataFrame) -> DataFrame:
    """Remove merged spans from keyed documents, adding the ``removed``, ``kept_bytes`` and ``kept_text`` columns.

    If a span boundary splits a character, ``kept_text`` drops the whole character so it remains valid UTF-8.
    """
    joined_df = texts_df.join(merged_spans_df, KEY, "left").selectExpr(
        "* EXCEPT (removed)",
        "coalesce(removed, array()) AS removed",
        "binary(coalesce(text, '')) AS bytes",
    )
    start = "coalesce(get(removed, i - 1).stop, 0)"
    stop = "coalesce(get(removed, i).start, length(bytes))"
    gap_expr = f"decode(substring(bytes, {start} + 1, {stop} - {start}), 'ISO-8859-1')"

    def concat_gaps(expr: str) -> str:
        return f"encode(array_join(transform(sequence(0, size(removed)), i -> {expr}), ''), 'ISO-8859-1')"

    valid_utf8_expr = concat_gaps(
        f"regexp_replace({gap_expr}, r'{PARTIAL_UTF8_PATTERN}', '')"
    )
    return add_columns(
        joined_df,
        kept_bytes=f"if(size(removed) = 0, bytes, {concat_gaps(gap_expr)})",
        kept_text=f"if(size(removed) = 0, text, string({valid_utf8_expr}))",
    )
