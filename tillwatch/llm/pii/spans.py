"""Column functions for possibly overlapping PII spans within a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    concat,
    concat_ws,
    element_at,
    format_string,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tillwatch.functions.arrays import let, scan
from tillwatch.llm.pii.candidates import KINDS


def drop_nested_spans(spans: Column) -> Column:
    """Sort spans by start offset and drop non-strict spans contained in another span."""

    def with_sort_key(span: Column) -> Column:
        return struct(
            span.start, -span.end, ~span.strict, -span.probability, span.alias("span")
        )

    def drop_contained(sorted_spans: Column) -> Column:
        return let(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span.strict | (span.end > max_ends[i])
            ),
        )

    return let(sort_array(transform(spans, with_sort_key))["span"], drop_contained)


def redact(text: Column, spans: Column) -> Column:
    """Replace each text range covered by the sorted ``spans`` with a tag such as ``[EMAIL]``."""

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def tag_with_prefix(span: Column, i: Column) -> Column:
            tag = format_string("[%s]", upper(span.kind))
            return when(
                span.start >= max_ends[i],
                concat(slice_text(max_ends[i], span.start), tag),
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(spans, tag_with_prefix), ""), suffix)

    # Slice a character array, since substring would rescan the text from the start for every span.
    redacted = let(
        split(text, ""),
        lambda chars: let(
            _running_max_end(spans), lambda max_ends: replace_spans(chars, max_ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, in ``KINDS`` order and then by start."""

    def with_sort_key(span: Column) -> Column:
        label = concat_ws(":", span.kind, span.start, span.end).alias("label")
        kind_position = array_position(lit(list(KINDS)), span.kind)
        return struct(kind_position, span.start, span.end, label)

    return array_join(sort_array(transform(spans, with_sort_key))["label"], ",")


def _running_max_end(sorted_spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return scan(array_prepend(sorted_spans["end"], 0), greatest)
