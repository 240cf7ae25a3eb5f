"""Find text spans by regex and replace them, using only built-in Spark functions.

A span is a struct with zero-based code point offsets ``start`` (inclusive) and ``end`` (exclusive).
Runtime is near-linear in the length of the text, regardless of the number of spans.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    size,
    split,
    struct,
    substring,
    when,
    zip_with,
)

from tunemart.llm.columns import let, prefix_scan

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans, with the matched text in ``value``.

    The pattern must not match the empty string.
    """

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        spans = zip_with(
            prefix_scan(lengths, lambda acc, x: acc + x),
            values,
            lambda end, value: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), to_spans)


def running_max_end(spans: Column) -> Column:
    """Return the running maximum of ``end``, with a leading 0, for spans sorted by start."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``.

    Spans must be sorted by start. A span fully covered by earlier spans is skipped.
    """

    def rebuild_text(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), part), "UTF-32")

        def build_segment(prev_end: Column, span: Column) -> Column:
            text_length = shiftright(length(utf32_bytes), 2)
            gap = slice_text(prev_end, coalesce(span["start"], text_length))
            return concat_ws("", gap, when(span["end"] > prev_end, span["replacement"]))

        return array_join(zip_with(running_max_end(spans), spans, build_segment), "")

    # UTF-32 is fixed-width, so code points can be indexed without scanning the preceding text.
    return when(size(spans) > 0, let(encode(text, "UTF-32"), rebuild_text)).otherwise(
        text
    )
