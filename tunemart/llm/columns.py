"""Shared column expressions for text and array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    nullif,
    reverse,
    sequence,
    size,
    transform,
    when,
)

from tunemart.functions.columns import ColumnOrName

# Words are delimited by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID_SENTINEL = 2**63 - 1


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null long that sorts null IDs last."""
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))


def id_from_sort_key(sort_key: Column) -> Column:
    """Convert an `id_sort_key` value back to a nullable ``doc_id``."""
    return nullif(sort_key, lit(_NULL_ID_SENTINEL))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a cumulative sum.

    The stride doubles at each step, so the scan takes O(n log n) work. Appending to an array in a
    fold would take O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    return let(values, lambda arr: aggregate(_powers_of_two(size(arr)), arr, scan_step))


def floor_index(sorted_values: Column, value: Column) -> Column:
    """Binary search an ascending array for the index of the last element <= ``value``, or 0."""
    return aggregate(
        reverse(_powers_of_two(size(sorted_values))),
        lit(0),
        lambda i, step: when(get(sorted_values, i + step) <= value, i + step).otherwise(
            i
        ),
    )


def _powers_of_two(limit: Column) -> Column:
    exponents = sequence(lit(0), log2(greatest(limit, lit(1))).cast("int"))
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )
