"""Native column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

from geostrata.functions.binding import let

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count() -> Column:
    """Return the number of words in the ``text`` column, or 0 for null."""
    return size(split_words(text_or_empty())).cast("long")


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine``.

    Each pass doubles the stride, so the cost is O(n log n); repeated appends would be O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def run_passes(array: Column) -> Column:
        last_level = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_level), array, scan_step)

    return let(values, run_passes)
