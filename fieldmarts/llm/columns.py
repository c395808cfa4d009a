"""Column expressions for strings and arrays. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    return F.array_remove(F.split(text, WHITESPACE), "")


def normalised_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. An expression in a lambda is otherwise evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-null values with an associative `combine` function.

    Doubling the stride (Hillis-Steele) takes O(n log n), whereas appending to an array would take O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def get_levels(array: Column) -> Column:
        return indices(F.ceil(F.log2(F.size(array) + 1)).cast("int"))

    return let(values, lambda array: F.aggregate(get_levels(array), array, scan_step))


def running_sum(values: Column) -> Column:
    return prefix_scan(values, lambda a, b: a + b)
