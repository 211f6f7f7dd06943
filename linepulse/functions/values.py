"""Null normalization for the feeds' sentinel values, and small column expression helpers."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last second of 2099. Later values are invalid, usually milliseconds sent as seconds.
MAX_EPOCH_SECONDS = 4_102_444_799


def column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def non_empty(text: Column | str) -> Column:
    """Replace empty strings, which publishers send for unset text, with null."""
    text = column(text)
    return F.when(text != "", text)


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    number = column(number)
    return F.when(F.abs(number) < float("inf"), number)


def valid_epoch(seconds: Column | str) -> Column:
    """Replace out-of-range epoch seconds with null, including the 0 publishers send for unset."""
    seconds = column(seconds)
    return F.when(seconds.between(1, MAX_EPOCH_SECONDS), seconds)


def array_size_or_zero(items: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(items), F.lit(0))


def byte_size_or_zero(value: Column | str) -> Column:
    """Return the length of a binary value in bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length(value), F.lit(0))


def all_not_null(*values: Column | str) -> Column:
    """Check that all values are non-null.

    Unlike `dropna`, this filter lets Catalyst infer not-null constraints on the columns. It then
    adds no null checks to individual branches of a plan, so the branches can reuse a shuffle.
    """
    return reduce(and_, (column(value).isNotNull() for value in values))


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def share(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows in a group that meet the condition."""
    return F.count_if(condition) / F.count("*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def once(value: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Catalyst inlines a projected expression into every filter it pushes below the projection. It
    never pushes a filter below the generator that produces its input, so `explode` is a barrier.
    """
    return F.explode(F.array(value))
