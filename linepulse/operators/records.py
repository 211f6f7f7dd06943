"""Deduplicate rows by key, keeping the first or last row.

These use aggregations rather than window functions, so each task reduces its duplicates before the
shuffle and a key with millions of rows does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_order() -> Column:
    """Return the `record` struct, which identifies a topic record and serves as its sort key."""
    return F.struct("msg_time", "msg_partition", "msg_offset").alias("record")


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("record",),
    **extra_aggs: Column,
) -> DataFrame:
    """Return the first row per key by `order_by`, plus `extra_aggs` over all of the key's rows."""
    return _select_row_per_key(F.min, rows, keys, order_by, extra_aggs)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("record",),
    **extra_aggs: Column,
) -> DataFrame:
    """Return the last row per key by `order_by`, plus `extra_aggs` over all of the key's rows."""
    return _select_row_per_key(F.max, rows, keys, order_by, extra_aggs)


def _select_row_per_key(
    agg_fn: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    other_cols = [
        name for name in rows.columns if name not in {*keys, *order_by, *extra_aggs}
    ]
    selected_row = agg_fn(F.struct(*order_by, *other_cols)).alias("_chosen")
    agg_exprs = [agg.alias(name) for name, agg in extra_aggs.items()]
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .select(*keys, "_chosen.*", *extra_aggs)
    )
