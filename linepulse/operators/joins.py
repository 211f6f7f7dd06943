"""Broadcast, skew and interval join helpers that keep join cost proportional to output size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from linepulse.functions.times import time_bucket
from linepulse.functions.values import byte_size_or_zero
from linepulse.storage.scratch import materialize_with_aggregate

BROADCAST_BYTES = 32 * 2**20


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the DataFrame's size in bytes.

    Variable-length fields are measured, because strings from a feed can be arbitrarily long.
    """

    def field_size_bytes(field: StructField) -> Column:
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        return byte_size_or_zero(F.to_json(field.name) if is_nested else field.name)

    var_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    field_sizes = (
        field_size_bytes(field)
        for field in rows.schema
        if isinstance(field.dataType, var_length_types)
    )
    fixed_bytes = F.lit(8 * (len(rows.columns) + 1))
    return F.coalesce(F.sum(sum(field_sizes, fixed_bytes)), F.lit(0))


def broadcast_if_small(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise return it unchanged.

    Runs a job to estimate the size unless the caller passes `size` from `estimate_size_bytes`.
    """
    size = rows.agg(estimate_size_bytes(rows)).first()[0] if size is None else size
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows


def measured(rows: DataFrame) -> DataFrame:
    """Materialize and size an expensive DataFrame in one pass, adding a broadcast hint if small."""
    return broadcast_if_small(
        *materialize_with_aggregate(rows, estimate_size_bytes(rows))
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregated DataFrame for a join with data that may have a skewed key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. An aggregate on the join key would skip that shuffle, so the hint forces one.
    """
    return aggregated_df.hint("rebalance")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    how: str = "inner",
    bucket: int = 600,
) -> DataFrame:
    """Join points to intervals on `keys` where `time` is between `since` and `until`, inclusive.

    Each interval is exploded into the time buckets it overlaps, each `bucket` seconds wide. This
    turns the range join into an equi-join: a point is compared only with intervals in its bucket,
    and a skewed key is spread over as many tasks as it has buckets.
    """
    buckets = F.sequence(time_bucket("since", bucket), time_bucket("until", bucket))
    key_aliases = {key: f"_interval_{key}" for key in keys}
    bucketed_intervals = (
        intervals.filter(F.col("since") <= F.col("until"))
        .withColumn("_span", F.explode(buckets))
        .withColumnsRenamed(key_aliases)
    )
    join_condition = [
        *(F.col(key) == F.col(alias) for key, alias in key_aliases.items()),
        time_bucket(time, bucket) == F.col("_span"),
        F.col(time).between(F.col("since"), F.col("until")),
    ]
    return points.join(bucketed_intervals, join_condition, how).drop(
        "since", "until", "_span", *key_aliases.values()
    )
