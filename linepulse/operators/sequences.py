"""Skew-resistant window operators that process each key's rows in time order.

A window partitioned by key is as slow as its largest key. These operators split each key into time
slices and evaluate windows per slice, so no task receives a whole key. Callers first aggregate to
one row per key (or vehicle) and second, so a slice's duration bounds its size. Only one or two rows
per slice are exchanged to combine the slices. For keys known to be small, `slicing=None` skips this
and keeps each key in a single window partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from linepulse.functions.times import HOUR, time_bucket
from linepulse.functions.values import holds

SLICE_SECONDS = 4 * HOUR

# An aggregate function that can merge its own partial results (e.g. sum, min, max), and its input.
Fold = tuple[Callable[[str], Column], Column]
# Maps a time to a slice ID. Must be monotonically non-decreasing.
TimeSlicer = Callable[[Column], Column]


def clock_slices(time: Column) -> Column:
    return time_bucket(time, SLICE_SECONDS)


def get_slice_count(df: DataFrame) -> int:
    """Return the number of boundaries `make_range_slicer` samples: a few per shuffle partition."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def make_range_slicer(df: DataFrame, time: str, keys: Sequence[str] = ()) -> TimeSlicer:
    """Build a slicer for times that are distinct but arbitrarily dense, such as record numbers.

    As in range partitioning, the boundaries are sampled so that slices have roughly equal row
    counts. They affect only load balancing, not results.

    If `keys` is given, only keys present in the sample are sliced. Any other key fits between two
    sampled rows, just as a slice does, so all its rows get a null slice ID.
    """
    sample_size = get_slice_count(df)
    key_hash = F.xxhash64(F.struct(*keys))
    sample = df.select(time, *keys).orderBy(F.xxhash64(time), time).limit(sample_size)
    bounds_json, sampled_hashes = sample.agg(
        F.to_json(F.collect_list(time)), F.collect_set(key_hash)
    ).first()
    bounds = F.sort_array(
        F.from_json(F.lit(bounds_json), ArrayType(sample.schema[0].dataType))
    )
    strides = F.lit([2**power for power in reversed(range(sample_size.bit_length()))])

    def find_slice_id(value: Column) -> Column:
        def binary_search_step(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return F.when(F.get(bounds, next_index - 1) <= value, next_index).otherwise(
                index
            )

        return F.when(
            key_hash.isin(sampled_hashes),
            F.aggregate(strides, F.lit(0), binary_search_step),
        )

    return find_slice_id


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns with at most `back` seconds of lookback and `ahead` seconds of lookahead.

    `build_columns` receives the window spec, ordered by `time`. Rows near a slice boundary are
    replicated into the adjacent slice. Rows outside the requested range may or may not be visible.
    """
    event_time = F.col(time)
    slice_ids = F.sequence(
        time_bucket(event_time - ahead, SLICE_SECONDS),
        time_bucket(event_time + back, SLICE_SECONDS),
    )
    return (
        df.withColumn("_slice", F.explode(slice_ids))
        .withColumns(build_columns(Window.partitionBy(*keys, "_slice").orderBy(time)))
        .filter(F.col("_slice") == time_bucket(event_time, SLICE_SECONDS))
        .drop("_slice")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    backwards: bool = False,
    slicing: TimeSlicer | None = clock_slices,
    **aggregates: Fold,
) -> DataFrame:
    """Add running aggregates over each key's preceding rows, or following rows if `backwards`.

    The result is null if there are no such rows. To get the previous row's value, use
    `(F.max, F.struct(time, value))`. Each slice is prefixed with a carry-in row that holds the
    aggregate of all preceding slices.
    """

    def aggregate_preceding(
        partition_cols: Sequence[str], order_col: str
    ) -> dict[str, Column]:
        sort_order = F.desc_nulls_first if backwards else F.asc_nulls_first
        window = Window.partitionBy(*partition_cols).orderBy(sort_order(order_col))
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding_window)
            for name, (agg_fn, _) in aggregates.items()
        }

    inputs = {name: value for name, (_, value) in aggregates.items()}
    has_time = F.col(time).isNotNull()
    if slicing is None:
        return (
            df.withColumns(inputs)
            .withColumns(aggregate_preceding(keys, time))
            .filter(has_time)
        )
    sliced = df.withColumns({"_slice": slicing(F.col(time)), **inputs})
    carry_in_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(aggregate_preceding(keys, "_slice"))
    )
    return (
        sliced.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(aggregate_preceding([*keys, "_slice"], time))
        .filter(has_time)
        .drop("_slice")
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    event_cols: Sequence[str],
    same_session: Callable[[Column, Column], Column],
    slicing: TimeSlicer | None = clock_slices,
    **aggregates: Fold,
) -> DataFrame:
    """Group each key's rows into sessions and return one row per session.

    A session is a maximal run of consecutive rows satisfying `same_session(previous, current)`.
    `event_cols` lists the columns passed to that predicate, starting with the time column.

    Each output row has the session's `first` and `last` events, the events immediately `before` and
    `after` it (null if the key has none), its row count `size`, and the requested aggregates.
    """
    event = F.struct(*event_cols)
    null_event = F.when(F.lit(False), event)
    segments = df.select(
        *keys,
        (slicing(F.col(event_cols[0])) if slicing else F.lit(0)).alias("_slice"),
        event.alias("first"),
        event.alias("last"),
        null_event.alias("before"),
        null_event.alias("after"),
        F.lit(1).alias("size"),
        *(value.alias(name) for name, (_, value) in aggregates.items()),
    )

    def merge_segments(segments: DataFrame) -> DataFrame:
        start = F.col("first")[event_cols[0]]
        window = Window.partitionBy(*keys, "_slice").orderBy("_start")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        session_window = Window.partitionBy(*keys, "_slice", "_rows_before")
        previous = F.lag("last").over(window)
        can_merge = F.col("before").isNull() & previous.isNotNull()
        continues_session = can_merge & holds(same_session(previous, F.col("first")))
        boundary_cols = ("first", "before", "last", "after")

        def at_session_start(value: Column) -> Column:
            return F.last(F.when(F.col("_opens"), value), ignorenulls=True).over(
                running_window
            )

        # A session's last segment becomes its output row, so only aggregates need a second sort.
        return (
            segments.withColumn("_start", start)
            .withColumns(
                {
                    "_opens": ~continues_session,
                    "_rows": F.sum("size").over(running_window),
                    "before": F.coalesce("before", previous),
                    "after": F.coalesce("after", F.lead("first").over(window)),
                }
            )
            .withColumns(
                {
                    "_closes": F.lead("_opens", default=True).over(window),
                    "_rows_before": at_session_start(F.col("_rows") - F.col("size")),
                    "first": at_session_start(F.col("first")),
                    "before": at_session_start(F.col("before")),
                }
            )
            .withColumns(
                {name: F.when(F.col("_closes"), F.col(name)) for name in boundary_cols}
            )
            .withColumns(
                {
                    name: agg_fn(name).over(session_window)
                    for name, (agg_fn, _) in aggregates.items()
                }
            )
            .filter("_closes")
            .withColumn("size", F.col("_rows") - F.col("_rows_before"))
            .select(*keys, "_slice", *boundary_cols, "size", *aggregates)
        )

    if slicing is None:
        return merge_segments(segments).drop("_slice")
    # Only a slice's first and last segments can continue in another, so merge them in the null slice.
    is_interior = F.col("before").isNotNull() & F.col("after").isNotNull()
    partial_sessions = merge_segments(segments).withColumn(
        "_slice", F.when(is_interior, F.col("_slice"))
    )
    return merge_segments(partial_sessions).drop("_slice")


def compute_overlap_deltas(
    intervals: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Return the net `change` in the total weight of active intervals per key and second (`at`).

    Intervals are half-open, [`start`, `end`). A null `end` means the interval is open-ended.
    """
    weight = F.lit(weight).cast("bigint")
    endpoints = F.array(
        F.struct(F.col("start").alias("at"), weight.alias("change")),
        F.struct(F.col("end").alias("at"), (-weight).alias("change")),
    )
    return (
        intervals.select(*keys, F.inline(endpoints))
        .filter(F.col("at").isNotNull())
        .groupBy(*keys, "at")
        .agg(F.sum("change").alias("change"))
    )


def accumulate_overlap_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `depth`, the running total of `compute_overlap_deltas`, valid until the next delta."""
    prefix_sums = with_running_aggregates(
        deltas, keys, "at", depth=(F.sum, F.col("change"))
    )
    return prefix_sums.withColumn(
        "depth", F.coalesce("depth", F.lit(0)) + F.col("change")
    )


def with_overlap_count(
    points: DataFrame, deltas: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Add `depth`, the weighted count of the key's intervals that are active at each point.

    Avoids a range join by merging points and deltas into one timeline, in which a delta sorts before
    the points of the same second.
    """
    delta_events = deltas.select(*keys, (F.col("at") * 2).alias("_tick"), "change")
    point_events = points.withColumn("_tick", F.col(time) * 2 + 1)
    timeline = point_events.unionByName(delta_events, allowMissingColumns=True)
    return (
        with_running_aggregates(timeline, keys, "_tick", depth=(F.sum, F.col("change")))
        .filter(F.col("change").isNull())
        .select(*points.columns, F.coalesce("depth", F.lit(0)).alias("depth"))
    )
