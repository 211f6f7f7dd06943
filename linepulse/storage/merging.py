"""Incremental merge strategies that scan only the part of a table that a batch can affect."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from linepulse.functions.times import HOUR, time_bucket
from linepulse.operators.joins import broadcast_if_small, estimate_size_bytes
from linepulse.operators.records import first_per_key, last_per_key
from linepulse.storage.folders import ParquetTable, TableTransaction
from linepulse.storage.scratch import cached

# Maximum number of OR clauses in a scan filter; adjacent hours share a bounding box if needed.
_NUM_BOUNDING_BOXES = 24


class BatchBounds:
    """Hourly statistics of a batch, bucketed by the epoch-seconds column `time`. Falsy if empty.

    A single aggregation collects the min and max of each of `range_columns`, the distinct values of
    each `listed` partition column, and the `size` in bytes. These statistics only prune scans and
    never affect results.
    """

    def __init__(
        self,
        rows: DataFrame,
        time: str,
        range_columns: Sequence[str] = (),
        listed: Sequence[str] = (),
    ):
        ranges = (
            F.array(F.min(name), F.max(name)).alias(name)
            for name in (time, *range_columns)
        )
        values = (F.collect_set(F.struct(name)).alias(name) for name in listed)
        by_hour = rows.groupBy(time_bucket(time, HOUR))
        self._hours = sorted(
            by_hour.agg(
                estimate_size_bytes(rows).alias("size"), *ranges, *values
            ).collect()
        )
        self._time = time
        self.size = sum(hour.size for hour in self._hours)

    def __bool__(self) -> bool:
        return bool(self._hours)

    def values(self, name: str) -> set:
        return {value for hour in self._hours for (value,) in hour[name]}

    def days(self, back: int = 0, ahead: int = 0) -> set[date]:
        """Return the dates from `back` seconds before to `ahead` seconds after any batch time."""
        time_ranges = (
            (hour[self._time][0] - back, hour[self._time][1] + ahead)
            for hour in self._hours
        )
        return {
            date(1970, 1, 1) + timedelta(seconds=second)
            for bounds in time_ranges
            for second in bounds
        }

    def covers(
        self, *names: str, during: Sequence[str] = (), back: int = 0, ahead: int = 0
    ) -> Column:
        """Build a Parquet pushdown filter that limits the named columns to the batch's ranges.

        `during` names a time column, or the start and end columns of an interval, that must overlap
        the batch's time ranges, extended by `back` and `ahead` as in `days`.
        """

        def build_box_filter(hours: list[Row]) -> Column:
            def get_range(name: str) -> tuple:
                bounds = [
                    bound for hour in hours for bound in hour[name] if bound is not None
                ]
                return min(bounds, default=None), max(bounds, default=None)

            conditions = [F.col(name).between(*get_range(name)) for name in names]
            if during:
                min_time, max_time = get_range(self._time)
                conditions += [
                    F.col(during[0]) <= max_time + ahead,
                    F.col(during[-1]) >= min_time - back,
                ]
            return reduce(and_, conditions)

        step = len(self._hours) // _NUM_BOUNDING_BOXES + 1
        box_filters = (
            build_box_filter(self._hours[i : i + step])
            for i in range(0, len(self._hours), step)
        )
        return reduce(or_, box_filters, F.lit(False))


def collect_partition_values(rows: DataFrame, table: ParquetTable) -> dict[str, set]:
    """Return the distinct values in `rows` for each of the table's partition columns."""
    partitions = (
        rows.select(*table.partition_by).distinct().collect()
        if table.partition_by
        else []
    )
    return {name: {row[name] for row in partitions} for name in table.partition_by}


def merge(
    txn: TableTransaction,
    table: ParquetTable,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert rows that are unique by key. `combine` reduces a key's old and new rows to one."""
    if not table.exists():
        txn.replace(table, rows)
        return
    with cached(rows):
        txn.replace(
            table,
            combine(
                rows.unionByName(table.read(**collect_partition_values(rows, table)))
            ),
        )


def replace_groups(
    txn: TableTransaction,
    table: ParquetTable,
    stale_keys: DataFrame,
    rows: DataFrame,
    **partitions: Collection,
) -> None:
    """Delete the stored rows that match `stale_keys` in the given partitions, and insert `rows`."""
    if table.exists():
        rows = rows.unionByName(
            table.read(**partitions).join(stale_keys, stale_keys.columns, "anti")
        )
    txn.replace(table, rows, **partitions)


class FirstRecordLog:
    """An append-only table that keeps the earliest record per key, regardless of arrival order.

    Later duplicates are dropped. If an earlier duplicate arrives, it is appended together with a
    retraction: a copy of the superseded row flagged as `withdrawn`. Readers can therefore filter on
    any column, even one in which duplicates differ, and then call `settle` to keep only the
    earliest records.

    The key is the table's sort columns. The last of them is the event time, whose `event_day` is a
    partition column.
    """

    def __init__(self, table: ParquetTable):
        self.table = table
        self.keys = list(table.sort_by)

    def absorb(
        self,
        txn: TableTransaction,
        records: DataFrame,
        enrich: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Append records to the log and return the added rows. Redelivered records add no rows.

        `enrich` can add columns to those rows before they are written.
        """
        deduplicated = first_per_key(records, self.keys).withColumn(
            "withdrawn", F.lit(False)
        )
        if not self.table.exists():
            return txn.append(self.table, enrich(deduplicated))
        with cached(deduplicated):
            return txn.append(self.table, enrich(self._news(deduplicated)))

    def settle(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        """Drop retracted log rows. `extra_keys` distinguish rows derived from the same record."""
        latest = last_per_key(
            rows, list({*self.keys, "record", *extra_keys}), ["withdrawn"]
        )
        return latest.filter(~F.col("withdrawn"))

    def _news(self, incoming: DataFrame) -> DataFrame:
        *entity_keys, time_column = self.keys
        bounds = BatchBounds(incoming, time_column, entity_keys)
        candidates = self.table.read(event_day=bounds.days()).filter(
            bounds.covers(*self.keys)
        )
        existing = candidates.join(
            broadcast_if_small(incoming.select(*self.keys), bounds.size),
            self.keys,
            "semi",
        )
        row_struct = F.struct(*incoming.columns)
        old = F.col("old")
        new = F.col("new")
        return (
            incoming.select(*self.keys, row_struct.alias("new"))
            .unionByName(
                existing.select(*self.keys, row_struct.alias("old")),
                allowMissingColumns=True,
            )
            .groupBy(*self.keys)
            .agg(
                *(
                    F.min_by(side, f"{side}.record").alias(side)
                    for side in ("old", "new")
                )
            )
            .filter(old.isNull() | (new["record"] < old["record"]))
            .select(
                F.inline(
                    F.array_compact(
                        F.array(new, old.withField("withdrawn", F.lit(True)))
                    )
                )
            )
        )
