"""Persisted aggregates of all vehicle positions, updated only where a batch changes them.

Reports arrive up to a day late, and a late duplicate can supersede one that is already counted. A
watermark would drop these records. Positions are therefore stored in a log, partitioned by day and
sorted by vehicle and time, in which each batch looks up its own keys. The resulting inserts and
retractions are then applied to the aggregates.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.feeds import vehicles
from linepulse.functions.times import epoch_to_utc_date
from linepulse.schemas import VEHICLE_TOPIC
from linepulse.storage.folders import ParquetTable, TableTransaction
from linepulse.storage.merging import FirstRecordLog, BatchBounds
from linepulse.streaming.running import LiveTable


class PositionSummary(LiveTable):
    """A live table derived from the position log. `columns` lists the required report columns."""

    topics = (VEHICLE_TOPIC,)
    columns: tuple[str, ...]
    log_partition_by: tuple[str, ...] = ("event_day",)

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        log_table = self.table(
            "positions", *self.log_partition_by, sort_by=vehicles.POSITION_KEY
        )
        self.log = FirstRecordLog(log_table)

    @abstractmethod
    def revise(self, txn: TableTransaction, changes: DataFrame) -> None:
        """Apply the log's changes to the result table. They are not yet visible in the log."""

    def prepare(self, records: DataFrame) -> DataFrame:
        reports = vehicles.parse_valid_reports(records, *self.columns)
        return reports.withColumn("event_day", epoch_to_utc_date("timestamp_int"))

    def apply(self, txn: TableTransaction, batch: DataFrame) -> None:
        self.revise(txn, self.log.absorb(txn, batch))


class IncrementalSummary(PositionSummary):
    """An aggregate by `group` that merges the metrics of new positions into the stored metrics.

    Min/max values and sketches do not support retraction. In the rare case that a position is
    retracted, its group is therefore recomputed from the log.
    """

    group: tuple[str, ...]

    @abstractmethod
    def assign(self, positions: DataFrame) -> DataFrame:
        """Return one row per position and matching group, with the group and partition columns."""

    @abstractmethod
    def figures(self) -> dict[str, tuple[Column, Column]]:
        """Map each metric to two expressions: one aggregates positions, one merges aggregates."""

    @abstractmethod
    def logged_around(self, assigned: DataFrame) -> DataFrame:
        """Read a subset of the log that includes all positions in the assigned rows' groups."""

    def revise(self, txn: TableTransaction, changes: DataFrame) -> None:
        self.fold(txn, self.results, changes)

    def fold(
        self, txn: TableTransaction, table: ParquetTable, changes: DataFrame
    ) -> DataFrame:
        """Merge the changes into the table and return all rows of the affected partitions."""
        assigned = self.assign(changes)
        added = self._total(assigned.filter(~F.col("withdrawn")))
        if not table.exists():
            return txn.replace(table, added)
        bounds = BatchBounds(
            assigned, "timestamp_int", listed=(*self.partition_by, "withdrawn")
        )
        partitions = {name: bounds.values(name) for name in self.partition_by}
        stored = table.read(**partitions)
        if True in bounds.values("withdrawn"):
            stored = self._without(stored, assigned.filter("withdrawn"))
        return txn.replace(
            table, self._total(stored.unionByName(added), again=True), **partitions
        )

    def _total(self, df: DataFrame, again: bool = False) -> DataFrame:
        metrics = (
            agg_exprs[again].alias(name) for name, agg_exprs in self.figures().items()
        )
        return df.groupBy(*dict.fromkeys(self.group + self.partition_by)).agg(*metrics)

    def _without(self, stored: DataFrame, retracted: DataFrame) -> DataFrame:
        keys = list(self.group)
        positions = self.assign(self.logged_around(retracted)).join(
            retracted, keys, "semi"
        )
        remaining = self.log.settle(positions.unionByName(retracted), *keys)
        return stored.join(retracted, keys, "anti").unionByName(self._total(remaining))


def conditional_count_metric(name: str, condition: Column) -> tuple[Column, Column]:
    """Return the aggregate and merge expressions that count positions matching `condition`."""
    return F.count_if(condition), F.sum(name)


def mean(name: str, int_col: Column) -> tuple[Column, Column]:
    """Return aggregate and merge expressions to average integers. Rounding recovers exact sums."""
    total = F.round(F.col(name) * F.col("positions"))
    return F.avg(int_col.cast("bigint")), F.sum(total) / F.sum("positions")
