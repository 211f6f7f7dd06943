"""Live tables that count source records per row and so must process each record exactly once."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import alerts, trips
from linepulse.functions.times import service_day, timestamp_to_utc_date
from linepulse.operators.records import last_per_key
from linepulse.schemas import ALERT_TOPIC, TRIP_TOPIC
from linepulse.sources.topics import StoredTopics
from linepulse.storage.folders import TableTransaction
from linepulse.storage.merging import BatchBounds, merge
from linepulse.storage.scratch import cached
from linepulse.streaming.running import LiveTable

_RECORD_ID_COLUMNS = ["msg_partition", "msg_offset"]


class CountingTable(LiveTable):
    """A live table that tracks processed records in a ledger partitioned by publish date."""

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.ledger = self.table("ledger", "record_day", sort_by=["published_at"])

    @abstractmethod
    def rows_of(self, records: DataFrame) -> DataFrame:
        """Map each record to result rows independently, before any aggregation."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key."""

    def prepare(self, records: DataFrame) -> DataFrame:
        time_cols = {
            "published_at": F.unix_seconds("msg_time"),
            "record_day": timestamp_to_utc_date("msg_time"),
        }
        return records.select(*_RECORD_ID_COLUMNS, "msg_time", "msg_value").withColumns(
            time_cols
        )

    def apply(self, txn: TableTransaction, batch: DataFrame) -> None:
        with cached(batch.dropDuplicates(_RECORD_ID_COLUMNS)) as records:
            if self.ledger.exists():
                # New records postdate nearly all ledger entries, so the time filter prunes most.
                bounds = BatchBounds(records, "published_at")
                processed = self.ledger.read(record_day=bounds.days()).filter(
                    bounds.covers("published_at")
                )
                records = records.join(processed, _RECORD_ID_COLUMNS, "anti")
            merge(txn, self.results, self.combine(self.rows_of(records)), self.combine)
            txn.append(self.ledger, records.drop("msg_time", "msg_value"))


class StopCalls(CountingTable):
    """The latest prediction, first predicted arrival and prediction count per trip and stop.

    A stop's row is retained even if later snapshots omit the stop.
    """

    topics = (TRIP_TOPIC,)
    partition_by = ("service_day",)

    def rows_of(self, records: DataFrame) -> DataFrame:
        return trips.predictions(records, "route_id").withColumns(
            {"opening": F.struct("record", "arrival_time"), "predictions": F.lit(1)}
        )

    def combine(self, df: DataFrame) -> DataFrame:
        metrics = {"opening": F.min("opening"), "predictions": F.sum("predictions")}
        calls = last_per_key(df.drop("service_day"), trips.CALL_KEY, **metrics)
        return calls.withColumn("service_day", service_day("start_date"))

    def read(self) -> DataFrame:
        return self.results.read().select(
            *trips.CALL_KEY,
            "route_id",
            "arrival_time",
            "departure_time",
            F.col("record.msg_time").alias("updated_at"),
            F.col("opening.arrival_time").alias("first_arrival_time"),
            "predictions",
        )


class AlertCatalog(CountingTable):
    """Each alert's first and last publish time, with its latest active period, routes and stops.

    Alerts have no natural date column, so the table is partitioned by a hash of the text fields.
    """

    topics = (ALERT_TOPIC,)
    partition_by = ("bucket",)
    buckets = 16

    def rows_of(self, records: DataFrame) -> DataFrame:
        def null_if_unbounded(value: Column, field: str) -> Column:
            return F.when(
                F.forall(f"periods.{field}", lambda bound: bound.isNotNull()), value
            )

        return alerts.parse_alert_versions(records).select(
            *(F.coalesce(name, F.lit("")).alias(name) for name in alerts.TEXT_FIELDS),
            "record",
            F.lit(1).alias("records"),
            F.col("record.msg_time").alias("first_seen"),
            F.size("periods").alias("periods"),
            null_if_unbounded(F.array_min("periods.start"), "start").alias(
                "active_from"
            ),
            null_if_unbounded(F.array_max("periods.end"), "end").alias("active_until"),
            alerts.distinct_entity_ids("route_id").alias("route_ids"),
            alerts.distinct_entity_ids("stop_id").alias("stop_ids"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        metrics = {"records": F.sum("records"), "first_seen": F.min("first_seen")}
        catalog = last_per_key(df.drop("bucket"), alerts.TEXT_FIELDS, **metrics)
        return catalog.withColumn(
            "bucket", F.pmod(F.hash(*alerts.TEXT_FIELDS), F.lit(self.buckets))
        )

    def read(self) -> DataFrame:
        return self.results.read().select(
            *alerts.TEXT_FIELDS,
            "records",
            "first_seen",
            F.col("record.msg_time").alias("last_seen"),
            "periods",
            "active_from",
            "active_until",
            "route_ids",
            "stop_ids",
        )


@query
def stop_calls_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert republished trip snapshots into a live table with one row per trip and stop."""
    return StopCalls(spark, output).catch_up(StoredTopics(data_dir))


@query
def alert_catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert distinct alerts into a live catalog, with their lifetime and current scope."""
    return AlertCatalog(spark, output).catch_up(StoredTopics(data_dir))
