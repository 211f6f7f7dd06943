"""Live tables that deduplicate to one record per key.

Which record is kept depends only on the records themselves, so the result is unaffected by
out-of-order or duplicate delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import vehicles, weather
from linepulse.functions.geo import clean_coordinates
from linepulse.functions.times import epoch_to_utc_date
from linepulse.operators.records import first_per_key
from linepulse.schemas import VEHICLE_TOPIC, WEATHER_TOPIC
from linepulse.sources.topics import StoredTopics
from linepulse.storage.folders import TableTransaction
from linepulse.storage.merging import merge
from linepulse.streaming.running import LiveTable


class LatestVehicleStates(LiveTable):
    """The latest position per vehicle. A late-arriving older report never replaces a newer one.

    Nearly every vehicle reports in every batch, so the table is unpartitioned: it has one row per
    vehicle and is fully rewritten on each batch.
    """

    topics = (VEHICLE_TOPIC,)
    columns = ("route_id", "direction", "latitude", "longitude", "speed", "lateness")

    def prepare(self, records: DataFrame) -> DataFrame:
        return vehicles.parse_valid_reports(records, *self.columns).withColumns(
            clean_coordinates()
        )

    def apply(self, txn: TableTransaction, batch: DataFrame) -> None:
        merge(txn, self.results, self._newest(batch), self._newest)

    def read(self) -> DataFrame:
        return self.results.read().select(*vehicles.POSITION_KEY, *self.columns)

    @staticmethod
    def _newest(reports: DataFrame) -> DataFrame:
        with_sort_key = reports.withColumn("age", -F.col("timestamp_int"))
        return first_per_key(
            with_sort_key, vehicles.VEHICLE_KEY, ("age", "record")
        ).drop("age")


class WeatherObservations(LiveTable):
    """Each site's readings, deduplicated to the first published version; revisions are ignored."""

    topics = (WEATHER_TOPIC,)
    partition_by = ("event_day",)
    columns = (
        "city_name",
        "weather_main",
        "temperature",
        "humidity",
        "wind_speed",
        "visibility",
    )

    def prepare(self, records: DataFrame) -> DataFrame:
        readings = weather.readings(records, *self.columns)
        return readings.withColumn("event_day", epoch_to_utc_date("observed_at"))

    def apply(self, txn: TableTransaction, batch: DataFrame) -> None:
        merge(txn, self.results, self._first(batch), self._first)

    def read(self) -> DataFrame:
        first_seen = F.col("record.msg_time").alias("first_seen")
        return self.results.read().select(
            *weather.OBSERVATION_KEY, *self.columns, first_seen
        )

    @staticmethod
    def _first(readings: DataFrame) -> DataFrame:
        return first_per_key(readings, weather.OBSERVATION_KEY)


@query
def vehicle_latest_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each vehicle's last known state into a live table."""
    return LatestVehicleStates(spark, output).catch_up(StoredTopics(data_dir))


@query
def weather_observations_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge weather readings into a live table, deduplicating republished readings."""
    return WeatherObservations(spark, output).catch_up(StoredTopics(data_dir))
