"""Vehicle position metrics aggregated over event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds.registers import with_transport_mode
from linepulse.feeds.vehicles import LATE_THRESHOLD_SECONDS, VEHICLE_KEY
from linepulse.functions.times import timestamp_to_utc_date
from linepulse.plans.fleet.size import SKETCH_BITS
from linepulse.sources.tables import read_table
from linepulse.sources.topics import StoredTopics
from linepulse.storage.merging import BatchBounds
from linepulse.streaming.monitors.summary import (
    IncrementalSummary,
    mean,
    conditional_count_metric,
)


class WindowSummary(IncrementalSummary):
    """An aggregate over epoch-aligned windows of `length` seconds, every `slide` seconds."""

    partition_by = ("window_day",)
    length: int
    slide: int

    def in_windows(self, positions: DataFrame) -> DataFrame:
        event_time = F.timestamp_seconds("timestamp_int")
        window = F.window(event_time, f"{self.length} seconds", f"{self.slide} seconds")
        windowed = positions.withColumn("window_start", window["start"])
        return windowed.withColumn("window_day", timestamp_to_utc_date("window_start"))

    def logged_around(self, assigned: DataFrame) -> DataFrame:
        bounds = BatchBounds(assigned, "timestamp_int")
        margins = {"back": self.length, "ahead": self.length}
        positions = self.log.table.read(event_day=bounds.days(**margins))
        return positions.filter(bounds.covers(during=["timestamp_int"], **margins))


class RouteLateness(WindowSummary):
    """Lateness per route over 15-minute windows that slide every five minutes."""

    columns = ("route_id", "lateness")
    group = ("route_id", "window_start")
    length = 900
    slide = 300

    def assign(self, positions: DataFrame) -> DataFrame:
        return self.in_windows(positions.dropna(subset=self.columns))

    def figures(self) -> dict:
        return {
            "positions": conditional_count_metric("positions", F.lit(True)),
            "mean_lateness": mean("mean_lateness", F.col("lateness")),
            "max_lateness": (F.max("lateness"), F.max("max_lateness")),
            "late_share": mean(
                "late_share", F.col("lateness") > LATE_THRESHOLD_SECONDS
            ),
        }


class ActiveFleet(WindowSummary):
    """Distinct vehicles per transport mode and 15-minute window, estimated with HyperLogLog."""

    columns = ("route_id",)
    group = ("transport_mode", "window_start")
    length = slide = 900

    def __init__(
        self, spark: SparkSession, routes: DataFrame, output: str | None = None
    ):
        super().__init__(spark, output)
        self.routes = routes

    def assign(self, positions: DataFrame) -> DataFrame:
        return self.in_windows(with_transport_mode(positions, self.routes))

    def figures(self) -> dict:
        sketches = F.hll_sketch_agg(
            F.xxhash64(*VEHICLE_KEY), SKETCH_BITS
        ), F.hll_union_agg("sketch")
        return {
            "positions": conditional_count_metric("positions", F.lit(True)),
            "vehicles": tuple(map(F.hll_sketch_estimate, sketches)),
            "sketch": sketches,
        }

    def read(self) -> DataFrame:
        return super().read().drop("sketch")


@query
def route_lateness_sliding_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each route's lateness over 15-minute windows that slide every five minutes."""
    return RouteLateness(spark, output).catch_up(StoredTopics(data_dir))


@query
def active_fleet_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the number of active vehicles per transport mode in 15-minute tumbling windows."""
    routes = read_table(spark, data_dir, "transit_routes")
    return ActiveFleet(spark, routes, output).catch_up(StoredTopics(data_dir))
