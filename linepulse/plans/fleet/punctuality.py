"""Punctuality metrics by network level, hour of the week, route and day."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import vehicles
from linepulse.feeds.registers import with_transport_mode
from linepulse.feeds.vehicles import (
    EARLY_THRESHOLD_SECONDS,
    LATE_THRESHOLD_SECONDS,
    SERVICE_KEY,
)
from linepulse.functions.times import epoch_to_local_ntz
from linepulse.operators.percentiles import Distribution
from linepulse.plans.tables.clean_positions import load_positions
from linepulse.sources.tables import read_frames, read_table
from linepulse.storage.merging import collect_partition_values
from linepulse.streaming.monitors.summary import (
    IncrementalSummary,
    mean,
    conditional_count_metric,
)

# Rollup levels, and the grouping column that each level below "network" adds.
ROLLUP_LEVELS = ("network", "mode", "operator", "route")
LEVEL_COLUMNS = ("transport_mode", "operator", "route_id")

# The rank error of an approximate percentile is at most 1 / accuracy of a route's positions.
PERCENTILE_ACCURACY = 2000

SECOND_LOAD_START = datetime(2024, 4, 1, tzinfo=timezone.utc)


def _is_on_time() -> Column:
    return F.col("lateness").between(EARLY_THRESHOLD_SECONDS, LATE_THRESHOLD_SECONDS)


def end_of_run_punctuality(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate each run's final lateness at every rollup level; rolled-up columns hold 'ALL'."""

    def build_grouping_key(depth: int) -> Column:
        values = (
            (F.col(name).cast("string") if i < depth else F.lit("ALL")).alias(name)
            for i, name in enumerate(LEVEL_COLUMNS)
        )
        return F.struct(F.lit(ROLLUP_LEVELS[depth]).alias("level_name"), *values)

    with_lateness = positions.dropna(subset="lateness")
    runs = with_transport_mode(
        vehicles.runs(with_lateness, lateness=vehicles.last_lateness()), routes
    )
    runs_by_level = runs.select(
        F.inline(F.array(*map(build_grouping_key, range(len(ROLLUP_LEVELS))))),
        "lateness",
    )
    lateness_dist = Distribution(
        runs_by_level, ["level_name", *LEVEL_COLUMNS], "lateness"
    )
    return lateness_dist.summarize(
        runs=lateness_dist.count(),
        on_time=lateness_dist.count(_is_on_time()),
        on_time_share=lateness_dist.count(_is_on_time()) / lateness_dist.count(),
        mean_lateness=lateness_dist.mean(),
        p90_lateness=lateness_dist.percentile(90),
    )


@query
def punctuality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-run punctuality at the network, mode, operator and route levels."""
    positions = load_positions(spark, data_dir, *SERVICE_KEY, "lateness")
    return end_of_run_punctuality(
        positions, read_table(spark, data_dir, "transit_routes")
    )


def lateness_by_hour_of_week(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate lateness by transport mode, local weekday (1 is Monday) and local hour."""
    with_local_time = (
        with_transport_mode(positions.dropna(subset="lateness"), routes)
        .withColumn("clock", epoch_to_local_ntz("timestamp_int"))
        .withColumns({"weekday": F.weekday("clock") + 1, "local_hour": F.hour("clock")})
    )
    lateness_dist = Distribution(
        with_local_time, ["transport_mode", "weekday", "local_hour"], "lateness"
    )
    return lateness_dist.summarize(
        positions=lateness_dist.count(),
        mean_lateness=lateness_dist.mean(),
        stddev_lateness=lateness_dist.stddev(),
        p90_lateness=lateness_dist.percentile(90),
    )


@query
def lateness_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lateness by transport mode and local hour of the week."""
    positions = load_positions(spark, data_dir, "route_id", "lateness")
    return lateness_by_hour_of_week(
        positions, read_table(spark, data_dir, "transit_routes")
    )


def route_lateness_percentiles(positions: DataFrame) -> DataFrame:
    """Compute each route's exact min and max lateness, and percentiles from a fixed-size sketch."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "lateness", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        positions.dropna(subset=["route_id", "lateness"])
        .groupBy("route_id")
        .agg(
            F.count("*").alias("positions"),
            F.min("lateness").alias("min_lateness"),
            F.max("lateness").alias("max_lateness"),
            *(estimates[i].alias(f"p{p}_lateness") for i, p in enumerate(percentiles)),
        )
    )


@query
def lateness_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's lateness percentiles over the full history."""
    return route_lateness_percentiles(
        load_positions(spark, data_dir, "route_id", "lateness")
    )


class RoutePunctuality(IncrementalSummary):
    """Daily early, on-time and late counts per route. Late-arriving data updates its event day."""

    columns = ("route_id", "lateness")
    group = ("route_id", "event_day")
    partition_by = ("event_day",)

    def assign(self, positions: DataFrame) -> DataFrame:
        return positions.dropna(subset=self.columns)

    def figures(self) -> dict:
        lateness = F.col("lateness")
        return {
            "positions": conditional_count_metric("positions", F.lit(True)),
            "early": conditional_count_metric(
                "early", lateness < EARLY_THRESHOLD_SECONDS
            ),
            "on_time": conditional_count_metric("on_time", _is_on_time()),
            "late": conditional_count_metric("late", lateness > LATE_THRESHOLD_SECONDS),
            "on_time_share": mean("on_time_share", _is_on_time()),
            "mean_lateness": mean("mean_lateness", lateness),
        }

    def logged_around(self, assigned: DataFrame) -> DataFrame:
        return self.log.table.read(**collect_partition_values(assigned, self.log.table))

    def read(self) -> DataFrame:
        return self.results.read()


@query
def route_punctuality_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Load daily route punctuality in two increments: records before `cut`, then the rest."""
    frames = read_frames(spark, data_dir, "vehicle_frames")
    table = RoutePunctuality(spark, output)
    for batch_filter in (F.col("msg_time") < cut, F.col("msg_time") >= cut):
        table.load(table.prepare(frames.filter(batch_filter)))
    return table.read()
