"""Attribute each route's lateness to its causes.

A run's final lateness is its departure delay plus the delay accumulated en route. Departure delay
is attributed to the turnaround, up to the lateness of the vehicle's inbound run. En-route delay is
explained by a per-route regression on the time spent in rain or snow, in rush hour, and in
incidents (under a recent alert or at a standstill). Delay that a route accumulates without these
factors is attributed to its timetable. The attribution shows association, not causation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import alerts, vehicles
from linepulse.feeds.registers import with_transport_mode
from linepulse.feeds.vehicles import RUN_KEY, SERVICE_KEY
from linepulse.functions.times import HOUR
from linepulse.models import features, regression
from linepulse.operators.sequences import compute_overlap_deltas, with_overlap_count
from linepulse.operators.spatial import COORDINATE_COLUMNS
from linepulse.plans.fleet.runs import with_turnaround
from linepulse.plans.tables.clean_positions import load_positions
from linepulse.plans.weather.conditions import with_weather
from linepulse.sources.tables import read_frames, read_table
from linepulse.storage.scratch import materialize_as_parquet, materialize
from linepulse.streaming.monitors.run_warnings import standstills

# Maps each cause of en-route delay to the exposure columns that measure it, in minutes.
EXPOSURES_BY_CAUSE = {
    "tight_timetable": ("driving",),
    "weather": ("rain", "snow"),
    "rush_hour": ("rush_hour",),
    "incidents": ("alerted", "stalled"),
}
# An alert counts as an incident for this long; after that it describes a long-term service change.
INCIDENT_SECONDS = HOUR


def _incident_count_deltas(alert_frames_df: DataFrame) -> DataFrame:
    periods_df = (
        alerts.get_latest_alerts(alert_frames_df)
        .select(
            F.explode(alerts.distinct_entity_ids("route_id")).alias("route_id"),
            "periods",
        )
        .select("route_id", F.inline("periods"))
        .withColumn("end", F.least("end", F.col("start") + INCIDENT_SECONDS))
    )
    return compute_overlap_deltas(
        periods_df.filter(F.col("start") < F.col("end")), ["route_id"]
    )


def compute_run_exposures(
    positions_df: DataFrame, alert_frames_df: DataFrame, weather_frames_df: DataFrame
) -> DataFrame:
    """Compute the first, last and inbound lateness and the exposures of runs with lateness data."""
    run_positions_df = vehicles.filter_run_positions(positions_df).drop("record")
    with_weather_df = materialize_as_parquet(
        with_weather(run_positions_df, weather_frames_df, "weather_main").drop(
            *COORDINATE_COLUMNS
        )
    )
    incident_deltas_df = _incident_count_deltas(alert_frames_df)
    enriched_df = with_overlap_count(
        with_weather_df, incident_deltas_df, ["route_id"], "timestamp_int"
    )
    flags = {
        **features.weather_features(),
        **features.calendar_features("timestamp_int"),
        "alerted": features.indicator(F.col("depth") > 0),
    }
    duration_minutes = (F.max("timestamp_int") - F.min("timestamp_int")) / 60
    runs_df = vehicles.runs(
        enriched_df,
        first_lateness=vehicles.first_lateness(),
        last_lateness=vehicles.last_lateness(),
        driving=duration_minutes,
        **{
            name: duration_minutes * F.avg(flags[name])
            for name in ("rain", "snow", "rush_hour", "alerted")
        },
    )
    stalled_seconds = F.sum(F.col("last_time") - F.col("first_time")).alias("stalled")
    return (
        with_turnaround(materialize(runs_df))
        .dropna(subset="last_lateness")
        .join(
            standstills(with_weather_df).groupBy(*RUN_KEY).agg(stalled_seconds),
            list(RUN_KEY),
            "left",
        )
        .withColumn("stalled", F.coalesce("stalled", F.lit(0)) / 60)
    )


def attribute_lateness(runs_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Return one row per route and cause, given the output of `compute_run_exposures`.

    A route's `seconds` sum to its `mean_lateness`, and are negative for a cause that saves time,
    such as a padded timetable. `share` is each cause's fraction of the total positive delay.
    """
    first_lateness = F.col("first_lateness")
    last_lateness = F.col("last_lateness")
    runs_df = materialize(
        runs_df.withColumn("target", (last_lateness - first_lateness).cast("double"))
    )
    feature_names = [name for names in EXPOSURES_BY_CAUSE.values() for name in names]
    inherited_delay = _clip_negative(
        F.least(first_lateness, F.coalesce("inbound", F.lit(0)))
    )
    route_means_df = runs_df.groupBy("route_id").agg(
        F.count("*").alias("runs"),
        F.avg(last_lateness).alias("mean_lateness"),
        F.avg(inherited_delay).alias("inherited"),
        *(F.avg(name).alias(name) for name in feature_names),
    )

    def delay_contribution(exposure: str) -> Column:
        return F.col(exposure) * F.col("weights")[feature_names.index(exposure)]

    delay_by_cause = {
        cause: sum(map(delay_contribution, names))
        for cause, names in EXPOSURES_BY_CAUSE.items()
    }
    delay_by_cause["late_turnaround"] = F.col("inherited")
    delay_by_cause["unexplained"] = F.col("mean_lateness") - sum(
        delay_by_cause.values()
    )
    route_cols = ["route_id", "transport_mode", "runs", "mean_lateness"]
    share = F.coalesce(
        F.try_divide(_clip_negative(F.col("seconds")), "cost"), F.lit(0.0)
    )
    return (
        with_transport_mode(
            route_means_df.join(
                regression.fit_per_route(runs_df, feature_names), "route_id"
            ),
            routes_df,
        )
        .withColumns(delay_by_cause)
        .withColumn(
            "cost", sum(_clip_negative(F.col(cause)) for cause in delay_by_cause)
        )
        .unpivot([*route_cols, "cost"], list(delay_by_cause), "cause", "seconds")
        .select(*route_cols, "cause", "seconds", share.alias("share"))
    )


def _clip_negative(seconds: Column) -> Column:
    return F.greatest(seconds, F.lit(0))


@query
def lateness_cause_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each route's lateness to weather, rush hour, incidents, turnaround and timetable."""
    columns = (
        *SERVICE_KEY,
        *COORDINATE_COLUMNS,
        *features.MOTION_COLUMNS,
        "acceleration",
    )
    runs_df = compute_run_exposures(
        load_positions(spark, data_dir, *columns),
        read_frames(spark, data_dir, "alert_frames"),
        read_frames(spark, data_dir, "weather_frames"),
    )
    return attribute_lateness(runs_df, read_table(spark, data_dir, "transit_routes"))
