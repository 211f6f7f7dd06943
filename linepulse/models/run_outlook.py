"""Predict, early in a run, the probability of a late finish and of an incident."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import alerts, vehicles
from linepulse.feeds.registers import with_transport_mode
from linepulse.feeds.vehicles import LATE_THRESHOLD_SECONDS, RUN_KEY, SERVICE_KEY
from linepulse.functions.times import HOUR
from linepulse.models import features
from linepulse.models.classification import classify_runs
from linepulse.models.evaluation import DEFAULT_CUTOFF
from linepulse.operators.joins import prepare_for_skew_join
from linepulse.operators.records import last_per_key
from linepulse.operators.sequences import compute_overlap_deltas, with_overlap_count
from linepulse.operators.spatial import COORDINATE_COLUMNS
from linepulse.plans.tables.clean_positions import load_positions
from linepulse.plans.weather.conditions import with_weather
from linepulse.sources.tables import read_frames, read_table
from linepulse.storage.scratch import materialize, resolve_output_folder

# Score a run this many seconds after it starts. Skip runs too short for that to count as early.
PREDICTION_OFFSET_SECONDS = 180
MIN_RUN_SECONDS = 600


def _context_features() -> dict[str, Column]:
    return {
        **features.calendar_features("timestamp_int"),
        **features.weather_features(),
        **features.mode_features(),
    }


def _enrich_runs(
    runs: DataFrame, weather_frames: DataFrame, routes: DataFrame
) -> DataFrame:
    runs_with_weather = with_weather(
        materialize(runs), weather_frames, *features.WEATHER_COLUMNS
    )
    return with_transport_mode(runs_with_weather, routes)


def predict_late_finish(
    positions: DataFrame,
    weather_frames: DataFrame,
    routes: DataFrame,
    cut: datetime,
    output: str,
) -> DataFrame:
    """Predict the late-finish probability three minutes into each run from the cutoff onwards."""
    valid_df = (
        vehicles.filter_run_positions(positions)
        .dropna(subset="lateness")
        .drop("record")
    )
    runs = vehicles.runs(
        valid_df,
        first_lateness=vehicles.first_lateness(),
        finished_late=vehicles.last_lateness() > LATE_THRESHOLD_SECONDS,
    ).filter(F.col("last_time") - F.col("first_time") >= MIN_RUN_SECONDS)
    early_positions = valid_df.join(prepare_for_skew_join(runs), list(RUN_KEY)).filter(
        F.col("timestamp_int") <= F.col("first_time") + PREDICTION_OFFSET_SECONDS
    )
    feature_cols = {
        "lost_so_far": features.scale_feature(
            F.col("lateness") - F.col("first_lateness"), 30
        ),
        **features.motion_features(),
        **_context_features(),
    }
    enriched_df = _enrich_runs(
        last_per_key(early_positions, RUN_KEY, ["timestamp_int"]),
        weather_frames,
        routes,
    )
    features_df = enriched_df.withColumns(feature_cols)
    predictions = classify_runs(
        features_df, list(feature_cols), "finished_late", 1.0, cut, output
    )
    return predictions.withColumnRenamed("chance", "probability")


@query
def late_run_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict, three minutes into a run, whether it will finish late."""
    return predict_late_finish(
        load_positions(
            spark, data_dir, *SERVICE_KEY, *COORDINATE_COLUMNS, *features.MOTION_COLUMNS
        ),
        read_frames(spark, data_dir, "weather_frames"),
        read_table(spark, data_dir, "transit_routes"),
        cut,
        resolve_output_folder(spark, output),
    )


def with_incidents(runs: DataFrame, alert_frames: DataFrame) -> DataFrame:
    """Add the `had_incident` flag and `recent_incidents` count to each run.

    They cover alert periods on the route that started during the run and in the hour before it,
    respectively. Both are differences of the route's cumulative count of period starts.
    """
    alert_starts = (
        alerts.get_latest_alerts(alert_frames)
        .select(
            F.explode(alerts.distinct_entity_ids("route_id")).alias("route_id"),
            "periods",
        )
        .select(
            "route_id",
            F.explode("periods.start").alias("start"),
            F.lit(None).alias("end"),
        )
    )
    lookup_times = {
        "hour_before": F.col("first_time") - HOUR,
        "departure": F.col("first_time"),
        "arrival": F.col("last_time"),
    }
    lookups_df = runs.withColumns(lookup_times).unpivot(
        runs.columns, list(lookup_times), "moment", "time"
    )
    counts_df = with_overlap_count(
        lookups_df,
        compute_overlap_deltas(alert_starts, ["route_id"]),
        ["route_id"],
        "time",
    )
    start_counts = {
        name: F.max(F.when(F.col("moment") == name, F.col("depth")))
        for name in lookup_times
    }
    return counts_df.groupBy(*runs.columns).agg(
        (start_counts["arrival"] > start_counts["departure"]).alias("had_incident"),
        (start_counts["departure"] - start_counts["hour_before"]).alias(
            "recent_incidents"
        ),
    )


def predict_incident_risk(
    positions: DataFrame,
    alert_frames: DataFrame,
    weather_frames: DataFrame,
    routes: DataFrame,
    cut: datetime,
    output: str,
) -> DataFrame:
    """Predict the incident risk as of departure for each run from the cutoff onwards."""
    # Numeric aggregates keep one buffer per run; selecting a whole row would sort all positions.
    origin_aggs = {name: F.min_by(name, "timestamp_int") for name in COORDINATE_COLUMNS}
    departures = vehicles.runs(positions, **origin_aggs).withColumn(
        "timestamp_int", F.col("first_time")
    )
    feature_cols = {
        "troubled": features.indicator(F.col("recent_incidents") > 0),
        **_context_features(),
    }
    enriched_df = _enrich_runs(
        with_incidents(departures, alert_frames), weather_frames, routes
    )
    features_df = enriched_df.withColumns(feature_cols)
    # Incidents are rare and affect several runs at once, so use stronger regularization.
    predictions = classify_runs(
        features_df, list(feature_cols), "had_incident", 5.0, cut, output
    )
    return predictions.withColumnRenamed("chance", "risk")


@query
def incident_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict at departure the risk of an accident or other announced disruption during a run."""
    return predict_incident_risk(
        load_positions(spark, data_dir, *SERVICE_KEY, *COORDINATE_COLUMNS),
        read_frames(spark, data_dir, "alert_frames"),
        read_frames(spark, data_dir, "weather_frames"),
        read_table(spark, data_dir, "transit_routes"),
        cut,
        resolve_output_folder(spark, output),
    )
