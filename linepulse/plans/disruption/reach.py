"""Determine which routes, stop calls and positions are affected by alerts, and when.

Open-ended alerts accumulate on busy routes, so a join to calls or positions would grow with the
product of both inputs. These jobs use a running count of active alerts instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import alerts, trips
from linepulse.feeds.vehicles import SEVERELY_LATE_THRESHOLD_SECONDS
from linepulse.operators.joins import prepare_for_skew_join
from linepulse.operators.sequences import (
    compute_overlap_deltas,
    accumulate_overlap_deltas,
    sessionize,
    with_overlap_count,
)
from linepulse.plans.tables.clean_positions import load_positions
from linepulse.sources.tables import read_frames
from linepulse.storage.scratch import materialize

_ROUTE_KEYS = ["route_id"]
_SCOPE_KEYS = ["scope_route", "scope_stop"]
# Matches any route or stop in a scope. Safe as a sentinel because cleaned IDs are never empty.
_WILDCARD = ""


def summarize_route_disruption(frames: DataFrame) -> DataFrame:
    """Summarize bounded alert periods per route, merging those that overlap or are adjacent."""
    bounded_periods = F.filter(
        "periods", lambda period: period["start"] < period["end"]
    )
    route_alerts = materialize(
        alerts.get_latest_alerts(frames)
        .withColumn("periods", F.array_distinct(bounded_periods))
        .filter(F.size("periods") > 0)
        .select(
            F.explode(alerts.distinct_entity_ids("route_id")).alias("route_id"),
            "periods",
        )
    )
    deltas = compute_overlap_deltas(
        route_alerts.select("route_id", F.inline("periods")), _ROUTE_KEYS
    )
    disruptions = sessionize(
        accumulate_overlap_deltas(deltas, _ROUTE_KEYS),
        _ROUTE_KEYS,
        ["at", "depth"],
        lambda previous, _: previous["depth"] > 0,
    )
    duration = F.col("last.at") - F.col("first.at")
    totals = disruptions.groupBy("route_id").agg(
        F.count("*").alias("spells"),
        F.sum(duration).alias("disrupted_seconds"),
        F.max(duration).alias("longest_spell"),
        F.min("first.at").alias("first_start"),
        F.max("last.at").alias("last_end"),
    )
    return (
        route_alerts.groupBy("route_id")
        .agg(F.count("*").alias("alerts"))
        .join(totals, "route_id")
    )


@query
def alert_route_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total time each route had an active alert, counting overlaps once."""
    return summarize_route_disruption(read_frames(spark, data_dir, "alert_frames"))


def _scope_struct(route: Column | str, stop: Column | str) -> Column:
    return F.struct(
        *(F.lit(value).alias(name) for value, name in zip((route, stop), _SCOPE_KEYS))
    )


def _alert_scopes() -> Column:
    """Return an alert's route-wide and stop-wide scopes, plus route-stop pairs neither covers."""

    def is_uncovered_pair(entity: Column) -> Column:
        covered_by_route = F.array_contains("whole_routes", entity["route_id"])
        return ~covered_by_route & ~F.array_contains("whole_stops", entity["stop_id"])

    pairs = F.filter("entities", is_uncovered_pair)
    return F.concat(
        F.transform("whole_routes", lambda route: _scope_struct(route, _WILDCARD)),
        F.transform("whole_stops", lambda stop: _scope_struct(_WILDCARD, stop)),
        F.array_distinct(
            F.transform(pairs, lambda p: _scope_struct(p["route_id"], p["stop_id"]))
        ),
    )


def _weighted_scope_changes(alert_frames: DataFrame, calls: DataFrame) -> DataFrame:
    """Return overlap deltas per scope, weighted so that an alert counts once per matching call.

    A call that matches both a route-wide and a stop-wide scope would be counted twice. To correct
    this (inclusion-exclusion), each such route-stop pair that is actually served gets weight -1.
    """

    def standalone_ids(id_field: str, null_field: str) -> Column:
        standalone_entities = F.filter(
            "entities", lambda entity: entity[null_field].isNull()
        )
        return F.array_distinct(F.array_compact(standalone_entities[id_field]))

    scoped_alerts = alerts.get_latest_alerts(alert_frames).withColumns(
        {
            "whole_routes": standalone_ids("route_id", "stop_id"),
            "whole_stops": standalone_ids("stop_id", "route_id"),
            "spans": alerts.merge_active_periods(),
        }
    )
    stops_by_route = calls.groupBy("route_id").agg(
        F.collect_set("stop_id").alias("served_stops")
    )
    scopes = scoped_alerts.select(
        "spans", F.lit(1).alias("weight"), F.inline(_alert_scopes())
    )
    overlap_corrections = (
        scoped_alerts.filter(F.size("whole_stops") > 0)
        .select("spans", "whole_stops", F.explode("whole_routes").alias("route_id"))
        .join(prepare_for_skew_join(stops_by_route), "route_id")
        .withColumn(
            "stop_id", F.explode(F.array_intersect("whole_stops", "served_stops"))
        )
        .select("spans", F.lit(-1), "route_id", "stop_id")
    )
    periods = scopes.union(overlap_corrections).select(
        *_SCOPE_KEYS, "weight", F.inline("spans")
    )
    return compute_overlap_deltas(periods, _SCOPE_KEYS, F.col("weight"))


def find_affected_calls(trip_frames: DataFrame, alert_frames: DataFrame) -> DataFrame:
    """Return the calls that match an active alert at departure, with the number of such alerts."""
    calls = trips.calls(trip_frames, "route_id")
    calls = calls.withColumn("route", F.coalesce("route_id", F.lit(_WILDCARD)))
    departure_keys = ["route", "stop_id", "departure_time"]
    route, stop = F.col("route"), F.col("stop_id")
    call_scopes = (
        _scope_struct(route, _WILDCARD),
        _scope_struct(_WILDCARD, stop),
        _scope_struct(route, stop),
    )
    scoped_departures = (
        calls.select(*departure_keys)
        .distinct()
        .select("*", F.inline(F.array_distinct(F.array(*call_scopes))))
    )
    alert_counts = (
        with_overlap_count(
            scoped_departures,
            _weighted_scope_changes(alert_frames, calls),
            _SCOPE_KEYS,
            "departure_time",
        )
        .filter(F.col("depth") != 0)
        .groupBy(*departure_keys)
        .agg(F.sum("depth").alias("alerts"))
    )
    affected_calls = calls.join(prepare_for_skew_join(alert_counts), departure_keys)
    return affected_calls.select(
        *trips.CALL_KEY, "route_id", "departure_time", "alerts"
    )


@query
def alert_affected_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stop calls affected by alerts, so that riders can be notified."""
    alert_frames = read_frames(spark, data_dir, "alert_frames")
    return find_affected_calls(
        read_frames(spark, data_dir, "trip_frames"), alert_frames
    )


def route_alert_changes(current_alerts: DataFrame) -> DataFrame:
    """Return the deltas in each route's active alert count, as input for `with_overlap_count`."""
    active_periods = (
        current_alerts.withColumn("spans", alerts.merge_active_periods())
        .select(
            F.explode(alerts.distinct_entity_ids("route_id")).alias("route_id"), "spans"
        )
        .select("route_id", F.inline("spans"))
    )
    return compute_overlap_deltas(active_periods, _ROUTE_KEYS)


def lateness_by_alert_status(
    positions: DataFrame, alert_frames: DataFrame
) -> DataFrame:
    """Aggregate lateness per route, split by whether the route had an active alert."""
    per_second_totals = (
        positions.dropna(subset=["route_id", "lateness"])
        .groupBy("route_id", "timestamp_int")
        .agg(
            F.count("*").alias("positions"),
            F.sum(F.col("lateness").cast("double")).alias("seconds_late"),
            F.count_if(F.col("lateness") > SEVERELY_LATE_THRESHOLD_SECONDS).alias(
                "badly_late"
            ),
        )
    )
    deltas = route_alert_changes(alerts.get_latest_alerts(alert_frames))
    has_alert = F.col("depth") > 0

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    def mean_lateness(condition: Column) -> Column:
        return F.try_divide(
            sum_if("seconds_late", condition), sum_if("positions", condition)
        )

    return (
        with_overlap_count(per_second_totals, deltas, _ROUTE_KEYS, "timestamp_int")
        .groupBy("route_id")
        .agg(
            sum_if("positions", has_alert).alias("alerted_positions"),
            sum_if("positions", ~has_alert).alias("other_positions"),
            mean_lateness(has_alert).alias("alerted_mean_lateness"),
            mean_lateness(~has_alert).alias("other_mean_lateness"),
            sum_if("badly_late", ~has_alert).alias("unannounced_late"),
        )
    )


@query
def alert_lateness_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's lateness with and without an active alert."""
    positions = load_positions(spark, data_dir, "route_id", "lateness")
    return lateness_by_alert_status(
        positions, read_frames(spark, data_dir, "alert_frames")
    )
