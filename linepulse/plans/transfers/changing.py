"""Match each arrival to the first catchable departure of each connecting route.

To avoid joining every arrival to all nearby departures, each departure is given the interval of
arrival times for which it is its route's first catchable one. These intervals do not overlap, so
the interval join yields one row per arrival and route, however busy the station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.feeds import trips
from linepulse.feeds.registers import with_transport_mode, with_station_id
from linepulse.functions.values import holds
from linepulse.operators.joins import interval_join
from linepulse.operators.sequences import with_bounded_window
from linepulse.storage.scratch import materialize

# Minimum time to change vehicles, maximum acceptable wait, and threshold for a good wait.
MIN_TRANSFER_SECONDS = 120
MAX_WAIT_SECONDS = 3600
GOOD_WAIT_SECONDS = 600
# A departure up to this many seconds before an arrival still counts as just missed.
JUST_MISSED_SECONDS = 300

TRAIN, BUS = "train", "bus"


def build_interchange_calls(
    frames: DataFrame, stops: DataFrame, routes: DataFrame
) -> DataFrame:
    """Materialize train and bus calls with their station, mode and first announced times.

    `arrives` is false for a trip's first call, and `departs` is false for its last.
    """
    call_window = trips.call_order_window()
    flagged_calls = trips.get_planned_calls(frames, "route_id").withColumns(
        {
            "arrives": F.lag("stop_id").over(call_window).isNotNull(),
            "departs": F.lead("stop_id").over(call_window).isNotNull(),
        }
    )
    train_and_bus_calls = with_transport_mode(flagged_calls, routes).filter(
        F.col("transport_mode").isin(TRAIN, BUS)
    )
    return materialize(with_station_id(train_and_bus_calls, stops))


def filter_train_arrivals(calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("arrives") & (F.col("transport_mode") == TRAIN))


def filter_bus_departures(calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("departs") & (F.col("transport_mode") == BUS))


def catchable_arrival_interval(
    departure: Column, previous_departure: Column, max_wait_seconds: int
) -> dict[str, Column]:
    """Return the `since`/`until` arrival times for which a departure is the first catchable one."""
    return {
        "since": F.greatest(
            departure - max_wait_seconds, previous_departure - MIN_TRANSFER_SECONDS + 1
        ),
        "until": departure - MIN_TRANSFER_SECONDS,
    }


def find_transfer_opportunities(
    arrivals: DataFrame, departures: DataFrame
) -> DataFrame:
    """Return one row per arrival and other-mode `to_route` leaving the station around that time.

    `wait_seconds` is the time to the route's first catchable departure, or null if there is none.
    `just_missed` is true if a departure left shortly before the rider could reach it.
    """
    departure = F.col("departure_time")
    previous_departure = F.col("previous")
    feeder_mode = (
        F.when(F.col("transport_mode") == BUS, TRAIN)
        .otherwise(BUS)
        .alias("transport_mode")
    )
    to_route = F.col("route_id").alias("to_route")
    route_key = ["station_id", "transport_mode", "to_route"]
    window_seconds = MAX_WAIT_SECONDS + JUST_MISSED_SECONDS
    route_departures = with_bounded_window(
        departures.select("station_id", feeder_mode, to_route, departure).distinct(),
        route_key,
        "departure_time",
        lambda window: {
            "previous": F.lag(departure).over(window),
            "following": F.lead(departure).over(window),
        },
        back=window_seconds,
        ahead=window_seconds,
    )

    def make_interval(**fields: Column) -> Column:
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    catchable_interval = make_interval(
        **catchable_arrival_interval(departure, previous_departure, MAX_WAIT_SECONDS),
        caught=departure,
        missed=previous_departure,
    )
    no_connection_interval = make_interval(
        since=departure - MIN_TRANSFER_SECONDS + 1,
        until=F.least(
            departure + JUST_MISSED_SECONDS, F.col("following") - MAX_WAIT_SECONDS - 1
        ),
        caught=F.lit(None),
        missed=departure,
    )
    intervals = route_departures.select(
        *route_key, F.inline(F.array(catchable_interval, no_connection_interval))
    )
    arrival = F.col("arrival_time")
    return interval_join(arrivals, intervals, route_key[:2], "arrival_time").select(
        *arrivals.columns,
        "to_route",
        (F.col("caught") - arrival).alias("wait_seconds"),
        holds(F.col("missed") >= arrival - JUST_MISSED_SECONDS).alias("just_missed"),
    )
