"""Parsing of vehicle reports into positions and runs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.functions.json_text import decode
from linepulse.functions.values import (
    all_not_null,
    finite,
    holds,
    non_empty,
    once,
    valid_epoch,
)
from linepulse.operators.records import first_per_key, record_order
from linepulse.schemas import ENVELOPE_FIELDS, VEHICLE_POSITION_FIELDS, struct_ddl

# The MQTT topic prefix under which vehicles on a journey report their positions.
POSITION_TOPIC_ROOT = "/hfp/v2/journey/ongoing/vp"

# Maps each flat table column to its source field in the report.
FIELDS = {
    "destination": "desi",
    "direction": "dir",
    "operator": "oper",
    "vehicle_id": "veh",
    "timestamp": "tst",
    "timestamp_int": "tsi",
    "speed": "spd",
    "heading": "hdg",
    "latitude": "lat",
    "longitude": "long",
    "acceleration": "acc",
    "delay": "dl",
    "odometer": "odo",
    "drst_status": "drst",
    "operating_day": "oday",
    "journey_number": "jrn",
    "line_number": "line",
    "start_time": "start",
    "location_source": "loc",
    "route_id": "route",
    "occupancy": "occu",
}

VEHICLE_KEY = ("operator", "vehicle_id")
POSITION_KEY = (*VEHICLE_KEY, "timestamp_int")
# A run is one vehicle operating one scheduled departure.
SERVICE_KEY = ("route_id", "direction", "operating_day", "start_time")
RUN_KEY = (*VEHICLE_KEY, *SERVICE_KEY)

# A vehicle counts as on time from one minute early to three minutes late.
EARLY_THRESHOLD_SECONDS = -60
LATE_THRESHOLD_SECONDS = 180
SEVERELY_LATE_THRESHOLD_SECONDS = 300
# Speeds are in m/s and acceleration in m/s^2. No real vehicle reaches the maximum speed, and
# braking at the harsh threshold can make passengers fall.
MAX_PLAUSIBLE_SPEED = 70
HARSH_BRAKING_THRESHOLD = -2.5
STATIONARY_SPEED_THRESHOLD = 0.5


def get_envelope_field(name: str, value: Column | str = "msg_value") -> Column:
    """Extract the source `topic` or the `message` text from a record's envelope."""
    return decode(value, ENVELOPE_FIELDS, only=[name])[name]


def decode_report(columns: Iterable[str], value: Column | str = "msg_value") -> Column:
    """Decode the report in a record's envelope, parsing only the fields needed for `columns`."""
    report_schema = struct_ddl(
        VEHICLE_POSITION_FIELDS, only=[FIELDS[name] for name in columns]
    )
    return decode(get_envelope_field("message", value), {"VP": report_schema})["VP"]


def flatten_report(report: Column) -> dict[str, Column]:
    return {name: report[field] for name, field in FIELDS.items()}


def flatten(frames: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten each record into 21 columns after those in `keep`; all 21 are null if unparseable."""
    decoded_df = frames.select(*keep, once(decode_report(FIELDS)).alias("report"))
    return decoded_df.withColumns(flatten_report(F.col("report"))).drop("report")


def with_parsed_report(frames: DataFrame, *columns: str) -> DataFrame:
    """Add the cleaned vehicle key, timestamp and requested columns to each record.

    `columns` accepts any flat table column, as well as `lateness`: seconds behind schedule.
    """
    required_columns = [*POSITION_KEY, *columns]
    report = decode_report(
        "delay" if name == "lateness" else name for name in required_columns
    )
    decoded_df = frames.withColumn("report", once(report))
    return decoded_df.withColumns(
        {name: _clean_report_field(name) for name in required_columns}
    ).drop("report")


def _clean_report_field(name: str) -> Column:
    if name == "lateness":
        return -F.col("report.dl").cast("bigint")
    value = F.col("report")[FIELDS[name]]
    cleaners = {"string": non_empty, "double": finite, "bigint": valid_epoch}
    cleaner = cleaners.get(VEHICLE_POSITION_FIELDS[FIELDS[name]])
    return cleaner(value) if cleaner else value


def parse_valid_reports(frames: DataFrame, *columns: str) -> DataFrame:
    """Return the reports with a vehicle key and timestamp, duplicates included.

    Supports streaming.
    """
    decoded_df = with_parsed_report(frames, *columns)
    return decoded_df.select(*POSITION_KEY, record_order(), *columns).filter(
        all_not_null(*POSITION_KEY)
    )


def positions(frames: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate reports by vehicle and second, keeping the first even if later ones differ."""
    return first_per_key(parse_valid_reports(frames, *columns), POSITION_KEY)


def filter_run_positions(positions: DataFrame) -> DataFrame:
    """Keep the positions that belong to a run, i.e. have no nulls in `SERVICE_KEY`."""
    return positions.filter(all_not_null(*SERVICE_KEY))


def is_stationary() -> Column:
    """Return whether the vehicle is stationary with its doors closed; false if unknown."""
    return holds(
        (F.col("speed") < STATIONARY_SPEED_THRESHOLD) & (F.col("drst_status") == 0)
    )


def first_lateness() -> Column:
    """Return an aggregate expression for the earliest non-null `lateness`."""
    return F.min_by("lateness", _lateness_timestamp())


def last_lateness() -> Column:
    """Return an aggregate expression for the latest non-null `lateness`."""
    return F.max_by("lateness", _lateness_timestamp())


def _lateness_timestamp() -> Column:
    return F.when(F.col("lateness").isNotNull(), F.col("timestamp_int"))


def runs(positions: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Group positions into one row per run, with `first_time`, `last_time` and any `aggregates`."""
    return (
        filter_run_positions(positions)
        .groupBy(*RUN_KEY)
        .agg(
            F.min("timestamp_int").alias("first_time"),
            F.max("timestamp_int").alias("last_time"),
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
        )
    )


def journey_key_columns() -> dict[str, Column]:
    """Return a run's operating day and start time as join key columns for the trip feed."""
    return {
        "start_date": F.replace("operating_day", F.lit("-")),
        "start_minute": F.col("start_time"),
    }
