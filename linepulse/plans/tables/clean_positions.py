"""A validated, typed and deduplicated positions table, partitioned by day.

Parsing and deduplicating the vehicle records dominates the cost of any position analysis.
Any function that takes `positions` also accepts this table, which skips those steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import vehicles
from linepulse.feeds.vehicles import POSITION_KEY, SERVICE_KEY
from linepulse.functions.geo import clean_coordinates
from linepulse.functions.times import epoch_to_utc_date
from linepulse.functions.values import all_not_null
from linepulse.operators.records import first_per_key, record_order
from linepulse.sources.tables import read_frames
from linepulse.storage.folders import ParquetTable
from linepulse.storage.scratch import materialize, resolve_output_folder

_MEASURE_COLUMNS = (
    "latitude",
    "longitude",
    "speed",
    "acceleration",
    "occupancy",
    "lateness",
)
# Source record and raw door status: stored for downstream analyses, dropped from the query result.
_PASSTHROUGH_COLUMNS = ("record", "drst_status")


def split_positions_and_rejects(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated positions, and the raw records with no vehicle or valid timestamp.

    Every input record is either rejected or counted in the `copies` column of a position.
    """
    has_valid_key = all_not_null(*POSITION_KEY)
    door_status = F.col("drst_status")
    parsed = materialize(
        vehicles.with_parsed_report(
            frames, *SERVICE_KEY, *_MEASURE_COLUMNS, "drst_status"
        )
        .withColumns(
            {
                **clean_coordinates(),
                "msg_value": F.when(~has_valid_key, F.col("msg_value")),
            }
        )
        .select(
            *POSITION_KEY,
            record_order(),
            *SERVICE_KEY,
            *_MEASURE_COLUMNS,
            door_status,
            "msg_value",
        )
    )
    deduped = first_per_key(
        parsed.filter(has_valid_key).drop("msg_value"),
        POSITION_KEY,
        copies=F.count("*"),
    )
    positions = deduped.select(
        *POSITION_KEY,
        F.timestamp_seconds("timestamp_int").alias("event_time"),
        epoch_to_utc_date("timestamp_int").alias("event_day"),
        *SERVICE_KEY,
        *_MEASURE_COLUMNS,
        F.when(door_status.isin(0, 1), door_status == 1).alias("doors_open"),
        "copies",
        *_PASSTHROUGH_COLUMNS,
    )
    return positions, parsed.filter(~has_valid_key).select("record.*", "msg_value")


@query
def vehicle_positions_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate, deduplicate and type the vehicle feed into a daily table, quarantining rejects.

    Writes `<output>/positions` and `<output>/quarantine`. Rerunning on the same records is
    idempotent.
    """
    output = resolve_output_folder(spark, output)
    positions, rejects = split_positions_and_rejects(
        read_frames(spark, data_dir, "vehicle_frames")
    )
    ParquetTable(spark, f"{output}/quarantine").overwrite(rejects.hint("rebalance"))
    table = ParquetTable(spark, f"{output}/positions", ["event_day"])
    table.overwrite(positions)
    return table.read().drop(*_PASSTHROUGH_COLUMNS)


def load_positions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load positions with the given columns from the stored vehicle records."""
    return vehicles.positions(read_frames(spark, data_dir, "vehicle_frames"), *columns)
