"""Vehicle fields found in the source topic but not in the payload: mode, headsign, next stop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds.vehicles import (
    POSITION_TOPIC_ROOT,
    VEHICLE_KEY,
    get_envelope_field,
)
from linepulse.functions.values import non_empty, once
from linepulse.sources.tables import read_frames

# The levels of a source topic below its root, in order.
TOPIC_LEVELS = (
    "transport_mode",
    "operator",
    "vehicle_id",
    "route_id",
    "direction",
    "headsign",
    "start_time",
    "next_stop_id",
)


def parse_source_topic_levels(frames: DataFrame) -> DataFrame:
    """Parse the topic of each record under the position root. Missing or empty levels are null."""
    prefix = f"{POSITION_TOPIC_ROOT}/"

    def extract_level(name: str) -> Column:
        text = non_empty(F.get("levels", prefix.count("/") + TOPIC_LEVELS.index(name)))
        number = F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))
        return (number if name in VEHICLE_KEY else text).alias(name)

    return (
        frames.withColumn("source", once(get_envelope_field("topic")))
        .filter(F.col("source").startswith(prefix))
        .withColumn("levels", F.split("source", "/"))
        .select("msg_partition", "msg_offset", *map(extract_level, TOPIC_LEVELS))
    )


@query
def vehicle_topic_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mode, headsign and next stop from the source topic of each vehicle record."""
    return parse_source_topic_levels(read_frames(spark, data_dir, "vehicle_frames"))
