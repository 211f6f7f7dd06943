"""Flattened alerts, including those with no period or no entity, which the flat table drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import alerts
from linepulse.sources.tables import read_frames


def explode_periods_and_entities(frames: DataFrame) -> DataFrame:
    """Explode each alert record that has text into one row per period and entity.

    Periods and entities are numbered from 1. A null or empty array yields one item numbered 0.
    """

    def one_based_index(name: str) -> Column:
        return F.coalesce(F.col(name) + 1, F.lit(0)).alias(name)

    start = F.col("period.start")
    end = F.col("period.end")
    return (
        alerts.parse_alert_versions(frames)
        .select(
            "record.msg_partition",
            "record.msg_offset",
            *alerts.TEXT_FIELDS,
            "periods",
            "entities",
        )
        .select("*", F.posexplode_outer("periods").alias("period_no", "period"))
        .select("*", F.posexplode_outer("entities").alias("entity_no", "entity"))
        .select(
            "msg_partition",
            "msg_offset",
            one_based_index("period_no"),
            one_based_index("entity_no"),
            F.timestamp_seconds(start).alias("active_start"),
            F.timestamp_seconds(end).alias("active_end"),
            (start.isNull() & end.isNull()).alias("always_active"),
            "entity.*",
            *alerts.TEXT_FIELDS,
        )
    )


@query
def service_alerts_open_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten alerts, keeping those without periods or entities; unset bounds are open-ended."""
    return explode_periods_and_entities(read_frames(spark, data_dir, "alert_frames"))
