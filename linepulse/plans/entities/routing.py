"""Content-based routing of entities, in contrast to the publishers, which route by source feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.functions.times import timestamp_to_utc_date
from linepulse.schemas import ALERT_TOPIC, TRIP_TOPIC
from linepulse.sources.tables import read_table
from linepulse.storage.folders import ParquetTable
from linepulse.storage.scratch import resolve_output_folder


def with_entity_kind(entities: DataFrame) -> DataFrame:
    """Add a `kind` column: "deleted", the topic matching the entity's payload, or "empty"."""
    kind = (
        F.when(F.col("is_deleted"), "deleted")
        .when(F.col("trip_update").isNotNull(), TRIP_TOPIC)
        .when(F.col("alert").isNotNull(), ALERT_TOPIC)
        .otherwise("empty")
    )
    return entities.withColumn("kind", kind)


def build_routing_report(routed_entities: DataFrame) -> DataFrame:
    """Count entities and polls per feed, day and kind, flagging payloads in the wrong feed."""
    kind = F.col("kind")
    return (
        routed_entities.groupBy(
            "feed", timestamp_to_utc_date("fetched_at").alias("fetch_day"), kind
        )
        .agg(F.count("*").alias("entities"), F.count_distinct("poll_id").alias("polls"))
        .withColumn(
            "misplaced", kind.isin(TRIP_TOPIC, ALERT_TOPIC) & (kind != F.col("feed"))
        )
    )


@query
def feed_entities_strict_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write trip, alert, deleted and empty entities to separate partitions, and count them."""
    table = ParquetTable(
        spark,
        f"{resolve_output_folder(spark, output)}/entities",
        ["kind"],
        gather=False,
    )
    table.overwrite(with_entity_kind(read_table(spark, data_dir, "feed_entities")))
    return build_routing_report(table.read())
