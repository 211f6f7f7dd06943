"""Alert translations and trip cancellations, based on the latest version of each entity."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds.alerts import TEXT_FIELDS
from linepulse.feeds.trips import TRIP_KEY
from linepulse.functions.values import all_not_null, non_empty
from linepulse.operators.records import last_per_key
from linepulse.sources.tables import read_table

FETCH_ORDER = ("fetched_at", "poll_id", "entity_no")
LANGUAGES = ("fi", "sv", "en")


def translate_alerts(
    entities: DataFrame, languages: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Return each alert's texts per language, falling back to the first translation, then to ''."""

    def find_translation(name: str) -> Column:
        def matches_language(translation: Column) -> Column:
            language_tag = F.translate(
                translation["language"], ascii_uppercase, ascii_lowercase
            )
            return language_tag == F.col("language")

        return F.get(F.filter(name, matches_language), 0)

    def resolve_text(name: str) -> Column:
        return F.coalesce(
            F.coalesce(find_translation(name), F.get(name, 0))["text"], F.lit("")
        ).alias(name)

    versions = entities.filter(F.col("alert").isNotNull()).select(
        "entity_id",
        *FETCH_ORDER,
        *(F.col(f"alert.{name}.translation").alias(name) for name in TEXT_FIELDS),
    )
    is_translated = all_not_null(*map(find_translation, TEXT_FIELDS)).alias(
        "translated"
    )
    return (
        last_per_key(versions, ["entity_id"], FETCH_ORDER)
        .withColumn("language", F.explode(F.lit(list(languages))))
        .select("entity_id", "language", *map(resolve_text, TEXT_FIELDS), is_translated)
    )


@query
def alert_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's texts in Finnish, Swedish and English, flagging missing translations."""
    return translate_alerts(read_table(spark, data_dir, "feed_entities"))


def summarize_schedule_changes(entities: DataFrame) -> DataFrame:
    """Count cancelled trips, added trips and skipped stops per route and operating day.

    A trip's status comes from its latest version. A stop counts as skipped once per trip if any
    version marks it as skipped, so the collected set is bounded by the trip's number of stops.
    """
    skipped_stops = F.filter(
        "trip_update.stop_time_update",
        lambda stop: stop["schedule_relationship"] == "SKIPPED",
    )
    trip_fields = (*TRIP_KEY, "route_id", "schedule_relationship")
    versions = (
        entities.filter(~F.col("is_deleted").eqNullSafe(True))
        .select(
            *(
                non_empty(f"trip_update.trip.{name}").alias(name)
                for name in trip_fields
            ),
            *FETCH_ORDER,
            F.explode_outer(skipped_stops["stop_id"]).alias("skipped"),
        )
        .dropna(subset=TRIP_KEY)
    )
    status = F.col("schedule_relationship")
    cancelled_count = F.count_if(status == "CANCELED")
    return (
        last_per_key(
            versions, TRIP_KEY, FETCH_ORDER, skipped=F.collect_set(non_empty("skipped"))
        )
        .dropna(subset="route_id")
        .groupBy("route_id", "start_date")
        .agg(
            F.count("*").alias("trips"),
            cancelled_count.alias("cancelled"),
            F.count_if(status == "ADDED").alias("added"),
            (cancelled_count / F.count("*")).alias("cancelled_share"),
            F.sum(F.size("skipped")).alias("skipped_stops"),
        )
    )


@query
def trip_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled trips, added trips and skipped stops per route and operating day."""
    return summarize_schedule_changes(read_table(spark, data_dir, "feed_entities"))
