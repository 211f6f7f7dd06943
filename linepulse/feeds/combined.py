"""The weather and vehicle topics combined into one wide feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.feeds import vehicles, weather
from linepulse.functions.values import once
from linepulse.schemas import VEHICLE_TOPIC, WEATHER_TOPIC

TOPICS = (WEATHER_TOPIC, VEHICLE_TOPIC)


def flatten(frames: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per record of either topic, with the other topic's columns set to null.

    The result is the union by name of the two flat tables. It is computed in a single pass,
    selecting the schema per row, because two filtered branches would each read both topics.
    `timestamp` is a string: epoch seconds for weather, ISO 8601 for vehicles.
    """

    def value_for_topic(topic: str) -> Column:
        return F.when(F.col("topic") == topic, F.col("msg_value"))

    payload = F.struct(
        weather.decode_document(
            weather.FIELDS.values(), value_for_topic(WEATHER_TOPIC)
        ).alias("document"),
        vehicles.decode_report(vehicles.FIELDS, value_for_topic(VEHICLE_TOPIC)).alias(
            "report"
        ),
    )
    decoded_df = frames.filter(F.col("topic").isin(*TOPICS)).select(
        *keep, once(payload).alias("either")
    )

    columns = weather.flatten_document(F.col("either.document"))
    columns["timestamp"] = columns["timestamp"].cast("string")
    for name, value in vehicles.flatten_report(F.col("either.report")).items():
        columns[name] = F.coalesce(columns[name], value) if name in columns else value
    return decoded_df.withColumns(columns).drop("either")
