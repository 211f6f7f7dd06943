"""Parsing of weather documents into observations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.functions.json_text import decode
from linepulse.functions.values import (
    all_not_null,
    finite,
    non_empty,
    once,
    valid_epoch,
)
from linepulse.operators.records import first_per_key, record_order
from linepulse.schemas import WEATHER_FIELDS

OBSERVATION_KEY = ("site_id", "observed_at")

# Maps each flat table column to its path in the document. Paths under the `weather` array refer
# to its first element.
FIELDS = {
    "longitude": "coord.lon",
    "latitude": "coord.lat",
    "weather_main": "weather.main",
    "weather_description": "weather.description",
    "temperature": "main.temp",
    "feels_like_temperature": "main.feels_like",
    "pressure": "main.pressure",
    "humidity": "main.humidity",
    "visibility": "visibility",
    "wind_speed": "wind.speed",
    "wind_direction": "wind.deg",
    "cloud_coverage": "clouds.all",
    "timestamp": "dt",
    "country": "sys.country",
    "city_name": "name",
}


def decode_document(paths: Iterable[str], value: Column | str = "msg_value") -> Column:
    """Decode a record's document, parsing only the top-level fields needed for `paths`."""
    return decode(
        value, WEATHER_FIELDS, only=[path.partition(".")[0] for path in paths]
    )


def flatten_document(document: Column) -> dict[str, Column]:
    return {name: _get_nested_field(document, path) for name, path in FIELDS.items()}


def _get_nested_field(document: Column, path: str) -> Column:
    key, _, nested_key = path.partition(".")
    field = F.get(document[key], 0) if key == "weather" else document[key]
    return field[nested_key] if nested_key else field


def flatten(frames: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten each record into 15 columns after those in `keep`; all 15 are null if unparseable."""
    decoded_df = frames.select(
        *keep, once(decode_document(FIELDS.values())).alias("document")
    )
    return decoded_df.withColumns(flatten_document(F.col("document"))).drop("document")


def readings(frames: DataFrame, *columns: str) -> DataFrame:
    """Return the records with a site id and timestamp, with the requested flat columns cleaned.

    Duplicates are kept. Supports streaming.
    """
    document = decode_document(["id", "dt", *(FIELDS[name] for name in columns)])
    parsed_df = frames.select(record_order(), once(document).alias("document")).select(
        F.col("document.id").alias("site_id"),
        valid_epoch("document.dt").alias("observed_at"),
        "record",
        *(
            _get_nested_field(F.col("document"), FIELDS[name]).alias(name)
            for name in columns
        ),
    )
    cleaners = {"string": non_empty, "double": finite}
    cleaned_columns = {
        name: cleaners[dtype](name)
        for name, dtype in parsed_df.dtypes
        if dtype in cleaners
    }
    return parsed_df.withColumns(cleaned_columns).filter(all_not_null(*OBSERVATION_KEY))


def observations(frames: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate readings by site and timestamp, keeping the first even if later ones differ."""
    return first_per_key(readings(frames, *columns), OBSERVATION_KEY)
