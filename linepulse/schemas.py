"""Topic names, the JSON message schema of each topic, and the schemas of the stored tables.

A message schema is a mapping from JSON key to Spark type, so that a job can select the keys it
needs and leave the rest unparsed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

VEHICLE_TOPIC = "mqtt-data"
TRIP_TOPIC = "trip-updates"
ALERT_TOPIC = "service-alerts"
WEATHER_TOPIC = "weather-data"
# Dead-letter topic where publishers report each input that they could not publish.
REJECT_TOPIC = "publish-rejects"


def schema_ddl(fields: Mapping[str, str], only: Iterable[str] | None = None) -> str:
    """Return the DDL schema string for `fields`, or for the subset named in `only`."""
    names = fields if only is None else dict.fromkeys(only)
    return ", ".join(f"`{name}` {fields[name]}" for name in names)


def struct_ddl(fields: Mapping[str, str], only: Iterable[str] | None = None) -> str:
    return f"struct<{schema_ddl(fields, only)}>"


# Vehicle record envelope: the source topic and a JSON string {"VP": VEHICLE_POSITION_FIELDS}.
ENVELOPE_FIELDS = {"topic": "string", "message": "string"}

VEHICLE_POSITION_FIELDS = {
    "desi": "string",
    "dir": "string",
    "oper": "int",
    "veh": "int",
    "tst": "string",
    "tsi": "bigint",
    "spd": "double",
    "hdg": "int",
    "lat": "double",
    "long": "double",
    "acc": "double",
    "dl": "int",
    "odo": "double",
    "drst": "int",
    "oday": "string",
    "jrn": "int",
    "line": "int",
    "start": "string",
    "loc": "string",
    "stop": "string",
    "route": "string",
    "occu": "int",
}

TRIP_UPDATE_FIELDS = {
    "trip_id": "string",
    "route_id": "string",
    "start_time": "string",
    "start_date": "string",
    "stop_time_updates": (
        "array<struct<stop_id: string, arrival_time: bigint, departure_time: bigint>>"
    ),
}

SERVICE_ALERT_FIELDS = {
    "active_period": "array<struct<start: bigint, end: bigint>>",
    "informed_entity": "array<struct<agency_id: string, route_id: string, stop_id: string>>",
    "header_text": "string",
    "description_text": "string",
}

WEATHER_FIELDS = {
    "coord": "struct<lon: double, lat: double>",
    "weather": "array<struct<id: int, main: string, description: string, icon: string>>",
    "base": "string",
    "main": (
        "struct<temp: double, feels_like: double, temp_min: double, temp_max: double,"
        " pressure: int, humidity: int, sea_level: int, grnd_level: int>"
    ),
    "visibility": "int",
    "wind": "struct<speed: double, deg: int, gust: double>",
    "clouds": "struct<all: int>",
    "dt": "bigint",
    "sys": "struct<type: int, id: int, country: string, sunrise: bigint, sunset: bigint>",
    "timezone": "int",
    "id": "int",
    "name": "string",
    "cod": "int",
}

# The record schema shared by all topics, whether read from Kafka or from files.
RECORD_FIELDS = {
    "msg_offset": "bigint",
    "msg_partition": "bigint",
    "topic": "string",
    "msg_time": "timestamp_ltz",
    "msg_key": "binary",
    "msg_value": "binary",
}

# The two payload types of a decoded GTFS-realtime entity.
_TRANSLATED_TEXT_DDL = (
    "struct<translation: array<struct<text: string, language: string>>>"
)
ENTITY_CONTENT_FIELDS = {
    "trip_update": (
        "struct<trip: struct<trip_id: string, route_id: string, direction_id: int,"
        " start_time: string, start_date: string, schedule_relationship: string>,"
        " stop_time_update: array<struct<stop_sequence: int, stop_id: string,"
        " arrival: struct<time: bigint>, departure: struct<time: bigint>,"
        " schedule_relationship: string>>>"
    ),
    "alert": (
        f"struct<active_period: {SERVICE_ALERT_FIELDS['active_period']},"
        f" informed_entity: {SERVICE_ALERT_FIELDS['informed_entity']}, cause: string, effect: string,"
        f" header_text: {_TRANSLATED_TEXT_DDL}, description_text: {_TRANSLATED_TEXT_DDL}>"
    ),
}

# The stored table that holds each topic's records.
TOPIC_TABLES = {
    VEHICLE_TOPIC: "vehicle_frames",
    TRIP_TOPIC: "trip_frames",
    ALERT_TOPIC: "alert_frames",
    WEATHER_TOPIC: "weather_frames",
}

TABLE_SCHEMAS = {
    **dict.fromkeys(TOPIC_TABLES.values(), RECORD_FIELDS),
    "mqtt_messages": {
        "received_at": "timestamp_ltz",
        "mqtt_topic": "string",
        "payload": "binary",
    },
    "feed_entities": {
        "poll_id": "bigint",
        "entity_no": "bigint",
        "feed": "string",
        "fetched_at": "timestamp_ltz",
        "entity_id": "string",
        "is_deleted": "boolean",
        **ENTITY_CONTENT_FIELDS,
    },
    "feed_polls": {
        "poll_id": "bigint",
        "feed": "string",
        "fetched_at": "timestamp_ltz",
        "http_status": "int",
        "body": "binary",
    },
    "weather_polls": {
        "poll_id": "bigint",
        "fetched_at": "timestamp_ltz",
        "lat": "double",
        "lon": "double",
        "http_status": "int",
        "body": "string",
    },
    "transit_routes": {
        "route_id": "string",
        "agency_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "transport_mode": "string",
    },
    "transit_stops": {
        "stop_id": "string",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
        "zone_id": "string",
        "parent_station": "string",
    },
    "timetable_trips": {
        "trip_key": "bigint",
        "trip_id": "string",
        "start_date": "string",
        "route_id": "string",
        "direction_id": "int",
        "start_time": "string",
    },
    "timetable_stop_times": {
        "trip_key": "bigint",
        "stop_sequence": "bigint",
        "stop_id": "string",
        "arrival_time": "string",
        "departure_time": "string",
    },
}
