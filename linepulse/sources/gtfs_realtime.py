"""Decode polled GTFS-realtime responses into one row per entity.

This is the library's only per-row Python code: the protobuf runtime parses each body within Arrow
batches, and all downstream processing uses native Spark expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from linepulse.schemas import ENTITY_CONTENT_FIELDS, schema_ddl

try:
    from google.protobuf import (
        descriptor_pb2,
        descriptor_pool,
        message,
        message_factory,
    )
except ImportError:
    descriptor_pb2 = descriptor_pool = message = message_factory = None

# Pickle this module by value so that executors do not need linepulse installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The GTFS-realtime fields to decode, as (number, name, type); [] marks a repeated field.
_PROTO_MESSAGES = {
    "FeedMessage": [(2, "entity", "FeedEntity[]")],
    "FeedEntity": [(3, "trip_update", "TripUpdate"), (5, "alert", "Alert")],
    "TripUpdate": [
        (1, "trip", "TripDescriptor"),
        (2, "stop_time_update", "StopTimeUpdate[]"),
    ],
    "TripDescriptor": [
        (1, "trip_id", "string"),
        (2, "start_time", "string"),
        (3, "start_date", "string"),
        (5, "route_id", "string"),
    ],
    "StopTimeUpdate": [
        (2, "arrival", "StopTimeEvent"),
        (3, "departure", "StopTimeEvent"),
        (4, "stop_id", "string"),
    ],
    "StopTimeEvent": [(2, "time", "int64")],
    "Alert": [
        (1, "active_period", "TimeRange[]"),
        (5, "informed_entity", "EntitySelector[]"),
        (10, "header_text", "TranslatedString"),
        (11, "description_text", "TranslatedString"),
    ],
    "TimeRange": [(1, "start", "int64"), (2, "end", "int64")],
    "EntitySelector": [
        (1, "agency_id", "string"),
        (2, "route_id", "string"),
        (5, "stop_id", "string"),
    ],
    "TranslatedString": [(1, "translation", "Translation[]")],
    "Translation": [(1, "text", "string"), (2, "language", "string")],
}

_POLL_FIELDS = {
    "poll_id": "bigint",
    "feed": "string",
    "fetched_at": "timestamp_ltz",
    "problem": "string",
}
_ENTITIES_PER_BATCH = 2000


def decode_polls(polls: DataFrame) -> DataFrame:
    """Decode each poll's `body` into one row per entity, with a zero-based `entity_no`.

    A poll that already has a `problem`, or whose body is malformed in any part, yields a single
    row with `problem` set instead.
    """
    if descriptor_pb2 is None:
        raise ImportError("decoding GTFS-realtime needs the protobuf package")
    schema = DataType.fromDDL(
        schema_ddl({**_POLL_FIELDS, "entity_no": "bigint", **ENTITY_CONTENT_FIELDS})
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feed_class = _feed_message_class()
        rows = (
            row
            for batch in batches
            for poll in batch.to_pylist()
            for row in _parse_entity_rows(feed_class, poll)
        )
        while chunk := list(islice(rows, _ENTITIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    return polls.select(*_POLL_FIELDS, "body").mapInArrow(decode_batches, schema)


def _parse_entity_rows(feed_class: type, poll: dict) -> list[dict]:
    body = poll.pop("body")
    if poll["problem"]:
        return [poll]
    try:
        entities = [
            _proto_to_python(entity) for entity in feed_class.FromString(body).entity
        ]
    except (message.DecodeError, UnicodeDecodeError):
        return [{**poll, "problem": "corrupt_body"}]
    return [
        {**poll, "entity_no": index, **entity} for index, entity in enumerate(entities)
    ]


def _proto_to_python(value: object) -> object:
    """Recursively convert a protobuf value to dicts and lists, omitting unset fields."""
    if isinstance(value, (str, int)):
        return value
    if isinstance(value, message.Message):
        return {
            field.name: _proto_to_python(field_value)
            for field, field_value in value.ListFields()
        }
    if isinstance(value, bytes):
        # The protobuf runtime returns bytes for string fields that are not valid UTF-8.
        return value.decode("utf-8")
    return [_proto_to_python(item) for item in value]


def _feed_message_class() -> type:
    """Build the protobuf class for `FeedMessage`, the top-level message of a response."""
    file_proto = descriptor_pb2.FileDescriptorProto(name="feed.proto")
    for name, fields in _PROTO_MESSAGES.items():
        message_proto = file_proto.message_type.add(name=name)
        for number, field_name, field_type in fields:
            field = message_proto.field.add(name=field_name, number=number)
            field.label = (
                field.LABEL_REPEATED
                if field_type.endswith("[]")
                else field.LABEL_OPTIONAL
            )
            scalar_types = {"string": field.TYPE_STRING, "int64": field.TYPE_INT64}
            field.type = scalar_types.get(field_type, field.TYPE_MESSAGE)
            if field_type not in scalar_types:
                field.type_name = "." + field_type.removesuffix("[]")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("FeedMessage"))
