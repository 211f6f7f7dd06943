"""Compare JSON decoding with a pure Python reference on deliberately corrupted sample records."""

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    StructType,
)

from linepulse import schemas
from linepulse.functions.json_text import decode
from linepulse.storage.scratch import create_local_df
from tests.compare import to_dicts

MESSAGE_SCHEMAS = {
    "vehicle_frames": {"VP": schemas.struct_ddl(schemas.VEHICLE_POSITION_FIELDS)},
    "trip_frames": schemas.TRIP_UPDATE_FIELDS,
    "alert_frames": schemas.SERVICE_ALERT_FIELDS,
    "weather_frames": schemas.WEATHER_FIELDS,
}
MISTYPED_VALUES = (
    None,
    "",
    "x",
    "7",
    7,
    2**31,
    2**63,
    1.5,
    True,
    [],
    [None],
    [[]],
    [1],
    {},
    {"id": 1},
)
INTEGER_BITS = {IntegerType(): 31, LongType(): 63}


def parse_first_json_value(text):
    try:
        return json.JSONDecoder().raw_decode(text.lstrip())[0]
    except ValueError:
        return None


def coerce_to_type(value, data_type):
    """Coerce a JSON value to a Spark data type according to the decoding rules."""
    if value is None or isinstance(data_type, NullType):
        return None
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return {
            field.name: coerce_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        if not isinstance(value, list) or not all(
            isinstance(v, dict | None) for v in value
        ):
            return None
        return [coerce_to_type(item, data_type.elementType) for item in value]
    if isinstance(data_type, StringType):
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if isinstance(data_type, DoubleType):
        is_number = type(value) in (int, float) or value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        return float(value) if is_number else None
    limit = 2 ** INTEGER_BITS[data_type]
    return value if type(value) is int and -limit <= value < limit else None


def drop_null_fields(value):
    """Recursively drop null fields so that an all-null struct equals a null struct."""
    if isinstance(value, list):
        return [drop_null_fields(item) for item in value]
    if isinstance(value, dict):
        normalized = {name: drop_null_fields(item) for name, item in value.items()}
        return {
            name: item for name, item in normalized.items() if item is not None
        } or None
    return repr(value) if isinstance(value, float) else value


def inject_mistyped_values(rng, value):
    if rng.random() < 0.04:
        return rng.choice(MISTYPED_VALUES)
    if isinstance(value, dict):
        return {name: inject_mistyped_values(rng, item) for name, item in value.items()}
    return (
        [inject_mistyped_values(rng, item) for item in value]
        if isinstance(value, list)
        else value
    )


def sample_texts(data_root, table):
    values = pq.read_table(f"{data_root}/sf0.01/{table}.parquet")[
        "msg_value"
    ].drop_null()
    texts = [value.decode() for value in values.to_pylist()]
    if table != "vehicle_frames":
        return texts
    envelope_schema = StructType().add("message", "string")
    envelopes = (
        coerce_to_type(parse_first_json_value(text), envelope_schema)
        for text in texts[::8]
    )
    return [envelope["message"] or "" for envelope in envelopes if envelope]


@pytest.mark.parametrize("table", MESSAGE_SCHEMAS)
def test_decode_matches_reference_on_malformed_messages(spark, data_root, table):
    rng, texts = random.Random(1), []
    for text in sample_texts(data_root, table):
        corrupted = json.dumps(
            inject_mistyped_values(rng, parse_first_json_value(text))
        )
        index = rng.randrange(len(corrupted))
        texts += [
            text,
            corrupted,
            corrupted[:index],
            corrupted[:index] + corrupted[index + 1 :],
        ]

    texts_df = create_local_df(
        spark, [(text,) for text in texts], "text string"
    ).repartition(8)
    schema = DataType.fromDDL(schemas.schema_ddl(MESSAGE_SCHEMAS[table]))
    for row in to_dicts(
        texts_df.select("text", decode("text", MESSAGE_SCHEMAS[table]).alias("message"))
    ):
        expected = coerce_to_type(parse_first_json_value(row["text"]), schema)
        assert drop_null_fields(row["message"]) == drop_null_fields(expected), row[
            "text"
        ]
