"""Build small tables of synthetic records for tests."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from linepulse.schemas import TABLE_SCHEMAS, schema_ddl

# 2024-03-12 12:00 UTC, which is also a boundary between two time buckets.
NOON = 1_710_244_800


def utc_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def vehicle(tsi=NOON, source="/hfp/v2/journey/ongoing/vp/bus", **fields) -> dict:
    """Build a vehicle report envelope for a fixed default run; `fields` override the defaults."""
    defaults = {
        "oper": 1,
        "veh": 7,
        "route": "B1",
        "dir": "1",
        "oday": "2024-03-12",
        "start": "14:00",
    }
    return {
        "topic": source,
        "message": json.dumps({"VP": {**defaults, "tsi": tsi, **fields}}),
    }


def trip(*stops, **fields) -> dict:
    """Build a trip update; each stop is (stop_id, arrival_time, departure_time)."""
    header = {
        "trip_id": "t",
        "route_id": "B1",
        "start_time": "14:00:00",
        "start_date": "20240312",
    }
    updates = [
        dict(zip(("stop_id", "arrival_time", "departure_time"), stop)) for stop in stops
    ]
    return {**header, "stop_time_updates": updates, **fields}


def alert(periods=(), entities=(), **fields) -> dict:
    """Build an alert; each period is (start, end) and each entity is (route_id, stop_id)."""
    return {
        "active_period": [{"start": start, "end": end} for start, end in periods],
        "informed_entity": [
            {"agency_id": "A", "route_id": r, "stop_id": s} for r, s in entities
        ],
        "header_text": "Header",
        "description_text": "Description",
        **fields,
    }


def encode_protobuf(*fields) -> bytes:
    """Encode (field_number, value) pairs: ints as varints, str and bytes as length-delimited."""

    def encode_varint(value):
        value %= 2**64
        if value < 128:
            return bytes([value])
        return bytes([value % 128 + 128]) + encode_varint(value >> 7)

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        value = value.encode() if isinstance(value, str) else value
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(*pair) for pair in fields)


def records(values, topic="topic", times=None, first_offset=0) -> list[dict]:
    """Wrap values in topic records; bytes and None pass through, the rest are JSON-encoded."""
    times = times or [NOON + i for i in range(len(values))]
    return [
        {
            "msg_offset": first_offset + i,
            "msg_partition": i % 3,
            "topic": topic,
            "msg_time": utc_datetime(time),
            "msg_value": (
                value if isinstance(value, bytes | None) else json.dumps(value).encode()
            ),
        }
        for i, (value, time) in enumerate(zip(values, times))
    ]


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(DataType.fromDDL(schema_ddl(TABLE_SCHEMAS[name])))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the named table's schema."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def frames_df(spark: SparkSession, values, **options) -> DataFrame:
    return table(spark, "vehicle_frames", records(values, **options))


def add_file(data_dir, name: str, rows: list[dict]) -> None:
    """Append the rows to a table as a new file, atomically so streams never see a partial write."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / "_draft"
    pq.write_table(_to_arrow_table(name, rows), temp_path)
    temp_path.rename(part_path)


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Write every table to `data_dir`; tables that are not passed in are written empty."""
    for name in TABLE_SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)
