"""Test the publishers against plain Python. The corrupt bodies and payloads are synthetic."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from linepulse.feeds import alerts, trips, vehicles, weather
from linepulse.schemas import REJECT_TOPIC, WEATHER_TOPIC
from linepulse.sources.topics import FolderTopics
from linepulse.streaming.publishers import end_to_end, messages, publish
from tests import build
from tests.build import encode_protobuf
from tests.compare import assert_same_rows, to_dicts

NOW = build.utc_datetime(build.NOON)
ROOT = "/hfp/v2/journey/ongoing/vp"


@pytest.fixture(params=["sample", "awkward"])
def entities_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.01"


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_nested(value, *path, default):
    for key in path:
        value = value[key] if value else None
    return default if value is None else value


def expected_trip(update):
    trip_fields = ("trip_id", "route_id", "start_time", "start_date")
    stops = [
        {
            "stop_id": get_nested(stop, "stop_id", default=""),
            "arrival_time": get_nested(stop, "arrival", "time", default=0),
            "departure_time": get_nested(stop, "departure", "time", default=0),
        }
        for stop in get_nested(update, "stop_time_update", default=[])
    ]
    return {
        **{name: get_nested(update, "trip", name, default="") for name in trip_fields},
        "stop_time_updates": stops,
    }


def expected_alert(alert):
    return {
        "active_period": [
            {bound: get_nested(period, bound, default=0) for bound in ("start", "end")}
            for period in get_nested(alert, "active_period", default=[])
        ],
        "informed_entity": [
            {
                name: get_nested(entity, name, default="")
                for name in alerts.ENTITY_ID_FIELDS
            }
            for entity in get_nested(alert, "informed_entity", default=[])
        ],
        **{
            name: get_nested(alert, name, "translation", 0, "text", default="")
            for name in alerts.TEXT_FIELDS
        },
    }


def expected_messages(data_dir, feed):
    entity_field, convert = (
        ("trip_update", expected_trip)
        if feed == "trip-updates"
        else ("alert", expected_alert)
    )
    entities = (
        row for row in read_rows(data_dir, "feed_entities") if row["feed"] == feed
    )
    return {
        (row["poll_id"], row["entity_no"]): convert(row[entity_field])
        for row in entities
    }


def expected_envelopes(data_dir):
    for row in read_rows(data_dir, "mqtt_messages"):
        text = row["payload"].decode(errors="replace")
        if (
            f"{row['mqtt_topic']}/".startswith(f"{ROOT}/")
            and text.encode() == row["payload"]
        ):
            yield row["received_at"], row["mqtt_topic"], text


def expected_documents(data_dir):
    for row in read_rows(data_dir, "weather_polls"):
        try:
            document = json.loads(row["body"] or "")
        except ValueError:
            continue
        if row["http_status"] == 200 and document:
            yield row["poll_id"], document


def group_results_by_poll(messages_df):
    """Map each poll ID to its reject reason or, if accepted, its ordered list of messages."""
    results = {}
    for row in sorted(to_dicts(messages_df), key=lambda row: row.get("entity_no") or 0):
        value = json.loads(row["msg_value"])
        if row["topic"] == REJECT_TOPIC:
            results[value["poll_id"]] = value["problem"]
        else:
            results.setdefault(row["poll_id"], []).append(value)
    return results


@pytest.mark.parametrize(
    ("query", "feed"),
    [
        (publish.trip_updates_publish, "trip-updates"),
        (publish.service_alerts_publish, "service-alerts"),
    ],
)
def test_every_feed_entity_is_published_without_nulls(spark, entities_dir, query, feed):
    expected = expected_messages(entities_dir, feed)
    rows = to_dicts(query(spark, entities_dir))
    assert len(rows) == len(expected) > 0
    for row in rows:
        message = expected[row.pop("poll_id"), row.pop("entity_no")]
        assert json.loads(row.pop("msg_value")) == message
        assert row == {"topic": feed, **message}


def test_end_to_end_output_matches_flattened_messages(spark, entities_dir):
    for query, feed, flatten in (
        (end_to_end.trip_updates_end_to_end, "trip-updates", trips.flatten),
        (end_to_end.service_alerts_end_to_end, "service-alerts", alerts.flatten),
    ):
        frames_df = build.frames_df(
            spark, list(expected_messages(entities_dir, feed).values())
        )
        assert_same_rows(query(spark, entities_dir), flatten(frames_df))


def test_envelopes_preserve_topic_and_payload(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = list(expected_envelopes(data_dir))
    rows = to_dicts(publish.vehicle_envelopes_publish(spark, data_dir))
    assert Counter(tuple(row.values())[:3] for row in rows) == Counter(expected)
    for row in rows:
        envelope = {"topic": row["mqtt_topic"], "message": row["message"]}
        assert json.loads(row["msg_value"]) == envelope

    frames_df = build.frames_df(spark, [{"message": text} for _, _, text in expected])
    positions_df = end_to_end.vehicle_positions_end_to_end(spark, data_dir)
    assert_same_rows(positions_df, vehicles.flatten(frames_df))


def test_only_utf8_payloads_on_subscribed_topics_are_forwarded(spark):
    text = '\x00"ä\\ 🚌 '
    received = [
        (ROOT, b""),
        (f"{ROOT}/bus", text.encode()),
        (f"{ROOT}x/bus", b"{}"),
        (ROOT.upper(), b"{}"),
        (f"{ROOT}/bus", b"\xff"),
        (f"{ROOT}/bus", b"\xed\xa0\x80"),
    ]
    rows = [
        {"received_at": NOW, "mqtt_topic": t, "payload": payload}
        for t, payload in received
    ]
    published = to_dicts(messages.from_mqtt(build.table(spark, "mqtt_messages", rows)))
    values = [(row["topic"], json.loads(row["msg_value"])) for row in published]
    assert [value["message"] for topic, value in values if topic == "mqtt-data"] == [
        "",
        text,
    ]
    assert [v["payload_hex"] for topic, v in values if topic == REJECT_TOPIC] == [
        "FF",
        "EDA080",
    ]


def test_weather_documents_are_forwarded_unchanged(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = dict(expected_documents(data_dir))
    rows = to_dicts(publish.weather_publish(spark, data_dir))
    assert len(rows) == len(expected)
    assert {row["poll_id"]: json.loads(row["msg_value"]) for row in rows} == expected

    frames_df = build.frames_df(spark, list(expected.values()))
    assert_same_rows(
        end_to_end.weather_end_to_end(spark, data_dir), weather.flatten(frames_df)
    )


def test_weather_body_must_be_a_single_truthy_json_value(spark):
    cases = {
        "sent": [
            ' {"a": null}\n',
            "[0]",
            "1",
            '"0"',
            '" "',
            "true",
            "0.01",
            '{"a": 1, "a": 2}',
        ],
        "blank_document": ["null", " false", "0", "-0.0e5", '""', "[ ]", "{\n}"],
        "not_json": [
            None,
            "",
            "{} x",
            "1,2",
            "1]",
            "1}",
            '1,"b":2',
            '{"a":',
            "<html>",
            "{'a': 1}",
        ],
    }
    expected = [(outcome, body) for outcome, bodies in cases.items() for body in bodies]
    polls = [
        {"poll_id": poll_id, "fetched_at": NOW, "http_status": 200, "body": body}
        for poll_id, (_, body) in enumerate(expected)
    ]
    results = group_results_by_poll(
        messages.from_weather_polls(build.table(spark, "weather_polls", polls))
    )
    for poll_id, (outcome, body) in enumerate(expected):
        assert results[poll_id] == (
            [json.loads(body)] if outcome == "sent" else outcome
        ), body


def test_feed_polls_are_decoded_or_rejected(spark):
    stop = encode_protobuf((1, 4), (2, encode_protobuf((2, -5))), (4, "s1"))
    update = encode_protobuf(
        (1, encode_protobuf((1, "tä"), (5, "B1"), (99, "unlisted"))),
        (2, stop),
        (2, b""),
    )
    translations = encode_protobuf(
        (1, encode_protobuf((1, "first"), (2, "sv"))),
        (1, encode_protobuf((1, "second"))),
    )
    alert = encode_protobuf(
        (1, encode_protobuf((2, 9))),
        (5, encode_protobuf((5, "s1"))),
        (10, translations),
    )
    body = encode_protobuf(
        (1, encode_protobuf((1, "2.0"))),
        (2, encode_protobuf((3, update))),
        (2, encode_protobuf((5, alert))),
    )
    invalid_utf8 = encode_protobuf(
        (
            2,
            encode_protobuf(
                (
                    5,
                    encode_protobuf(
                        (11, encode_protobuf((1, encode_protobuf((2, b"\xff")))))
                    ),
                )
            ),
        )
    )
    polls = [
        ("trip-updates", 200, body),
        ("service-alerts", 304, body),
        ("trip-updates", 200, b""),
        ("trip-updates", 200, body[:-1]),
        ("trip-updates", 200, body + invalid_utf8),
        ("trip-updates", 200, b"<html>Bad gateway</html>"),
        ("trip-updates", 200, None),
        ("trip-updates", 400, body),
        ("trip-updates", None, body),
        ("Trip-Updates", 200, body),
    ]
    rows = [
        {
            "poll_id": poll_id,
            "feed": feed,
            "fetched_at": NOW,
            "http_status": status,
            "body": content,
        }
        for poll_id, (feed, status, content) in enumerate(polls)
    ]
    empty_start_fields = {"start_time": "", "start_date": ""}
    alert_message = {
        "active_period": [{"start": 0, "end": 9}],
        "informed_entity": [{"agency_id": "", "route_id": "", "stop_id": "s1"}],
        "header_text": "first",
        "description_text": "",
    }
    assert group_results_by_poll(
        messages.from_feed_polls(build.table(spark, "feed_polls", rows))
    ) == {
        0: [
            build.trip(("s1", -5, 0), ("", 0, 0), trip_id="tä", **empty_start_fields),
            expected_trip(None),
        ],
        1: [expected_alert(None), alert_message],
        **dict.fromkeys((3, 4, 5), "corrupt_body"),
        6: "no_body",
        7: "http_400",
        8: "no_answer",
        9: "unknown_feed",
    }


def test_sample_polls_yield_sequentially_numbered_messages_matching_poll_body(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    polls = {poll["poll_id"]: poll for poll in read_rows(data_dir, "feed_polls")}
    rows = to_dicts(publish.feed_polls_publish(spark, data_dir))
    message_counts = Counter(row["poll_id"] for row in rows)
    assert len(message_counts) > len(polls) * 0.8
    assert {(row["poll_id"], row["entity_no"]) for row in rows} == {
        (poll_id, entity_no)
        for poll_id, count in message_counts.items()
        for entity_no in range(count)
    }
    for row in rows:
        poll, message = polls[row["poll_id"]], json.loads(row["msg_value"])
        assert (row["topic"], poll["http_status"] < 400) == (poll["feed"], True)
        assert row["title"] == message.get("trip_id", message.get("header_text"))
        assert row["title"].encode() in poll["body"]
        items = message.get("stop_time_updates", message.get("informed_entity"))
        assert row["item_count"] == len(items)


def test_publisher_resumes_from_checkpoint_and_counts_rejects(spark, tmp_path):
    def run_publisher(*statuses):
        polls = [
            {"poll_id": s, "fetched_at": NOW, "http_status": s, "body": "1"}
            for s in statuses
        ]
        build.add_file(tmp_path, "weather_polls", polls)
        query = publish.WEATHER_PUBLISHER.start(
            spark, str(tmp_path), topics, f"{tmp_path}/job"
        )
        query.awaitTermination()
        return tuple(query.lastProgress.observedMetrics["messages"])

    topics = FolderTopics(f"{tmp_path}/topics")
    assert run_publisher(200, 500) == (1, 1)
    assert run_publisher(200, 200) == (2, 0)
    records = to_dicts(topics.read(spark, WEATHER_TOPIC))
    assert (
        len({(row["msg_partition"], row["msg_offset"]) for row in records})
        == len(records)
        == 3
    )
    assert {(row["msg_key"], row["msg_value"]) for row in records} == {(None, b"1")}
    assert topics.read(spark, REJECT_TOPIC).count() == 1
