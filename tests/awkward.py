"""Generate small random test feeds with many ties, boundary values and malformed records.

Timestamps cluster around midnight, the DST transition and the models' cutoff. Values fall on and
just either side of every threshold. Some payloads are deliberately corrupted.
"""

import json
import random

from tests import build

# 2024-03-31 00:00 UTC; DST starts an hour later, and the model cutoff is a day later.
MIDNIGHT = 1_711_843_200
START_TIMES = (MIDNIGHT - 1500, MIDNIGHT + 86_400 - 2400)

MODE_BY_ROUTE = {
    "T1": "train",
    "T2": "train",
    "B1": "bus",
    "B2": "bus",
    "Bö": "bus",
    "M": "metro",
    "E": "",
}
ROUTES = (*MODE_BY_ROUTE, "B1", "B1", "T1", "unlisted")
STOPS = tuple(f"s{number}" for number in range(14))
# Points near the service area, the antimeridian, the North Pole and (0, 0).
COORDINATES = (
    (60.2, 24.9),
    (60.2, 24.9),
    (60.21, 24.95),
    (10.0, 179.9995),
    (89.9995, 30.0),
    (0.0, 0.001),
)

MALFORMED_PAYLOADS = (
    None,
    b"",
    b"{bad",
    b"5",
    b"[]",
    b"{}",
    b"null",
    b"  ",
    b'{"message": "{\\"VP\\": {',
)
INVALID_VALUES = (None, "", "NaN", "Infinity", "7", 1.5, True, 2**40, 0, -1)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "vehicle_frames": _generate_records(
            rng, "mqtt-data", _generate_vehicle_reports(rng)
        ),
        "trip_frames": _generate_records(
            rng, "trip-updates", _generate_trip_updates(rng)
        ),
        "alert_frames": _generate_records(rng, "service-alerts", _generate_alerts(rng)),
        "weather_frames": _generate_records(
            rng, "weather-data", _generate_weather(rng)
        ),
        "transit_routes": [
            {"route_id": r, "transport_mode": mode} for r, mode in MODE_BY_ROUTE.items()
        ],
        "transit_stops": list(_generate_stops(rng)),
        "feed_entities": list(_generate_entities(rng)),
        "feed_polls": list(_generate_polls(rng, (None, b"", b"\x12\x00", b"\xff"))),
        "weather_polls": list(
            _generate_polls(rng, (None, "", "{}", '{"name": "Kylä"}'))
        ),
        "timetable_trips": list(_generate_timetable_trips(rng)),
        "timetable_stop_times": list(_generate_stop_times(rng)),
    }


def _generate_records(rng, topic, timestamped_values):
    """Return shuffled records, some duplicated, late, malformed or with the wrong topic."""
    messages = list(timestamped_values)
    messages += [
        (time + rng.choice((0, 1, 90_000)), value) for time, value in messages[::7]
    ]
    messages += [(rng.choice(START_TIMES), value) for value in MALFORMED_PAYLOADS]
    rng.shuffle(messages)
    times, values = zip(*messages)
    rows = build.records(values, topic, times)
    for row in rows[::23]:
        row["topic"] = rng.choice(
            ("mqtt-data", "weather-data", "Weather-Data", "", "a/b=ö")
        )
    return rows


def _corrupt_fields(rng, fields: dict, rate: float) -> dict:
    """With probability `rate`, uppercase one field's name or give it an invalid value."""
    fields = dict(fields)
    if rng.random() < rate:
        name = rng.choice(list(fields))
        if rng.random() < 0.3:
            fields[name.upper()] = fields.pop(name)
        else:
            fields[name] = rng.choice(INVALID_VALUES)
    return fields


def _jitter_location(rng, location):
    latitude, longitude = (value + rng.randrange(-3, 4) * 0.0007 for value in location)
    return min(latitude, 90.0), longitude - 360 * (longitude > 180)


def _random_journey(rng):
    return rng.choice(ROUTES), rng.choice((30, 31)), rng.choice((1, 25, 23))


def _generate_vehicle_reports(rng):
    gaps = (1, 30, 30, 60, 60, 60, 60, 90, 120, 120, 121) * 3 + (
        300,
        420,
        599,
        600,
        1800,
        15_000,
    )
    for operator, vehicle_number, time in (
        (o, n, t) for o in (1, 2) for n in (1, 2, 3) for t in START_TIMES
    ):
        location = rng.choice(COORDINATES)
        is_stationary = False
        delay = 0
        journeys = [_random_journey(rng) for _ in range(5)]
        for step in range(260 if (operator, vehicle_number) == (1, 1) else 60):
            time += rng.choice(gaps)
            is_stationary ^= rng.random() < 0.2
            if rng.random() < 0.4:
                delay = rng.choice((-61, -60, 0, 180, 181, 181, 300, 301, 301, 900))
            route, day, hour = journeys[(step // 15 + (rng.random() < 0.03)) % 5]
            latitude, longitude = _jitter_location(
                rng, rng.choice((location,) * 20 + COORDINATES)
            )
            report = {
                "oper": operator,
                "veh": vehicle_number,
                "tsi": time,
                "route": route,
                "oday": f"2024-03-{day}",
                "start": f"{hour % 24:02}:10",
                "lat": rng.choice((latitude,) * 30 + (0, 91.0)),
                "long": rng.choice((longitude,) * 30 + (0, 181.0)),
                "spd": rng.choice(
                    (0, 0.49) if is_stationary else (0.5, 1.99, 2, 14.5, -1.0)
                ),
                "drst": 0 if is_stationary else rng.choice((0, 1, 1, 2)),
                "acc": rng.choice((0.1,) * 12 + (-2.49, -2.5)),
                "dl": -delay,
                "occu": rng.choice((0, 1, 79, 80, 100, 101)) * (vehicle_number != 2),
            }
            for _ in range(rng.choice((1,) * 8 + (3,))):
                published_at = time + rng.choice((-1.5, 0.2, 0.2, 0.2, 60.9, 61, 4000))
                source = f"/hfp/v2/journey/ongoing/vp/bus/00{operator}/{rng.choice(INVALID_VALUES)}//ä"
                yield published_at, build.vehicle(
                    source=source, **_corrupt_fields(rng, report, 0.15)
                )
                changed_field = rng.choice(("route", "oday"))
                report = {**report, changed_field: rng.choice(ROUTES), "dl": 1}


def _generate_trip_updates(rng):
    def perturb_timestamp(time):
        return rng.choice((time,) * 12 + (time - 1, time + 1, 0, time * 1000, None))

    for trip_index in range(90):
        route, day, hour = _random_journey(rng)
        start_time = rng.choice(START_TIMES) + 60 * rng.randrange(90)
        first_stop = rng.randrange(len(STOPS))
        stop_ids = [
            STOPS[(first_stop + rng.choice((1, 1, 2)) * n) % len(STOPS)]
            for n in range(6)
        ]
        stop_ids = ["far-1", "far-2", "far-3"] if trip_index % 30 == 0 else stop_ids
        for revision in range(rng.choice((1, 2, 3, 12))):
            time, stops = start_time + rng.choice((0, 0, 0, 60)), []
            for stop_id in stop_ids:
                time += rng.choice((120,) * 10 + (0, 60, 900))
                stops.append(
                    (
                        rng.choice((stop_id,) * 25 + ("", None)),
                        perturb_timestamp(time),
                        perturb_timestamp(time),
                    )
                )
            update = build.trip(
                *stops[revision // 4 :],
                trip_id=f"trip-{trip_index % 70}",
                route_id=route,
                start_date=f"202403{day}",
                start_time=f"{hour:02}:10:00",
            )
            update["stop_time_updates"] += rng.choice(([],) * 20 + ([None], [5]))
            published_at = start_time + rng.choice(
                (-600, -300, 0, 0, 0.5, 120, 300, 900)
            )
            yield published_at, _corrupt_fields(rng, update, 0.1)


def _generate_alerts(rng):
    def random_period():
        start = rng.choice(START_TIMES) + 600 * rng.randrange(-2, 30)
        end = start + 600 * rng.choice((-1, 0, 1, 1, 2, 30))
        starts = (start,) * 15 + (0, None)
        ends = (end,) * 15 + (0, end * 1000)
        return rng.choice(starts), rng.choice(ends)

    for _ in range(90):
        periods = [random_period() for _ in range(rng.choice((0,) + (1, 2, 4) * 5))]
        entities = [
            (rng.choice(("", rng.choice(ROUTES))), rng.choice(("", rng.choice(STOPS))))
            for _ in range(rng.choice((0, 1, 3, 8)))
        ]
        texts = {
            "header_text": rng.choice(("", None, "🚧", "a", "A", "a ", "b\nc", "d")),
            "description_text": rng.choice(("", None, "a", "x", "y")),
        }
        published_at = rng.choice(START_TIMES) + rng.randrange(3)
        yield published_at, _corrupt_fields(
            rng, build.alert(periods, entities, **texts), 0.1
        )


def _generate_weather(rng):
    sites = [_jitter_location(rng, location) for location in COORDINATES] + [
        (60.3, 25.0),
        (60.3, 25.0),
        (0, 0),
    ]
    for _ in range(140):
        site_id = rng.randrange(len(sites))
        time = rng.choice(START_TIMES) + 30 * rng.randrange(-60, 400)
        conditions = rng.choices(
            ("Rain", "Snow", "Clear", "rain", ""), k=rng.randrange(3)
        )
        observation = {
            "coord": _corrupt_fields(
                rng, dict(zip(("lat", "lon"), sites[site_id])), 0.05
            ),
            "weather": [
                {"main": name, "description": name.lower()} for name in conditions
            ],
            "main": _corrupt_fields(
                rng, {"temp": rng.randrange(-20, 20) / 4, "humidity": 80}, 0.2
            ),
            "wind": {"speed": rng.randrange(30) / 2},
            "dt": time,
            "id": site_id,
            "name": rng.choice(("Kylä", "")),
        }
        payload = json.dumps(
            _corrupt_fields(rng, observation, 0.1)
        ).encode() + rng.choice((b"", b" ok"))
        yield time + rng.choice((5, 5, 20_000)), payload
        yield time + 5, {
            **observation,
            "id": rng.choice((site_id, 6, 7)),
            "wind": {"speed": 99},
        }


def _generate_stops(rng):
    for i, stop_id in enumerate(STOPS[:-1]):
        latitude, longitude = (
            (60.2, 24.9) if i < 2 else _jitter_location(rng, COORDINATES[i % 6])
        )
        yield {
            "stop_id": stop_id,
            "stop_lat": None if i == 12 else latitude,
            "stop_lon": longitude,
            "parent_station": f"P{i // 2}" if i < 8 else rng.choice((None, "")),
        }


def _generate_entities(rng):
    def nullable(value):
        return rng.choice((value,) * 5 + (None,))

    def nullable_list(factory):
        return nullable([nullable(factory()) for _ in range(rng.randrange(4))])

    def make_stop_update():
        return {
            "stop_id": nullable(rng.choice(("", *STOPS[:3]))),
            "arrival": nullable({"time": nullable(MIDNIGHT)}),
            "departure": nullable({"time": MIDNIGHT * 1000}),
            "schedule_relationship": nullable(rng.choice(("SKIPPED", "skipped"))),
        }

    def make_translation():
        language = rng.choice(("fi", "FI", "sv", "en ", "En"))
        return {"text": nullable(f'"{language}"\n🚧'), "language": nullable(language)}

    for i in range(200):
        trip_descriptor = {
            "trip_id": nullable(rng.choice(("", "a", "b", "c", "d", "e"))),
            "route_id": nullable(rng.choice(("", "B1", "B2"))),
            "start_date": nullable(rng.choice(("20240330", "20240331"))),
            "schedule_relationship": nullable(
                rng.choice(("CANCELED", "ADDED", "SCHEDULED"))
            ),
        }
        alert = {
            "active_period": nullable_list(
                lambda: {"start": nullable(MIDNIGHT), "end": nullable(MIDNIGHT * 1000)}
            ),
            "informed_entity": nullable_list(
                lambda: {"route_id": nullable("B1"), "stop_id": nullable("s1")}
            ),
            "header_text": nullable({"translation": nullable_list(make_translation)}),
            "description_text": nullable(
                {"translation": nullable_list(make_translation)}
            ),
        }
        yield {
            "poll_id": i // 5,
            "entity_no": i % 5,
            "feed": rng.choice(
                ("trip-updates", "service-alerts") * 3 + ("Trip-Updates",)
            ),
            "fetched_at": build.utc_datetime(MIDNIGHT + rng.randrange(-2, 2)),
            "entity_id": rng.choice("abcdefghAB "),
            "is_deleted": rng.choice((None, None, False, True)),
            "trip_update": rng.choice(
                (
                    None,
                    {
                        "trip": nullable(trip_descriptor),
                        "stop_time_update": nullable_list(make_stop_update),
                    },
                )
            ),
            "alert": nullable(alert),
        }


def _generate_timetable_trips(rng):
    dates = ("20240330", "20240331", "2024-03-31", "20241301", "20990101", "20240402")
    for trip_key in range(160):
        route, _, hour = _random_journey(rng)
        yield {
            "trip_key": trip_key,
            "trip_id": f"trip-{trip_key // 2}" if trip_key else "",
            "start_date": (
                dates[trip_key % 2] if trip_key < 150 else dates[trip_key % 6]
            ),
            "route_id": rng.choice((route,) * 20 + ("",)),
            "direction_id": rng.choice((0,) * 8 + (1, 2, None)),
            "start_time": rng.choice(
                (f"{hour}:10:00",) * 9 + (f"{hour:02}:10:59", "1:10", None)
            ),
        }


def _generate_stop_times(rng):
    def random_time_string(minutes):
        text = f"{25 + minutes // 60}:{minutes % 60:02}:00"
        return rng.choice((text,) * 12 + (None, "", f"{text} ", "25:60:00", "1:00:00"))

    for trip_key in range(-1, 158):
        minutes = rng.randrange(30, 120)
        for sequence in sorted(rng.sample(range(-9, 50_000), 9)):
            minutes += rng.choice((0, 2, 2, 5))
            yield {
                "trip_key": trip_key,
                "stop_sequence": sequence,
                "stop_id": rng.choice((*STOPS, "", None)),
                "arrival_time": random_time_string(minutes),
                "departure_time": random_time_string(minutes + rng.randrange(2)),
            }


def _generate_polls(rng, bodies):
    for poll_id in range(120):
        yield {
            "poll_id": poll_id,
            "feed": rng.choice(("trip-updates", "service-alerts", "Trip-Updates")),
            "fetched_at": build.utc_datetime(MIDNIGHT + rng.choice((-0.5, 0, 30))),
            "http_status": rng.choice((200, 200, 200, 304, 399, 400, None)),
            "body": rng.choice(bodies),
        }
