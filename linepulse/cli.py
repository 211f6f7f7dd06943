"""Run the library's queries, publishers, consumers and live tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linepulse.catalog import all_queries
from linepulse.models.live_forecast import LiveForecasts
from linepulse.plans.fleet.punctuality import RoutePunctuality
from linepulse.plans.tables.history import PredictionHistory
from linepulse.session import build_session
from linepulse.sources.tables import read_table
from linepulse.sources.topics import (
    EARLIEST,
    LATEST,
    FolderTopics,
    KafkaTopics,
    StoredTopics,
    Subscription,
    TopicSource,
)
from linepulse.streaming.consumers import archive, flat, ingest
from linepulse.streaming.monitors.missed_trips import MissedTrips
from linepulse.streaming.monitors.next_stop import NextStops
from linepulse.streaming.monitors.run_warnings import LateEpisodes, Standstills
from linepulse.streaming.monitors.sessions import DutySessions
from linepulse.streaming.monitors.volume import FeedVolume
from linepulse.streaming.monitors.windows import ActiveFleet, RouteLateness
from linepulse.streaming.publishers import publish
from linepulse.streaming.running import LiveTable, await_all
from linepulse.streaming.upserts.chosen import LatestVehicleStates, WeatherObservations
from linepulse.streaming.upserts.counted import AlertCatalog, StopCalls

CONSUMERS = {
    "vehicles": flat.VEHICLE_CONSUMER,
    "trips": flat.TRIP_CONSUMER,
    "alerts": flat.ALERT_CONSUMER,
    "weather": flat.WEATHER_CONSUMER,
    "combined": flat.COMBINED_CONSUMER,
}

PUBLISHERS = {
    "feed-polls": publish.FEED_POLL_PUBLISHER,
    "trips": publish.TRIP_PUBLISHER,
    "alerts": publish.ALERT_PUBLISHER,
    "vehicles": publish.VEHICLE_PUBLISHER,
    "weather": publish.WEATHER_PUBLISHER,
}

STREAMING_TABLES = {
    "vehicle-states": LatestVehicleStates,
    "stop-calls": StopCalls,
    "alert-catalog": AlertCatalog,
    "weather-observations": WeatherObservations,
    "prediction-history": PredictionHistory,
    "route-punctuality": RoutePunctuality,
    "feed-volume": FeedVolume,
    "route-lateness": RouteLateness,
    "active-fleet": ActiveFleet,
    "duty-sessions": DutySessions,
    "late-episodes": LateEpisodes,
    "standstills": Standstills,
    "next-stops": NextStops,
    "missed-trips": MissedTrips,
    "forecasts": LiveForecasts,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("linepulse").setLevel(logging.INFO)
    args.command(args)


def _make_consumer_entry_point(feed: str) -> Callable[[], None]:
    return lambda: main(["consume", feed, *sys.argv[1:]])


consume_vehicles = _make_consumer_entry_point("vehicles")
consume_trips = _make_consumer_entry_point("trips")
consume_alerts = _make_consumer_entry_point("alerts")
consume_weather = _make_consumer_entry_point("weather")
consume_combined = _make_consumer_entry_point("combined")


def _list(args: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a query over the stored tables."""
    query = all_queries()[args.name]
    given = {name: getattr(args, name) for name in ("output", "cut", "start", "days")}
    _output_result(
        query(_get_spark_session(args), args.data, **_validate_options(query, **given)),
        args,
    )


def _consume(args: argparse.Namespace) -> None:
    """Flatten one feed into a sink."""
    consumer = CONSUMERS[args.name]
    changed = _validate_options(
        Subscription, start=args.start, max_records=args.max_records
    )
    consumer = replace(
        consumer,
        subscription=replace(consumer.subscription, **changed),
        flatten=partial(
            consumer.flatten, **_validate_options(consumer.flatten, outer=args.outer)
        ),
    )
    stream = consumer.start(
        _get_spark_session(args),
        _build_source(args),
        args.output,
        _get_trigger_interval(args),
        args.sink,
    )
    await_all([stream])


def _ingest(args: argparse.Namespace) -> None:
    """Flatten all four feeds, each into a table of its own."""
    feeds = ingest.LIVE_FEEDS if args.live else ingest.FEEDS
    await_all(
        ingest.start_consumers(
            _get_spark_session(args),
            _build_source(args),
            args.output,
            _get_trigger_interval(args),
            feeds,
        )
    )


def _store(args: argparse.Namespace) -> None:
    """Store the records of all topics as the tables that the queries read."""
    spark = _get_spark_session(args)
    interval = _get_trigger_interval(args)
    await_all(
        archive.start_table_ingestion(
            spark, _build_source(args), args.into, args.output, interval
        )
    )


def _archive(args: argparse.Namespace) -> None:
    """Archive the records of all topics untouched."""
    await_all(
        [
            archive.start_archive(
                _get_spark_session(args),
                _build_source(args),
                args.output,
                _get_trigger_interval(args),
            )
        ]
    )


def _replay(args: argparse.Namespace) -> None:
    """Publish a topic's archived records again."""
    wanted = (args.archive, args.topic, (args.first_day, args.last_day))
    await_all(
        [
            archive.start_replay(
                _get_spark_session(args), *wanted, _build_transport(args), args.output
            )
        ]
    )


def _publish(args: argparse.Namespace) -> None:
    """Publish captured polls or messages."""
    publisher = PUBLISHERS[args.name]
    interval = _get_trigger_interval(args)
    await_all(
        [
            publisher.start(
                _get_spark_session(args),
                args.data,
                _build_transport(args),
                args.output,
                interval,
            )
        ]
    )


def _follow(args: argparse.Namespace) -> None:
    """Keep a live table up to date."""
    await_all(
        [
            _build_streaming_table(args).start(
                _build_source(args), _get_trigger_interval(args)
            )
        ]
    )


def _show(args: argparse.Namespace) -> None:
    """Show or export a live table as it stands."""
    _output_result(_build_streaming_table(args).read(), args)


def _build_streaming_table(args: argparse.Namespace) -> LiveTable:
    spark = _get_spark_session(args)
    kind = STREAMING_TABLES[args.name]
    routes = args.routes and read_table(spark, args.routes, "transit_routes")
    timetable = args.timetable and read_table(spark, args.timetable, "timetable_trips")
    given = {"routes": routes, "timetable": timetable, "model": args.model}
    return kind(**_validate_options(kind, spark=spark, output=args.output, **given))


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.result:
        result.write.save(args.result, args.format)
    else:
        result.show(truncate=False)


def _validate_options(target: Callable, **options: object) -> dict[str, object]:
    """The options that were given. Exits if the target lacks one of those or needs another."""
    parameters = inspect.signature(target).parameters
    for name, value in options.items():
        if value is not None and name not in parameters:
            raise SystemExit(f"--{name} does not apply to this job")
        is_needed = (
            name in parameters and parameters[name].default is inspect.Parameter.empty
        )
        if value is None and is_needed:
            raise SystemExit(f"this job needs --{name}")
    return {name: value for name, value in options.items() if value is not None}


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    active = SparkSession.getActiveSession()
    return active or build_session(
        f"linepulse {args.name}", args.master, dict(args.conf)
    )


def _get_trigger_interval(args: argparse.Namespace) -> str | None:
    return None if args.once else args.every or "0 seconds"


def _build_transport(args: argparse.Namespace) -> KafkaTopics | FolderTopics:
    if args.kafka:
        return KafkaTopics(args.kafka, dict(args.kafka_option))
    return FolderTopics(args.topics)


def _build_source(args: argparse.Namespace) -> TopicSource:
    return StoredTopics(args.data) if args.data else _build_transport(args)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def _start(text: str) -> str | datetime:
    return text if text in (EARLIEST, LATEST) else _instant(text)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_stream_options(parser: argparse.ArgumentParser, reads_topics: bool) -> None:
    carrier = parser.add_mutually_exclusive_group(required=True)
    carrier.add_argument("--kafka", metavar="HOST:PORT", help="bootstrap servers")
    carrier.add_argument(
        "--topics", metavar="DIR", help="a shared folder that carries the topics"
    )
    if reads_topics:
        carrier.add_argument(
            "--data", metavar="DIR", help="play the stored tables as topics"
        )
    parser.add_argument(
        "--kafka-option",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    parser.add_argument(
        "--output", required=True, metavar="DIR", help="for tables and progress"
    )


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument("--every", help="time between batches, as '30 seconds'")
    pace.add_argument("--once", action="store_true", help="take what is there and end")


def _build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="linepulse", description=__doc__)
    commands = root.add_subparsers(required=True)

    def add(command: Callable, names: Sequence[str] = ()) -> argparse.ArgumentParser:
        title = command.__name__.lstrip("_")
        parser = commands.add_parser(
            title, help=command.__doc__, description=command.__doc__
        )
        parser.set_defaults(command=command, name=title)
        if names:
            parser.add_argument(
                "name", choices=names, metavar="NAME", help=", ".join(names)
            )
        parser.add_argument("--master", help="unless spark-submit has set it")
        parser.add_argument(
            "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
        )
        return parser

    add(_list)

    run = add(_run, list(all_queries()))
    run.add_argument("--data", required=True, metavar="DIR", help="the stored tables")
    run.add_argument(
        "--output", metavar="DIR", help="keep the query's own tables and models here"
    )
    run.add_argument(
        "--cut", type=_instant, help="ISO time at which a model's history ends"
    )
    run.add_argument("--start", type=_start, help="earliest, latest or an ISO time")
    run.add_argument(
        "--days", type=date.fromisoformat, nargs="+", help="the days to backfill"
    )

    consume = add(_consume, list(CONSUMERS))
    consume.add_argument("--sink", default="parquet", choices=flat.SINKS)
    consume.add_argument("--start", type=_start, help="earliest, latest or an ISO time")
    consume.add_argument("--max-records", type=int, help="per batch; 0 for no limit")
    consume.add_argument(
        "--outer",
        action="store_const",
        const=True,
        help="keep trips and alerts with empty lists",
    )

    follow = add(_follow, list(STREAMING_TABLES))
    show = add(_show, list(STREAMING_TABLES))
    show.add_argument(
        "--output", required=True, metavar="DIR", help="as given to follow"
    )
    for parser in (follow, show):
        parser.add_argument(
            "--routes", metavar="DIR", help="the folder that holds transit_routes"
        )
        parser.add_argument(
            "--timetable", metavar="DIR", help="the folder of timetable_trips"
        )
        parser.add_argument(
            "--model", metavar="DIR", help="the stored model, for forecasts"
        )

    for parser in (run, show):
        parser.add_argument(
            "--result", metavar="DIR", help="write the result to this new folder"
        )
        parser.add_argument(
            "--format", default="parquet", choices=("parquet", "json", "orc")
        )

    store = add(_store)
    store.add_argument(
        "--into", required=True, metavar="DIR", help="the folder of the tables"
    )

    together = add(_ingest)
    together.add_argument(
        "--live", action="store_true", help="vehicles and weather, from now on"
    )

    for parser in (consume, follow, store, together, add(_archive)):
        _add_stream_options(parser, reads_topics=True)
        _add_trigger_options(parser)

    send = add(_publish, list(PUBLISHERS))
    send.add_argument("--data", required=True, metavar="DIR", help="the captured input")
    _add_stream_options(send, reads_topics=False)
    _add_trigger_options(send)

    replay = add(_replay)
    replay.add_argument("--archive", required=True, metavar="DIR")
    replay.add_argument("--topic", required=True)
    replay.add_argument("--first-day", required=True, type=date.fromisoformat)
    replay.add_argument("--last-day", required=True, type=date.fromisoformat)
    _add_stream_options(replay, reads_topics=False)
    return root
