"""End-to-end tests that run each job type through the CLI."""

import re
from pathlib import Path

import pytest

from linepulse import cli
from linepulse.catalog import all_queries
from linepulse.sources.topics import FolderTopics
from tests import build
from tests.compare import to_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to a directory of small test tables."""
    poll = {
        "poll_id": 1,
        "fetched_at": build.utc_datetime(1),
        "http_status": 200,
        "body": '{"dt": 5}',
    }
    build.write_tables(
        tmp_path,
        vehicle_frames=build.records([build.vehicle()], "mqtt-data"),
        trip_frames=build.records(
            [build.trip(("a", 1, 2)), build.trip()], "trip-updates"
        ),
        weather_polls=[poll],
        transit_routes=[{"route_id": "B1", "transport_mode": "bus"}],
    )
    return lambda command: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_docs_list_every_query():
    markdown = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", markdown, re.MULTILINE)) == list(
        all_queries()
    )


def test_run_prints_or_writes_result(spark, run, tmp_path, capsys):
    run("run trip_updates --data @")
    assert "1970-01-01 00:00:02" in capsys.readouterr().out
    run(
        "run trip_updates_backfill --data @ --output @/out --days 2024-03-12 --result @/result"
    )
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/result"), "stop_id") == [
        (None,),
        ("a",),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/stop_times").count() == 2


def test_consumer_reads_published_records(spark, run, tmp_path):
    run("publish weather --data @ --topics @/topics --output @/publisher --once")
    run("consume weather --topics @/topics --output @/consumer --start earliest --once")
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/consumer/rows"), "timestamp"
    ) == [(5,)]


def test_consumer_runs_from_dedicated_entry_point(spark, run, tmp_path, monkeypatch):
    options = [
        "--data",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
        "--outer",
        "--once",
    ]
    monkeypatch.setattr("sys.argv", ["linepulse-consume-trips", *options])
    cli.consume_trips()
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/out/rows"), "Stop ID") == [
        ("N/A",),
        ("a",),
    ]


def test_ingest_archive_and_replay(spark, run, tmp_path):
    run("ingest --data @ --output @/tables --once")
    assert spark.read.parquet(f"{tmp_path}/tables/vehicle_frames/rows").count() == 1
    run("archive --data @ --output @/archive --once")
    run(
        "replay --archive @/archive --topic trip-updates --first-day 2024-03-12"
        " --last-day 2024-03-12 --topics @/topics --output @/replay"
    )
    assert FolderTopics(f"{tmp_path}/topics").read(spark, "trip-updates").count() == 2


def test_queries_run_on_stored_topic_records(spark, run, tmp_path):
    run("publish weather --data @ --topics @/topics --output @/publisher --once")
    for _ in range(2):
        run("store --topics @/topics --into @/landed --output @/store --once")
    run("run combined_feed --data @/landed --result @/result")
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/result"), "timestamp") == [
        ("5",)
    ]


def test_follow_maintains_live_table(spark, run, tmp_path):
    run("follow active-fleet --data @ --routes @ --output @/out --once")
    results_df = spark.read.parquet(f"{tmp_path}/out/results")
    assert to_sorted_tuples(results_df, "transport_mode", "vehicles") == [("bus", 1)]
    run("show active-fleet --routes @ --output @/out --result @/export --format json")
    assert to_sorted_tuples(spark.read.json(f"{tmp_path}/export"), "positions") == [
        (1,)
    ]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run fleet_daily --data @ --cut 2024-04-01", "--cut does not apply"),
        ("consume vehicles --data @ --output @/out --outer", "--outer does not apply"),
        ("follow active-fleet --data @ --output @/out", "needs --routes"),
    ],
)
def test_rejects_invalid_option_combinations(run, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(command)
