"""Models: the right examples, held-out accuracy, no knowledge of the future, and no history."""

import json
import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from linepulse.feeds.trips import CALL_KEY
from linepulse.feeds.vehicles import POSITION_KEY, RUN_KEY
from linepulse.models import regression
from linepulse.models.arrival_correction import arrival_time_correction
from linepulse.models.causes import lateness_cause_attribution
from linepulse.models.evaluation import DEFAULT_CUTOFF, read_latest_report
from linepulse.models.forecast import lateness_forecast, lateness_forecast_backtest
from linepulse.models.live_forecast import LiveForecasts, lateness_forecast_stream
from linepulse.models.route_clusters import route_performance_clusters
from linepulse.models.run_outlook import incident_risk, late_run_classifier
from linepulse.operators.clustering import with_cluster
from linepulse.schemas import TABLE_SCHEMAS, TOPIC_TABLES
from linepulse.sources.tables import read_table
from linepulse.sources.topics import StoredTopics
from linepulse.storage.scratch import create_local_df
from tests import build
from tests.awkward import generate_edge_case_tables
from tests.compare import (
    assert_same_rows,
    to_dicts,
    sort_rows,
    run_statement,
    to_sorted_tuples,
)

CUTOFF_TIME = DEFAULT_CUTOFF.timestamp()
# Three and a half days after the cut; one copy of the tables ends here.
END_TIME = CUTOFF_TIME + 302_400
WEEK_SECONDS = 7 * 86_400

# Per query: the statement of its examples, their time, the columns that both have, its estimate.
_FORECAST = ("forecast_examples", "tsi")
MODELS = {
    lateness_forecast: (
        *_FORECAST,
        (*POSITION_KEY, "lateness", "actual_lateness"),
        "predicted_lateness",
    ),
    lateness_forecast_stream: (
        *_FORECAST,
        (*POSITION_KEY, "route_id", "lateness"),
        "predicted_lateness",
    ),
    late_run_classifier: (
        "finish_examples",
        "first_time",
        (*RUN_KEY, "finished_late"),
        "probability",
    ),
    incident_risk: (
        "incident_examples",
        "first_time",
        (*RUN_KEY, "had_incident"),
        "risk",
    ),
    arrival_time_correction: (
        "arrival_examples",
        "announced_at",
        (*CALL_KEY, "announced_arrival", "actual_shift"),
        "predicted_shift",
    ),
}
parametrize_models = pytest.mark.parametrize("query", MODELS)


def run_queries(spark, data_dir, folder, queries=MODELS, **options):
    def run(query):
        return to_dicts(query(spark, data_dir, f"{folder}/{query.__name__}", **options))

    with ThreadPoolExecutor(6) as pool:
        return dict(zip(queries, pool.map(run, queries)))


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir, output):
    return run_queries(spark, sample_dir, output, [*MODELS, lateness_forecast_backtest])


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_dir, output):
    return run_queries(
        spark, awkward_dir, output / "awkward", [*MODELS, lateness_forecast_backtest]
    )


@pytest.fixture(params=["sample", "awkward"])
def case(request):
    """A folder of tables and the models' results on it."""
    return tuple(
        map(request.getfixturevalue, (f"{request.param}_dir", f"on_{request.param}"))
    )


def rmse(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


def forecast_targets(data_dir):
    examples = to_dicts(run_statement(data_dir, "forecast_examples"))
    return [row for row in examples if row["target_time"] is not None]


@parametrize_models
def test_every_example_from_the_cut_on_gets_a_finite_estimate(case, query):
    data_dir, results = case
    name, time, columns, estimate = MODELS[query]
    examples = (
        row
        for row in to_dicts(run_statement(data_dir, name))
        if row[time] >= CUTOFF_TIME
    )
    expected = [tuple(row.get(c, row.get("tsi")) for c in columns) for row in examples]
    found = results[query]
    assert [list(row) for row in found[:1]] == [[*columns, estimate]]
    assert sort_rows(tuple(row.values())[:-1] for row in found) == sort_rows(
        row for row in expected if None not in row
    )
    assert all(math.isfinite(row[estimate]) for row in found)


def test_the_forecast_beats_unchanged_lateness_and_reports_both(
    spark, on_sample, output
):
    rows = on_sample[lateness_forecast]
    model = rmse(row["predicted_lateness"] - row["actual_lateness"] for row in rows)
    baseline = rmse(row["lateness"] - row["actual_lateness"] for row in rows)
    assert model < 0.75 * baseline
    assert read_latest_report(spark, f"{output}/lateness_forecast") == pytest.approx(
        {"examples": len(rows), "baseline_rmse": baseline, "model_rmse": model}
    )


def test_the_live_forecast_beats_unchanged_lateness(on_sample, sample_dir):
    rows = {tuple(row.values())[:3]: row for row in on_sample[lateness_forecast_stream]}
    pairs = [
        (
            rows[target["operator"], target["vehicle_id"], target["tsi"]],
            target["actual_lateness"],
        )
        for target in forecast_targets(sample_dir)
        if target["tsi"] >= CUTOFF_TIME
    ]
    baseline = rmse(row["lateness"] - actual for row, actual in pairs)
    assert (
        rmse(row["predicted_lateness"] - actual for row, actual in pairs)
        < 0.8 * baseline
    )


def test_corrected_arrivals_beat_the_announced_ones(spark, on_sample, output):
    rows = on_sample[arrival_time_correction]
    model = rmse(row["predicted_shift"] - row["actual_shift"] for row in rows)
    assert model < 0.9 * rmse(row["actual_shift"] for row in rows)
    report = read_latest_report(spark, f"{output}/arrival_time_correction")
    assert report["model_rmse"] == pytest.approx(model)


@pytest.mark.parametrize(
    ("query", "least"), [(late_run_classifier, 0.9), (incident_risk, 0.7)]
)
def test_classifiers_rank_held_out_runs_well(spark, on_sample, output, query, least):
    outcome, chance = np.array([list(row.values())[-2:] for row in on_sample[query]]).T
    assert 0 <= chance.min() and chance.max() <= 1
    area = (
        np.sign(np.subtract.outer(chance[outcome == 1], chance[outcome == 0])).mean()
        + 1
    ) / 2
    assert area >= least
    report = read_latest_report(spark, f"{output}/{query.__name__}")
    assert report["roc_auc"] == pytest.approx(area, abs=0.005)


def test_the_backtest_predicts_each_week_from_all_earlier_targets(case):
    data_dir, results = case
    examples = forecast_targets(data_dir)
    target_times = np.array([row["target_time"] for row in examples])
    times = defaultdict(list)
    for row in examples:
        times[row["event_day"]].append(row["tsi"])
    days = [
        (
            day,
            len(of_day),
            (target_times < of_day[0] - (of_day[0] - CUTOFF_TIME) % WEEK_SECONDS).sum(),
        )
        for day, of_day in sorted(times.items())
    ]
    found = sorted(
        tuple(row.values())[:3] for row in results[lateness_forecast_backtest]
    )
    assert found == [day for day in days if day[2]] != []


def test_the_backtest_beats_the_baseline_and_agrees_with_the_forecast(on_sample):
    def squared(days, column):
        return sum(day["examples"] * day[column] ** 2 for day in days)

    days = on_sample[lateness_forecast_backtest]
    assert squared(days, "model_rmse") < 0.6 * squared(days, "baseline_rmse")
    cut_day = [day for day in days if day["event_day"] == DEFAULT_CUTOFF.date()]
    forecasts = [
        row
        for row in on_sample[lateness_forecast]
        if row["timestamp_int"] < CUTOFF_TIME + 86_400
    ]
    expected = rmse(
        row["predicted_lateness"] - row["actual_lateness"] for row in forecasts
    )
    assert cut_day[0]["model_rmse"] == pytest.approx(expected)


@pytest.fixture(scope="module")
def without_the_future(spark, sample_dir, output):
    """The results on tables that lack everything timed after END."""

    def own_time(name, record):
        try:
            value = json.JSONDecoder().raw_decode(record["msg_value"].decode())[0]
            if name == "vehicle_frames":
                message = value["message"]
                return (json.loads(message) if isinstance(message, str) else message)[
                    "VP"
                ]["tsi"]
            if name == "alert_frames":
                kept = [
                    p
                    for p in value["active_period"]
                    if p and not _is_after_end(p["start"])
                ]
                record["msg_value"] = json.dumps(
                    {**value, "active_period": kept}
                ).encode()
                return 0
            return (
                value["dt"]
                if name == "weather_frames"
                else record["msg_time"].timestamp()
            )
        except (AttributeError, KeyError, TypeError, ValueError):
            return 0

    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }
    for name in TOPIC_TABLES.values():
        tables[name] = [
            row for row in tables[name] if not _is_after_end(own_time(name, row))
        ]
    return run_queries(
        spark, build.write_tables(output / "past", **tables), output / "past-models"
    )


def _is_after_end(time):
    return isinstance(time, int | float) and time > END_TIME


@parametrize_models
def test_no_estimate_depends_on_what_came_later(
    on_sample, without_the_future, sample_dir, query
):
    name, time, columns, estimate = MODELS[query]
    key = [
        column for column in columns if column in {*POSITION_KEY, *RUN_KEY, *CALL_KEY}
    ]
    lead = 180 if query is late_run_classifier else 0
    earlier = {
        tuple(row.get(c, row.get("tsi")) for c in key)
        for row in to_dicts(run_statement(sample_dir, name))
        if row[time] + lead < END_TIME
    }
    full, past = (
        {tuple(row[c] for c in key): row[estimate] for row in results[query]}
        for results in (on_sample, without_the_future)
    )
    shared = earlier & past.keys()
    assert len(shared) > 100
    assert [past[k] for k in shared] == pytest.approx(
        [full[k] for k in shared], rel=1e-6, abs=1e-6
    )


def test_with_nothing_to_learn_from_the_estimates_are_neutral(
    spark, awkward_dir, output
):
    results = run_queries(
        spark, awkward_dir, output / "untaught", cut=build.utc_datetime(1)
    )
    assert all(results.values())
    for query in (lateness_forecast, lateness_forecast_stream):
        assert all(
            row["predicted_lateness"] == row["lateness"] for row in results[query]
        )
    assert {row["predicted_shift"] for row in results[arrival_time_correction]} == {0}
    assert {row["probability"] for row in results[late_run_classifier]} == {0.5}
    assert {row["risk"] for row in results[incident_risk]} == {0.5}


def test_live_forecasts_do_not_depend_on_the_batches(
    spark, on_awkward, awkward_dir, output, tmp_path
):
    routes = read_table(spark, awkward_dir, "transit_routes")
    trained = f"{output}/awkward/lateness_forecast_stream"
    records = generate_edge_case_tables()["vehicle_frames"]
    for delivery in (records[:700], records[600:]):
        build.add_file(tmp_path, "vehicle_frames", delivery)
        stream = LiveForecasts(
            spark, routes, f"{trained}/model", f"{tmp_path}/job", DEFAULT_CUTOFF
        )
        in_batches = stream.catch_up(StoredTopics(str(tmp_path)))
    assert_same_rows(
        in_batches, LiveForecasts(spark, routes, f"{trained}/model", trained).read()
    )


def test_a_stored_model_is_not_used_with_another_cut(
    spark, on_awkward, awkward_dir, output
):
    trained = f"{output}/awkward/lateness_forecast_stream"
    with pytest.raises(ValueError, match="another cut"):
        lateness_forecast_stream(
            spark,
            awkward_dir,
            trained,
            cut=build.utc_datetime(CUTOFF_TIME - WEEK_SECONDS),
        )


def test_regression_recovers_weights_and_route_effects_per_edition(spark):
    slopes = np.random.default_rng(1).normal(size=4000)
    rows = [
        ("ab"[n % 2], 1.0, float(x), 3 + 2 * float(x) + (-1, 1)[n % 2], n // 2000)
        for n, x in enumerate(slopes)
    ]
    inputs = "route_id string, one double, x double"
    examples = create_local_df(spark, rows, f"{inputs}, target double, n int")
    model = regression.fit(
        examples, ["one", "x"], 1, examples["n"], editions=(-1, 0, 1)
    )
    assert to_sorted_tuples(model.weights, "edition", "examples") == [
        (0, 2000),
        (1, 4000),
    ]
    asked = create_local_df(spark, [(route, 1.0, 1.0) for route in "abc"], inputs)
    estimates = dict(
        to_sorted_tuples(model.estimate(asked, edition=1), "route_id", "estimate")
    )
    assert estimates == pytest.approx({"a": 4, "b": 6, "c": 5}, abs=0.1)


def assert_kmeans_converged(points, labels, clusters):
    """There are so many clusters, and each standardised point is nearest to the mean of its own."""
    points, labels = np.array(points, dtype=float), np.array(labels)
    deviations = np.where(np.ptp(points, axis=0), points.std(axis=0), 1)
    points = (points - points.mean(axis=0)) / deviations
    means = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    assert len(means) == clusters
    for point, label in zip(points, labels):
        distances = {
            other: np.linalg.norm(point - mean) for other, mean in means.items()
        }
        assert distances[label] <= min(distances.values()) + 1e-9


def test_routes_fall_into_four_settled_clusters_named_by_their_lowest_route(
    spark, case
):
    data_dir, _ = case
    result = route_performance_clusters(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop("cluster_id"), run_statement(data_dir, "route_features")
    )
    rows = to_sorted_tuples(result)
    assert_kmeans_converged([row[1:4] for row in rows], [row[4] for row in rows], 4)
    assert all(
        row[4] == min(other[0] for other in rows if other[4] == row[4]) for row in rows
    )


@pytest.mark.parametrize(
    "values", [[1, 1], [1, 1, 2, 3], [0] * 60 + [1, 2, 1000], [5, 6, 7, 8, 9]]
)
def test_there_are_as_many_clusters_as_the_distinct_points_allow(spark, values):
    points = create_local_df(
        spark, [(float(value), 0.1) for value in values], "x double, flat double"
    )
    rows = to_sorted_tuples(with_cluster(points, ["x", "flat"], 4))
    assert_kmeans_converged(
        [row[:2] for row in rows], [row[2] for row in rows], min(4, len(set(values)))
    )


def test_clusters_do_not_depend_on_the_partitioning(spark):
    made = np.random.default_rng(2).uniform(size=(80, 2)).tolist()
    points = create_local_df(spark, made, "x double, y double")
    first, second = (
        with_cluster(points.repartition(n, "x"), ["x", "y"], 6) for n in (2, 7)
    )
    assert to_sorted_tuples(first) == to_sorted_tuples(second)


def test_causes_add_up_to_each_routes_lateness(spark, case):
    data_dir, _ = case
    finals = defaultdict(list)
    causes = defaultdict(list)
    for run in to_dicts(run_statement(data_dir, "runs")):
        if run["last_lateness"] is not None:
            finals[run["route_id"]].append(run["last_lateness"])
    for row in to_dicts(lateness_cause_attribution(spark, data_dir)):
        causes[row["route_id"]].append(row)
    assert causes.keys() == finals.keys()
    for route, rows in causes.items():
        total = sum(row["seconds"] for row in rows)
        assert total == pytest.approx(np.mean(finals[route]), abs=1e-6)
        whole = 1 if any(row["seconds"] > 0 for row in rows) else 0
        assert sum(row["share"] for row in rows) == pytest.approx(whole)


def test_planted_causes_are_found(spark, tmp_path):
    """Each route suffers from the one cause that it is named after, on every other run."""
    reports, readings, notices = [], [], []
    for week in range(12):
        for number, cause in enumerate(
            ("weather", "rush_hour", "incidents", "late_turnaround")
        ):
            struck = week % 2
            start = (
                build.NOON
                + week * WEEK_SECONDS
                + (7200 if struck and cause == "rush_hour" else -7200)
            )
            place = {
                "lat": 60.0 + number,
                "long": 25.0,
                "veh": number,
                "oday": str(week),
            }
            sky = "Snow" if struck and cause == "weather" else "Clear"
            site = {"coord": {"lat": place["lat"], "lon": 25.0}, "id": number}
            readings.append({**site, "dt": start, "weather": [{"main": sky}]})
            first = 300 * (struck and cause == "late_turnaround")
            reports += [
                build.vehicle(start - 1500, route="tight_timetable", dl=0, **place),
                build.vehicle(start - 900, route="tight_timetable", dl=-300, **place),
                build.vehicle(start, route=cause, dl=-first, **place),
                build.vehicle(start + 600, route=cause, dl=-300 * struck, **place),
            ]
            if struck and cause == "incidents":
                notices.append(
                    build.alert([(start, 0)], [(cause, "")], header_text=str(week))
                )
    data_dir = build.write_tables(
        tmp_path,
        vehicle_frames=build.records(reports),
        weather_frames=build.records(readings),
        alert_frames=build.records(notices),
    )
    rows = sorted(
        to_dicts(lateness_cause_attribution(spark, data_dir)),
        key=lambda row: row["share"],
    )
    leading = {row["route_id"]: (row["cause"], row["share"]) for row in rows}
    assert len(leading) == 5
    for route, (cause, share) in leading.items():
        assert (cause, share > 0.7) == (route, True)
