"""Lateness forecasts for the live vehicle stream, using a model trained in batch.

Features are derived from each report alone, so scoring is stateless and a forecast does not depend
on which micro-batch its report arrives in.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import vehicles
from linepulse.feeds.registers import with_transport_mode
from linepulse.feeds.vehicles import POSITION_KEY, RUN_KEY, SERVICE_KEY
from linepulse.functions.times import (
    before,
    to_epoch_micros,
    epoch_to_local_ntz,
    epoch_to_utc_date,
)
from linepulse.functions.values import all_not_null
from linepulse.models import features, regression
from linepulse.models.evaluation import DEFAULT_CUTOFF
from linepulse.models.forecast import (
    HORIZON_RANGE_SECONDS,
    ROUTE_SHRINKAGE,
    looking_ahead,
)
from linepulse.models.regression import LinearModel
from linepulse.operators.joins import measured
from linepulse.operators.sequences import with_bounded_window
from linepulse.plans.tables.clean_positions import load_positions
from linepulse.schemas import VEHICLE_TOPIC
from linepulse.sources.tables import read_table
from linepulse.sources.topics import StoredTopics
from linepulse.storage.files import HadoopPath
from linepulse.storage.folders import TableTransaction
from linepulse.storage.merging import FirstRecordLog
from linepulse.storage.scratch import resolve_output_folder
from linepulse.streaming.running import LiveTable

_MINUTES_PER_DAY = 1440


def _minutes_since_start() -> Column:
    """Return minutes since the scheduled start, wrapping around midnight; 0 before the start."""
    local_time = epoch_to_local_ntz("timestamp_int")
    start_hour, start_minute = (
        F.substring("start_time", pos, 2).try_cast("int") for pos in (1, 4)
    )
    elapsed = (
        (F.hour(local_time) - start_hour) * 60 + F.minute(local_time) - start_minute
    )
    half_day = _MINUTES_PER_DAY // 2
    return F.greatest(
        F.pmod(elapsed + half_day, F.lit(_MINUTES_PER_DAY)) - half_day, F.lit(0)
    )


def _feature_columns() -> dict[str, Column]:
    elapsed_minutes = _minutes_since_start()
    return {
        "constant": F.lit(1.0),
        "progress": features.scale_feature(elapsed_minutes, 15, knee=4),
        "loss_rate": features.scale_feature(
            F.col("lateness") / (elapsed_minutes + 5), 10, knee=2
        ),
        **features.motion_features(),
        **features.calendar_features("timestamp_int"),
        **features.mode_features(),
    }


def train(positions: DataFrame, routes: DataFrame, cut: datetime) -> LinearModel:
    """Train a model of the five-minute change in lateness on positions before the cutoff."""
    valid_df = vehicles.filter_run_positions(positions).dropna(subset="lateness")
    history_df = valid_df.filter(before("timestamp_int", cut))
    labelled_df = with_bounded_window(
        history_df,
        RUN_KEY,
        "timestamp_int",
        looking_ahead,
        ahead=HORIZON_RANGE_SECONDS[1],
    )
    feature_cols = _feature_columns()
    train_df = with_transport_mode(
        labelled_df.dropna(subset="target_time"), routes
    ).withColumns(feature_cols)
    return regression.fit(train_df, list(feature_cols), ROUTE_SHRINKAGE)


class LiveForecasts(LiveTable):
    """Append-only forecasts for positions from `since` on, scored by the model saved at `model`."""

    topics = (VEHICLE_TOPIC,)
    partition_by = ("event_day",)

    def __init__(
        self,
        spark: SparkSession,
        routes: DataFrame,
        model: str,
        output: str | None = None,
        since: datetime | None = None,
    ):
        super().__init__(spark, output)
        self.results = self.table("results", "event_day", sort_by=POSITION_KEY)
        self.routes = routes
        self.since = since
        self.inputs = _feature_columns()
        self.model = LinearModel.load(spark, model, list(self.inputs))

    def prepare(self, frames: DataFrame) -> DataFrame:
        reports = vehicles.parse_valid_reports(
            frames, *SERVICE_KEY, *features.MOTION_COLUMNS
        )
        return (
            reports.filter(~before("timestamp_int", self.since))
            if self.since
            else reports
        )

    def apply(self, txn: TableTransaction, batch_df: DataFrame) -> None:
        # Log reports that cannot be scored too: one may take precedence over a duplicate that can.
        forecast = F.when(
            all_not_null(*SERVICE_KEY), F.col("lateness") + F.col("estimate")
        )
        scored_df = self.model.estimate(
            with_transport_mode(batch_df, self.routes).withColumns(self.inputs)
        ).select(
            *POSITION_KEY,
            "record",
            "route_id",
            "lateness",
            forecast.alias("predicted_lateness"),
            epoch_to_utc_date("timestamp_int").alias("event_day"),
        )
        FirstRecordLog(self.results).absorb(txn, scored_df)

    def read(self) -> DataFrame:
        log_df = self.results.read().dropna(subset="predicted_lateness")
        retractions = log_df.filter("withdrawn").select(*POSITION_KEY, "record")
        forecasts = log_df.join(measured(retractions), retractions.columns, "anti")
        return forecasts.select(
            *POSITION_KEY, "route_id", "lateness", "predicted_lateness"
        )


@query
def lateness_forecast_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast lateness on the live vehicle stream with a saved model, training it if missing.

    The model and forecasts in `output` are tied to one cutoff; use a separate folder for each.
    """
    output = resolve_output_folder(spark, output)
    cutoff_micros = str(to_epoch_micros(cut))
    if (
        HadoopPath(spark, f"{output}/model/cut-micros").read_or_write(
            lambda: cutoff_micros
        )
        != cutoff_micros
    ):
        raise ValueError(
            f"the model in {output} was trained up to another cut than {cut}"
        )
    routes = read_table(spark, data_dir, "transit_routes")
    model_path = f"{output}/model"
    if not LinearModel.is_stored(spark, model_path):
        positions = load_positions(
            spark, data_dir, *SERVICE_KEY, *features.MOTION_COLUMNS
        )
        train(positions, routes, cut).save(model_path)
    return LiveForecasts(spark, routes, model_path, output, cut).catch_up(
        StoredTopics(data_dir)
    )
