"""The default train/test cutoff and the metrics report written by each training run."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linepulse.storage.files import HadoopPath

# By default, models train on data before this timestamp and predict on the rest.
DEFAULT_CUTOFF = datetime(2024, 4, 1, tzinfo=timezone.utc)

_log = logging.getLogger(__name__)


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg(error.cast("double") ** 2))


def report(spark: SparkSession, output_dir: str, metrics: Mapping[str, object]) -> None:
    """Log a model's metrics and write them to a timestamped JSON file in `<output_dir>/reports`."""
    metrics_json = json.dumps(metrics)
    _log.info("%s: %s", output_dir, metrics_json)
    timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    HadoopPath(spark, f"{output_dir}/reports/{timestamp}.json").write_text(metrics_json)


def read_latest_report(spark: SparkSession, output_dir: str) -> dict:
    reports_dir = HadoopPath(spark, f"{output_dir}/reports")
    return json.loads((reports_dir / max(reports_dir.glob("*.json"))).read_text())
