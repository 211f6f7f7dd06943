"""Join the vehicle and trip streams to get each vehicle's next stop and predicted arrival time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.catalog import query
from linepulse.feeds import trips, vehicles
from linepulse.feeds.trips import JOURNEY_KEY
from linepulse.feeds.vehicles import POSITION_KEY, SERVICE_KEY
from linepulse.functions.times import epoch_to_utc_date
from linepulse.functions.values import all_not_null
from linepulse.operators.joins import interval_join, measured
from linepulse.operators.records import last_per_key
from linepulse.operators.sequences import with_bounded_window
from linepulse.schemas import TRIP_TOPIC, VEHICLE_TOPIC
from linepulse.sources.topics import StoredTopics, Subscription, TopicSource
from linepulse.storage.folders import TableTransaction
from linepulse.storage.merging import FirstRecordLog, BatchBounds
from linepulse.storage.scratch import cached
from linepulse.streaming.running import LiveTable, progress_folder

# How long a trip snapshot stays valid after it is published.
SNAPSHOT_TTL_SECONDS = 600


def extract_journey_reports(vehicle_frames: DataFrame) -> DataFrame:
    """Return vehicle reports with their journey key and a flag for whether they belong to a run."""
    return (
        vehicles.parse_valid_reports(vehicle_frames, *SERVICE_KEY)
        .withColumns(
            {**vehicles.journey_key_columns(), "in_run": all_not_null(*SERVICE_KEY)}
        )
        .select(*POSITION_KEY, "record", *JOURNEY_KEY, "in_run")
        .withColumn("event_day", epoch_to_utc_date("timestamp_int"))
    )


def extract_journey_snapshots(trip_frames: DataFrame) -> DataFrame:
    """Return trip snapshots that have predictions, with their journey key and publish time."""
    published_at = F.unix_seconds("record.msg_time")
    return (
        trips.snapshots(trip_frames)
        .filter(F.size("predictions") > 0)
        .withColumns(
            {"start_minute": trips.start_minute(), "published_at": published_at}
        )
        .select(*JOURNEY_KEY, "published_at", "record", "trip_id", "predictions")
        .withColumn("event_day", epoch_to_utc_date("published_at"))
        .dropna(subset=JOURNEY_KEY)
    )


def with_next_stop(positions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add `trip_id`, `next_stop_id` and `next_arrival` from the journey's latest valid snapshot.

    A snapshot is valid until it is superseded or its TTL expires, so each position matches at most
    one snapshot, no matter how often the trip is republished.
    """
    published_at = F.col("published_at")
    deduplicated = last_per_key(snapshots, [*JOURNEY_KEY, "published_at"]).withColumns(
        {
            "arrivals": F.col("predictions.arrival_time"),
            "stop_ids": F.col("predictions.stop_id"),
        }
    )
    validity_intervals = with_bounded_window(
        deduplicated,
        JOURNEY_KEY,
        "published_at",
        lambda window: {"replaced_at": F.lead(published_at).over(window)},
        ahead=SNAPSHOT_TTL_SECONDS,
    ).select(
        *JOURNEY_KEY,
        "trip_id",
        "arrivals",
        "stop_ids",
        published_at.alias("since"),
        F.least(F.col("replaced_at") - 1, published_at + SNAPSHOT_TTL_SECONDS).alias(
            "until"
        ),
    )

    def upcoming_stop_or_null(arrival_time: Column, stop_id: Column) -> Column:
        stop = F.struct(
            arrival_time.alias("next_arrival"), stop_id.alias("next_stop_id")
        )
        return F.when(arrival_time > F.col("timestamp_int"), stop)

    return (
        interval_join(
            positions, validity_intervals, JOURNEY_KEY, "timestamp_int", "left"
        )
        .withColumn(
            "next",
            F.array_min(F.zip_with("arrivals", "stop_ids", upcoming_stop_or_null)),
        )
        .select(*positions.columns, "trip_id", "next.next_stop_id", "next.next_arrival")
    )


class NextStops(LiveTable):
    """Maintains the next stop for every position of a run.

    Each position is logged with its initial result, which is never rewritten. If a later batch
    supersedes the position or brings a snapshot that covers it, the result is recomputed and
    appended to the much smaller corrections table, where the highest `edition` takes precedence.
    """

    topics = (VEHICLE_TOPIC, TRIP_TOPIC)
    partition_by = ("event_day",)
    answer = ("trip_id", "next_stop_id", "next_arrival")

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.results = self.table("results", "event_day", sort_by=POSITION_KEY)
        self.log = FirstRecordLog(self.results)
        self.snapshots = self.table(
            "snapshots", "event_day", sort_by=(*JOURNEY_KEY, "published_at")
        )
        self.corrections = self.table("corrections", "event_day")

    def subscribe(self, source: TopicSource) -> DataFrame:
        progress_dir = progress_folder(self.output)
        streams = (
            source.stream(self.spark, Subscription((t,)), progress_dir)
            for t in self.topics
        )
        return self.interleave(*streams)

    @staticmethod
    def interleave(vehicle_frames: DataFrame, trip_frames: DataFrame) -> DataFrame:
        """Union both feeds as input for `load`; each row has either a `report` or a `snapshot`."""
        reports = extract_journey_reports(vehicle_frames).select(
            F.struct("*").alias("report")
        )
        snapshots = extract_journey_snapshots(trip_frames).select(
            F.struct("*").alias("snapshot")
        )
        return reports.unionByName(snapshots, allowMissingColumns=True)

    def load(self, batch: DataFrame) -> None:
        self._adopt_separate_log()
        super().load(batch)

    def apply(self, txn: TableTransaction, batch: DataFrame) -> None:
        reports = batch.filter(F.col("report").isNotNull()).select("report.*")
        snapshots = batch.filter(F.col("snapshot").isNotNull()).select("snapshot.*")
        is_first_batch = not self.results.exists()
        with cached(batch):
            candidate_snapshots = snapshots = txn.append(self.snapshots, snapshots)
            if not is_first_batch:
                bounds = BatchBounds(reports, "timestamp_int", JOURNEY_KEY)
                candidate_snapshots = snapshots.unionByName(self._snapshots_for(bounds))
            log_columns = ("record", *JOURNEY_KEY, "withdrawn")
            changes = self.log.absorb(
                txn,
                reports,
                lambda df: self._answers(df, candidate_snapshots, *log_columns),
            )
        if not is_first_batch:
            self._correct(txn, changes, snapshots)

    def read(self) -> DataFrame:
        results = self.results.read()
        if self.corrections.exists():
            corrected = last_per_key(
                self.corrections.read(), POSITION_KEY, ["edition"]
            ).drop("edition")
            unchanged = results.join(
                measured(corrected.select(*POSITION_KEY)), list(POSITION_KEY), "anti"
            )
            results = unchanged.select(*corrected.columns).unionByName(corrected)
        return results.filter("in_run").select(*POSITION_KEY, *self.answer)

    def _answers(
        self, positions: DataFrame, snapshots: DataFrame, *extra_columns: str
    ) -> DataFrame:
        return with_next_stop(positions, snapshots).select(
            *POSITION_KEY,
            *extra_columns,
            "in_run",
            *self.answer,
            epoch_to_utc_date("timestamp_int").alias("event_day"),
        )

    def _correct(
        self, txn: TableTransaction, changes: DataFrame, snapshots: DataFrame
    ) -> None:
        """Recompute earlier positions that this batch supersedes or covers with a new snapshot."""
        superseded_keys = changes.filter("withdrawn").select(*POSITION_KEY)
        affected = changes.join(
            superseded_keys, list(POSITION_KEY), "semi"
        ).unionByName(self._reached_by(snapshots))
        with cached(self.log.settle(affected.drop(*self.answer))) as affected:
            if bounds := BatchBounds(affected, "timestamp_int", JOURNEY_KEY):
                corrected = self._answers(
                    affected, snapshots.unionByName(self._snapshots_for(bounds))
                )
                next_version = F.lit(self._last_edition(bounds) + 1)
                txn.append(
                    self.corrections, corrected.withColumn("edition", next_version)
                )

    def _adopt_separate_log(self) -> None:
        """Migrate the legacy layout (separate positions and results) so the job can resume."""
        positions = self.table("positions", "event_day")
        if (
            positions.exists()
            and "record" not in self.results.read(event_day=()).columns
        ):
            results = self.results.read().select(*POSITION_KEY, *self.answer)
            self.results.overwrite(positions.read().join(results, list(POSITION_KEY)))

    def _last_edition(self, bounds: BatchBounds) -> int:
        if not self.corrections.exists():
            return 0
        return (
            self.corrections.read(event_day=bounds.days())
            .agg(F.max("edition"))
            .first()[0]
            or 0
        )

    def _reached_by(self, snapshots: DataFrame) -> DataFrame:
        """Return the logged positions that fall within the TTL of any of the snapshots."""
        bounds = BatchBounds(snapshots, "published_at", JOURNEY_KEY)
        published_at = F.col("published_at")
        scan_filter = bounds.covers(
            *JOURNEY_KEY, during=["timestamp_int"], ahead=SNAPSHOT_TTL_SECONDS
        )
        logged = self.log.table.read(
            event_day=bounds.days(ahead=SNAPSHOT_TTL_SECONDS)
        ).filter(scan_filter)
        interval_columns = (
            published_at.alias("since"),
            (published_at + SNAPSHOT_TTL_SECONDS).alias("until"),
        )
        ttl_intervals = snapshots.select(*JOURNEY_KEY, *interval_columns).distinct()
        return interval_join(
            logged, ttl_intervals, JOURNEY_KEY, "timestamp_int", "semi"
        )

    def _snapshots_for(self, bounds: BatchBounds) -> DataFrame:
        """Return the stored snapshots that may be valid for positions within `bounds`."""
        scan_filter = bounds.covers(
            *JOURNEY_KEY, during=["published_at"], back=SNAPSHOT_TTL_SECONDS
        )
        return self.snapshots.read(
            event_day=bounds.days(back=SNAPSHOT_TTL_SECONDS)
        ).filter(scan_filter)


@query
def vehicle_next_stop_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the vehicle and trip streams to show each vehicle's next stop and arrival time."""
    return NextStops(spark, output).catch_up(StoredTopics(data_dir))
