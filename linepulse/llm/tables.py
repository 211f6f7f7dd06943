"""Parquet tables in the cluster's shared storage, which survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linepulse.storage.scratch import materialize_as_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def persist_as_table(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a table that lasts for the lifetime of the application.

    The upstream shuffle files are never read again, so Spark is told to clean them up immediately.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table bucketed and sorted by `key`, so joins on that key avoid a shuffle."""

    spark: SparkSession
    path: str
    schema: str
    key: str
    buckets: int

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)

    def append(self, df: DataFrame) -> None:
        """Append rows with the columns of `schema`. Each task writes one file per bucket it holds."""
        with self._in_catalog() as table_name:
            df.select(*self.spark.table(table_name).columns).write.insertInto(
                table_name
            )

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register an external table, as Spark gets bucketing only from the catalog."""
        table_name = f"linepulse_{uuid.uuid4().hex}"
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
