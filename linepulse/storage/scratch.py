"""Intermediate results, stored in the shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from linepulse.storage.files import ManagedFolder


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if context.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="linepulse-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a new scratch folder that is removed on exit."""
    if output:
        return output
    folder = ManagedFolder(spark, get_scratch_folder(spark), "output")
    folder.remove_on_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows and truncate their lineage, for reuse across actions or iterations."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_aggregate(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, object]:
    """Materialize the rows and evaluate one aggregate over them in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, aggregate.alias("figure")))
    return materialized, observation.get["figure"]


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so readers can prune columns and time ranges."""
    path = resolve_output_folder(rows.sparkSession, None)
    rows.write.parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows within a `with` block. Lineage is kept to recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, which needs no Spark task to read."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
