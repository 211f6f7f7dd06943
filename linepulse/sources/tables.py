"""Readers for the stored tables at `<data_dir>/<name>.parquet`, each a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from linepulse.schemas import TABLE_SCHEMAS, schema_ddl
from linepulse.storage.files import HadoopPath, escape_glob

# Process a backlog in micro-batches of this size, so that a failure reprocesses only one batch.
MAX_BYTES_PER_BATCH = 256 * 2**30

# Session config key for parallelizing unsplittable input, such as one file with one row group.
DECODE_TASKS_CONF = "spark.linepulse.decodeTasks"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schema_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_frames(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a topic's stored records for a job that decodes all of them."""
    return repartition_for_decoding(read_table(spark, data_dir, name))


def repartition_for_decoding(df: DataFrame) -> DataFrame:
    """Repartition raw rows to the partition count in `DECODE_TASKS_CONF`; a no-op if it is unset.

    The first two columns of every table have enough cardinality to hash-partition on.
    """
    num_partitions = df.sparkSession.conf.get(DECODE_TASKS_CONF, None)
    return (
        df.repartition(int(num_partitions), *df.columns[:2]) if num_partitions else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, picking up files added to its directory later."""
    path = table_path(data_dir, name)
    if HadoopPath(spark, path).is_file():
        # The file stream source accepts directories and glob patterns, but not a plain file path.
        path = f"{escape_glob(str(data_dir))}/{{{name}.parquet}}"
    return file_stream_reader(
        spark, schema_ddl(TABLE_SCHEMAS[name]), files_per_batch
    ).parquet(path)


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Return a file stream reader that limits each batch by file count if given, else by bytes."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
