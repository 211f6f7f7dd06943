"""Output tables stored as plain, partitioned Parquet directories that any reader can open.

Each change is written to a staging directory and then moved into place, much like a dynamic
partition overwrite. The difference is that data from earlier runs is never deleted: replaced files
are archived in a `_replaced-*` directory next to the tables, for the owner to clean up.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linepulse.storage.files import HadoopPath, ManagedFolder
from linepulse.storage.scratch import create_local_df

# An empty partitioned table has no data files to infer the schema from.
_SCHEMA_FILE = "_schema.json"

# Small pages without dictionary encoding let a filter on the sort columns skip most of a file.
_LOOKUP_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 2_000,
    "parquet.enable.dictionary": False,
}

_published_in_this_run: set[str] = set()


def _format_partition_value(value: object) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


@dataclass(frozen=True)
class ParquetTable:
    """A single-writer Parquet table at `path`, partitioned by dates, numbers or simple strings.

    Rows are rebalanced on the partition columns before writing, so a small partition gets one file
    and a large one is split across many tasks. `gather=False` skips that shuffle.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    gather: bool = True

    def exists(self) -> bool:
        return HadoopPath(self.spark, f"{self.path}/{_SCHEMA_FILE}").exists()

    def partitions(self, **wanted: Collection) -> list[str]:
        """List the partition directories, optionally filtered to the given values per column."""
        if not all(wanted.values()):
            return []
        value_globs = {
            name: f"{{{','.join(map(_format_partition_value, wanted[name]))}}}"
            for name in wanted
        }
        pattern = "/".join(
            f"{name}={value_globs.get(name, '*')}" for name in self.partition_by
        )
        return HadoopPath(self.spark, self.path).glob(pattern)

    def read(self, **wanted: Collection) -> DataFrame:
        """Read the whole table, or only `partitions(**wanted)` without listing other partitions."""
        return self._read(self.partitions(**wanted) if wanted else [""])

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table, leaving its files untouched if the data is unchanged."""
        with TableTransaction(self.spark, self.path.rpartition("/")[0]) as txn:
            staged = txn.stage(self, rows)
            if not self._equals(staged, [""]):
                txn.move(self, [""])

    def replace_partitions(
        self, rows: DataFrame, **partitions_to_clear: Collection
    ) -> None:
        """Apply `TableTransaction.replace` in its own transaction, unless no row would change."""
        with TableTransaction(self.spark, self.path.rpartition("/")[0]) as txn:
            staged = txn.stage(self, rows, **partitions_to_clear)
            if not self._equals(staged, partition_dirs := staged.partitions()):
                txn.move(self, partition_dirs)

    def _read(self, partition_dirs: Sequence[str]) -> DataFrame:
        schema_json = HadoopPath(self.spark, f"{self.path}/{_SCHEMA_FILE}").read_text()
        schema = StructType.fromJson(json.loads(schema_json))
        if not partition_dirs:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{name}" for name in partition_dirs)
        ).select(*schema.names)

    def _equals(self, other: ParquetTable, partition_dirs: Sequence[str]) -> bool:
        def fingerprint(rows: DataFrame) -> tuple:
            row_hash = F.xxhash64("*", F.to_json(F.struct("*"))).cast("decimal(38)")
            return rows.dtypes, rows.agg(F.count("*"), F.sum(row_hash)).first()

        table_dir = HadoopPath(self.spark, self.path)
        if not self.exists() or not all(
            (table_dir / name).exists() for name in partition_dirs
        ):
            return False
        return fingerprint(self._read(partition_dirs)) == fingerprint(
            other._read(partition_dirs)
        )


class TableTransaction:
    """Context manager for all-or-nothing changes to the tables in `base_dir`.

    Changes are not visible until the block exits. If the job crashes while the staged files are
    being moved into place, the next transaction completes the pending moves first.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = HadoopPath(spark, base_dir)
        self._moves: list[str] = []

    def __enter__(self) -> TableTransaction:
        for manifest in self._folder.glob("_draft-*/moves"):
            staging_dir = self._folder / manifest.removesuffix("/moves")
            self._make_moves(staging_dir)
            self._set_aside(staging_dir)
        self._draft = ManagedFolder(self._folder.spark, self._folder.path, "_draft")
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if not exc_type:
            (self._draft / "moves").write_text("\n".join(self._moves))
        if not exc_type and self._make_moves(self._draft):
            self._set_aside(self._draft)
        else:
            self._draft.remove()

    def append(self, table: ParquetTable, rows: DataFrame) -> DataFrame:
        """Append the rows. Returns the staged rows, valid only within the transaction."""
        staged = self.stage(table, rows)
        files = HadoopPath(table.spark, staged.path).glob(
            "*/" * len(table.partition_by) + "part-*"
        )
        self.move(table, files)
        return staged.read()

    def replace(
        self, table: ParquetTable, rows: DataFrame, **partitions_to_clear: Collection
    ) -> DataFrame:
        """Overwrite the partitions present in `rows` and those matching `partitions_to_clear`.

        An unpartitioned table is overwritten entirely. Returns the staged rows, valid only within
        the transaction.
        """
        staged = self.stage(table, rows, **partitions_to_clear)
        self.move(table, staged.partitions() if table.partition_by else [""])
        return staged.read()

    def stage(
        self, table: ParquetTable, rows: DataFrame, **partitions_to_clear: Collection
    ) -> ParquetTable:
        """Stage the rows in the table's layout, adding directories for `partitions_to_clear`."""
        staged_dir = self._draft / f"new/{self._name(table)}"
        if table.gather and table.partition_by:
            rows = rows.hint("rebalance", *table.partition_by)
        if table.sort_by:
            rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
        writer = rows.write.options(
            **(_LOOKUP_PARQUET_OPTIONS if table.sort_by else {})
        )
        writer.parquet(staged_dir.path, partitionBy=list(table.partition_by))
        (staged_dir / _SCHEMA_FILE).write_text(rows.schema.json())
        for name in (
            table.partitions(**partitions_to_clear) if partitions_to_clear else ()
        ):
            (staged_dir / name).make_folder()
        return ParquetTable(table.spark, staged_dir.path, table.partition_by)

    def move(self, table: ParquetTable, paths: Sequence[str]) -> None:
        """Queue staged paths to be moved into place on commit; a new table is moved as a whole."""
        paths = paths if table.exists() else [""]
        self._moves += [f"{self._name(table)}/{path}".rstrip("/") for path in paths]

    def _name(self, table: ParquetTable) -> str:
        return table.path.removeprefix(f"{self._folder.path}/")

    def _make_moves(self, staging_dir: HadoopPath) -> bool:
        """Apply the pending moves and return whether any data from an earlier run was replaced."""
        replaced_earlier_run = False
        for relative_path in (staging_dir / "moves").read_text().splitlines():
            source = staging_dir / f"new/{relative_path}"
            target = self._folder / relative_path
            if not source.exists():
                continue
            if target.exists():
                table_path = f"{self._folder.path}/{relative_path.partition('/')[0]}"
                replaced_earlier_run |= _published_in_this_run.isdisjoint(
                    (target.path, table_path)
                )
                target.move_to(staging_dir / f"old/{relative_path}")
            source.move_to(target)
            if isinstance(staging_dir, ManagedFolder) and not target.is_file():
                _published_in_this_run.add(target.path)
        return replaced_earlier_run

    def _set_aside(self, staging_dir: HadoopPath) -> None:
        staging_dir.move_to(
            self._folder / f"_replaced-{staging_dir.path.rpartition('-')[2]}"
        )
