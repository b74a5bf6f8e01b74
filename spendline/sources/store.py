"""Versioned output tables with atomic writes.

Spark writes every change to a new folder. A small version file listing the table's folders is
committed afterwards, so readers always see a consistent snapshot, even if a job is interrupted.
Files are never overwritten, files from earlier runs are never deleted, and each table supports
only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, regexp_extract, struct
from pyspark.sql.types import StructType

from spendline.concurrency import run_in_parallel
from spendline.sources import files

_PARTITION = "part"
_REVISION = "_revision"
_DELETED = "_deleted"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its read and write options."""

    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``progress`` holds the writing job's checkpoint metadata.

    A version written in a transaction is visible only once the commit file in ``awaits`` exists.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    progress: dict = field(default_factory=dict)
    schema: dict | None = None
    awaits: str | None = None


class StoredTable:
    """A versioned table at ``path``. Extra keyword arguments to a write are saved as ``progress``.

    With ``tidy``, intended for long-running streams, folders written by this instance are deleted
    once neither the current nor the previous version references them. ``awaits`` is the commit
    file path used by :mod:`spendline.sources.transactions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        tidy: bool = False,
        awaits: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.tidy = tidy
        self.awaits = awaits
        self._own_folders: list[files.UniqueFolder] = []
        self._seen = TableVersion()

    def version(self) -> TableVersion:
        """Return the current version, or version 0 if the table has never been written."""
        version = self._last_written()
        while version.awaits not in (None, self.awaits):
            if files.exists(self.spark, f"{self.path}/{version.awaits}"):
                break
            version = self._read_version(version.number - 1)
        return version

    def _read_version(self, number: int) -> TableVersion:
        if not number:
            return TableVersion()
        return TableVersion(
            **json.loads(files.read_text(self.spark, self._version_file(number)))
        )

    def _last_written(self) -> TableVersion:
        cached_number = self._seen.number

        def is_missing(offset: int) -> bool:
            return not files.exists(
                self.spark, self._version_file(cached_number + offset)
            )

        # Versions are contiguous, so exponential search finds the latest without listing files.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound > 1:
            offset = (
                bisect_left(
                    range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
                )
                - 1
            )
            self._seen = self._read_version(cached_number + offset)
        return self._seen

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return self.version().number > 0

    def folders(self) -> list[str]:
        """Return the current data folders, for tools that read the files directly."""
        return [f"{self.path}/{folder}" for folder in self.version().folders]

    def partitions(self) -> set[str]:
        """Return the current partition values of a partitioned table."""
        return {_parse_partition_value(folder) for folder in self.version().folders}

    def obsolete_folders(self) -> list[str]:
        """List superseded or incomplete data folders for a retention job to delete between runs.

        For a write that is still partly in use, only its unreferenced partitions are listed.
        """
        current = self.version().folders
        parents = {folder.split("/")[0] for folder in current}
        candidates = files.matching_names(self.spark, f"{self.path}/data-*")
        for parent in sorted(parents):
            names = files.matching_names(
                self.spark, f"{self.path}/{parent}/{_PARTITION}=*"
            )
            candidates += [f"{parent}/{name}" for name in names]
        in_use = parents.union(current)
        return [f"{self.path}/{name}" for name in candidates if name not in in_use]

    def read(
        self,
        partitions: Iterable[str] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read ``version`` (the current one by default), optionally limited to ``partitions``."""
        version = version or self.version()
        if not version.number:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        folders = version.folders
        if partitions is not None:
            requested = set(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in requested
            ]
        reader = self.spark.read.format(self.file_format.name)
        reader = reader.options(**self.file_format.read_options)
        return reader.schema(StructType.fromJson(version.schema)).load(
            [f"{self.path}/{folder}" for folder in folders]
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
        **progress: object,
    ) -> None:
        """Overwrite the table with ``rows``. ``partition_by`` is stored only in partition paths.

        For ``rebalance``, see :meth:`replace_partitions`.
        """
        base = self.version()
        if partition_by is None:
            self._publish(base, [self._write(rows)], rows.schema, progress)
        else:
            partitioned_df = rows.withColumnRenamed(partition_by, _PARTITION)
            folders = self._write_partitions(partitioned_df, rebalance)
            self._publish(base, folders, rows.drop(partition_by).schema, progress)

    def append(
        self, rows: DataFrame, keep: int | None = None, **progress: object
    ) -> None:
        """Append ``rows``. If ``keep`` is set, retain only the first ``keep`` existing folders."""
        base = self.version()
        self._publish(
            base, [*base.folders[:keep], self._write(rows)], rows.schema, progress
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_expr: Column,
        drop: Container[str] = (),
        rebalance: bool = True,
        **progress: object,
    ) -> None:
        """Overwrite the partitions present in ``rows`` without rewriting the others.

        ``partition_expr`` must give each row a simple partition value, such as a month or a year.
        Partitions in ``drop`` are removed unless ``rows`` has data for them. Without
        ``rebalance`` the rows are not shuffled, and each task writes a file per partition.
        """
        base = self.version()
        written = self._write_partitions(
            rows.withColumn(_PARTITION, partition_expr), rebalance
        )
        retained = [
            folder
            for folder in base.folders
            if _parse_partition_value(folder) not in drop
        ]
        by_partition = {
            _parse_partition_value(folder): folder for folder in [*retained, *written]
        }
        self._publish(base, list(by_partition.values()), rows.schema, progress)

    def keep_partitions(self, partitions: Container[str]) -> None:
        """Drop every partition not in ``partitions`` as a metadata-only operation."""
        base = self.version()
        retained = [
            path for path in base.folders if _parse_partition_value(path) in partitions
        ]
        self._publish(base, retained, StructType.fromJson(base.schema), {})

    def note(self, **progress: object) -> None:
        """Update the progress metadata of an existing table without changing its data."""
        base = self.version()
        self._publish(base, base.folders, StructType.fromJson(base.schema), progress)

    def _write_partitions(self, df: DataFrame, rebalance: bool) -> list[str]:
        if rebalance:
            df = df.hint("rebalance", _PARTITION)
        parent = self._write(df, _PARTITION)
        names = files.matching_names(self.spark, f"{self.path}/{parent}/{_PARTITION}=*")
        return [f"{parent}/{name}" for name in names]

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        folder = files.UniqueFolder(self.spark, self.path, "data")
        if self.tidy:
            self._own_folders.append(folder)
        writer = rows.write.format(self.file_format.name).options(
            **self.file_format.write_options
        )
        writer.partitionBy(*partition_by).save(folder.path)
        return folder.name

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_version-{number:010d}.json"

    def _publish(
        self, base: TableVersion, folders: list[str], schema: StructType, progress: dict
    ) -> None:
        metadata = base.progress | progress
        new = TableVersion(
            self._seen.number + 1, folders, metadata, schema.jsonValue(), self.awaits
        )
        files.create_text(
            self.spark, self._version_file(new.number), json.dumps(asdict(new))
        )
        self._seen = new
        in_use = {folder.split("/")[0] for folder in [*base.folders, *new.folders]}
        for obsolete in [
            folder for folder in self._own_folders if folder.name not in in_use
        ]:
            obsolete.remove()
            self._own_folders.remove(obsolete)


def partition_value() -> Column:
    """Extract the partition value from the file path of each row read from a partitioned table."""
    return regexp_extract("_metadata.file_path", f"/{_PARTITION}=([^/]*)/[^/]*$", 1)


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION}=")[2]


class KeyedTable:
    """A merge-on-read table with one row per non-null key, updated by upserts.

    An upsert appends only the changed rows, so its cost scales with the change, not the table.
    Reads select the latest row per key. Upserts are compacted after ``max_upserts`` writes; if they
    then make up at least a quarter of the rows, the whole table is rewritten, sorted by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_upserts: int = 32,
        tidy: bool = False,
    ):
        self.stored = StoredTable(spark, path, tidy=tidy)
        self.keys = list(keys)
        self.max_upserts = max_upserts

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return self.stored.exists()

    def version(self) -> TableVersion:
        """Return the current version, or version 0 if the table has never been written."""
        return self.stored.version()

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the current row per key. ``key_filter`` may reference only key columns."""
        version = self.version()
        df = self.stored.read(version=version)
        if key_filter is not None:
            df = df.filter(key_filter)
        if len(version.folders) > 1:
            upserts = df.filter(col(_REVISION) > 0)
            unchanged = df.filter(col(_REVISION) == 0).join(
                upserts, self.keys, "left_anti"
            )
            df = unchanged.unionByName(self._latest(upserts)).select(*df.columns)
        return df.filter(~col(_DELETED)).drop(_REVISION, _DELETED)

    def replace(self, rows: DataFrame, **progress: object) -> None:
        """Overwrite the table with ``rows``."""
        base_df = rows.withColumns({_REVISION: lit(0), _DELETED: lit(False)})
        self.stored.replace(base_df, **progress)

    def upsert(
        self, rows: DataFrame, delete: DataFrame | None = None, **progress: object
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``delete``. Keys must be unique across both."""
        base = self.version()
        changes = rows.withColumn(_DELETED, lit(False))
        if delete is not None:
            tombstones = delete.select(*self.keys, lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.stored.append(changes.withColumn(_REVISION, lit(base.number)), **progress)
        if len(base.folders) >= self.max_upserts:
            self._merge_upserts()

    def _merge_upserts(self) -> None:
        df = self.stored.read()
        upserts = df.filter(col(_REVISION) > 0)
        if upserts.count() < df.count() / 4:
            self.stored.append(self._latest(upserts), keep=1)
        else:
            self.replace(self.read().orderBy(*self.keys))

    def _latest(self, upserts: DataFrame) -> DataFrame:
        latest = max_by(struct(*upserts.columns), _REVISION).alias("latest")
        return upserts.groupBy(*self.keys).agg(latest).select("latest.*")


def write_table(
    rows: DataFrame, path: str, file_format: FileFormat = PARQUET
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, file_format)
    table.replace(rows)
    return table.read()


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table to ``folder/<name>`` in parallel using :func:`write_table`."""
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_in_parallel(spark, writes)))
