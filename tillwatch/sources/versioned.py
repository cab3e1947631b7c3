"""Versioned Parquet tables with multi-table commits that are atomic even if a run is interrupted.

Data files are immutable. A run writes new files to unique directories, then commits a small version manifest
listing all live files. The cost of a commit is proportional to the data it adds and replaces, nothing is written
twice, and readers see the previous version until the commit. Only one writer at a time is supported.

A run deletes replaced files only if it wrote them itself. :meth:`VersionedTables.obsolete_files` lists the others.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.operators.joins import lookup_join
from tillwatch.sources.storage import Location
from tillwatch.sources.tables import DAY, NO_DAY, by_day, day_name, no_rows
from tillwatch.workspace import run_concurrently

SMALL_FILE_BYTES = 32 * 2**20
TARGET_FILE_BYTES = 128 * 2**20
# Number of extra files, or unmerged writes, a day partition may accumulate before an appending job compacts it.
SPARE_PIECES = 8
# Maximum ratio of tombstone bytes to data bytes before a day partition is rewritten without its deleted rows.
WITHDRAWN_SHARE = 1 / 8
# Spark's directory name for a null partition value.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class DataFile(NamedTuple):
    """A Parquet file, named by its path relative to the data directory: ``<table>/<write>/day=<day>/<file>``."""

    name: str
    size: int

    @property
    def table(self) -> str:
        """The table that the file belongs to."""
        return self.name.split("/")[0]

    @property
    def write(self) -> str:
        """The ID shared by all files from the same write."""
        return self.name.split("/")[1]

    @property
    def day(self) -> str:
        """The file's day partition, in the format used by :func:`tillwatch.sources.tables.days_of`."""
        return (
            self.name.split("/")[2].removeprefix("day=").replace(_NULL_FOLDER, NO_DAY)
        )


class FileChangeSet(NamedTuple):
    """Newly written files and the committed files they will replace."""

    added: Sequence[DataFile]
    replaced: Sequence[DataFile] = ()


class Version(NamedTuple):
    """A version manifest: table schemas, live files and the ``marks`` that track a job's committed progress."""

    number: int
    schemas: dict[str, str]
    files: list[DataFile]
    marks: dict[str, int]


def source_file_name() -> Column:
    """Return the :attr:`DataFile.name` of each row's source file."""
    return F.substring_index("_metadata.file_path", "/", -4)


def tombstone_table_name(table: str) -> str:
    """Return the name of the tombstone table, which has the same schema and marks identical rows as deleted."""
    return f"{table}-withdrawn"


def group_files_by_day(files: Iterable[DataFile]) -> dict[str, list[DataFile]]:
    """Group files by day partition."""
    files_by_day = defaultdict(list)
    for file in files:
        files_by_day[file.day].append(file)
    return files_by_day


def _total_bytes(files: Iterable[DataFile]) -> int:
    return sum(file.size for file in files)


def _target_file_count(files: Iterable[DataFile], bytes_per_file: int) -> int:
    return math.ceil(_total_bytes(files) / bytes_per_file)


class VersionedTables:
    """The tables under ``path``, with ``schemas`` by name. Tables with a ``purchase_date`` are partitioned by day."""

    def __init__(self, spark: SparkSession, path: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schemas = dict(schemas)
        self._types = {name: StructType.fromDDL(ddl) for name, ddl in schemas.items()}
        self._types |= {
            tombstone_table_name(name): schema for name, schema in self._types.items()
        }
        self._own_files: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTables":
        """Open the existing tables under ``path``, using the schemas of the latest version."""
        schemas = cls(spark, path, {}).version().schemas
        if not schemas:
            raise FileNotFoundError(f"There are no stored tables at {path}")
        return cls(spark, path, schemas)

    def _location(self, *parts: str) -> Location:
        return Location(self.spark, "/".join([self.path, *parts]))

    def version(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        manifest_names = [
            name
            for name in self._location("versions").names()
            if name.endswith(".json")
        ]
        if not manifest_names:
            return Version(0, {}, [], {})
        manifest = json.loads(
            self._location("versions", max(manifest_names)).read_text()
        )
        if self.schemas and manifest["schemas"] != self.schemas:
            raise ValueError(f"{self.path} holds the tables of another job")
        return Version(
            **manifest | {"files": [DataFile(*file) for file in manifest["files"]]}
        )

    def files(self, table: str, days: Collection[str] | None = None) -> list[DataFile]:
        """List a table's live files, optionally limited to the given ``days``."""
        return [
            file
            for file in self.version().files
            if file.table == table and (days is None or file.day in days)
        ]

    def read(self, table: str, files: Sequence[DataFile] | None = None) -> DataFrame:
        """Read a table's current snapshot, or, given ``files``, the table's files among them, ignoring tombstones."""
        if files is None:
            return self._standing_rows(table, self.version().files)
        paths = [
            f"{self.path}/data/{file.name}" for file in files if file.table == table
        ]
        schema = self._types[table]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else no_rows(self.spark, schema)
        )

    def without_withdrawn(
        self, table: str, rows: DataFrame, files: Sequence[DataFile]
    ) -> DataFrame:
        """Exclude deleted rows by anti-joining ``rows`` against the table's tombstones in ``files``."""
        if not any(file.table == tombstone_table_name(table) for file in files):
            return rows
        return lookup_join(
            rows,
            self.read(tombstone_table_name(table), files),
            self._types[table].names,
            "left_anti",
        )

    def _standing_rows(self, table: str, files: Sequence[DataFile]) -> DataFrame:
        tombstone_days = {
            file.day for file in files if file.table == tombstone_table_name(table)
        }
        unaffected_df = self.read(
            table, [file for file in files if file.day not in tombstone_days]
        )
        if not tombstone_days:
            return unaffected_df
        affected_df = self.read(
            table, [file for file in files if file.day in tombstone_days]
        )
        return unaffected_df.unionByName(
            self.without_withdrawn(table, affected_df, files)
        )

    def _day(self, table: str) -> Column:
        return day_name() if DAY in self._types[table].names else F.lit(NO_DAY)

    def _write(self, table: str, rows: DataFrame) -> list[DataFile]:
        write_dir = f"{table}/{uuid.uuid4().hex}"
        # Keep the partition column as a date so it sorts numerically and is formatted once per file, not once per row.
        day = F.col(DAY) if DAY in self._types[table].names else F.lit(NO_DAY)
        output_df = rows.select(*self._types[table].names, day.alias("day"))
        output_df.write.option("maxRecordsPerFile", 0).parquet(
            f"{self.path}/data/{write_dir}", partitionBy="day"
        )
        files = [
            DataFile(f"{write_dir}/{name}", size)
            for name, size in self._location("data", write_dir).data_files()
        ]
        self._own_files.update(f"data/{file.name}" for file in files)
        return files

    def write(self, **dfs_by_table: DataFrame) -> list[DataFile]:
        """Write new data files without shuffling. Readers cannot see them until :meth:`publish` commits them."""
        root_entries = self._location().names()
        if "versions" not in root_entries:
            if root_entries:
                raise ValueError(
                    f"{self.path} holds other data; these tables need a new or empty folder"
                )
            self._location("versions").make_folder()
        write_tasks = (
            partial(self._write, table, df) for table, df in dfs_by_table.items()
        )
        return [
            file
            for files in run_concurrently(self.spark, *write_tasks)
            for file in files
        ]

    def publish(
        self,
        added: Iterable[DataFile],
        replaced: Iterable[DataFile] = (),
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Commit a new version that swaps the ``replaced`` files for the ``added`` files and merges in ``marks``."""
        old_version, replaced = self.version(), set(replaced)
        retained = [file for file in old_version.files if file not in replaced]
        new_version = Version(
            old_version.number + 1,
            self.schemas,
            [*retained, *added],
            old_version.marks | dict(marks or {}),
        )
        old_manifest, new_manifest = (
            f"versions/{version.number:012d}.json"
            for version in (old_version, new_version)
        )
        self._location(new_manifest).write_text(json.dumps(new_version._asdict()))
        self._own_files.add(new_manifest)
        for name in self._own_files & {
            old_manifest,
            *(f"data/{file.name}" for file in replaced),
        }:
            self._location(name).remove()
            self._own_files.remove(name)

    def obsolete_files(self) -> list[str]:
        """List the paths of replaced or uncommitted data files. They are safe to delete while no job is writing."""
        live_names = {file.name for file in self.version().files}
        return [
            f"{self.path}/data/{name}"
            for name, _ in self._location("data").data_files()
            if name not in live_names
        ]

    def _small_files(self, table: str, max_extra_files: int) -> list[DataFile]:
        partitions = group_files_by_day(self.files(table)).values()
        fragmented = (
            files
            for files in partitions
            if len(files)
            > _target_file_count(files, SMALL_FILE_BYTES) + max_extra_files
        )
        return [
            file
            for files in fragmented
            for file in files
            if file.size < SMALL_FILE_BYTES
        ]

    def compact(self, table: str, max_extra_files: int = 0) -> None:
        """Compact small files until each day partition has at most ``ceil(size / 32 MiB) + max_extra_files`` files.

        Large files and partitions within the limit are not rewritten. Rows are assigned to tasks by source file,
        so data skew has no effect. Compacted files can still be small, hence the loop.
        """
        while small_files := self._small_files(table, max_extra_files):
            target_counts = {
                day: _target_file_count(files, TARGET_FILE_BYTES)
                for day, files in group_files_by_day(small_files).items()
            }
            num_buckets = F.map_from_arrays(
                F.lit([*target_counts]), F.lit([*target_counts.values()])
            )[self._day(table)]
            bucket = F.pmod(F.xxhash64(source_file_name()), num_buckets)
            compacted_df = (
                self.read(table, small_files)
                .withColumn("piece", bucket)
                .repartition(self._day(table), "piece")
            )
            self.publish(self.write(**{table: compacted_df}), small_files)

    def purge(self, table: str) -> None:
        """In a day-partitioned table, rewrite partitions above the tombstone threshold without their deleted rows."""
        files_by_day = group_files_by_day(self.files(table))
        files_to_rewrite = []
        for day, tombstone_files in group_files_by_day(
            self.files(tombstone_table_name(table))
        ).items():
            if _total_bytes(tombstone_files) > WITHDRAWN_SHARE * _total_bytes(
                files_by_day[day]
            ):
                files_to_rewrite += files_by_day[day] + tombstone_files
        if files_to_rewrite:
            self.publish(
                self.write(
                    **{table: by_day(self._standing_rows(table, files_to_rewrite))}
                ),
                files_to_rewrite,
            )

    def fold(self, table: str, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Merge partial aggregates with ``merge_fn`` in each day partition that has accumulated too many writes."""
        partitions = group_files_by_day(self.files(table)).values()
        files_to_rewrite = [
            file
            for files in partitions
            if len({file.write for file in files}) > 1 + SPARE_PIECES
            for file in files
        ]
        if files_to_rewrite:
            self.publish(
                self.write(**{table: merge_fn(self.read(table, files_to_rewrite))}),
                files_to_rewrite,
            )
