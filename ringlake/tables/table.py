"""A versioned Parquet table with atomic writes that are safe to retry after a failure.

Spark writes to a hidden staging directory, which is committed as the next version by one rename.
A JSON manifest in that directory records which directories make up the table and the last batch
committed by each stream. Files are never modified in place or deleted.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ringlake.sources.files import file_stream
from ringlake.tables.location import Location

# Boolean soft-delete column. Flagged rows are retained for merges but hidden from readers.
TOMBSTONE = "_deleted"
# Date partition columns. Filtering on them enables partition pruning.
FOLDER_COLUMNS = MONTH, DAY = "_month", "_day"

_VERSION_FILE = "_version.json"
_MAX_ROWS_PER_FILE = 5_000_000


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table while this write was in progress."""


class Batch(NamedTuple):
    """Identifies a micro-batch of a stream that writes to a table."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot. Version 0 means the table has not been written yet.

    The data is stored in versions `first` through `number`. For a table maintained by merges,
    `buckets` instead maps each bucket to the version that stores it.
    """

    number: int = 0
    first: int = 1
    buckets: dict[str, int] | None = None
    schema: dict[str, Any] | None = None
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch is already committed, in which case a replay must be a no-op."""
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number

    def extended(self, schema: StructType, batch: Batch | None) -> "Version":
        """Return the next version for an append."""
        batches = self.batches | ({batch.stream: batch.number} if batch else {})
        return replace(
            self, number=self.number + 1, schema=schema.jsonValue(), batches=batches
        )

    def replaced(
        self,
        schema: StructType,
        batch: Batch | None,
        notes: Mapping[str, Any],
        buckets: dict[str, int] | None = None,
    ) -> "Version":
        """Return the next version for an overwrite, made up of its own files or of `buckets`."""
        next_version = self.extended(schema, batch)
        return replace(
            next_version, first=next_version.number, notes=dict(notes), buckets=buckets
        )


class Table:
    """A versioned table. `properties`, such as a description, are stored with each commit."""

    def __init__(self, location: Location, properties: Mapping[str, str] | None = None):
        self.location = location
        self.spark = location.spark
        self.properties = dict(properties or {})

    def latest(self) -> Version:
        """Return the latest committed version."""
        folder = self._latest_folder()
        return (
            Version(**json.loads((folder / _VERSION_FILE).read_text()))
            if folder
            else Version()
        )

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self._latest_folder() is not None

    def folder(self, version_number: int) -> Location:
        """Return the directory containing the files written by a version."""
        return self.location / f"version={version_number:010d}"

    def side_table(self, name: str) -> "Table":
        """Return a hidden state table for the stream that writes to this table."""
        return Table(self.location / "_state" / name)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, the latest by default. The result is isolated from later writes."""
        version = version or self._written()
        if version.buckets is None:
            folders = map(self.folder, range(version.first, version.number + 1))
        else:
            folders = (
                self.folder(number) / name for name, number in version.buckets.items()
            )
        return without_tombstones(self.scan(version, folders))

    def read_stream(self, rate_limited: bool = False) -> DataFrame:
        """Read an append-only table as a stream."""
        version = self._written()
        if version.first > 1 or version.buckets is not None:
            raise ValueError(
                f"{self.location.path} is rewritten, so a stream would repeat rows"
            )
        schema = StructType.fromJson(version.schema)
        reader = file_stream(self.spark, rate_limited).schema(schema)
        return reader.parquet(self.location.path).drop(*FOLDER_COLUMNS)

    def scan(self, version: Version, folders: Iterable[Location]) -> DataFrame:
        """Read all rows from the given directories of a version, including tombstones."""
        schema = StructType.fromJson(version.schema)
        paths = [folder.path for folder in folders]
        reader = self.spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*paths).select(*schema.names)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append `df` to the table, unless the batch is already committed."""
        base = self.latest()
        if not base.holds(batch):
            self.commit(self.write_draft(df), base.extended(df.schema, batch))

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `df`, unless the batch is already committed."""
        base = self.latest()
        if not base.holds(batch):
            staging_dir = self.write_draft(df, partition_by)
            self.commit(staging_dir, base.replaced(df.schema, batch, notes or {}))

    def write_draft(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Location:
        """Write `df` to a staging directory that is hidden from readers until committed."""
        staging_dir = self._draft()
        partition_cols = [
            *partition_by,
            *(name for name in FOLDER_COLUMNS if name in df.columns),
        ]
        (
            df.write.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
            .parquet(staging_dir.path, partitionBy=partition_cols, compression="zstd")
        )
        return staging_dir

    def commit(self, staging_dir: Location, version: Version) -> None:
        """Publish staged files as `version`, failing if another writer committed it first."""
        manifest = replace(version, notes=version.notes | self.properties)
        (staging_dir / _VERSION_FILE).write_text(json.dumps(asdict(manifest)))
        if not staging_dir.publish_as(self.folder(version.number)):
            raise ConcurrentWriteError(
                f"{self.location.path} was changed by another writer"
            )

    def unused_folders(self) -> list[Location]:
        """List stale versions and orphaned staging directories of this table and its state tables.

        They are safe to delete when no run is in progress and no reader is using an older version.
        """
        latest = self.latest()
        live_versions = {
            *range(latest.first, latest.number + 1),
            *(latest.buckets or {}).values(),
        }
        live_names = {self.folder(number).name for number in live_versions}
        stale_dirs = [
            folder
            for folder in self.location.children("version=*")
            if folder.name not in live_names
        ]
        state_tables = map(Table, (self.location / "_state").children("*"))
        unused_state_dirs = [
            folder for table in state_tables for folder in table.unused_folders()
        ]
        return stale_dirs + self.location.drafts() + unused_state_dirs

    def _latest_folder(self) -> Location | None:
        return self.location.last_child("version=*")

    def _draft(self) -> Location:
        return self.location.draft()

    def _written(self) -> Version:
        version = self.latest()
        if not version.number:
            raise FileNotFoundError(
                f"No table has been written at {self.location.path}"
            )
        return version


class SharedTable(Table):
    """An overwrite-only table whose directory holds just the current version as plain Parquet.

    Staged and superseded versions are stored in `private_dir`. During a version swap, readers may
    briefly find the table directory missing, but never see a mix of versions.
    """

    def __init__(
        self, location: Location, private_dir: Location, properties: Mapping[str, str]
    ):
        super().__init__(location, properties)
        self.private = private_dir

    def folder(self, version_number: int) -> Location:
        return self.location

    def commit(self, staging_dir: Location, version: Version) -> None:
        if self.location.exists():
            self.location.publish_as(self._draft())
        super().commit(staging_dir, version)

    def unused_folders(self) -> list[Location]:
        return self.private.drafts()

    def _latest_folder(self) -> Location | None:
        return self.location if (self.location / _VERSION_FILE).exists() else None

    def _draft(self) -> Location:
        return self.private.draft()


def without_tombstones(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows and drop the tombstone column, if present."""
    return df.filter(~col(TOMBSTONE)).drop(TOMBSTONE) if TOMBSTONE in df.columns else df
