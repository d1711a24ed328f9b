"""Access to a lake: a root directory with the catalog's tables at `<layer>/<dataset>`."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ringlake.operators.privacy import mask_pii
from ringlake.scratch import new_scratch_dir
from ringlake.session import configure
from ringlake.tables.catalog import CATALOG
from ringlake.tables.lease import lease
from ringlake.tables.location import Location
from ringlake.tables.table import SharedTable, Table


class Lake:
    """A data lake rooted at `folder`, or at a new scratch directory if none is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = configure(spark)
        self.root = Location(spark, folder or new_scratch_dir(spark))

    def table(self, name: str) -> Table:
        """Return the table for a dataset, whether or not it exists yet."""
        properties = CATALOG[name]
        location = self.root / properties["layer"] / name
        if properties["layer"] == "sharing":
            return SharedTable(location, self.root / "_unshared" / name, properties)
        return Table(location, properties)

    def extract_pointer(self, name: str) -> Location:
        """Return the pointer file that redirects reads of a bronze table to external extracts."""
        return self.table(name).location / "_read_in_place"

    def has(self, name: str) -> bool:
        """Return whether the dataset has been written."""
        return name in CATALOG and self.table(name).exists()

    def stored(self) -> list[str]:
        """List the names of the datasets that have been written."""
        return [name for name in CATALOG if self.has(name)]

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a dataset."""
        return self.table(name).read()

    def stream(self, name: str, in_steps: bool = False) -> DataFrame:
        """Read an append-only dataset as a stream."""
        return self.table(name).read_stream(in_steps)

    def create_views(self, entitled: bool = False) -> list[str]:
        """Register each stored dataset as a temp view, masking PII unless `entitled`."""
        names = self.stored()
        for name in names:
            mask_pii(self.read(name), entitled).createOrReplaceTempView(name)
        return names


@contextmanager
def writing_to(
    spark: SparkSession, folder: str | None, track: str = "files"
) -> Iterator[Lake]:
    """Open a lake for writing while holding an exclusive lease on `track`.

    Tracks write to different tables, so file-based and realtime jobs can run concurrently.
    """
    lake = Lake(spark, folder)
    with lease(lake.root / "_runs" / track):
        yield lake
