"""Bronze ingestion: load raw data unmodified, exactly once, and with source metadata."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, lit

from ringlake.functions.json_text import (
    RESCUED_DATA_COLUMN,
    sorted_json_keys,
    parse_json_map,
)
from ringlake.operators.frames import stack
from ringlake.session import run_in_parallel
from ringlake.sources.extracts import (
    to_bronze,
    empty_extract,
    extract_name,
    has_extract,
    read_extract,
    stream_extract,
)
from ringlake.sources.landing import (
    as_records,
    read_lookup_table,
    stream_lines,
    with_parsed_event,
)
from ringlake.sources.schemas import (
    EXTRACT_SCHEMAS,
    LOOKUP_SCHEMAS,
    PROBE_SCHEMA,
    RECORD_SCHEMAS,
)
from ringlake.streaming.runs import append_stream
from ringlake.tables.lake import Lake, writing_to
from ringlake.tables.location import Location
from ringlake.tables.table import Batch, Table

# Map each lookup table's columns to a common schema so the tables can be unioned.
_REFERENCE_COLUMN_MAPPINGS = {
    "ref_regions": {"region_id": "ref_id", "region_name": "label"},
    "ref_plans": {"plan_id": "ref_id", "plan_name": "label"},
    "ref_cell_towers": {
        "tower_id": "ref_id",
        "city": "label",
        "region_id": "tower_region_id",
    },
}

# Opens a feed's raw rows as a stream. `in_steps` allows splitting it into multiple micro-batches.
RawSource = Callable[..., DataFrame]

_INHERITED_FILES = "inherited"
_DRAINED_SUFFIX = "-drained"


def ingest(
    lake: Lake,
    name: str,
    extracts_dir: str | None = None,
    landing_dir: str | None = None,
) -> None:
    """Append new extract and landing files to a bronze table.

    A large backlog is committed in micro-batches; an interrupted run resumes after the last commit.
    """
    spark, table = lake.spark, lake.table(name)
    if lake.extract_pointer(name).exists():
        raise ValueError(
            f"This lake reads {name} from extracts; a bronze table would double rows"
        )
    if has_extract(spark, extracts_dir, name):
        append_stream(
            stream_extract(spark, extracts_dir, name, in_steps=True), table, "extracts"
        )
    elif source_table := _find_raw_table(spark, extracts_dir, name):
        _bootstrap_bronze_table(table, source_table, name)
    if feed_dir := _find_input_location(spark, landing_dir, name):
        with _backlog_start_time(table) as start_time:
            lines = _exclude_inherited_files(
                table, stream_lines(spark, feed_dir.path, start_time)
            )
            schema = RECORD_SCHEMAS.get(name)
            parsed_df = (
                as_records(lines, schema) if schema else with_parsed_event(lines)
            )
            append_stream(parsed_df, table, "landing")
    if not table.exists():
        table.append(empty_extract(spark, name))


def resolve_raw_source(
    lake: Lake, name: str, extracts_dir: str | None = None
) -> RawSource:
    """Return the streaming source for a feed's raw rows.

    If the lake has a bronze table for the feed, new extracts are ingested into it first. Otherwise
    the extract is read in place: it is already in bronze format, so copying would only add a pass.
    """
    if extracts_dir is None:
        return partial(lake.stream, name)
    if lake.has(name):
        ingest(lake, name, extracts_dir)
        return partial(lake.stream, name)
    if not has_extract(lake.spark, extracts_dir, name):
        raise FileNotFoundError(f"There is no extract of {name} in {extracts_dir}")
    if not (pointer := lake.extract_pointer(name)).exists():
        pointer.write_text(Location(lake.spark, extracts_dir).uri)
    return partial(stream_extract, lake.spark, extracts_dir, name)


def require_raw_tables(input_dir: Location) -> None:
    """Raise if the directory contains no known raw tables, to avoid building an empty lake."""
    finders = (has_extract, _find_raw_table)
    if not any(
        find(input_dir.spark, input_dir.path, name)
        for name in EXTRACT_SCHEMAS
        for find in finders
    ):
        raise FileNotFoundError(f"There is no known table in {input_dir.path}")


def _find_raw_table(
    spark: SparkSession, layer_dir: str | None, name: str
) -> Table | None:
    """Find a raw table in the `bronze` or `purged` layer of another lake."""
    candidates = (
        _find_input_location(spark, layer_dir, dataset)
        for dataset in (name, f"{name}_purged")
    )
    return next(
        (
            Table(location)
            for location in candidates
            if location and Table(location).exists()
        ),
        None,
    )


def _bootstrap_bronze_table(table: Table, source_table: Table, name: str) -> None:
    """Initialize a bronze table from another lake's table and record the rows' source files."""
    version = source_table.latest()
    batch = Batch(_INHERITED_FILES, version.number)
    if table.latest().holds(batch):
        return
    if table.exists():
        raise ValueError(
            f"This lake has rows of {name} already; rebuild into a new one"
        )
    bronze_df = to_bronze(name, source_table.read(version))
    table.side_table(_INHERITED_FILES).replace(
        bronze_df.select("_source_file").distinct()
    )
    table.append(bronze_df, batch)


def _exclude_inherited_files(table: Table, lines: DataFrame) -> DataFrame:
    inherited_files = table.side_table(_INHERITED_FILES)
    if not inherited_files.exists():
        return lines
    return lines.join(inherited_files.read(), "_source_file", "left_anti").select(
        *lines.columns
    )


@contextmanager
def _backlog_start_time(table: Table) -> Iterator[datetime]:
    """Yield the current backlog's start time, used as the ingestion time for all of its rows.

    Deduplication ranks rows by ingestion time, so silver would otherwise depend on the batching.
    """
    markers_dir = table.location / "_backlogs"
    marker = markers_dir.last_child("*")
    if marker is None or marker.name.endswith(_DRAINED_SUFFIX):
        backlog_id = int(marker.name.removesuffix(_DRAINED_SUFFIX)) + 1 if marker else 1
        marker = markers_dir / f"{backlog_id:010d}"
        marker.write_text("")
    yield datetime.fromtimestamp(marker.modified_at(), UTC)
    (markers_dir / f"{marker.name}{_DRAINED_SUFFIX}").write_text("")


def load_list(
    lake: Lake,
    name: str,
    extracts_dir: str | None = None,
    landing_dir: str | None = None,
) -> None:
    """Overwrite a lookup table if its source changed, preferring landing files to the extract."""
    spark, table = lake.spark, lake.table(name)
    if source := _find_input_location(spark, landing_dir, name):
        lookup_df = read_lookup_table(spark, source.path, LOOKUP_SCHEMAS[name])
    elif source := _find_input_location(spark, extracts_dir, extract_name(name)):
        lookup_df = read_extract(spark, extracts_dir, name)
    elif source_table := _find_raw_table(spark, extracts_dir, name):
        source = source_table.folder(source_table.latest().number)
        lookup_df = source_table.read()
    else:
        if not table.exists():
            table.replace(empty_extract(spark, name))
        return
    fingerprint = source.fingerprint()
    if table.latest().notes.get("files") != fingerprint:
        table.replace(lookup_df, notes={"files": fingerprint})


def _find_input_location(
    spark: SparkSession, input_dir: str | None, name: str
) -> Location | None:
    """Find `name` in `input_dir`. A feed may have no data yet, but the directory must exist."""
    if input_dir is None:
        return None
    if not (root := Location(spark, input_dir)).exists():
        raise FileNotFoundError(f"There is no input folder {input_dir}")
    return root / name if (root / name).exists() else None


def is_malformed() -> Column:
    """Check whether a bronze row came from a line that was not a JSON object."""
    return (
        col(RESCUED_DATA_COLUMN).isNotNull()
        & parse_json_map(col(RESCUED_DATA_COLUMN)).isNull()
    )


def summarize_source_files(feed: str, df: DataFrame) -> DataFrame:
    """Count bronze rows, rescued rows, malformed rows and null fields per source file."""
    null_fields = sum(
        col(name).isNull().cast("int") for name in RECORD_SCHEMAS[feed].names
    )
    return df.groupBy(
        lit(feed).alias("feed"), col("_source_file").alias("source_file")
    ).agg(
        count("*").alias("row_count"),
        count(RESCUED_DATA_COLUMN).alias("rescued_count"),
        count_if(is_malformed()).alias("malformed_count"),
        F.sum(null_fields).alias("null_field_count"),
    )


def landing_ingest(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest new files for the five record feeds and return parsing statistics per file."""
    with writing_to(spark, lake_dir) as lake:
        run_in_parallel(
            spark,
            *(
                partial(ingest, lake, feed, None, landing_dir)
                for feed in RECORD_SCHEMAS
            ),
        )
    return stack(
        summarize_source_files(feed, lake.read(feed)) for feed in RECORD_SCHEMAS
    )


def usage_files_ingest(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest new usage files and return all stored rows with their rescued data."""
    with writing_to(spark, lake_dir) as lake:
        ingest(lake, "usage_events", landing_dir=landing_dir)
    return lake.read("usage_events").select(
        *RECORD_SCHEMAS["usage_events"].names,
        is_malformed().alias("malformed"),
        array_join(sorted_json_keys(col(RESCUED_DATA_COLUMN)), ",").alias(
            "rescued_fields"
        ),
        RESCUED_DATA_COLUMN,
        col("_source_file").alias("source_file"),
    )


def file_events_probe(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the `probe` directory, isolated from other jobs, to verify new file discovery."""
    with writing_to(spark, lake_dir, track="probe") as lake:
        lines = stream_lines(spark, f"{landing_dir}/{{probe}}", datetime.now(UTC))
        append_stream(
            as_records(lines, PROBE_SCHEMA, rescue=False),
            lake.table("file_events_probe"),
        )
    probe_df = lake.read("file_events_probe")
    return probe_df.select(
        *PROBE_SCHEMA.names, col("_source_file").alias("source_file")
    )


def reference_tables_load(
    spark: SparkSession, landing_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reload the region, plan and tower lookup tables from JSON and return their union."""
    with writing_to(spark, lake_dir) as lake:
        run_in_parallel(
            spark,
            *(
                partial(load_list, lake, name, None, landing_dir)
                for name in LOOKUP_SCHEMAS
            ),
        )
    return stack(
        lake.read(name)
        .withColumnsRenamed(column_mapping)
        .select(lit(name).alias("dataset"), "*")
        for name, column_mapping in _REFERENCE_COLUMN_MAPPINGS.items()
    )
