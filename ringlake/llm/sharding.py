"""Size-bounded sharding using extendible hashing.

Based on Fagin et al., "Extendible Hashing" (TODS 1979). A shard holds the rows whose hashes start
with its bit prefix. Only buckets over the limit are split, on their next bit, so the other shards
keep their ids and rows as the corpus grows. All steps are DataFrame operations.

To reduce passes, row sizes are pre-aggregated into cells (hash prefixes several bits longer than
the unresolved buckets), and all splits down to that depth are derived from those totals. Only cells
that are still oversized need another pass.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ringlake.llm.dealing import Deal
from ringlake.llm.expressions import temp_column_name, text_or_empty
from ringlake.operators.joins import skew_join
from ringlake.scratch import materialize

HASH_BITS = 62

_ID_BITS = 42
_SPARE_BITS = 3
_LEAST_STEP, _GREATEST_STEP = 10, 24
_SHARD_COLUMNS = ("shard", "depth", "shard_bytes", "oversized")


def row_hash() -> Column:
    """Hash the id into the high bits and the text into the low bits, to separate duplicate ids."""
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)
    text_hash = shiftrightunsigned(
        xxhash64(text_or_empty()), 64 - (HASH_BITS - _ID_BITS)
    )
    return shiftleft(id_hash, HASH_BITS - _ID_BITS) + text_hash


def assign_shards(docs: DataFrame, max_bytes: int = 32 * 2**20) -> DataFrame:
    """Add each row's `shard`, with its prefix length (`depth`) and total text size (`shard_bytes`).

    A shard id is a leading 1 bit followed by the hash prefix: shard 1 is the root, and shard `n`
    splits into `2n` and `2n + 1`. A shard exceeds `max_bytes` only if it holds a single text over
    the limit. It is then flagged `oversized`; no rows are dropped. Duplicate rows are co-located
    if they fit in one shard, and are otherwise distributed across all shards.

    Null text counts as zero bytes, and a null id is hashed like any other. Empty input produces no
    shards. Other columns are preserved, but existing columns with output names are overwritten.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    distribution = Deal.of(docs, row_hash(), octet_length(text_or_empty()), max_bytes)
    sizes = distribution.sizes.select(_path("hash").alias("path"), "bytes")
    join_key, shard_col, lookup_col = (temp_column_name() for _ in range(3))

    def join_shard_lookup(df: DataFrame, level: tuple[int, DataFrame]) -> DataFrame:
        depth, lookup = level
        entries = lookup.select(
            col("cell").alias(join_key), struct(*_SHARD_COLUMNS).alias(lookup_col)
        )
        joined = skew_join(
            df.withColumn(join_key, _hash_prefix(_path(distribution.key), depth)),
            entries,
            join_key,
        )
        return joined.withColumn(shard_col, coalesce(shard_col, lookup_col)).drop(
            join_key, lookup_col
        )

    unassigned = distribution.rows.withColumn(shard_col, lit(None))
    assigned = reduce(
        join_shard_lookup, _build_shard_lookups(sizes, max_bytes), unassigned
    )
    return assigned.withColumns(
        {name: col(shard_col)[name] for name in _SHARD_COLUMNS}
    ).drop(distribution.key, shard_col)


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = 32 * 2**20
) -> DataFrame:
    """Write one Parquet file per `shard=<n>` partition of a new directory, and read them back."""
    assigned = assign_shards(docs, max_bytes)
    assigned.repartition("shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return docs.sparkSession.read.schema(assigned.schema).parquet(output_dir)


def _build_shard_lookups(
    sizes: DataFrame, max_bytes: int
) -> list[tuple[int, DataFrame]]:
    """Return a (depth, lookup table) pair per pass, mapping the cells it resolved to shards."""
    levels, depth, min_step = [], 0, 0
    largest_bucket_bytes = sizes.select(F.sum("bytes")).first()[0] or 0
    while largest_bucket_bytes is not None:
        required_bits = (largest_bucket_bytes // max_bytes).bit_length() + _SPARE_BITS
        min_depth = depth
        depth = min(
            depth + min(max(required_bits, min_step), _GREATEST_STEP), HASH_BITS
        )
        cells = materialize(_resolve_shard_prefixes(sizes, min_depth, depth, max_bytes))
        levels.append((depth, cells.filter("shard IS NOT NULL")))
        unresolved_cells = cells.filter("shard IS NULL")
        largest_bucket_bytes = unresolved_cells.select(F.max("bytes")).first()[0]
        sizes_with_cell = sizes.withColumn("cell", _hash_prefix(col("path"), depth))
        sizes = skew_join(
            sizes_with_cell, unresolved_cells.select("cell"), "cell", "semi"
        ).drop("cell")
        min_step = max(2 * min_step, _LEAST_STEP)
    return levels


def _resolve_shard_prefixes(
    sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each `depth`-bit cell to its shortest final prefix of at least `min_depth` bits.

    A prefix is final if its bucket fits in `max_bytes` or cannot be split further.
    """
    cells = sizes.groupBy(_hash_prefix(col("path"), depth).alias("cell")).agg(
        F.sum("bytes").alias("bytes"),
        F.min("path").alias("first"),
        F.max("path").alias("last"),
    )
    prefixes = cells.withColumn("depth", explode(sequence(lit(min_depth), lit(depth))))
    prefixes = prefixes.withColumn("shard", expr(f"shiftright(cell, {depth} - depth)"))
    buckets = prefixes.groupBy("shard").agg(
        F.sum("bytes").alias("shard_bytes"),
        (F.min("first") == F.max("last")).alias("indivisible"),
    )
    oversized = col("shard_bytes") > max_bytes
    candidate_shard = when(~oversized | col("indivisible"), struct(*_SHARD_COLUMNS))
    return (
        skew_join(
            prefixes, buckets.withColumn("oversized", oversized), "shard", "inner"
        )
        .groupBy("cell", "bytes")
        .agg(F.min(candidate_shard).alias("settled"))
        .select("cell", "bytes", "settled.*")
    )


def _path(hash_col: str) -> Column:
    """Return the low `HASH_BITS` bits of the hash, prefixed with a sentinel 1 bit."""
    return col(hash_col).bitwiseAND((1 << HASH_BITS) - 1) + (1 << HASH_BITS)


def _hash_prefix(path: Column, depth: int) -> Column:
    return shiftright(path, HASH_BITS - depth)
