"""Bloom filter for dropping non-matching rows before a join's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# A key sets one bit in each 64-bit word of its block. 48 keys per block give ~1% false positives.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 48


def bloom_prefilter(
    df: DataFrame, keys: DataFrame, max_blocks: int = 2**19
) -> DataFrame:
    """Keep rows that match `keys` on its columns, with a false positive rate of about 1%.

    `df` is not shuffled; only a blocked Bloom filter is broadcast. By default the filter is capped
    at 32 MiB, enough for 25 million keys. More keys raise the false positive rate but never cause
    false negatives. `keys` is read twice, and its column types must match those of `df`.
    """
    num_blocks = min(keys.count() // _KEYS_PER_BLOCK + 1, max_blocks)
    key_hash = xxhash64(*keys.columns).alias("_hash")
    block_id = pmod(xxhash64("_hash"), lit(num_blocks))
    positions = [
        shiftright("_hash", 6 * word).bitwiseAND(63) for word in range(_WORDS_PER_BLOCK)
    ]

    words = array(*(bit_or(_bit_mask(pos)) for pos in positions)).alias("_words")
    blocks = keys.select(key_hash).groupBy(block_id.alias("_block")).agg(words)
    bit_checks = [
        getbit(col("_words")[word], pos) == 1 for word, pos in enumerate(positions)
    ]
    conditions = [block_id == col("_block"), *bit_checks]
    return (
        df.select("*", key_hash)
        .join(broadcast(blocks), conditions)
        .drop("_hash", *blocks.columns)
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
