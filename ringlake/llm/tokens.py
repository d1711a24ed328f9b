"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, posexplode
from tokenizers import Tokenizer

from ringlake.llm.arrays import (
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    hash_to_shard,
)
from ringlake.llm.texts import Texts, annotate
from ringlake.llm.words import NOT_SPACE, find_word_spans

ID_BYTES = 4
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_ID_DTYPE = "<u4"
_CACHE_SLOTS = 2**22
_CACHE_POOL_BYTES = 64 * 2**20
_WORD_BATCH_SIZE = 200
_PROBE_TEXT = " It's\ta  word,\n\n(and 12 more):\r\ndone. "


def tokenize_into_pieces(
    docs: DataFrame,
    max_tokens: int = 4096,
    end_id: int = 1,
    tokenizer_file: str | None = None,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize documents into one row per piece, with `keys`, `piece`, `start`, `length` and `ids`.

    Each text is tokenized in full and followed by the EOS token `end_id`. Documents longer than
    `max_tokens` are split into pieces of that size plus a remainder. `ids` holds little-endian
    32-bit integers. `tokenizer_file` is in the `tokenizers` library's format, and defaults to
    `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    Null text is treated as empty and yields only `end_id`. Duplicate rows produce duplicate
    pieces, null keys are preserved, and other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    tokenize_batch = partial(_tokenize_and_split, definition, max_tokens, end_id)
    pieces = annotate(
        docs.select(*keys, "text"), "text", tokenize_batch, "pieces array<binary>"
    )
    return pieces.select(*keys, posexplode("pieces").alias("piece", "ids")).select(
        *keys,
        "piece",
        (col("piece").cast("long") * max_tokens).alias("start"),
        (octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def _tokenize_and_split(
    definition: Broadcast, max_tokens: int, end_id: int, texts: pa.Array
) -> list[list]:
    eos = end_id.to_bytes(ID_BYTES, "little")
    stride = max_tokens * ID_BYTES
    documents = (ids + eos for ids in _get_encoder(definition.value).encode(texts))
    return [
        [[ids[i : i + stride] for i in range(0, len(ids), stride)] for ids in documents]
    ]


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word if whitespace only acts as a separator.

    The cache is direct-mapped by word hash. Each slot stores the hash and the location of the
    word's token ids in a shared pool.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()
        probe = pa.array([_PROBE_TEXT], pa.binary())
        can_cache_words = self._by_words(probe) == self._whole(probe)
        self.encode = self._by_words if can_cache_words else self._whole

    def _forget(self) -> None:
        self.slots = np.zeros(
            _CACHE_SLOTS, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self.pool = bytearray()

    def _whole(self, texts: pa.Array) -> list[bytes]:
        strings = (text.decode(errors="replace") for text in texts.to_pylist())
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False) for text in strings
        )
        return [np.array(encoding.ids, _ID_DTYPE).tobytes() for encoding in encodings]

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        if len(self.pool) > _CACHE_POOL_BYTES:
            self._forget()
        data, bounds = Texts.of(texts)
        starts, lengths = find_word_spans(data, bounds, NOT_SPACE)
        hashes = hash_spans(data, starts, lengths)
        entries = self.slots.take(hash_to_shard(hashes, _CACHE_SLOTS))

        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_idx]
        raw = data.tobytes()
        spans = zip(
            starts[unique_misses].tolist(), (starts + lengths)[unique_misses].tolist()
        )
        words = [raw[start:end].decode(errors="replace") for start, end in spans]
        entries[misses] = self._learn(words, hashes[unique_misses])[inverse]

        ids = np.frombuffer(self.pool, _ID_DTYPE)[
            concat_ranges(entries["start"], entries["count"])
        ]
        token_offsets = lengths_to_offsets(entries["count"])[
            np.searchsorted(starts, bounds)
        ]
        return [ids[start:end].tobytes() for start, end in pairwise(token_offsets)]

    def _learn(self, words: list[str], hashes: np.ndarray) -> np.ndarray:
        pool_offset = len(self.pool) // ID_BYTES
        counts = []
        for i in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[i : i + _WORD_BATCH_SIZE]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            self.pool += np.array(encoding.ids, _ID_DTYPE).tobytes()
            counts += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        starts = pool_offset + lengths_to_offsets(counts)[:-1]
        entries = np.rec.fromarrays([hashes, starts, counts], self.slots.dtype)
        self.slots[hash_to_shard(hashes, _CACHE_SLOTS)] = entries
        return entries


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)
