"""Lookup tables from 64-bit hashes to rows of counts, stored as memory-mapped sorted arrays.

Each task writes one shard, covering a range of hashes. A shard's directory points to buckets of
about 16 sorted keys. Rows are dictionary-encoded: each key's code indexes the shard's distinct
rows. Many shards are then merged into one file, so readers map and search only a few files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from ringlake.llm.arrays import (
    extend_hash,
    lengths_to_offsets,
    find_runs,
    hash_to_shard,
)

_KEYS_PER_BUCKET = 16
_LOOKUP_BATCH_SIZE = 2**13


class _ShardHeader(NamedTuple):
    """The byte offsets of a shard's arrays, followed by its bucket count and bytes per code."""

    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    rows: np.ndarray
    buckets: np.ndarray
    code_bytes: np.ndarray


@dataclass(frozen=True)
class ShardedHashTable:
    """A sharded hash table stored as `name` in a shared folder, with `width` counts per row.

    The stored key is the low `key_bytes` bytes (8 or 4) of the hash, and the high four bytes select
    the bucket. With 4-byte keys, the false positive rate is about four in a billion.
    """

    folder: str
    name: str
    shards: int
    width: int
    key_bytes: int = 8
    shards_per_file: int = 1024

    @property
    def files(self) -> int:
        """The number of files that the shards are merged into."""
        return -(-self.shards // self.shards_per_file)

    def write(
        self, staging_dir: str, shard: int, hashes: np.ndarray, columns: list
    ) -> None:
        """Write one shard's distinct hashes and their rows. Idempotent under task retries."""
        num_buckets = 1 + len(hashes) // _KEYS_PER_BUCKET
        bucket = self._bucket_of(hashes, num_buckets)
        keys = hashes.astype(f"<u{self.key_bytes}")
        order = np.argsort(keys)
        order = order[np.argsort(_downcast(bucket[order]), kind="stable")]
        directory = lengths_to_offsets(
            np.bincount(bucket, minlength=num_buckets)
        ).astype("<u4")
        rows, codes = _distinct_rows(columns)
        arrays = [
            _to_aligned_bytes(array)
            for array in (directory, keys[order], codes[order], rows)
        ]
        offsets = lengths_to_offsets(
            [8 * len(_ShardHeader._fields), *map(len, arrays)]
        )[1:-1]
        header = _to_aligned_bytes(np.array([*offsets, num_buckets, codes.itemsize]))
        with _atomic_write(staging_dir, f"{self.name}-shard-{shard}") as file:
            file.write(zstandard.compress(b"".join([header, *arrays]), level=1))

    def join(self, staging_dir: str, file_idx: int) -> None:
        """Concatenate staged shards into one table file, followed by a footer of their offsets."""
        fs, path = _resolve_file_system(staging_dir)
        with _atomic_write(self.folder, self._file_name(file_idx)) as file:
            offsets = []
            for shard in self._shards_in(file_idx):
                offsets.append(file.tell())
                with fs.open_input_stream(
                    f"{path}/{self.name}-shard-{shard}"
                ) as shard_file:
                    file.write(zstandard.decompress(shard_file.read()))
            file.write(_to_aligned_bytes(np.array(offsets)))

    def make_mappable(self, spark: SparkSession) -> None:
        """Distribute the merged files to every executor, unless the folder is a shared mount."""
        if not _is_local_path(self.folder):
            for file_idx in range(self.files):
                spark.sparkContext.addFile(f"{self.folder}/{self._file_name(file_idx)}")

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the rows for `hashes` in columnar form, with zeros for missing hashes.

        Hashes are deduplicated and looked up in sorted order. Only the accessed pages are read.
        """
        distinct, inverse = np.unique(hashes, return_inverse=True)
        columns = np.zeros((self.width, len(distinct)), np.int64)
        files, shards = np.divmod(
            hash_to_shard(distinct, self.shards), self.shards_per_file
        )
        for start, count in zip(
            *find_runs(files, np.arange(len(distinct)) // _LOOKUP_BATCH_SIZE)
        ):
            (buffer, headers), batch = self._mapped(files[start]), slice(
                start, start + count
            )
            header = _ShardHeader(*headers.take(shards[batch], axis=1))
            found, positions = self._search(buffer, header, distinct[batch])
            columns[:, batch] = self._columns(buffer, header, positions) * found
        return columns.take(inverse, axis=1)

    def values(self, shard: int) -> np.ndarray:
        """Return the rows for all keys in a shard, in columnar form."""
        buffer, headers = self._mapped(shard // self.shards_per_file)
        header = _ShardHeader(*headers[:, shard % self.shards_per_file])
        num_keys = buffer.view("<u4")[header.directory // 4 + header.buckets]
        return self._columns(buffer, header, np.arange(num_keys))

    def _search(
        self, buffer: np.ndarray, header: _ShardHeader, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search in each hash's bucket. Return a hit mask and positions."""
        keys = buffer.view(f"<u{self.key_bytes}")
        queries = hashes.astype(f"<u{self.key_bytes}")
        entry = header.directory // 4 + self._bucket_of(
            hashes, header.buckets.view(np.uint64)
        )
        base = header.keys // self.key_bytes
        low = base + buffer.view("<u4")[entry]
        high = base + buffer.view("<u4")[entry + 1] - 1
        non_empty = low <= high
        for power in reversed(range(int((high - low).max()).bit_length())):
            probe = np.minimum(low + (1 << power), high)
            low += (probe - low) * (keys[probe] <= queries)
        return non_empty & (keys[low] == queries), low - base

    def _columns(
        self, buffer: np.ndarray, header: _ShardHeader, positions: np.ndarray
    ) -> np.ndarray:
        unaligned_view = np.ndarray(len(buffer) - 3, "<u4", buffer, strides=(1,))
        codes = unaligned_view[header.codes + positions * header.code_bytes]
        offsets = (
            header.rows // 8 + (codes & (1 << 8 * header.code_bytes) - 1) * self.width
        )
        return buffer.view("<i8").take(
            offsets + np.arange(self.width)[:, None], mode="clip"
        )

    def _bucket_of(
        self, hashes: np.ndarray, num_buckets: np.ndarray | int
    ) -> np.ndarray:
        return hash_to_shard((hashes >> 32) * self.shards << 32, num_buckets)

    def _file_name(self, file_idx: int) -> str:
        return f"{self.name}-{file_idx}"

    def _shards_in(self, file_idx: int) -> range:
        return range(self.shards)[file_idx * self.shards_per_file :][
            : self.shards_per_file
        ]

    def _mapped(self, file_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a file's memory map and shard headers. Workers on a host share its pages."""
        if file_idx not in self._open_files:
            is_local = _is_local_path(self.folder)
            folder = (
                urlparse(self.folder).path
                if is_local
                else SparkFiles.getRootDirectory()
            )
            buffer = np.asarray(
                np.memmap(f"{folder}/{self._file_name(file_idx)}", np.uint8, "r")
            )
            offsets = buffer.view("<i8")[-len(self._shards_in(file_idx)) :]
            headers = buffer.view("<i8")[
                offsets // 8 + np.arange(len(_ShardHeader._fields))[:, None]
            ]
            headers[: _ShardHeader._fields.index("buckets")] += offsets
            self._open_files[file_idx] = buffer, headers
        return self._open_files[file_idx]

    @cached_property
    def _open_files(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        return {}


def _distinct_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the rows, returning the distinct rows and each row's index into them."""
    hashes = 0
    for column in columns:
        hashes = extend_hash(hashes, column.astype(np.uint64))
    distinct, codes = np.unique(hashes, return_inverse=True)
    row_indices = np.empty(len(distinct), np.int64)
    row_indices[codes] = np.arange(len(codes))
    return np.stack(
        [column[row_indices] for column in columns], axis=1, dtype="<i8"
    ), _downcast(codes)


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to `name` once the write completes."""
    fs, path = _resolve_file_system(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, f"{path}/{name}")


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    if _is_local_path(folder):
        return LocalFileSystem(), urlparse(folder).path
    return FileSystem.from_uri(folder)


def _is_local_path(folder: str) -> bool:
    return urlparse(folder).scheme in ("", "file")


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _to_aligned_bytes(array: np.ndarray) -> bytes:
    return array.tobytes() + bytes(-array.nbytes % 8)
