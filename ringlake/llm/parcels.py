"""Batched shuffling of many small records, such as one per n-gram, in few Spark rows.

One row per record would cost several times the size of the record. Instead, each task packs all
its records for a destination partition (`address`) into one compressed batch, called a parcel, and
Spark groups the parcels by address.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ringlake.llm.arrays import lengths_to_offsets, find_runs

Records = dict[str, np.ndarray]

PARCEL_SCHEMA = "address long, size long, payload binary"
EMPTY_PARCEL_TABLE = pa.schema(
    {"address": "int64", "size": "int64", "payload": "binary"}
).empty_table()
_FORWARD_ADDRESS_FIELD = "_onward"
_MAX_TASKS = 2**17


def select_records(records: Records, indexer: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    return {name: column[indexer] for name, column in records.items()}


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records with the given `fields` to addresses 0 through `addresses - 1`.

    Each field is an integer or a fixed number of bytes. A task splits its records at most
    `fan_out` ways, so parcels stay large regardless of the number of addresses. Above that limit,
    records are first shuffled by address range and then repacked.
    """

    fields: Mapping[str, DTypeLike]
    addresses: int
    fan_out: int = 1024

    def pack(self, records: Records, addresses: np.ndarray) -> pa.Table:
        """Pack records into parcels by destination address."""
        return self._pack(
            records, addresses.astype(np.int64, copy=False), self._widths()[0]
        )

    def by_address(self, df: DataFrame) -> GroupedData:
        """Group rows by `address`, spreading addresses evenly over up to `_MAX_TASKS` partitions."""
        with_int_address = df.withColumn("address", col("address").cast("int"))
        num_partitions = min(self.addresses, _MAX_TASKS)
        return with_int_address.repartitionById(num_partitions, "address").groupBy(
            "address"
        )

    def deliver(
        self,
        parcels: DataFrame,
        func: Callable[[int, Records], pa.Table],
        schema: str = PARCEL_SCHEMA,
    ) -> DataFrame:
        """Apply `func` to every address and its records, which are unordered and may be empty."""

        def process_group(key: tuple, group: pa.Table) -> pa.Table:
            return func(key[0].as_py(), _decode(group, self.fields))

        return self._grouped(parcels).applyInArrow(process_group, schema)

    def deliver_to(
        self,
        df: DataFrame,
        parcels: DataFrame,
        func: Callable[[pa.Table, Records], pa.Table],
        schema: str = PARCEL_SCHEMA,
    ) -> DataFrame:
        """Cogroup `df` and the records by `address` and apply `func`. Either side may be empty."""

        def process_cogroup(rows: pa.Table, group: pa.Table) -> pa.Table:
            return func(rows, _decode(group, self.fields))

        return (
            self.by_address(df)
            .cogroup(self._grouped(parcels))
            .applyInArrow(process_cogroup, schema)
        )

    def _grouped(self, parcels: DataFrame) -> GroupedData:
        for width in self._widths()[:-1]:
            parcels = self._relay(parcels, width)
        empty_parcels = parcels.sparkSession.range(self.addresses).select(
            col("id").alias("address"), lit(0).alias("size"), lit(b"").alias("payload")
        )
        return self.by_address(parcels.unionByName(empty_parcels))

    def _widths(self) -> list[int]:
        """Return the number of addresses that share a parcel at each shuffle stage."""
        widths = [1]
        while widths[0] * self.fan_out < self.addresses:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _relay(self, parcels: DataFrame, width: int) -> DataFrame:
        """Split parcels that span `width` addresses into narrower address ranges.

        Salting spreads the work over as many groups as there are addresses.
        """

        def repack(group: pa.Table) -> pa.Table:
            records = _decode(group, {**self.fields, _FORWARD_ADDRESS_FIELD: np.int64})
            addresses = (
                records[_FORWARD_ADDRESS_FIELD] + group["address"][0].as_py() * width
            )
            return self._pack(records, addresses, width // self.fan_out)

        salted = parcels.withColumn("salt", pmod(xxhash64("payload"), lit(width)))
        repartitioned = salted.repartition(
            min(self.addresses, _MAX_TASKS), "address", "salt"
        )
        return repartitioned.groupBy("address", "salt").applyInArrow(
            repack, PARCEL_SCHEMA
        )

    def _pack(self, records: Records, addresses: np.ndarray, width: int) -> pa.Table:
        range_ids = addresses // width
        order = np.argsort(range_ids.astype(np.uint16), kind="stable")
        columns = [
            *(records[name] for name in self.fields),
            addresses - range_ids * width,
        ]
        planes = [list(_split_byte_planes(column, order)) for column in columns]
        starts, sizes = find_runs(range_ids[order])
        compressor = zstandard.ZstdCompressor(level=1)
        parcel_slices = map(slice, starts, starts + sizes)
        payloads = [_encode(compressor, planes, rows) for rows in parcel_slices]
        return pa.table(
            [range_ids[order[starts]], sizes, payloads],
            schema=EMPTY_PARCEL_TABLE.schema,
        )


def _split_byte_planes(column: np.ndarray, order: np.ndarray) -> Iterator[np.ndarray]:
    """Split an integer column into byte planes for better compression, omitting leading zeros."""
    if column.ndim == 2:
        yield column[order]
        return
    unsigned = column.view(f"u{column.itemsize}")[order]
    for shift in range(0, int(unsigned.max(initial=0)).bit_length(), 8):
        yield (unsigned >> shift).astype(np.uint8)


def _encode(
    compressor: zstandard.ZstdCompressor, planes: list[list], rows: slice
) -> bytes:
    """Compress the per-column plane counts and then the planes, entropy-coding each separately."""
    parts = [np.array(list(map(len, planes)), np.uint8)]
    parts += [plane[rows] for column in planes for plane in column]
    stream = compressor.compressobj(size=sum(part.nbytes for part in parts))
    blocks = [
        stream.compress(part) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([bytes([len(planes)]), *blocks, stream.flush()])


def _decode(parcels: pa.Table, fields: Mapping[str, DTypeLike]) -> Records:
    bounds = lengths_to_offsets(parcels["size"].to_numpy()).tolist()
    dtypes = {name: np.dtype(dtype) for name, dtype in fields.items()}
    buffers = {
        name: np.zeros((bounds[-1], dtype.itemsize), np.uint8)
        for name, dtype in dtypes.items()
    }
    decompressor = zstandard.ZstdDecompressor()
    for start, end, payload in zip(bounds, bounds[1:], parcels["payload"].to_pylist()):
        if start == end:
            continue
        content = decompressor.decompress(payload[1:])
        offset = payload[0]
        for (name, dtype), num_planes in zip(dtypes.items(), content):
            rows = buffers[name][start:end]
            for target in [rows] if dtype.shape else rows.T[:num_planes]:
                target[:] = np.ndarray(target.shape, np.uint8, content, offset)
                offset += target.size
    return {
        name: buffers[name].view(dtype.base).reshape(-1, *dtype.shape)
        for name, dtype in dtypes.items()
    }
