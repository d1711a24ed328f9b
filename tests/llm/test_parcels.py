"""Test that direct and multi-hop shuffles route packed records intact to their destination."""

import numpy as np
import pyarrow as pa
import pytest

from ringlake.llm.parcels import PARCEL_SCHEMA, ShuffleRouter
from ringlake.llm.workers import prepare_workers


@pytest.mark.parametrize("fan_out", [1024, 3])
def test_records_round_trip_through_shuffle(spark, fan_out):
    prepare_workers(spark)
    router = ShuffleRouter(
        {"number": "i8", "odd": "?", "digits": ("u1", (2,))}, 20, fan_out
    )

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            digits = np.stack([ids % 10, ids % 7], axis=1).astype(np.uint8)
            records = {"number": ids, "odd": ids % 2 == 1, "digits": digits}
            yield from router.pack(records, ids % 19).to_batches()

    def format_partition(partition_id, records):
        rows = np.column_stack(list(records.values())).tolist()
        return pa.table({"address": [partition_id], "rows": [str(sorted(rows))]})

    packed = spark.range(-300, 300, 1, 4).mapInArrow(pack_batches, PARCEL_SCHEMA)
    assert dict(
        router.deliver(packed, format_partition, "address long, rows string").collect()
    ) == {
        partition_id: str(
            [
                [n, n % 2, n % 10, n % 7]
                for n in range(-300, 300)
                if n % 19 == partition_id
            ]
        )
        for partition_id in range(20)
    }
