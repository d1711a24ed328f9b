"""Tests comparing CDC operators with a sequential replay of the change log."""

from random import Random

import pytest
from pyspark.sql.functions import col

from ringlake.operators.cdc import ChangeLog
from ringlake.streaming.cdc import merge_current, merge_history
from ringlake.tables.location import Location
from ringlake.tables.table import Table
from tests.compare import values

LOG = ChangeLog(
    "key", columns=("key", "sequence", "note", "place"), ties=("note", "place", "op")
)
SCHEMA = "key string, sequence int, note int, place string, op string, time int"


@pytest.fixture(scope="module")
def changes() -> list[tuple]:
    rng = Random(11)

    def generate_change() -> tuple:
        key = rng.choice(["busy", f"k{rng.randrange(40)}", f"k{rng.randrange(40)}"])
        place, op = rng.choice("xxy"), rng.choice("UUUD")
        return key, rng.randrange(60), rng.randrange(3), place, op, rng.randrange(20)

    return [generate_change() for _ in range(400)]


def replay(changes: list[tuple]) -> tuple[list, list, list]:
    """Replay changes and return the current rows, SCD Type 2 history of `place` and change feed."""
    deduplicated = {change[:2]: change for change in sorted(changes)}
    current = {}
    start_sequences = {}
    versions = []
    feed = []
    for key, sequence, note, place, op, _ in deduplicated.values():
        old = current.pop(key, None)
        new = (key, sequence, note, place)
        if old and (op == "D" or old[3] != place):
            versions.append((*old, start_sequences.pop(key), sequence))
        if old:
            feed.append((*old, "delete" if op == "D" else "update_preimage", sequence))
        if op == "U":
            current[key] = new
            start_sequences.setdefault(key, sequence)
            feed.append((*new, "update_postimage" if old else "insert", sequence))
    versions += [(*row, start_sequences[key], None) for key, row in current.items()]
    return sorted(current.values()), sorted(versions), sorted(feed)


def test_current_state_history_and_change_feed_match_replay(cramped, changes):
    changes_df = cramped.createDataFrame(changes + changes[:50], SCHEMA)
    current, versions, feed = replay(changes)
    assert values(LOG.current(changes_df)) == current
    assert values(LOG.history(changes_df, ["place"])) == versions
    assert values(LOG.change_feed(changes_df)) == feed


def test_timeline_matches_point_in_time_replay(cramped, changes):
    timeline = LOG.timeline(
        cramped.createDataFrame(changes, SCHEMA), col("time"), ["place"]
    )
    periods = values(
        timeline.filter("state IS NOT NULL"), "key", "since", "until", "state.place"
    )
    for as_of in range(21):
        current, _, _ = replay([change for change in changes if change[-1] <= as_of])
        active = [
            (key, place)
            for key, start, end, place in periods
            if start <= as_of < (end or 99)
        ]
        assert active == [(key, place) for key, _, _, place in current]


def test_incremental_merge_matches_full_rebuild_after_each_batch(
    spark, changes, tmp_path
):
    current, history = (
        Table(Location(spark, str(tmp_path / name))) for name in ("now", "history")
    )
    log_table = Table(Location(spark, str(tmp_path / "log")))
    for start, end in [(0, 150), (150, 153), (100, 300), (300, 400)]:
        log_table.append(spark.createDataFrame(changes[start:end], SCHEMA).coalesce(1))
        batch_df = spark.read.parquet(log_table.folder(log_table.latest().number).path)
        merge_current(current, LOG, batch_df)
        merge_history(history, LOG, ["place"], batch_df, log_table.read())

        expected_current, expected_versions, _ = replay(changes[:end])
        assert values(current.read()) == expected_current
        assert values(history.read()) == expected_versions
