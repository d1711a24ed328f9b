"""Tests for correctness and hot key splitting in skew-aware windows and the as-of join."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from ringlake.operators import ordered
from ringlake.operators.joins import as_of_join
from ringlake.operators.ordered import (
    SLICE_ROWS_SETTING,
    SkewAwareWindow,
    next_value,
    max_before,
    previous,
    sum_before,
)
from tests.compare import values


@pytest.mark.parametrize("slice_rows", [1, 20, 10**6])
def test_window_results_are_independent_of_slice_size(session_with, slice_rows):
    rng = Random(slice_rows)
    keys = ["busy"] * 6 + ["a", "b", "", '"']
    rows = [
        (rng.choice(keys), pos, rng.choice([None] * 9 + [-5, 1, 8]))
        for pos in range(600)
    ]
    df = session_with({SLICE_ROWS_SETTING: slice_rows}).createDataFrame(
        rows, "key string, at int, value int"
    )
    value = col("value")
    annotated_df = SkewAwareWindow(df, ["key"], ["at"]).annotate(
        # Annotating a subset of the rows used to plan the slices leaves some slices empty.
        df.filter("at NOT BETWEEN 200 AND 400"),
        last=previous(value),
        next=next_value(col("at")),
        highest=max_before(value),
        total=sum_before(value),
    )

    filtered_rows = [row for row in rows if not 200 <= row[1] <= 400]
    expected = []
    for key, pos, _ in filtered_rows:
        preceding = [
            v for k, p, v in filtered_rows if k == key and p < pos and v is not None
        ]
        next_pos = min(
            (p for k, p, _ in filtered_rows if k == key and p > pos), default=None
        )
        last = preceding[-1] if preceding else None
        expected.append(
            (pos, last, next_pos, max(preceding, default=None), sum(preceding))
        )
    assert values(annotated_df, "at", "last", "next", "highest", "total") == expected


def hot_key_slice_sizes(session, rows: int) -> list[int]:
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = session.range(rows).withColumn("key", key)
    annotated_df = SkewAwareWindow(df, ["key"], ["id"]).annotate(
        df, before=sum_before(lit(1))
    )
    assert annotated_df.filter("key = -1 AND before != id / 3").isEmpty()
    return values(annotated_df.filter("key = -1").groupBy("_slice").count(), "count")


def test_hot_key_is_split_into_small_slices(session_with):
    sizes = hot_key_slice_sizes(session_with({SLICE_ROWS_SETTING: 1_000}), rows=300_000)
    assert sum(sizes) == 100_000
    assert max(sizes) < 4_000


def test_slice_size_grows_when_slice_count_is_capped(session_with, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", 60)
    sizes = hot_key_slice_sizes(session_with({SLICE_ROWS_SETTING: 100}), rows=300_000)
    assert 10 <= len(sizes) <= 61
    assert max(sizes) < 20_000


@pytest.mark.parametrize("slice_rows", [10, 10**6])
def test_as_of_join_returns_state_effective_at_event_time(session_with, slice_rows):
    session = session_with({SLICE_ROWS_SETTING: slice_rows})
    rng = Random(3)
    events = [(f"e{n:03}", rng.choice("aaabc"), rng.randrange(60)) for n in range(400)]
    states = [
        ("a", 10, "x"),
        ("a", 30, None),
        ("a", 31, "y"),
        ("b", 0, "z"),
        ("d", 5, "unused"),
    ]
    joined_df = as_of_join(
        session.createDataFrame(events, "event string, key string, time int"),
        session.createDataFrame(states, "key string, since int, state string"),
        key="key",
        time="time",
        event_id="event",
    )

    def get_state_as_of(key, time):
        return [
            None,
            *(state for k, since, state in states if k == key and since <= time),
        ][-1]

    assert values(joined_df) == [
        (*event, get_state_as_of(*event[1:])) for event in events
    ]
