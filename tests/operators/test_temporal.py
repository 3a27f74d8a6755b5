"""Test temporal joins and sessionization against brute-force implementations."""

import random
from datetime import datetime, timedelta

import pytest

from tests.support import assert_rows_equal, create_df
from wardtally.operators.temporal import as_of_join, interval_join, sessions

pytestmark = pytest.mark.usefixtures("at_any_size")

HALF_HOUR = timedelta(minutes=30)


def generate_events(seed, count, keys):
    """Generate (key, timestamp) pairs that often tie or are 30 minutes and 1 microsecond apart."""
    rng = random.Random(seed)
    start = datetime(2150, 3, 7)
    microsecond = timedelta(microseconds=1)
    return [
        (
            rng.choice(keys),
            start
            + HALF_HOUR * rng.randrange(120)
            + microsecond * rng.choice([0, 0, 1]),
        )
        for _ in range(count)
    ]


def test_as_of_join_returns_latest_state(spark):
    rng = random.Random(2)
    change_events = [
        *generate_events(3, 150, [*[1] * 20, *range(2, 20), None]),
        (2, None),
    ]
    changes = [
        (*change, rng.choice(["a", "b", "c", None]))
        for change in change_events + change_events[:40]
    ]
    events = [
        *generate_events(4, 400, [*[1] * 10, *range(2, 24), None]),
        *change_events,
        (1, None),
    ]

    def get_state_as_of(key, time):
        if key is None or time is None:
            return None
        prior_changes = [
            (t, state)
            for k, t, state in changes
            if k == key and t and state and t <= time
        ]
        return max(prior_changes)[1] if prior_changes else None

    joined = as_of_join(
        create_df(spark, events, "key int, time timestamp_ntz"),
        create_df(spark, changes, "key int, time timestamp_ntz, state string"),
        ["key"],
        "time",
        "state",
    )
    assert_rows_equal(joined, [(*event, get_state_as_of(*event)) for event in events])


def test_interval_join_includes_start_and_excludes_end(spark):
    starts, events = generate_events(5, 60, [1, 2, None]), generate_events(
        6, 300, [1, 2, 3, None]
    )
    hot_event = (1, events[0][1])
    starts, events = [*starts, *[hot_event] * 25, (1, None)], [
        *events,
        *[hot_event] * 30,
        (1, None),
    ]
    joined = interval_join(
        create_df(spark, starts, "key int, start timestamp_ntz"),
        create_df(spark, events, "key int, event timestamp_ntz"),
        ["key"],
        "start",
        "event",
        length_minutes=90,
    )
    assert_rows_equal(
        joined.select("key", "start", "event"),
        [
            (key, start, event)
            for key, start in starts
            for event_key, event in events
            if key
            and key == event_key
            and start
            and event
            and start <= event < start + 3 * HALF_HOUR
        ],
    )


def test_new_session_starts_only_when_inactivity_exceeds_gap(spark):
    rows = sorted(generate_events(7, 220, [*[1] * 30, *range(2, 12)]))
    expected = []
    for key, time in rows:
        is_same_session = (
            expected and expected[-1][0] == key and time - expected[-1][1] <= HALF_HOUR
        )
        expected.append((key, time, expected[-1][2] if is_same_session else time))
    result_df = sessions(
        create_df(spark, rows, "key int, time timestamp_ntz"), "key", "time", 30
    )
    assert_rows_equal(result_df, expected)
