"""Temporal operators that Spark lacks: as-of joins, interval joins and sessionization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardtally.functions.times import minutes, time_bucket, week_number
from wardtally.operators.frames import union_all
from wardtally.operators.hot_keys import find_hot_keys
from wardtally.operators.joins import Lookup, lookup_join, many_to_many_join
from wardtally.operators.ordered import PreviousNonNull, add_window_measures
from wardtally.workspace import materialize

# Up to this many changes per key, joining to every change is cheaper than sorting the key's events.
MAX_PERIOD_JOIN_CHANGES = 16


def weeks_near(
    rows: DataFrame, time: str, minutes_before: int, minutes_after: int
) -> set[int]:
    """Return the week numbers that overlap the interval around any row's ``time``.

    ``minutes_before + minutes_after`` must be less than a week.
    """
    bounds = F.expr(time) - minutes(minutes_before), F.expr(time) + minutes(
        minutes_after
    )
    weeks_df = rows.select(F.explode(F.array(*map(week_number, bounds)))).distinct()
    return {week for (week,) in weeks_df.collect()}


def as_of_join(
    events: DataFrame, changes: DataFrame, keys: Sequence[str], time: str, state: str
) -> DataFrame:
    """Join each event to the ``state`` of its key's latest change at or before its ``time``.

    Timestamp ties resolve to the maximum state. Changes with a null key, time or state are ignored,
    and an event with a null key or time gets a null state.

    Most keys change only a few times, so their events are joined directly to validity periods.
    For the other keys the state is forward-filled along a timeline, so the work stays linear.
    """
    changes = changes.select(*keys, time, state).dropna()
    high_churn_keys = Lookup(
        changes.groupBy(*keys).count().where(F.col("count") > MAX_PERIOD_JOIN_CHANGES),
        keys,
    )
    if high_churn_keys.is_empty:
        return _as_of_by_period(events, changes, keys, time, state)
    return union_all(
        join_fn(
            high_churn_keys.join_to(events, how),
            high_churn_keys.join_to(changes, how),
            keys,
            time,
            state,
        )
        for join_fn, how in [
            (_as_of_by_period, "left_anti"),
            (_as_of_by_timeline, "left_semi"),
        ]
    )


def _as_of_by_period(
    events: DataFrame, changes: DataFrame, keys: Sequence[str], time: str, state: str
) -> DataFrame:
    """Match each event to exactly one validity period.

    Events before a key's first change match the first period and get a null state.
    """
    history_window = Window.partitionBy(*keys).orderBy(time, state)
    periods_df = changes.select(
        *keys,
        state,
        F.col(time).alias("_since"),
        F.lead(time).over(history_window).alias("_until"),
        F.lag(time).over(history_window).alias("_before"),
    )
    has_started, has_ended = (
        (F.col(time) >= F.col(bound)).eqNullSafe(True) for bound in ("_since", "_until")
    )
    return (
        lookup_join(events, periods_df, keys)
        .where((has_started | F.col("_before").isNull()) & ~has_ended)
        .select(*events.columns, F.when(has_started, F.col(state)).alias(state))
    )


def _as_of_by_timeline(
    events: DataFrame, changes: DataFrame, keys: Sequence[str], time: str, state: str
) -> DataFrame:
    """Forward-fill the state, sorting only the changes and the distinct event timestamps."""
    event_times_df = events.select(*keys, time).dropna()
    timeline_df = (
        union_all([event_times_df, changes])
        .distinct()
        .withColumn("_asks", F.col(state).isNull())
    )
    filled_df = add_window_measures(
        materialize(timeline_df),
        keys,
        [time, "_asks", state],
        _state=PreviousNonNull(F.col(state)),
    )
    states_df = filled_df.where("_asks").select(
        *keys, time, F.col("_state").alias(state)
    )
    return lookup_join(events, states_df, [*keys, time]).select(*events.columns, state)


def interval_join(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_time: str,
    event_time: str,
    length_minutes: int,
) -> DataFrame:
    """Join each interval to its key's events in ``[start_time, start_time + length_minutes)``.

    Time is bucketed by the interval length, so an interval overlaps at most two buckets. Joining on
    key and bucket spreads a hot key over tasks and compares only rows that are close in time.
    """
    start_ts = F.col(start_time)
    event_ts = F.col(event_time)
    start_bucket = time_bucket(start_ts, length_minutes)
    candidates_df = many_to_many_join(
        events.withColumn("_cell", time_bucket(event_ts, length_minutes)),
        intervals.withColumn(
            "_cell", F.explode(F.array(start_bucket, start_bucket + 1))
        ),
        [*keys, "_cell"],
    )
    return candidates_df.where(
        (event_ts >= start_ts) & (event_ts < start_ts + minutes(length_minutes))
    ).drop("_cell")


def sessions(rows: DataFrame, key: str, time: str, gap_minutes: int) -> DataFrame:
    """Add ``session_start`` per key. Inactivity longer than ``gap_minutes`` starts a new session.

    Neither key nor time may be null. A hot key's rows are never sorted. They are pre-aggregated
    into time buckets of ``gap_minutes``, each of which falls within one session. The window's row
    count is then bounded by the time range rather than by the data volume.
    """
    hot_keys = find_hot_keys(rows, [key])
    if hot_keys is None:
        return _with_session_start(rows, key, time, time, gap_minutes)
    hot_df, regular_df = hot_keys.split(rows)
    bucketed_df = hot_df.withColumn("_cell", time_bucket(F.col(time), gap_minutes))
    bounds_df = bucketed_df.groupBy(key, "_cell").agg(
        F.min(time).alias("_from"), F.max(time).alias("_to")
    )
    starts_df = _with_session_start(bounds_df, key, "_from", "_to", gap_minutes).drop(
        "_from", "_to"
    )
    return _with_session_start(regular_df, key, time, time, gap_minutes).unionByName(
        lookup_join(bucketed_df, starts_df, [key, "_cell"]).drop("_cell")
    )


def _with_session_start(
    df: DataFrame, key: str, start_col: str, end_col: str, gap_minutes: int
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(start_col)
    is_same_session = F.col(start_col) <= F.lag(end_col).over(window) + minutes(
        gap_minutes
    )
    marked_df = df.withColumn(
        "session_start", F.when(~is_same_session.eqNullSafe(True), F.col(start_col))
    )
    return marked_df.withColumn("session_start", F.max("session_start").over(window))
