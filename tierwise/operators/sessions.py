"""Sessionization of user interactions based on an inactivity gap."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_from_unix_date,
    explode,
    explode_outer,
    lag,
    lit,
    sequence,
    transform,
    unix_date,
    when,
)

from tierwise.functions import ColumnOrName
from tierwise.functions.dates import day_of, timestamp_ntz_literal
from tierwise.functions.numbers import integer_divide
from tierwise.operators.counting import has_group_over
from tierwise.operators.engagement import interaction_counts
from tierwise.operators.joins import (
    filter_by_batch_keys,
    split_by_keys,
    splittable_join,
)

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ["user_id", "started_at"]

# Maximum number of interactions per user to sort in a single task.
MAX_SORTED_ROWS = 100_000

_SLOT_KEY = ["user_id", "slot"]


def sessionize(
    interactions: DataFrame,
    max_sorted_rows: int = MAX_SORTED_ROWS,
    flag_duplicates: bool = False,
) -> DataFrame:
    """Group stored interactions into sessions, splitting on gaps longer than ``SESSION_GAP``.

    Duplicate rows count once. If any user exceeds ``max_sorted_rows``, interactions are bucketed
    into time slots of length ``SESSION_GAP`` to handle the skew. A user's interactions in one slot
    share a session, so the window needs only one row per slot and is bounded by the time range.

    With ``flag_duplicates``, the ``has_repeats`` column flags sessions that had duplicate rows.
    """
    columns = interactions.columns
    if has_group_over(interactions, "user_id", max_sorted_rows):
        slotted = _with_time_slot(interactions.groupBy(*columns).count())
        slots = slotted.groupBy(*_SLOT_KEY).agg(
            F.min("interacted_at").alias("first_at"),
            F.max("interacted_at").alias("last_at"),
        )
        sessionized = splittable_join(
            slotted, _with_session_start(slots, "first_at", "last_at"), _SLOT_KEY
        )
    else:
        by_user = interactions.repartition("user_id").groupBy(*columns).count()
        sessionized = _with_session_start(by_user, "interacted_at", "interacted_at")
    sessions = (
        sessionized.groupBy(*SESSION_KEY)
        .agg(
            F.max("interacted_at").alias("ended_at"),
            *interaction_counts(),
            count_distinct("post_id").alias("posts"),
            (F.max("count") > 1).alias("has_repeats"),
        )
        .select(
            *SESSION_KEY, "ended_at", "reactions", "comments", "posts", "has_repeats"
        )
    )
    return sessions if flag_duplicates else sessions.drop("has_repeats")


def explode_session_days(sessions: DataFrame) -> DataFrame:
    """Return each session's key and end time, with one row per ``day`` it spans."""
    return sessions.select(
        *SESSION_KEY, "ended_at", _explode_days("started_at", "ended_at")
    )


def get_affected_days(interactions: DataFrame) -> DataFrame:
    """Return each ``user_id`` and ``day`` where new interactions may extend or merge sessions."""
    event_time = col("interacted_at")
    gap = lit(SESSION_GAP)
    return interactions.select(
        "user_id", _explode_days(event_time - gap, event_time + gap)
    )


def filter_session_interactions(
    interactions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the interactions in the given sessions. A user's sessions never share a slot."""
    slots = _explode_session_slots(sessions)
    candidates, _ = split_by_keys(_with_time_slot(interactions), slots, _SLOT_KEY)
    return filter_by_batch_keys(candidates, slots, _SLOT_KEY).drop("slot")


def find_new_interactions(
    incoming: DataFrame, existing: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the distinct rows of ``incoming`` that are not in ``existing``.

    ``sessions`` holds the stored sessions of both inputs. Only rows in sessions with duplicates
    are compared.
    """
    slots = _explode_session_slots(sessions.where("has_repeats"))
    possible_duplicates, unique_rows = split_by_keys(
        _with_time_slot(incoming), slots, _SLOT_KEY
    )
    existing_candidates, _ = split_by_keys(_with_time_slot(existing), slots, _SLOT_KEY)
    return (
        possible_duplicates.subtract(existing_candidates)
        .union(unique_rows)
        .drop("slot")
    )


def _with_time_slot(interactions: DataFrame) -> DataFrame:
    return interactions.withColumn("slot", _time_slot("interacted_at"))


def _explode_session_slots(sessions: DataFrame) -> DataFrame:
    slots = sequence(_time_slot("started_at"), _time_slot("ended_at"))
    return sessions.select("user_id", explode_outer(slots).alias("slot"))


def _with_session_start(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Add the session's ``started_at`` to each row. Rows span ``start_col`` to ``end_col``."""
    user_window = Window.partitionBy("user_id").orderBy(start_col)
    gap = col(start_col) - lag(end_col).over(user_window)
    session_start = when(gap.isNull() | (gap > lit(SESSION_GAP)), col(start_col))
    return df.withColumn("opening", session_start).withColumn(
        "started_at", F.max("opening").over(user_window)
    )


def _time_slot(timestamp_col: str) -> Column:
    return integer_divide(
        col(timestamp_col) - timestamp_ntz_literal(datetime.min), lit(SESSION_GAP)
    )


def _explode_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    epoch_days = sequence(unix_date(day_of(start)), unix_date(day_of(end)))
    return explode(transform(epoch_days, date_from_unix_date)).alias("day")
