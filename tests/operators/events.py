"""Random events for testing operators against pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.windows import Windows
from tests.comparing import create_dataframe

ORDER = ("ts", "seq")
SCHEMA = "seq bigint, key string, ts bigint, kind string, value bigint"


class Event(NamedTuple):
    seq: int
    key: str | None
    ts: int
    kind: str | None
    value: int


def random_events(seed: int, size: int = 200) -> list[Event]:
    """Generate events in arrival order.

    Includes a hot key, a null key, timestamp ties, late events and negative timestamps.
    """
    rng = random.Random(seed)
    events, clock = [], -size // 2
    for seq in range(size):
        clock += rng.choice([0, 0, 1, 1, 4])
        key = rng.choice(["hot", "hot", "hot", "hot", "a", "b", "", None])
        lag = rng.choice([0, 0, 0, 0, 1, 3, 6, 9, 40])
        kind = rng.choice(["x", "x", "x", "y", "y", "z", None])
        events.append(Event(3 * seq - 50, key, clock - lag, kind, rng.randint(-5, 9)))
    return events


def to_shuffled_dataframe(spark: SparkSession, events: Sequence[Event]) -> DataFrame:
    """Create a DataFrame of the events in a reproducible random order."""
    return create_dataframe(spark, random.Random(0).sample(events, len(events)), SCHEMA)


def group_events_by_key(
    events: Iterable[Event], keys: Sequence[str], order: Sequence[str] = ORDER
) -> list[list[Event]]:
    """Group events by `keys`, with each group sorted by `order`."""
    groups = defaultdict(list)
    for event in sorted(
        events, key=lambda event: [getattr(event, name) for name in order]
    ):
        groups[tuple(getattr(event, name) for name in keys)].append(event)
    return list(groups.values())


def window_starts(time: int, windows: Windows) -> list[int]:
    """Return the start time of every window that contains `time`."""
    candidates = range(time - windows.size + 1, time + 1)
    return [start for start in candidates if start % windows.slide == 0]
