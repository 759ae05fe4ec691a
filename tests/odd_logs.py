"""Small test logs covering the edge cases their schemas allow. All values are synthetic.

They include hot keys, ties, nulls, duplicate rows, timestamps on either side of the epoch and of
midnight, clock resets, out-of-order timestamps, and deliberately malformed lines, all shuffled.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.sources import logs
from millrace.sources.logs import Log

EDGE_CASE_IDS = (
    "",
    " sensor_1",
    "SENSOR_1",
    'a,"b"',
    "#c",
    "\\N",
    "é\\",
    "\U0001f30a",
    "～",
    None,
)

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_CLOCK_RESET = 700_000_000
_LONG_GAP_MS = 7_200_000
_EDGE_CASE_LEVELS = (
    -99.99,
    0.0,
    5.0,
    30.0,
    40.0,
    60.0,
    60.0,
    1.5e7,
    1e-4,
    math.nan,
    math.inf,
    None,
)
_EDGE_CASE_NUMBERS = (
    "",
    "+7",
    "-0",
    "007",
    " 7",
    "7 ",
    "1e3",
    "1.",
    ".5",
    "NaN",
    "1e999",
    "٣",
    "9" * 19,
)
_EDGE_CASE_TIMESTAMPS = (
    "30/02/2024:10:00:00",
    "01/01/1970:24:00:00",
    "1/1/1970:00:00:01",
    "",
    "yesterday",
)
_WORDS = ("a", "a", "a", "A", "b,", "", "c\td", "e\u0301", "é", "f\u00a0g", "水")
_FEED_FIELD_TYPES = {
    "behavior": "nnntn",
    "ad_click": "nnttn",
    "login": "nttn",
    "order": "nttn",
    "receipt": "ttn",
    "Login": "nttn",
    None: "ttn",
}


def write_logs(base_dir: Path, rows_by_log: Mapping[Log, Sequence[tuple]]) -> str:
    """Write each log's rows to the path the jobs read from, and return the base directory."""
    for log, rows in rows_by_log.items():
        write_log_file(Path(log.path(str(base_dir))), log, rows)
    return str(base_dir)


def write_log_file(path: Path, log: Log, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file with the log's schema."""
    column_defs = (column.split() for column in log.columns.split(","))
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in column_defs
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def generate_edge_case_rows(seed: int) -> dict[Log, list[tuple]]:
    """Generate up to several hundred edge-case rows for each log."""
    generator = _RandomLogGenerator(seed)
    pick, key = generator.pick, generator.key

    def make_behavior(ts, _):
        event_type = pick(
            "pv", "pv", "pv", "pv", "cart", "cart", "fav", "buy", "PV", None
        )
        return key(12), key(5), key(3), event_type, ts

    def make_click(ts, _):
        user_id, ad_id = pick((1, 1), (1, 1), (key(6), key(3)))
        return (
            user_id,
            ad_id,
            pick("a_b", "a", "", "\U0001f30a", "～", None),
            pick("c", "b_c"),
            ts,
        )

    def make_app_event(ts, _):
        return (
            key(9),
            pick("DOWNLOAD", "DOWNLOAD", "download", None),
            pick("x", "X", "", None),
            ts,
        )

    def make_login(ts, _):
        user_id = key(12)
        ip_address = pick(
            f"192.0.2.{(user_id or 0) // 3}", f"2001:db8::{user_id}", "", None
        )
        return (
            user_id,
            ip_address,
            pick(*["fail"] * 7, "success", "success", "Fail", None),
            ts,
        )

    def make_order(ts, arrival_ms):
        event_type = pick("create", "create", "pay", "pay", "cancel", None)
        return key(90), event_type, generator.transaction(), ts, arrival_ms

    def make_receipt(ts, arrival_ms):
        return generator.transaction(), pick("card", "", None), ts, arrival_ms

    def make_reading(ts, arrival_ms):
        sensor_id = pick(
            "sensor_1",
            "sensor_1",
            "sensor_1",
            "sensor_2",
            "sensor_3",
            pick(*EDGE_CASE_IDS),
        )
        level = pick(*[(ts or 0) % 70 / 2] * 6, pick(*_EDGE_CASE_LEVELS))
        return (
            sensor_id,
            ts,
            level,
            arrival_ms if ts is not None else arrival_ms - _LONG_GAP_MS,
        )

    def make_feed_line(*_):
        feed = pick(*_FEED_FIELD_TYPES)
        return feed, generator.record(_FEED_FIELD_TYPES[feed])

    def make_request(ts, _):
        timestamp = datetime.fromtimestamp(ts or 0, UTC).strftime("%d/%m/%Y:%H:%M:%S")
        url = pick("/", "/", f"/{key(9)}", "/?q=%20", "/\U0001f30a", "/～", "")
        fields = [
            "192.0.2.1",
            pick("-", "7"),
            "-",
            pick(*[timestamp] * 9, pick(*_EDGE_CASE_TIMESTAMPS)),
        ]
        return (generator.line([*fields, "+0800", "GET", url], " "),)

    sensor_lines = generator.log(200, (0, 1), lambda *_: (generator.record("tnn"),))
    return {
        logs.USER_BEHAVIOR: generator.log(500, (0, 0, 1, 60, 300), make_behavior),
        logs.AD_CLICKS: generator.log(600, (0, 1, 60), make_click),
        logs.APP_EVENTS: generator.log(80, (0, 1000), make_app_event),
        logs.LOGINS: generator.log(400, (0, 0, 0, 1, 2), make_login),
        logs.ORDERS: generator.log(400, (0, 0, 0, 0, 0, 0, 1, 5, 5, 60), make_order),
        logs.RECEIPTS: generator.log(300, (0, 0, 0, 0, 1, 5, 5, 60), make_receipt),
        logs.SENSOR_READINGS: generator.log(500, (0, 0, 1, 1, 3), make_reading),
        logs.SENSOR_LINES: sensor_lines + sensor_lines[::9],
        logs.FEED_LINES: generator.log(300, (0,), make_feed_line),
        logs.ACCESS_LOG: generator.log(300, (0, 1, 5, 60), make_request),
        logs.TEXT_LINES: generator.log(
            300, (0, 1, 3), lambda _, arrival_ms: (generator.text(), arrival_ms)
        ),
        logs.KEY_VALUE_LINES: generator.log(200, (0,), lambda *_: (generator.text(),)),
    }


class _RandomLogGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def pick(self, *values):
        return self._random.choice(values)

    def key(self, num_keys: int) -> int | None:
        """Return one of `num_keys` IDs or null, skewed so that a third of the results are ID 1."""
        return self.pick(*[1] * 5, *[self._random.randint(2, num_keys)] * 9, None)

    def transaction(self) -> str | None:
        return self.pick(*[f"tx{self.key(25)}"] * 8, "", None)

    def text(self) -> str | None:
        return self.line(
            [self.pick(*_WORDS) for _ in range(self.pick(1, 1, 2, 5))], " "
        )

    def record(self, field_types: str) -> str | None:
        """Return a CSV line with a number for each `n` in `field_types` and text for each `t`."""
        choices = {
            "n": ("12", "-3", "40") * 20 + _EDGE_CASE_NUMBERS,
            "t": ("x", "y", " x", '"x"', ""),
        }
        return self.line(
            [self.pick(*choices[field_type]) for field_type in field_types], ","
        )

    def line(self, fields: list[str], separator: str) -> str | None:
        """Join the fields, occasionally dropping one, adding one or returning null."""
        output_fields = self.pick(
            *[fields] * 12, fields[:-1], [*fields, "more"], ["", *fields], None
        )
        return None if output_fields is None else separator.join(output_fields)

    def log(
        self, size: int, time_steps: Sequence[int], make_row: Callable[..., tuple]
    ) -> list[tuple]:
        """Generate shuffled rows from `make_row(ts, arrival_ms)`, each with a sequence number.

        The clock advances by random choices from `time_steps` and is centered on the epoch.
        """
        rows = []
        seq = 2**40
        clock = -size * sum(time_steps) // len(time_steps) // 2
        for _ in range(size):
            clock += self.pick(*time_steps)
            lag = self.pick(
                *[0] * 14,
                1,
                2,
                3,
                5,
                7,
                10,
                60,
                15 * max(time_steps),
                30 * max(time_steps),
            )
            ts = self.pick(*[clock - lag] * 60, None, None, clock - _CLOCK_RESET)
            values = make_row(ts, clock * 1000 + self.pick(0, 0, 0, 999, -4000))
            for _ in range(self.pick(*[1] * 19, 2)):
                seq += self.pick(1, 2**33)
                rows.append((seq, *values))
        self._random.shuffle(rows)
        return rows
