"""Reference DuckDB queries that define each job's expected output with default settings.

Each query lives in the `sql` directory of its job's package and references the logs by name. Tests
compare each job's output with its query. Jobs with approximate or open-ended results have no query.
"""

from __future__ import annotations

from pathlib import Path

# Maps streaming jobs to the batch jobs that produce the same final result.
_SPECIFICATION_ALIASES = {
    "hot_items_stream": "hot_items",
    "late_window_firings_stream": "late_window_firings",
    "sensor_running_max_stream": "sensor_running_max",
    "smoothed_level_alarms": "smoothed_level_history",
}


def load_specifications() -> dict[str, str]:
    """Load all reference SQL queries, keyed by job name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    queries = {file.stem: file.read_text(encoding="utf-8") for file in files}
    return queries | {
        stream: queries[batch] for stream, batch in _SPECIFICATION_ALIASES.items()
    }
