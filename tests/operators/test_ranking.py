import random
from collections import Counter, defaultdict

import pytest

from millrace.operators.ranking import sliding_top_n, top_n_of_spans
from millrace.operators.windows import Windows
from tests.comparing import collect_sorted_rows
from tests.operators.events import window_starts

SPAN_SCHEMA = "item bigint, first_start bigint, last_start bigint, n bigint"


def compute_expected_top_n(spans, windows, n):
    counts = defaultdict(Counter)
    for item, first_start, last_start, count in spans:
        for start in range(first_start, last_start + 1, windows.slide):
            counts[start + windows.size][item] += count
    return [
        (window_end, rank, *entry)
        for window_end in sorted(counts)
        for rank, entry in enumerate(
            sorted(counts[window_end].items(), key=by_rank)[:n], 1
        )
    ]


def by_rank(entry):
    item, count = entry
    return -count, item is not None, item


@pytest.mark.parametrize(
    "windows", [Windows(60, 5), Windows(7, 7), Windows(3, 8)], ids=str
)
def test_sliding_top_n_breaks_ties_by_smaller_item(spark, windows):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(5)]), rng.randint(-200, 200)) for _ in range(150)]
    spans = [(item, s, s, 1) for item, ts in rows for s in window_starts(ts, windows)]
    df = spark.createDataFrame([*rows, (3, None)], "item bigint, ts bigint")
    result_df = sliding_top_n(df, ["item"], "ts", windows, "n", 3)
    assert collect_sorted_rows(result_df) == compute_expected_top_n(spans, windows, 3)


@pytest.mark.parametrize(
    ("windows", "n"),
    [
        (Windows(60, 5), 3),
        (Windows(35, 5), 1),
        (Windows(250, 7), 2),
        (Windows(150, 1), 3),
    ],
    ids=str,
)
def test_span_pruning_preserves_ranking(spark, windows, n):
    rng = random.Random(2)
    spans = []
    for _ in range(2500):
        ts = round(rng.gauss(0, 300))
        item = rng.choice([int(rng.paretovariate(0.7)), 1000 + ts // 25])
        starts = window_starts(ts, windows)
        first_start = rng.choice([starts[0], starts[0], rng.choice(starts)])
        spans.append((item, first_start, starts[-1], rng.choice([1, 1, 1, 9])))
    result_df = top_n_of_spans(
        spark.createDataFrame(spans, SPAN_SCHEMA), ["item"], windows, "n", n
    )
    assert collect_sorted_rows(result_df) == compute_expected_top_n(spans, windows, n)
