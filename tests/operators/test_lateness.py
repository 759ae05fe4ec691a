import pytest

from millrace.operators.lateness import (
    WATERMARK,
    flag_late_rows,
    window_firings,
    with_periodic_watermark,
    with_watermark,
)
from millrace.operators.windows import Windows
from tests.comparing import collect_sorted_rows
from tests.operators.events import (
    ORDER,
    Event,
    to_shuffled_dataframe,
    random_events,
    window_starts,
)

EVENTS = random_events(10)


def test_watermark_is_max_prior_event_time_minus_delay(spark, whole_and_sliced):
    watermarked_df = with_watermark(
        to_shuffled_dataframe(spark, EVENTS), "ts", "seq", 3, latest_before=-80
    )
    expected = [
        (event.seq, max([-80, *[prior.ts for prior in EVENTS[:index]]]) - 3)
        for index, event in enumerate(EVENTS)
    ]
    assert collect_sorted_rows(watermarked_df, "seq", WATERMARK) == expected


def test_periodic_watermark_uses_only_earlier_periods(spark, whole_and_sliced):
    watermarked_df = with_periodic_watermark(
        to_shuffled_dataframe(spark, EVENTS), "ts", "seq", 20
    )
    expected = [
        (
            event.seq,
            max((e.ts for e in EVENTS if e.seq // 20 < event.seq // 20), default=None),
        )
        for event in EVENTS
    ]
    assert collect_sorted_rows(watermarked_df, "seq", WATERMARK) == expected


@pytest.mark.parametrize("windows", [Windows(5, 5), Windows(7, 3)], ids=str)
def test_flag_late_rows_matches_reference(spark, whole_and_sliced, windows):
    delays = {"at_once": 0, "soon": 2, "also_soon": 2, "later": 30}
    expected = []
    for index, event in enumerate(EVENTS):
        for start in window_starts(event.ts, windows):
            seconds_past_end = [
                prior.ts - start - windows.size for prior in EVENTS[:index]
            ]
            flags = [
                any(seconds >= delay for seconds in seconds_past_end)
                for delay in delays.values()
            ]
            expected.append((event.seq, start, *flags))
    flagged_df = flag_late_rows(
        to_shuffled_dataframe(spark, EVENTS), ORDER, windows, **delays
    )
    assert collect_sorted_rows(flagged_df, "seq", "window_start", *delays) == expected


def test_window_refires_within_allowed_lateness_and_drops_later_rows(spark):
    events = [Event(seq, "a", ts, None, 0) for seq, ts in enumerate([1, 8, 2, 10, 3])]
    df = to_shuffled_dataframe(spark, events)
    firings_df = window_firings(
        df, ["key"], ORDER, Windows.tumbling(5), "n", delay=3, lateness=2
    )
    assert collect_sorted_rows(firings_df, "window_start", "firing_no", "seq", "n") == [
        (0, 1, None, 1),
        (0, 2, 2, 2),
        (5, 1, None, 1),
        (10, 1, None, 1),
    ]
