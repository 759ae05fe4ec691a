"""Check that streaming jobs limit micro-batch scans without dropping edge-case rows."""

from dataclasses import dataclass, field

from millrace.plans.traffic.totals import live_shop_totals
from millrace.sources.logs import AD_CLICKS, USER_BEHAVIOR
from millrace.streaming.feeds import Replay
from tests.comparing import in_order, collect_sorted_rows
from tests.odd_logs import write_logs


@dataclass(frozen=True)
class RowCountingReplay(Replay):
    """Replay feed that counts the input rows a job reads, including repeated scans of a batch."""

    queries: list = field(default_factory=list)

    def consume(self, work_folder, start_query):
        def start_and_track_query(**kwargs):
            self.queries.append(start_query(**kwargs))
            return self.queries[-1]

        return super().consume(work_folder, start_and_track_query)

    @property
    def rows_read(self):
        return sum(
            progress.numInputRows
            for query in self.queries
            for progress in query.recentProgress
        )


def view(seq, user_id):
    return seq, user_id, 1, 1, "pv", 0


def test_live_totals_scan_each_batch_once_per_log(spark, tmp_path, sliced):
    views = [view(seq, seq % 7) for seq in range(60)]
    clicks = [(seq, 1, seq % 3, "north", "port", 0) for seq in range(20)]
    input_dir = write_logs(tmp_path, {USER_BEHAVIOR: views, AD_CLICKS: clicks})
    feed = RowCountingReplay(batches=2)
    assert live_shop_totals(spark, input_dir, feed=feed).count() == 2 * len(
        views
    ) + len(clicks)
    assert 0 < feed.rows_read <= 2 * (len(views) + len(clicks))


def test_live_totals_handle_null_users_duplicates_and_empty_provinces(spark, tmp_path):
    views = [
        view(1, None),
        view(2, 7),
        view(3, 7),
        view(3, 7),
        view(4, 8),
        view(5, 7),
        view(6, 9),
    ]
    clicks = [
        (2, None, None, None, None, None),
        (3, 7, None, "", None, 0),
        (4, 7, None, None, None, 0),
        (4, 7, None, None, None, 0),
    ]
    input_dir = write_logs(tmp_path, {USER_BEHAVIOR: views, AD_CLICKS: clicks})
    totals_df = live_shop_totals(spark, input_dir, feed=Replay(batches=2))
    expected = {
        ("page_views", None): [(1, 1), (2, 2), (3, 3), (3, 4), (4, 5), (5, 6), (6, 7)],
        ("visitors", None): [(2, 1), (3, 1), (3, 1), (4, 2), (5, 2), (6, 3)],
        ("ad_clicks", None): [(2, 1), (4, 2), (4, 3)],
        ("ad_clicks", ""): [(3, 1)],
    }
    assert collect_sorted_rows(
        totals_df, "measure", "province", "seq", "total"
    ) == in_order(
        (*key, *total)
        for key, running_totals in expected.items()
        for total in running_totals
    )
