"""Tests for error bounds and invariants of jobs that have no exact SQL specification."""

import math
import random
import statistics
import time
from collections import Counter

import pytest

from millrace.plans.catalog import JOBS
from millrace.plans.specifications import load_specifications
from millrace.sources.logs import AD_CLICKS, SENSOR_READINGS, USER_BEHAVIOR
from millrace.streaming.feeds import Replay
from tests.comparing import connect_duckdb, in_order, collect_sorted_rows
from tests.odd_logs import generate_edge_case_rows, write_logs

PAGE_VIEWS_SQL = (
    "(SELECT * FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL)"
)


@pytest.fixture(params=["sample", "odd"])
def logs(request, data_dir, odd_dir):
    return str(data_dir / "sf0.01") if request.param == "sample" else odd_dir


def run_query(input_dir, sql):
    return connect_duckdb(input_dir).sql(sql).fetchall()


def index_by_key(rows):
    return {tuple(row[:-1]): row[-1] for row in rows}


def test_visitor_estimates_are_within_five_percent(spark, logs):
    start_exprs = {
        "hour": "floor(ts / 3600) * 3600",
        "day": "floor(ts / 86400) * 86400",
        "all": "0",
    }
    count_queries = [
        f"SELECT '{grain}', ({start_expr})::BIGINT, count(DISTINCT user_id) AS n FROM {PAGE_VIEWS_SQL} "
        "GROUP BY 2 HAVING n > 0"
        for grain, start_expr in start_exprs.items()
    ]
    exact_counts = index_by_key(run_query(logs, " UNION ALL ".join(count_queries)))
    estimates = index_by_key(
        collect_sorted_rows(JOBS["approx_unique_visitors"](spark, logs))
    )
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=3)


def assert_frequent_items_correct(spark, input_dir):
    day_expr = "(floor(ts / 86400) * 86400)::BIGINT"
    count_sql = f"SELECT {day_expr}, item_id, count(*) FROM {PAGE_VIEWS_SQL} WHERE item_id NOTNULL GROUP BY ALL"
    exact_counts = index_by_key(run_query(input_dir, count_sql))
    daily_totals = Counter()
    for (day_start, _), views in exact_counts.items():
        daily_totals[day_start] += views
    actual = collect_sorted_rows(JOBS["approx_frequent_items"](spark, input_dir))
    for day_start, item, views, day_views in actual:
        assert day_views == daily_totals[day_start]
        assert exact_counts[day_start, item] >= 0.004 * day_views
        assert abs(views - exact_counts[day_start, item]) <= 0.001 * day_views
    heavy_hitters = {
        key
        for key, views in exact_counts.items()
        if views >= 0.005 * daily_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}


def test_frequent_items(spark, logs):
    assert_frequent_items_correct(spark, logs)


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    items = [1] * 500 + [2] * 399 + list(range(10, 99_111))
    random.Random(1).shuffle(items)
    views = [(seq, 1, item, 1, "pv", 0) for seq, item in enumerate(items)]
    assert_frequent_items_correct(spark, write_logs(tmp_path, {USER_BEHAVIOR: views}))


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, logs):
    lags_sql = "list_sort(list(arrival_ms - 1000 * ts)) FROM sensor_readings WHERE ts IS NOT NULL"
    lags_by_hour = dict(
        run_query(
            logs, f"SELECT floor(arrival_ms / 3600000) * 3600, {lags_sql} GROUP BY 1"
        )
    )
    actual = collect_sorted_rows(JOBS["approx_arrival_lag"](spark, logs))
    assert [row[0] for row in actual] == sorted(lags_by_hour)
    for hour, n, *estimates in actual:
        assert n == len(lags_by_hour[hour]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, lag in enumerate(lags_by_hour[hour], 1)
                if lag == estimate
            ]
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_closed_windows_emit_once_and_drop_only_late_readings(spark, logs):
    lower_bounds = index_by_key(
        run_query(logs, load_specifications()["out_of_order_window_counts"])
    )
    full_counts = run_query(logs, load_specifications()["sensor_tumbling_counts"])
    upper_bounds = {(sensor, start): count for sensor, start, _, count in full_counts}
    feed = Replay(batches=4, restart_every=3)
    rows = collect_sorted_rows(
        JOBS["out_of_order_counts_stream"](spark, logs, feed=feed)
    )
    actual = index_by_key(rows)
    assert len(actual) == len(rows)
    assert lower_bounds.keys() <= actual.keys() <= upper_bounds.keys()
    assert all(
        lower_bounds.get(window, 1) <= count <= upper_bounds[window]
        for window, count in actual.items()
    )


def test_processing_time_windows_overlap_the_run_and_count_every_reading(
    spark, odd_dir
):
    run_start = time.time()
    totals = Counter()
    for sensor, start, end, count in JOBS["wall_clock_window_counts"](
        spark, odd_dir
    ).collect():
        assert run_start < end == start + 5 and start <= time.time() and start % 5 == 0
        totals[sensor] += count
    count_sql = "SELECT sensor_id, count(*) FROM sensor_readings WHERE sensor_id NOTNULL GROUP BY 1"
    assert totals == dict(run_query(odd_dir, count_sql))


def test_watermarked_join_matches_all_on_time_pairs(spark, logs):
    def get_late_seqs(table):
        is_late = "max(ts) OVER (ORDER BY arrival_ms) >= ts + 3600"
        late_rows = run_query(
            logs, f"SELECT seq FROM {table} WHERE tx_id <> '' QUALIFY {is_late}"
        )
        return {seq for (seq,) in late_rows}

    all_pairs = Counter(run_query(logs, load_specifications()["timely_receipts"]))
    late_orders = get_late_seqs("order_log")
    late_receipts = get_late_seqs("receipt_log")
    on_time_pairs = Counter(
        p for p in all_pairs if p[1] not in late_orders and p[4] not in late_receipts
    )
    result_df = JOBS["timely_receipts_stream"](
        spark, logs, feed=Replay(restart_every=2)
    )
    assert (
        on_time_pairs
        and on_time_pairs <= Counter(collect_sorted_rows(result_df)) <= all_pairs
    )


def test_sharding_is_deterministic_and_colocates_sensor_readings(spark, tmp_path):
    readings = [
        (seq, f"s{seq % 1000}" if seq % 7 else None, 0, 0.0, 0) for seq in range(3000)
    ]
    input_dir = write_logs(tmp_path, {SENSOR_READINGS: readings})
    rows = collect_sorted_rows(JOBS["shard_by_sensor"](spark, input_dir, str(tmp_path)))
    assert [row[:2] for row in rows] == [reading[:2] for reading in readings]
    assert len({row[1:] for row in rows}) == 1001
    assert {shard for *_, shard in rows} == set(range(16))
    assert collect_sorted_rows(JOBS["shard_by_sensor"](spark, input_dir)) == rows
    shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=3"))
    assert collect_sorted_rows(shard_df) == [
        readings[seq] for seq, _, shard in rows if shard == 3
    ]


def test_rebalanced_shards_are_evenly_sized(spark, logs):
    rows = collect_sorted_rows(JOBS["rebalance_behavior"](spark, logs))
    source_rows = run_query(logs, "SELECT seq, item_id FROM user_behavior")
    assert [row[:2] for row in rows] == in_order(source_rows)
    shard_sizes = Counter(shard for *_, shard in rows)
    expected_size = len(rows) / 16
    assert all(
        abs(shard_sizes[shard] - expected_size) <= 0.05 * expected_size + 100
        for shard in range(16)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_value_baseline_on_holdout(
    spark, data_dir, tmp_path, scale
):
    rows = JOBS["sensor_level_forecast"](
        spark, str(data_dir / scale), str(tmp_path)
    ).collect()
    median_errors = {
        name: statistics.median(abs(row[name] - row.actual) for row in rows)
        for name in ("predicted", "baseline")
    }
    assert (
        len(rows) > 1000
        and median_errors["predicted"] <= 0.9 * median_errors["baseline"]
    )
    reported_errors = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "errors")), "forecast", "median_error"
    )
    assert dict(reported_errors) == pytest.approx(median_errors, rel=0.05)


def test_cart_model_meets_auc_threshold_on_holdout(spark, data_dir, tmp_path):
    rows = JOBS["cart_conversion_model"](
        spark, str(data_dir / "sf0.1"), str(tmp_path)
    ).collect()
    positive_scores, negative_scores = (
        [row.score for row in rows if row.bought is label] for label in (True, False)
    )
    u_statistic = (
        sum(
            (pos > neg) + (pos >= neg)
            for pos in positive_scores
            for neg in negative_scores
        )
        / 2
    )
    auc = u_statistic / len(positive_scores) / len(negative_scores)
    assert auc >= 0.62
    reported_metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert reported_metrics.auc == pytest.approx(auc, abs=0.005)


def test_forecasts_cover_holdout_without_data_leakage(spark, sliced, tmp_path):
    readings = generate_edge_case_rows(seed=2)[SENSOR_READINGS]
    valid_readings = [r for r in readings if None not in r and math.isfinite(r[3])]
    valid_readings.sort(key=lambda reading: (reading[2], reading[0]))
    last_levels, expected = {}, []
    for index, (seq, sensor, _, level, _) in enumerate(valid_readings):
        if index >= 4 * len(valid_readings) // 5 and sensor in last_levels:
            expected.append((seq, sensor, level, last_levels[sensor]))
        last_levels[sensor] = level

    def run_forecast(subdir, rows):
        input_dir = write_logs(tmp_path / subdir, {SENSOR_READINGS: rows})
        return collect_sorted_rows(JOBS["sensor_level_forecast"](spark, input_dir))

    original = run_forecast("true", readings)
    assert [row[:4] for row in original] == in_order(expected)
    assert all(math.isfinite(row[4]) for row in original)
    perturbed_readings = [(*reading[:3], 55.5, 0) for reading in valid_readings[-30:]]
    affected_seqs = {reading[0] for reading in perturbed_readings[1:]}
    perturbed = run_forecast("other", valid_readings[:-30] + perturbed_readings)
    before, after = (
        [row[4] for row in rows if row[0] not in affected_seqs]
        for rows in (original, perturbed)
    )
    assert after == pytest.approx(before)


def test_cart_scores_cover_holdout_without_data_leakage(spark, sliced, tmp_path):
    actions = generate_edge_case_rows(seed=2)[USER_BEHAVIOR]
    valid_actions = [
        action for action in actions if None not in (action[1], action[2], action[5])
    ]
    valid_actions.sort(key=lambda action: (action[5], action[0]))
    labels = []
    for index, (seq, user, item, _, behavior, ts) in enumerate(valid_actions):
        window_behaviors = [
            row[4]
            for row in valid_actions[index:]
            if row[1:3] == (user, item) and row[5] < ts + 60
        ]
        if behavior == "cart":
            labels.append((seq, "buy" in window_behaviors))

    def score_carts(subdir, rows):
        input_dir = write_logs(tmp_path / subdir, {USER_BEHAVIOR: rows})
        return collect_sorted_rows(
            JOBS["cart_conversion_model"](spark, input_dir, within=60)
        )

    original = score_carts("true", actions)
    assert [row[:2] for row in original] == sorted(labels[4 * len(labels) // 5 :])
    assert all(0 <= score <= 1 for *_, score in original)
    *_, last_cart = (action for action in valid_actions if action[4] == "cart")
    perturbed = score_carts(
        "other", [*actions, (2**60, *last_cart[1:4], "buy", last_cart[5])]
    )
    assert [row[2] for row in perturbed] == pytest.approx(
        [row[2] for row in original], abs=1e-6
    )


def test_fraud_below_click_cap_scores_highest(spark, tmp_path):
    randrange = random.Random(3).randrange
    clicks = [(randrange(1000), randrange(50), randrange(86_400)) for _ in range(5000)]
    clicks += [(-1, 7, 40_000 + second) for second in range(90)]
    clicks += [(-2, 8, second) for second in range(0, 86_400, 900)]
    rows = [(seq, user, ad, "p", "c", ts) for seq, (user, ad, ts) in enumerate(clicks)]
    rows += [(-5, None, 1, None, None, 0), (-4, 1, 1, None, None, None)]
    scores = JOBS["click_fraud_scores"](
        spark, write_logs(tmp_path, {AD_CLICKS: rows})
    ).collect()
    scores.sort(key=lambda row: -row.score)
    assert {row.user_id: row.clicks for row in scores} == Counter(
        user for user, *_ in clicks
    )
    assert {row.user_id for row in scores[:2]} == {-1, -2}
    assert all(row.suspicious and row.under_cap for row in scores[:2])
    assert sum(row.suspicious for row in scores) < 0.01 * len(scores)


def test_word_count_reads_all_files_in_directory(spark, tmp_path):
    (tmp_path / "one.txt").write_text(" to be  or\tnot \n\n", encoding="utf-8")
    (tmp_path / "two.txt").write_text("To be, é " + "be " * 5000, encoding="utf-8")
    counts = dict(collect_sorted_rows(JOBS["word_count"](spark, str(tmp_path))))
    assert counts == {"to": 1, "To": 1, "be": 5001, "be,": 1, "or\tnot": 1, "é": 1}


def test_csv_table_query_excludes_invalid_lines(spark, tmp_path):
    # The header and the malformed lines are synthetic test data.
    lines = [
        "id,ts,vc",
        "a,1,2.5",
        "a,1,2.5",
        '"b" ,+2, 1e1 ,more',
        ",3,4",
        "c,4",
        "c, 5,6",
    ]
    (tmp_path / "gauges.csv").write_text("\n".join(lines))
    result_df = JOBS["csv_table_query"](spark, str(tmp_path))
    assert collect_sorted_rows(result_df) == [
        ('"b" ', 2, 10.0),
        ("a", 1, 2.5),
        ("a", 1, 2.5),
    ]
    sum_sql = "SELECT sum(vc) FROM raw_sensor_files"
    assert collect_sorted_rows(
        JOBS["csv_table_query"](spark, str(tmp_path), sql=sum_sql)
    ) == [(15.0,)]
