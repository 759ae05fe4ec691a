"""Registry of all jobs by name, used by the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from millrace.plans.exports import shards, stores
from millrace.plans.ingest import gauges, landing, shop
from millrace.plans.logins import failures, investigations
from millrace.plans.marketing import attribution, campaigns, click_cap, fraud_scores
from millrace.plans.orders import receipts, timeouts
from millrace.plans.sensors import (
    alerts,
    disorder,
    forecast,
    levels,
    patterns,
    smoothing,
    tables,
    windows,
)
from millrace.plans.text import repeats, words
from millrace.plans.traffic import conversion, estimates, journeys, totals, trending

Job = Callable[..., DataFrame]

_ALL_JOBS = (
    shards.shard_by_sensor,
    shards.rebalance_behavior,
    stores.line_topic_publish,
    stores.key_value_upsert,
    stores.sensor_document_export,
    stores.sensor_database_load,
    gauges.sensor_topic_ingest,
    gauges.sensor_topic_relay,
    shop.shop_feed_ingest,
    shop.access_log_ingest,
    landing.landing_files_report,
    landing.hourly_shop_report,
    failures.repeated_login_failures,
    failures.consecutive_login_failures,
    failures.login_failure_stream,
    failures.failures_then_success,
    investigations.suspicious_users,
    investigations.login_failure_rings,
    campaigns.downloads_by_channel,
    campaigns.ad_clicks_by_region,
    campaigns.hot_ads,
    campaigns.hot_ads_by_province,
    click_cap.click_blacklist,
    click_cap.clean_click_counts,
    click_cap.click_blacklist_stream,
    fraud_scores.click_fraud_scores,
    attribution.ad_purchase_attribution,
    attribution.channel_conversion_report,
    receipts.payment_feed_merge,
    receipts.reconcile_payments,
    receipts.unmatched_payments,
    receipts.timely_receipts,
    receipts.timely_receipts_stream,
    receipts.receipt_match_stream,
    receipts.daily_settlement_report,
    timeouts.order_status,
    timeouts.paid_orders,
    timeouts.timed_out_orders,
    timeouts.timed_out_orders_stream,
    timeouts.order_timeout_stream,
    alerts.high_water_alerts,
    alerts.sustained_rise_alerts,
    alerts.sustained_rise_resumable,
    alerts.level_jump_alerts,
    alerts.silent_sensor_alerts,
    alerts.delayed_reminders,
    alerts.first_reading_deadline,
    disorder.watermark_trace,
    disorder.watermark_delay_tradeoff,
    disorder.approx_arrival_lag,
    disorder.out_of_order_window_counts,
    disorder.periodic_watermark_counts,
    disorder.late_window_firings,
    disorder.late_window_firings_stream,
    disorder.out_of_order_counts_stream,
    disorder.late_reading_diversion,
    disorder.late_backfill_merge,
    forecast.sensor_level_forecast,
    levels.sensor_level_routing,
    levels.below_alarm_readings,
    levels.sensor_running_max,
    levels.sensor_running_max_stream,
    levels.sensor_running_sum,
    levels.sensor_state_profile,
    smoothing.smoothed_level_alarms,
    smoothing.smoothed_level_history,
    patterns.pattern_single_event,
    patterns.pattern_next,
    patterns.pattern_followed_by,
    patterns.pattern_followed_by_any,
    patterns.pattern_within,
    patterns.pattern_times,
    patterns.pattern_until,
    tables.sensor_table_select,
    tables.sensor_count_changelog,
    tables.sensor_count_snapshot,
    tables.csv_table_insert,
    tables.csv_table_query,
    windows.sensor_tumbling_counts,
    windows.sensor_sliding_counts,
    windows.sensor_sessions,
    windows.wall_clock_window_counts,
    windows.tumbling_count_windows,
    windows.sliding_count_windows,
    windows.custom_window_aggregate,
    windows.whole_window_contents,
    repeats.arrival_tumbling_counts,
    repeats.arrival_sliding_counts,
    repeats.arrival_sessions,
    words.word_count,
    words.word_count_stream,
    words.tokenize_lines,
    conversion.cart_conversion_model,
    estimates.approx_unique_visitors,
    estimates.approx_frequent_items,
    journeys.view_cart_buy_funnel,
    journeys.visit_sessions_stream,
    totals.running_page_views,
    totals.running_unique_visitors,
    totals.hourly_page_views,
    totals.hourly_unique_visitors,
    totals.hourly_traffic_upsert,
    totals.live_shop_totals,
    trending.hot_items,
    trending.hot_items_stream,
    trending.hot_pages,
    trending.hot_pages_stream,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}
