"""Registry of runnable jobs by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ticketrail.analytics import (
    durations,
    kitchen_load,
    rankings,
    sampling,
    sketches,
    ticket_flow,
    trends,
)
from ticketrail.models import (
    demand,
    hour_effects,
    imputation,
    mixture,
    peers,
    robust_mean,
    root_causes,
    service_time,
    shrinkage,
)
from ticketrail.plans import (
    compaction,
    daily_report,
    digest,
    export_loads,
    export_reports,
    histories,
    listings,
    order_tables,
    page_loads,
    refetch,
    report_steps,
    scheduled,
)
from ticketrail.quality import (
    export_audits,
    fetch_audits,
    labels,
    reconciliation,
    schema_drift,
)
from ticketrail.sources import api_fetch
from ticketrail.streaming import changes, export_lag, kitchen_alerts, orders, responses

Job = Callable[..., DataFrame]

_ALL_JOBS: tuple[Job, ...] = (
    scheduled.fetch_and_report,
    scheduled.cursor_top_up_report,
    daily_report.daily_report_full,
    daily_report.daily_report_timed,
    api_fetch.live_order_fetch,
    refetch.refetch_incomplete_days,
    page_loads.paged_order_scan,
    page_loads.page_order_timings,
    page_loads.rejected_orders,
    page_loads.merge_partial_runs,
    page_loads.next_fetch_cursors,
    export_loads.order_timings,
    export_loads.json_file_ingest,
    export_loads.cursor_incremental_load,
    export_loads.union_order_sources,
    compaction.compact_timing_table,
    export_reports.branch_report_full,
    export_reports.branch_report_timed,
    export_reports.yesterday_report,
    export_reports.yesterday_timed_report,
    export_reports.backfill_reports,
    export_reports.backfill_timed_reports,
    export_reports.late_order_restatement,
    export_reports.report_csv_export,
    digest.daily_account_digest,
    order_tables.latest_order_versions,
    order_tables.merge_order_changes,
    order_tables.incremental_summary_refresh,
    histories.branch_name_history,
    histories.order_status_history,
    listings.orders_newest_first,
    listings.delayed_orders,
    listings.attach_branch,
    listings.branch_local_timings,
    export_audits.order_field_quality,
    export_audits.reference_gaps,
    export_audits.report_completeness_curve,
    export_audits.invalid_order_causes,
    export_audits.kitchen_screen_outages,
    fetch_audits.run_totals,
    fetch_audits.page_audit,
    fetch_audits.page_overlap_duplicates,
    fetch_audits.refetch_plan,
    fetch_audits.partial_reports,
    fetch_audits.rate_limit_profile,
    labels.branch_label_variants,
    labels.misdated_orders,
    reconciliation.api_export_reconciliation,
    reconciliation.duplicate_impact_report,
    reconciliation.metric_joins_by_code,
    schema_drift.payload_schema_drift,
    durations.service_time_percentiles,
    durations.duration_outliers,
    durations.delay_threshold_sweep,
    durations.slowest_orders_per_branch,
    durations.order_wait_breakdown,
    kitchen_load.kitchen_load_at_receipt,
    kitchen_load.delay_by_kitchen_load,
    kitchen_load.kitchen_hourly_occupancy,
    kitchen_load.kitchen_busy_periods,
    rankings.weekly_account_rollup,
    rankings.weekly_branch_ranking,
    rankings.delayed_revenue_pareto,
    sampling.delayed_order_audit_sample,
    sampling.bootstrap_mean_intervals,
    sketches.approx_service_percentiles,
    sketches.approx_distinct_orders,
    sketches.frequent_delay_hotspots,
    ticket_flow.delay_streaks,
    ticket_flow.overtaken_orders,
    ticket_flow.open_ticket_survival,
    trends.weekday_hour_delay_profile,
    trends.rolling_delay_trend,
    trends.delay_anomaly_days,
    trends.delay_change_point,
    changes.stream_order_board,
    changes.stream_overdue_alerts,
    export_lag.stream_export_lag,
    kitchen_alerts.stream_delay_alert_windows,
    kitchen_alerts.stream_rush_sessions,
    orders.stream_daily_report,
    orders.stream_dedup_orders,
    responses.stream_page_ingest,
    responses.stream_run_progress,
    demand.order_volume_forecast,
    hour_effects.hour_adjusted_service_time,
    imputation.untimed_order_imputation,
    mixture.duration_mixture,
    peers.branch_peer_groups,
    robust_mean.robust_branch_mean,
    root_causes.delay_root_causes,
    service_time.delay_risk_model,
    service_time.service_time_estimate,
    shrinkage.shrunk_delay_rates,
    report_steps.page_unnest,
    report_steps.union_pages,
    report_steps.filter_business_date,
    report_steps.filter_status,
    report_steps.filter_reference_after,
    report_steps.previous_business_date,
    report_steps.flatten_required,
    report_steps.extract_kitchen_times,
    report_steps.parse_utc_timestamp,
    report_steps.to_local_time,
    report_steps.local_wall_clock,
    report_steps.period_minutes,
    report_steps.order_table,
    report_steps.valid_orders,
    report_steps.invalid_orders,
    report_steps.keyed_orders,
    report_steps.reportable_dates,
    report_steps.branch_total_count,
    report_steps.branch_valid_count,
    report_steps.branch_invalid_count,
    report_steps.branch_delayed_count,
    report_steps.branch_mean_duration,
    report_steps.join_invalid_counts,
    report_steps.join_delayed_counts,
    report_steps.join_mean_duration,
    report_steps.zero_filled_counts,
    report_steps.derived_valid_count,
    report_steps.delayed_percentage,
    report_steps.round_half_even,
    report_steps.summary_layout,
    report_steps.summary_sorted,
    report_steps.report_sink_full,
    report_steps.report_sink_timed,
)
JOBS = {job.__name__: job for job in _ALL_JOBS}
# Compaction can also run standalone. Its data directory then points to a stored table, not the input tables.
COMMANDS = JOBS | {"compact_stored_table": compaction.compact_stored_table}
