"""Compare every result that has reference SQL against DuckDB, on typical and edge-case data."""

from __future__ import annotations

import pytest

from curbside.jobs import (
    catalog,
    chain,
    corrections,
    headers,
    line_history,
    metrics,
    orders,
    quarantine,
    raw_tables,
    refresh,
    restart_drill,
    revision_replays,
)
from curbside.plans import (
    baskets,
    city_days,
    double_counting,
    drift,
    loyalty,
    menu,
    monitoring,
    order_level,
    order_quality,
    raw_quality,
    reading_checks,
    sales,
    statements,
    trends,
    weather,
    weather_effects,
    weather_quality,
)
from curbside.plans.orders import CURRENT_LINES_SQL, ORDER_CHANGES_SQL
from curbside.streaming import (
    bounded_join,
    hourly_orders,
    line_ingest,
    live_weather,
    shifts,
    silent_trucks,
    takings,
    task_failures,
    view_changes,
)
from tests.compare import assert_matches_sql

REPORTS = {
    baskets.basket_pairs: baskets.ITEM_AFFINITIES_SQL,
    city_days.daily_city_sales: city_days.CITY_SALES_SQL,
    double_counting.view_double_counting: double_counting.OVERSTATED_SALES_SQL,
    drift.metrics_drift_audit: drift.SALES_DRIFT_SQL,
    loyalty.loyalty_cohort_retention: loyalty.COHORT_RETENTION_SQL,
    loyalty.loyalty_customer_metrics: loyalty.ACCOUNT_METRICS_SQL,
    menu.approx_best_sellers: menu.BEST_SELLERS_SQL,
    menu.menu_price_history: menu.PRICE_PERIODS_SQL,
    menu.top_items_per_city: menu.TOP_ITEMS_SQL,
    monitoring.run_lineage: monitoring.LINEAGE_SQL,
    monitoring.runs_stalled: monitoring.STALLED_RUNS_SQL,
    monitoring.task_daily_health: monitoring.DAILY_HEALTH_SQL,
    order_level.order_dates: order_level.ORDER_DATES_SQL,
    order_level.placed_orders: order_level.ENRICHED_ORDERS_SQL,
    order_quality.late_arrival_profile: order_quality.ARRIVAL_DELAYS_SQL,
    order_quality.merge_key_conflicts: order_quality.KEY_CONFLICTS_SQL,
    order_quality.order_amount_reconciliation: order_quality.UNRECONCILED_ORDERS_SQL,
    quarantine.dropped_line_losses: quarantine.DROPPED_LINES_SUMMARY_SQL,
    raw_quality.complete_lines: raw_quality.COMPLETE_LINES_SQL,
    raw_quality.raw_link_check: raw_quality.FOREIGN_KEY_CHECK_SQL,
    raw_quality.raw_validate: raw_quality.COLUMN_PROFILE_SQL,
    reading_checks.weather_conflicting_reports: reading_checks.CONFLICTING_REPORTS_SQL,
    reading_checks.weather_impossible_values: reading_checks.RULE_VIOLATIONS_SQL,
    sales.franchise_monthly_statement: sales.FRANCHISE_STATEMENTS_SQL,
    sales.sales_rollup: sales.ROLLUP_SALES_SQL,
    sales.sales_year_over_year: sales.YEAR_OVER_YEAR_SQL,
    sales.top_locations_by_weekday: sales.TOP_LOCATIONS_SQL,
    statements.costly_statement_shapes: statements.COST_BY_FINGERPRINT_SQL,
    trends.city_rolling_sales: trends.ROLLING_SALES_SQL,
    trends.city_sales_smoothing: trends.SMOOTHED_SALES_SQL,
    trends.sales_anomalies: trends.ANOMALIES_SQL,
    weather.fahrenheit_to_celsius: weather.CELSIUS_READINGS_SQL,
    weather.fahrenheit_to_celsius_python: weather.CELSIUS_READINGS_SQL,
    weather.inch_to_millimeter: weather.MILLIMETER_READINGS_SQL,
    weather.weather_daily: weather.WEATHER_DAILY_SQL,
    weather.weather_for_changed_dates: weather.CHANGED_DATE_READINGS_SQL,
    weather.weather_geo_join: weather.READING_LOCATIONS_SQL,
    weather_effects.closed_days_weather: weather_effects.CLOSED_DAYS_SQL,
    weather_effects.rain_effect_by_menu_type: weather_effects.WET_AND_DRY_SALES_SQL,
    weather_effects.sales_by_temperature_band: weather_effects.ITEM_SALES_BY_TEMPERATURE_SQL,
    weather_effects.sales_weather_correlation: weather_effects.WEATHER_CORRELATIONS_SQL,
    weather_quality.weather_coverage: weather_quality.COVERAGE_SQL,
    weather_quality.weather_feed_gaps: weather_quality.FEED_GAPS_SQL,
    weather_quality.weather_gap_fill: weather_quality.RECENT_TEMPERATURE_SQL,
    weather_quality.weather_monthly_normals: weather_quality.MONTHLY_NORMALS_SQL,
}

SORTED_REPORTS = {
    monitoring.run_graphs_complete: monitoring.FINISHED_GRAPHS_SQL,
    monitoring.run_graphs_current: monitoring.ACTIVE_GRAPHS_SQL,
    monitoring.runs_last_day: monitoring.RECENT_RUNS_SQL,
    monitoring.runs_scheduled: monitoring.SCHEDULED_RUNS_SQL,
    statements.queries_last_hour: statements.RECENT_STATEMENTS_SQL,
}

JOBS = {
    catalog.pos_flattened: catalog.FLAT_VIEW_SQL,
    chain.daily_city_metrics_adjust: city_days.CITY_METRICS_SQL,
    chain.daily_city_metrics_recompute: city_days.CITY_METRICS_SQL,
    chain.daily_city_metrics_update: chain.PENDING_ONLY_METRICS_SQL,
    chain.sales_restatements: chain.RESTATEMENTS_SQL,
    chain.task_chain_run: chain.PIPELINE_TASK_HISTORY_SQL,
    corrections.truck_correction_reprocess: corrections.STANDARDIZED_CITY_METRICS_SQL,
    headers.order_header_upsert: headers.CURRENT_ORDERS_SQL,
    line_history.line_version_history: line_history.LINE_HISTORY_SQL,
    metrics.daily_city_metrics: city_days.CITY_METRICS_SQL,
    orders.orders_change_log: ORDER_CHANGES_SQL,
    orders.orders_update: CURRENT_LINES_SQL,
    quarantine.dropped_lines: quarantine.UNMATCHED_LINES_SQL,
    raw_tables.raw_load: raw_tables.RAW_TABLE_PROFILE_SQL,
    raw_tables.raw_load_increment: raw_tables.CONTROL_TOTALS_SQL,
    refresh.end_to_end_refresh: refresh.LOADED_YEARS_METRICS_SQL,
    restart_drill.chain_restart: restart_drill.PIPELINE_AUDIT_SQL,
    revision_replays.list_correction_refresh: revision_replays.CORRECTED_LINES_SQL,
    revision_replays.load_withdrawal: revision_replays.WITHDRAWAL_EFFECT_SQL,
    bounded_join.stream_bounded_order_join: bounded_join.BOUNDED_JOIN_SQL,
    hourly_orders.stream_hourly_truck_orders: hourly_orders.HOURLY_ORDERS_SQL,
    line_ingest.stream_line_ingest: line_ingest.DISTINCT_LINES_SQL,
    live_weather.stream_weather_daily: weather.CITY_WEATHER_SQL,
    shifts.stream_truck_shifts: shifts.SHIFTS_SQL,
    silent_trucks.stream_silent_truck_alerts: silent_trucks.INACTIVITY_ALERTS_SQL,
    takings.stream_city_takings: takings.CITY_REVENUE_SQL,
    task_failures.stream_task_failures: task_failures.HOURLY_FAILURES_SQL,
    view_changes.pending_changes_peek: view_changes.PENDING_CHANGES_SQL,
    view_changes.pos_change_stream: view_changes.VIEW_CHANGES_SQL,
}


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@parametrize_queries(REPORTS)
def test_report(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REPORTS[query], data_dir)


@parametrize_queries(SORTED_REPORTS)
def test_sorted_report(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), SORTED_REPORTS[query], data_dir, ordered=True
    )


@parametrize_queries(JOBS)
def test_job(spark, data_dir, query):
    result = query(spark, data_dir)
    timestamp_columns = [
        name for name, data_type in result.dtypes if data_type == "timestamp"
    ]
    assert_matches_sql(result.drop(*timestamp_columns), JOBS[query], data_dir)
    assert all(result.filter(f"{name} IS NULL").isEmpty() for name in timestamp_columns)


@parametrize_queries(
    [
        baskets.basket_pairs,
        chain.task_chain_run,
        monitoring.run_lineage,
        raw_quality.raw_validate,
        raw_tables.raw_load,
        refresh.end_to_end_refresh,
        sales.sales_rollup,
        view_changes.pending_changes_peek,
    ]
)
def test_empty_tables(spark, empty_dir, query):
    result = query(spark, empty_dir).drop(
        "started_at", "completed_at", "meta_updated_at"
    )
    assert_matches_sql(result, {**REPORTS, **JOBS}[query], empty_dir)
