"""Registry of reports and job replays that run on an export. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from curbside.jobs import (
    catalog,
    chain,
    corrections,
    headers,
    ledger_drill,
    line_history,
    metrics,
    orders,
    quarantine,
    raw_tables,
    refresh,
    restart_drill,
    revision_replays,
)
from curbside.models import (
    demand,
    lost_sales,
    recommendations,
    regression,
    returns,
    segments,
)
from curbside.plans import (
    baskets,
    city_days,
    double_counting,
    drift,
    estimates,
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

_FUNCTIONS = (
    baskets.basket_pairs,
    baskets.frequent_item_sets,
    bounded_join.stream_bounded_order_join,
    catalog.pos_flattened,
    catalog.weather_preview,
    chain.daily_city_metrics_adjust,
    chain.daily_city_metrics_recompute,
    chain.daily_city_metrics_update,
    chain.sales_restatements,
    chain.task_chain_run,
    city_days.daily_city_sales,
    corrections.truck_correction_reprocess,
    demand.city_sales_forecast,
    double_counting.view_double_counting,
    drift.metrics_drift_audit,
    estimates.approx_distinct_customers,
    estimates.approx_order_value_quantiles,
    headers.order_header_upsert,
    hourly_orders.stream_hourly_truck_orders,
    ledger_drill.chain_live_ledger,
    line_history.line_version_history,
    line_ingest.stream_line_ingest,
    live_weather.stream_weather_daily,
    lost_sales.weather_lost_sales,
    loyalty.loyalty_cohort_retention,
    loyalty.loyalty_customer_metrics,
    loyalty.loyalty_identity_groups,
    menu.approx_best_sellers,
    menu.menu_price_history,
    menu.top_items_per_city,
    metrics.daily_city_metrics,
    monitoring.run_graphs_complete,
    monitoring.run_graphs_current,
    monitoring.run_lineage,
    monitoring.runs_last_day,
    monitoring.runs_scheduled,
    monitoring.runs_stalled,
    monitoring.task_daily_health,
    order_level.order_dates,
    order_level.placed_orders,
    order_quality.late_arrival_profile,
    order_quality.merge_key_conflicts,
    order_quality.order_amount_reconciliation,
    orders.orders_change_log,
    orders.orders_update,
    quarantine.dropped_line_losses,
    quarantine.dropped_lines,
    raw_quality.city_name_suggestions,
    raw_quality.complete_lines,
    raw_quality.raw_link_check,
    raw_quality.raw_validate,
    raw_tables.raw_load,
    raw_tables.raw_load_increment,
    reading_checks.weather_conflicting_reports,
    reading_checks.weather_impossible_values,
    recommendations.menu_recommendations,
    refresh.end_to_end_refresh,
    regression.sales_weather_regression,
    restart_drill.chain_restart,
    returns.loyalty_return_model,
    revision_replays.list_correction_refresh,
    revision_replays.load_withdrawal,
    sales.franchise_monthly_statement,
    sales.sales_rollup,
    sales.sales_year_over_year,
    sales.top_locations_by_weekday,
    segments.location_segments,
    shifts.stream_truck_shifts,
    silent_trucks.stream_silent_truck_alerts,
    statements.costly_statement_shapes,
    statements.queries_last_hour,
    takings.stream_city_takings,
    task_failures.stream_task_failures,
    trends.city_rolling_sales,
    trends.city_sales_smoothing,
    trends.sales_anomalies,
    view_changes.pending_changes_peek,
    view_changes.pos_change_stream,
    weather.fahrenheit_to_celsius,
    weather.fahrenheit_to_celsius_python,
    weather.inch_to_millimeter,
    weather.weather_daily,
    weather.weather_for_changed_dates,
    weather.weather_geo_join,
    weather_effects.closed_days_weather,
    weather_effects.rain_effect_by_menu_type,
    weather_effects.sales_by_temperature_band,
    weather_effects.sales_weather_correlation,
    weather_quality.weather_coverage,
    weather_quality.weather_feed_gaps,
    weather_quality.weather_gap_fill,
    weather_quality.weather_monthly_normals,
)

ENTRY_POINTS = {function.__name__: function for function in _FUNCTIONS}
