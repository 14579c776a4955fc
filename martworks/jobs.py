"""Registry of all jobs, indexed by name and grouped by functional area.

A job takes a SparkSession and the raw sources, has defaults for all other parameters, and returns
a DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from martworks.learning import (
    baskets,
    churn,
    forecast,
    recommendations,
    returns,
    segments,
)
from martworks.plans import (
    analyses,
    build,
    changes,
    history,
    incremental,
    lake,
    landing,
    marts,
    metrics,
    quality,
    quarantine,
    refresh,
    release,
    reports,
    staging,
    sync,
)
from martworks.streaming import alerts, events, orders, state

Job = Callable[..., DataFrame]

# These jobs return one row per violation.
VIOLATION_JOBS: list[Job] = [
    quality.check_unique_keys,
    quality.check_not_null,
    quality.check_accepted_status,
    quality.check_relationships,
    quality.check_net_le_gross,
    quality.check_no_future_orders,
    quality.check_positive_item_amounts,
]

AREAS: dict[str, list[Job]] = {
    "Whole runs": [
        landing.raw_landing,
        marts.direct_elt_run,
        build.warehouse_build,
        build.warehouse_run_ungated,
        quarantine.warehouse_build_quarantined,
        refresh.scheduled_warehouse_refresh,
        release.build_and_sync,
    ],
    "Staging and marts": [
        staging.stg_customers,
        staging.stg_orders,
        staging.stg_order_items,
        staging.stg_lake_orders,
        marts.dim_customers,
        marts.dim_products,
        marts.fct_daily_sales,
        staging.adhoc_sql,
    ],
    "Data quality": [
        quality.contract_report,
        *VIOLATION_JOBS,
        staging.staging_unreadable_values,
        quarantine.quarantine_reasons,
        analyses.order_total_reconciliation,
        analyses.mart_revenue_bridge,
        analyses.approx_source_profile,
    ],
    "Order lake": [
        lake.lake_month_scan,
        lake.lake_month_restatement,
        lake.lake_order_upsert,
        lake.external_lake_audit,
    ],
    "Incremental loads": [
        incremental.orders_incremental_load,
        incremental.incremental_schema_sync,
        incremental.watermark_skipped_rows,
        incremental.customer_stats_incremental_refresh,
        incremental.daily_sales_incremental_refresh,
    ],
    "Customer history": [
        history.customers_snapshot,
        history.customers_as_of,
        history.orders_point_in_time,
        history.customer_change_feed,
    ],
    "Change data capture": [
        staging.cdc_current_state,
        changes.cdc_state_as_of,
        changes.cdc_merge_into_orders,
        changes.cdc_status_history,
        changes.cdc_status_transitions,
        changes.cdc_log_audit,
        changes.cdc_extract_reconciliation,
        changes.cdc_log_compaction,
        changes.change_log_publish,
    ],
    "Streams": [
        events.stream_change_messages_landing,
        events.stream_change_log_ingest,
        events.stream_hourly_order_activity,
        state.stream_cdc_current,
        state.stream_status_totals,
        state.stream_live_daily_sales,
        orders.stream_orders_upsert,
        orders.stream_order_validation,
        alerts.stream_unsettled_orders,
    ],
    "Metrics": [
        metrics.metrics_overall,
        metrics.metrics_by_status,
        metrics.metrics_by_customer,
        metrics.metrics_by_time_grain,
        metrics.metrics_daily_gap_filled,
        metrics.metrics_by_historical_country,
        metrics.metrics_from_user_file,
    ],
    "Reports": [
        reports.executive_dashboard,
        reports.kpi_summary,
        reports.category_performance,
        reports.top_customers,
        reports.recent_category_sales,
        reports.recent_daily_trend,
    ],
    "Analyses": [
        analyses.sales_rollup,
        analyses.top_products_per_category,
        analyses.category_revenue_velocity,
        analyses.approx_order_value_quantiles,
        analyses.customer_cohort_retention,
        analyses.customer_rfm_scores,
        analyses.customer_revenue_share,
        analyses.customer_identity_clusters,
        analyses.approx_active_customers,
    ],
    "Learning": [
        baskets.frequent_product_sets,
        segments.customer_value_segments,
        returns.order_return_risk,
        churn.customer_churn_risk,
        forecast.category_revenue_forecast,
        recommendations.product_recommendations,
    ],
    "Reverse ETL": [
        sync.sync_customer_profiles,
        sync.sync_daily_category_metrics,
        sync.sync_marts_typed,
        recommendations.sync_recommended_profiles,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}
