"""Registry of built-in jobs. Each takes a session and a data directory and returns a DataFrame.

Jobs that persist tables also take an `output_dir`. When rerun with the same `output_dir`,
incremental jobs resume after the last completed batch.
"""

from tillstar.changes import late_lines, totals, upserts
from tillstar.exports import extracts, incremental_feed, preparation
from tillstar.loading import conformed_feed, dirty_feed, quarantine, raw_layer
from tillstar.models import categories, forecast, recommendations, returning, segments
from tillstar.plans import calendar, line_keys, star, withdrawal
from tillstar.quality import (
    consistency,
    dropped_lines,
    duplicate_customers,
    files,
    inference,
    keys,
    staleness,
    values,
)
from tillstar.reports import (
    affinity,
    customers,
    estimates,
    mart,
    operations,
    products,
    revenue,
    trends,
)
from tillstar.streaming import monitors, order_lines, orders, payments
from tillstar.warehouse import batches, daily_sales

JOBS_BY_TOPIC = {
    "Loading CSV files": (
        raw_layer.load_raw_tables,
        raw_layer.load_orders_csv,
        raw_layer.load_products_csv,
        raw_layer.load_addresses_csv,
        raw_layer.load_dirty_feed,
        quarantine.quarantine_rejected_lines,
        dirty_feed.conform_dirty_order_lines,
        dirty_feed.normalise_stock_flags,
        conformed_feed.merge_dirty_feed,
    ),
    "Building the mart": (
        batches.load_mart_from_files,
        batches.resume_failed_batch,
        batches.refresh_dashboard_from_files,
        batches.refresh_dashboard_import,
        star.merge_dim_product,
        star.merge_dim_customer,
        star.merge_dim_shipper,
        star.merge_dim_order_status,
        star.merge_fact_order_item,
        star.replay_last_batch,
        withdrawal.withdraw_bad_batch,
        calendar.order_calendar,
        daily_sales.refresh_daily_sales,
        line_keys.assign_surrogate_keys,
    ),
    "Following changes": (
        upserts.upsert_dim_customer,
        upserts.upsert_fact_order_item,
        upserts.product_history,
        late_lines.recover_late_lines,
        totals.backfill_totals,
    ),
    "Preparing and exporting": (
        preparation.dedupe_product_categories,
        preparation.sample_order_lines,
        preparation.price_order_lines,
        extracts.export_products_csv,
        extracts.export_sales_extract,
        incremental_feed.export_incremental_feed,
    ),
    "Data quality": (
        files.audit_file_shapes,
        files.header_drift,
        inference.infer_feed_schema,
        values.null_profile,
        values.type_profile,
        values.domain_violations,
        values.email_violations,
        keys.orphan_references,
        keys.dirty_feed_references,
        keys.duplicate_key_audit,
        keys.fact_reference_audit,
        dropped_lines.dropped_fact_lines,
        consistency.reconcile_totals,
        consistency.payment_lag,
        consistency.order_status_changes,
        consistency.customer_snapshot_diff,
        staleness.stale_dimension_values,
        duplicate_customers.link_duplicate_customers,
    ),
    "Reports": (
        mart.revenue_by_day,
        mart.top_products_by_revenue,
        mart.top_products_by_id,
        mart.new_vs_returning_customers,
        revenue.revenue_calendar_rollup,
        revenue.revenue_running_totals,
        revenue.weekend_sales_by_category,
        revenue.revenue_by_region,
        trends.category_revenue_bridge,
        trends.unusual_order_days,
        products.top_products_per_category,
        products.product_abc_classes,
        products.stock_reorder_report,
        products.product_rating_summary,
        products.wishlist_conversion,
        customers.monthly_new_vs_returning,
        customers.cohort_retention,
        customers.customer_lifetime_summary,
        customers.customer_rfm_scores,
        operations.shipper_status_summary,
        operations.payment_method_mix,
        operations.courier_delivery_times,
        affinity.products_bought_together,
        affinity.frequent_product_sets,
        estimates.approx_distinct_customers,
        estimates.approx_order_value_quantiles,
        estimates.approx_best_sellers,
    ),
    "Models": (
        forecast.forecast_daily_revenue,
        segments.segment_customers,
        returning.predict_returning_customers,
        categories.suggest_missing_categories,
        recommendations.recommend_products,
    ),
    "Streams": (
        order_lines.stream_order_item_drops,
        order_lines.stream_fact_merge,
        orders.stream_daily_revenue,
        orders.stream_new_vs_returning,
        payments.stream_order_payment_match,
        monitors.stream_reject_monitor,
        monitors.stream_low_stock_alerts,
    ),
}

JOBS = {
    job.__name__: job for topic_jobs in JOBS_BY_TOPIC.values() for job in topic_jobs
}

# Streams that only require an input directory and an output directory.
STREAMS = {
    "order_lines": order_lines.OrderLineDrops,
    "daily_revenue": orders.DailyRevenueStream,
    "customer_states": orders.CustomerStateStream,
    "payment_matches": payments.PaymentMatchStream,
    "rejects": monitors.RejectMonitor,
    "low_stock": monitors.LowStockAlerts,
}
