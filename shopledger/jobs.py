"""Registry of all jobs, grouped by topic.

A job is a function ``job(spark, source_dir, store_dir=None, *, options)`` that returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shopledger.learning import categories, demand, recommendations, segments
from shopledger.learning import orders as order_models
from shopledger.plans import (
    audits,
    batches,
    bridge,
    catalogue,
    corrections,
    customers,
    estimates,
    exchange,
    housekeeping,
    inspection,
    loading,
    maintenance,
    mart,
    privacy,
    products,
    refresh,
    restatements,
    sales,
    timelines,
)
from shopledger.streaming import histories as history_streams
from shopledger.streaming import monitoring
from shopledger.streaming import orders as order_streams
from shopledger.streaming import products as product_streams
from shopledger.streaming import users as user_streams

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, list[Job]] = {
    "Whole runs": [
        refresh.end_to_end_refresh,
        batches.run_batches,
        loading.seed_load,
        loading.seed_then_batches,
    ],
    "Product catalogue": [
        catalogue.ingest_products,
        catalogue.upsert_products,
        catalogue.product_price_history,
    ],
    "Feeds": [
        batches.apply_batch_users,
        batches.apply_batch_orders,
        batches.apply_batch_items,
        batches.feed_quarantine,
        batches.feed_verdicts,
        batches.price_capture,
        batches.untouched_items,
        batches.build_history_users,
        batches.build_history_orders,
        batches.build_history_items,
        loading.allocate_keys,
    ],
    "Exchange with other systems": [
        exchange.store_version_exports,
        exchange.parse_order_exports,
        exchange.payload_schema_drift,
        exchange.export_order_rows,
        exchange.history_to_feed,
    ],
    "Reading histories": [
        inspection.history_summary,
        inspection.current_rows,
        inspection.snapshot_asof,
        inspection.snapshot_diff,
        inspection.latest_version,
        inspection.entity_history,
        inspection.version_counts,
        inspection.multi_version_entities,
        inspection.first_multi_version,
        inspection.version_numbers,
        inspection.version_diff,
        inspection.noop_versions,
        inspection.asof_join,
        inspection.recent_orders,
        inspection.sample_n,
        inspection.batch_activity,
    ],
    "Audits": [
        audits.domain_audit,
        audits.orphan_audit,
        audits.interval_audit,
        audits.fixed_column_audit,
    ],
    "Correcting histories": [
        maintenance.soft_drop,
        maintenance.cascade_drop,
        maintenance.repair_intervals,
        maintenance.compact_history,
        maintenance.splice_late_changes,
        maintenance.rollback_history,
        maintenance.archive_closed_versions,
        corrections.reprice_open_orders,
        corrections.correct_spellings,
        privacy.erase_inactive_users,
    ],
    "Orders over time": [
        timelines.order_item_timeline,
        timelines.order_value_history,
        timelines.daily_status_backlog,
        timelines.status_transitions,
        timelines.order_funnel,
        timelines.bitemporal_status_history,
    ],
    "Sales": [
        sales.current_star,
        sales.sales_monthly,
        sales.sales_rollup,
        sales.daily_sales_trend,
        sales.sales_by_buyer_profile,
        sales.dropped_revenue,
        restatements.revenue_restatement,
        bridge.revenue_bridge,
        mart.incremental_sales_mart,
    ],
    "Customers": [
        customers.customer_behaviour,
        customers.cohort_retention,
        customers.rfm_scores,
        customers.duplicate_emails,
        customers.linked_accounts,
    ],
    "Products": [
        products.product_performance,
        products.top_products,
        products.product_abc,
        products.price_drift,
        products.basket_pairs,
        products.frequent_baskets,
        products.product_centrality,
    ],
    "Estimates": [
        estimates.approx_buyers,
        estimates.approx_order_value_quantiles,
        estimates.approx_best_sellers,
    ],
    "Streams": [
        history_streams.stream_apply_orders,
        history_streams.stream_apply_all_tables,
        user_streams.stream_current_users,
        user_streams.stream_change_bursts,
        order_streams.stream_order_totals,
        order_streams.stream_pending_alerts,
        order_streams.stream_cascade_items,
        product_streams.stream_product_prices,
        product_streams.stream_trending_products,
        monitoring.stream_feed_counts,
    ],
    "Models": [
        order_models.predict_repeat_purchase,
        order_models.predict_cancellation,
        recommendations.recommend_products,
        demand.forecast_category_demand,
        segments.customer_clusters,
        categories.predict_product_category,
    ],
    "The store": [
        housekeeping.stored_table,
        housekeeping.store_contents,
        housekeeping.gather_folders,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
