"""Scheduled end-to-end pipeline, from landed data to reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shopledger.model import LAST_DAY, VERSIONED_TABLES
from shopledger.operators.frames import prepend_literal_columns, union_by_name
from shopledger.plans import audits, batches, catalogue, customers, products, sales
from shopledger.scratch import temporary_steps
from shopledger.sources.feeds import LAST_BATCH_MARK
from shopledger.sources.shop import Shop

COMPLETED_STEPS_MARK = "refresh/finished_steps"
REPORTS = {
    **sales.STAR_SCHEMA_BUILDERS,
    "sales_monthly": sales.monthly_report,
    "sales_rollup": sales.rollup_report,
    "customer_behaviour": customers.behaviour_report,
    "product_performance": products.performance_report,
}


def end_to_end_refresh(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the fetched products, apply the three feeds at the new prices, audit the result and rebuild the reports.

    Each step writes its output and checkpoints its completion in a single commit. An interrupted run
    resumes at the first incomplete step. After a completed run, the next one starts from the first step
    and processes newly landed data. Returns each step's output tables with their row counts.
    """
    shop = Shop(spark, source_dir, store_dir)
    steps = {
        "products": merge_products,
        "feeds": apply_feeds,
        "audit": audit_histories,
        "reports": rebuild_reports,
    }
    completed_steps = shop.store.mark(COMPLETED_STEPS_MARK, {})
    if completed_steps.keys() == steps.keys():
        completed_steps = {}
    for step_name, run_step in steps.items():
        if step_name not in completed_steps:
            with temporary_steps(spark), shop.store.commit():
                completed_steps = {**completed_steps, step_name: run_step(shop)}
                shop.store.set_mark(COMPLETED_STEPS_MARK, completed_steps)
    return union_by_name(
        prepend_literal_columns(
            shop.store.read(table).agg(count("*").alias("row_count")),
            step=step,
            table_name=table,
        )
        for step, tables in completed_steps.items()
        for table in tables
    )


def merge_products(shop: Shop) -> list[str]:
    catalogue.ingest_responses(shop)
    catalogue.merge_into_catalogue(shop)
    return [
        catalogue.DOCUMENTS_TABLE,
        catalogue.QUARANTINE_TABLE,
        catalogue.LATEST_DOCUMENTS_TABLE,
        catalogue.UNMERGED_DOCUMENTS_TABLE,
        "products",
    ]


def apply_feeds(shop: Shop) -> list[str]:
    batches.apply_pending_batches(shop)
    output_tables = (
        (table.history, table.dropped_keys, table.log, table.quarantine)
        for table in VERSIONED_TABLES
    )
    return [name for names in output_tables for name in names if shop.store.has(name)]


def audit_histories(shop: Shop) -> list[str]:
    """Write audit findings without failing the run, since the reports also handle invalid histories."""
    last_day = max(shop.store.mark(LAST_BATCH_MARK, LAST_DAY), LAST_DAY)
    invalid_versions = audits.find_invalid_versions(shop)
    audit_builders = {
        "domain_failures": partial(audits.domain_failures, last_day=last_day),
        "orphan_counts": audits.orphan_counts,
        "interval_faults": partial(audits.interval_faults, faulty=invalid_versions),
        "altered_fixed_columns": partial(
            audits.altered_fixed_columns, faulty=invalid_versions
        ),
    }
    return shop.rebuild(audit_builders)


def rebuild_reports(shop: Shop) -> list[str]:
    return shop.rebuild(
        REPORTS, shop.sales().materialized(sales.get_product_attributes(shop))
    )
