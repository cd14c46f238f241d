"""Nightly retention report.

Ingests the raw ledger and sessions once, stores the clean tables, then
computes every retention, cohort, winback, gap and data-quality metric from
the stored tables and writes each result under ``<output root>/report/``.
Reading the stored clean ledger back cuts the lineage, so each metric scans a
typed, de-duplicated table with filter and column pushdown instead of
re-validating the raw ledger. The churn-to-rejoin matches and the gap winbacks
are stored once and their summaries read them back, so no as-of join
runs twice. The shuffle files of a table go once it is written, so the disk holds
those of a few tables and not of the whole report. Rerunning replaces every table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import (cohorts, coverage, gaps, lifecycle, quality, saves, snapshot,
                                 usage, winback)
from churnlens.plans import jobs
from churnlens.sources.tables import output_root, read_table, shuffles_end_with_queries, write_table


def report_metrics() -> dict[str, Callable[[dict[str, DataFrame]], DataFrame]]:
    """Metric tables of the report computed from the stored inputs.

    ``latency_counts`` and ``gap_winbacks`` are the shared intermediates: the
    counts of churn-to-rejoin matches and the gaps before winbacks run once, and the tables of
    ``derived_metrics`` summarise their stored results."""
    return {
        "retention_kpi": lambda t: snapshot.retention_kpi(t["ledger"]),
        "retention_by_offer": lambda t: snapshot.retention_by_offer(t["ledger"]),
        "retention_by_product": lambda t: snapshot.retention_by_product(t["ledger"]),
        "retention_by_country": lambda t: snapshot.retention_by_country(t["ledger"]),
        "retention_by_country_dominant": lambda t: snapshot.retention_by_country_dominant(t["ledger"]),
        "retention_by_segment": lambda t: snapshot.retention_by_segment(t["ledger"], t["accounts"]),
        "retention_by_channel": lambda t: snapshot.retention_by_channel(t["ledger"]),
        "winback_rate_by_cohort": lambda t: cohorts.winback_rate_by_cohort(t["ledger"]),
        "cohort_retention": lambda t: cohorts.cohort_retention(t["ledger"]),
        "cohort_retention_rates": lambda t: cohorts.cohort_retention_rates(t["ledger"]),
        "cohort_retention_coverage": lambda t: cohorts.cohort_retention_coverage(t["ledger"]),
        "renewal_behavior": lambda t: lifecycle.renewal_behavior(t["ledger"]),
        "winback_rate": lambda t: lifecycle.winback_rate(t["ledger"]),
        "winback_rate_require_churn": lambda t: lifecycle.winback_rate(t["ledger"], require_churn=True),
        "customer_tenure": lambda t: lifecycle.customer_tenure(t["ledger"]),
        "product_breadth": lambda t: lifecycle.product_breadth(t["ledger"]),
        "product_breadth_overlapping": lambda t: coverage.product_breadth_overlapping(t["ledger"]),
        "customer_summary": lambda t: coverage.customer_summary(t["ledger"]),
        "coverage_spells": lambda t: coverage.coverage_spells(t["ledger"]),
        "monthly_active_customers": lambda t: coverage.monthly_active_customers(t["ledger"]),
        "monthly_movements": lambda t: coverage.monthly_movements(t["ledger"]),
        "monthly_churn_rate": lambda t: coverage.monthly_churn_rate(t["ledger"]),
        "mrr_by_month": lambda t: coverage.mrr_by_month(t["ledger"], t["catalog"]),
        "mrr_movements": lambda t: coverage.mrr_movements(t["ledger"], t["catalog"]),
        "customer_status": lambda t: snapshot.customer_status(t["ledger"]),
        "dominant_country": lambda t: snapshot.dominant_country(t["ledger"]),
        "customer_cohort": lambda t: cohorts.customer_cohort(t["ledger"]),
        "cohort_age": lambda t: cohorts.cohort_age(t["ledger"]),
        "latency_counts": lambda t: winback.latency_counts(t["ledger"]),
        "winback_latency_same_day": lambda t: winback.winback_latency(t["ledger"], same_day=True).select(*winback.LATENCY_COLUMNS),
        "flag_labelled_winbacks": lambda t: winback.flag_labelled_winbacks(t["ledger"]),
        "flag_inferred_winbacks": lambda t: winback.flag_inferred_winbacks(t["ledger"]).select(*winback.FLAG_INFERRED_COLUMNS),
        "winbacks_by_product": lambda t: saves.winbacks_by_product(t["ledger"]),
        "early_winback_rows": lambda t: saves.early_winback_rows(t["ledger"]),
        "early_renewals": lambda t: saves.early_renewals(t["ledger"]),
        "gap_winbacks": lambda t: gaps.gap_winbacks(t["ledger"]),
        "gap_winbacks_by_version": lambda t: gaps.gap_winbacks(t["ledger"], by_version=True),
        "subscription_gaps": lambda t: gaps.subscription_gaps(t["ledger"]).select(*gaps.GAP_COLUMNS),
        "subscription_gaps_coverage": lambda t: gaps.subscription_gaps(
            t["ledger"], from_coverage=True).select(*gaps.GAP_COLUMNS),
        "winback_latency": lambda t: winback.winback_latency(t["ledger"]).select(*winback.LATENCY_COLUMNS),
        "product_winback_latency": lambda t: winback.product_winback_latency(t["ledger"]),
        "inferred_winbacks": lambda t: winback.inferred_winbacks(t["ledger"]),
        "product_save_rate": lambda t: saves.product_save_rate(t["ledger"]),
        "churn_save_rate": lambda t: saves.churn_save_rate(t["ledger"]),
        "winback_curve": lambda t: winback.winback_curve(t["ledger"]),
        "latency_by_offer_rejoin": lambda t: winback.latency_by_offer_rejoin(t["ledger"]),
        "cohort_revenue": lambda t: coverage.cohort_revenue(t["ledger"], t["catalog"]),
        "coverage_gap_cohorts": lambda t: gaps.coverage_gap_cohorts(t["ledger"]),
        "early_renewals_previous": lambda t: saves.early_renewals_previous(t["ledger"]),
        "term_usage": lambda t: usage.term_usage(t["ledger"], t["sessions"]),
        "usage_before_churn": lambda t: usage.usage_before_churn(t["ledger"], t["sessions"]),
        "latest_version_conflicts": lambda t: quality.latest_version_conflicts(t["ledger"]),
        "sessions_outside_term": lambda t: quality.sessions_outside_term(t["sessions"], t["ledger"]),
        "account_reconciliation": lambda t: quality.account_reconciliation(t["ledger"], t["accounts"]),
        "term_mismatch_check": lambda t: quality.term_mismatch_check(t["ledger"], t["offers"]),
    }


def derived_metrics() -> dict[str, Callable[[dict[str, DataFrame]], DataFrame]]:
    """Report tables summarising the stored ``latency_counts`` and
    ``gap_winbacks`` tables instead of recomputing them."""
    return {
        "latency_summary": lambda t: winback.latency_summary(t["latency_counts"]),
        "latency_by_product": lambda t: winback.latency_by_product(t["latency_counts"], t["ledger"]),
        "latency_by_offer": lambda t: winback.latency_by_offer(t["latency_counts"], t["ledger"]),
        "latency_by_product_rejoin": lambda t: winback.latency_by_product_rejoin(t["latency_counts"]),
        "latency_buckets": lambda t: winback.latency_buckets(t["latency_counts"]),
        "gap_cohorts": lambda t: gaps.gap_cohorts(t["gap_winbacks"]),
        "gap_cohort_summary": lambda t: gaps.gap_cohort_summary(gaps.gap_cohorts(t["gap_winbacks"])),
        "gap_cohort_usage_per_user": lambda t: gaps.gap_cohort_usage_per_user(gaps.gap_cohorts(t["gap_winbacks"])),
        "gap_cohort_engagement": lambda t: gaps.gap_cohort_engagement(gaps.gap_cohorts(t["gap_winbacks"])),
        "gap_cohort_customers": lambda t: gaps.gap_cohort_customers(gaps.gap_cohorts(t["gap_winbacks"])),
        "gap_cohort_usage": lambda t: gaps.gap_cohort_usage(gaps.gap_cohorts(t["gap_winbacks"])),
        "heatmap_tiles": lambda t: gaps.heatmap_tiles(gaps.gap_cohorts(t["gap_winbacks"])),
    }


# Session setting: how many report tables are written at once (default 4).
PARALLELISM_CONF = "spark.churnlens.reportParallelism"


def _write_all(metrics: dict[str, Callable[[dict[str, DataFrame]], DataFrame]],
               inputs: dict[str, DataFrame], root: str, parallelism: int) -> dict[str, DataFrame]:
    """Write each metric table; independent tables run as concurrent Spark jobs,
    so the small final stages of one table do not leave executors idle. Every
    write finishes (or fails) before the first error is raised."""
    def run(name):
        return write_table(metrics[name](inputs), f"{root}/report/{name}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(run, name) for name in metrics}
        wait(futures.values())
    return {name: f.result() for name, f in futures.items()}


def retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the nightly report; return one row per written table with its row
    count, read back from storage."""
    root = output_root(spark, tables_dir)
    parallelism = max(1, int(spark.conf.get(PARALLELISM_CONF, "4")))
    with shuffles_end_with_queries(spark):
        with ThreadPoolExecutor(max_workers=2) as pool:
            ledger = pool.submit(jobs.ingest_ledger, spark, tables_dir)
            sessions = pool.submit(jobs.ingest_viewing_sessions, spark, tables_dir)
            wait([ledger, sessions])
        inputs = {
            "ledger": ledger.result(),
            "sessions": sessions.result(),
            "accounts": read_table(spark, tables_dir, "accounts"),
            "catalog": read_table(spark, tables_dir, "product_catalog"),
            "offers": read_table(spark, tables_dir, "offer_terms"),
        }
        stored = _write_all(report_metrics(), inputs, root, parallelism)
        stored |= _write_all(derived_metrics(), inputs | stored, root, parallelism)
    written = [table.agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("table"), "rows",
                       F.lit(f"{root}/report/{name}").alias("path"))
               for name, table in stored.items()]
    return reduce(DataFrame.unionByName, written)
