"""Jobs: read a folder of raw tables, run one metric, return its DataFrame.

Each function takes ``(spark, tables_dir)`` where ``tables_dir`` holds the raw
Parquet tables (``subscription_ledger``, ``ledger_changes``,
``viewing_sessions``, ``accounts``, ``product_catalog``, ``offer_terms``).
Metric jobs build the clean ledger lazily from the raw one, so Spark plans
validation, de-duplication and the metric as one query and prunes columns all
the way to the scan. Jobs that must store tables write them under
``output_root(spark, tables_dir)`` and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import utc_date
from churnlens.operators import (cohorts, coverage, forecast, gaps, identities, lifecycle, lifetimes, matching, paths, payments, quality,
                                 saves, snapshot, usage, viewing, winback)
from churnlens.sources import changes as changes_src
from churnlens.sources import ledger as ledger_src
from churnlens.sources.sessions import clean_sessions
from churnlens.sources.tables import output_root, read_table, write_table
from churnlens.streaming.jobs import merge_changes, stored_ledger


# Inputs ----------------------------------------------------------------------

def raw_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscription_ledger")


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_src.clean_ledger(raw_ledger(spark, tables_dir))


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ledger rows with delivery copies kept, for metrics that only use
    maxima, minima, logical OR or distinct counts (see ``valid_rows``)."""
    return ledger_src.valid_rows(raw_ledger(spark, tables_dir))


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_sessions(read_table(spark, tables_dir, "viewing_sessions"))


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accounts")


def change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_changes")


# Ingest, quarantine, sinks ---------------------------------------------------

def ingest_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and de-duplicate the raw ledger; store the clean ledger and the
    quarantine (replacing an earlier run's tables); return the clean table."""
    root = output_root(spark, tables_dir)
    raw = raw_ledger(spark, tables_dir)
    write_table(ledger_src.quarantine(raw), f"{root}/ledger_quarantine")
    return write_table(ledger_src.clean_ledger(raw), f"{root}/clean_ledger")


def ledger_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_src.quarantine(raw_ledger(spark, tables_dir))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_src.normalize_dates(raw_ledger(spark, tables_dir))


def ledger_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_src.ledger_size(raw_ledger(spark, tables_dir))


def export_ledger_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean ledger as a CSV folder (replacing it) and read it back."""
    path = f"{output_root(spark, tables_dir)}/ledger_csv"
    ledger_src.export_csv(clean(spark, tables_dir), path)
    return ledger_src.read_exported_csv(spark, path)


def ingest_viewing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw sessions and store them; return the stored table."""
    return write_table(sessions(spark, tables_dir), f"{output_root(spark, tables_dir)}/viewing_sessions")


def apply_ledger_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change feed into the stored ledger and return it.

    The first run stores the clean ledger. Every run writes only the keys that have new changes, or
    rows loaded since, so a rerun writes nothing and replays can't move a key's winner."""
    state, loads = stored_ledger(spark, tables_dir, f"{output_root(spark, tables_dir)}/current_ledger/v2")
    merge_changes(state, change_feed(spark, tables_dir), loaded=None if loads else clean(spark, tables_dir))
    return state.read("ledger").select(*changes_src.CURRENT_COLUMNS)


def ledger_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes_src.change_history(change_feed(spark, tables_dir))


def customer_timeline(spark: SparkSession, tables_dir: str, order: str = "start") -> DataFrame:
    return lifecycle.customer_timeline(clean(spark, tables_dir), order)


def fill_usage(spark: SparkSession, tables_dir: str, seed: int = usage.FILL_SEED) -> DataFrame:
    return usage.fill_usage(clean(spark, tables_dir), seed)


def customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of a delivery add no links, so they are kept."""
    return identities.customer_identities(valid(spark, tables_dir), accounts(spark, tables_dir))


# Current retention -----------------------------------------------------------

def retention_kpi(spark, tables_dir):
    return snapshot.retention_kpi(valid(spark, tables_dir))


def customer_status(spark, tables_dir):
    return snapshot.customer_status(clean(spark, tables_dir))


def retention_by_offer(spark, tables_dir):
    return snapshot.retention_by_offer(valid(spark, tables_dir))


def retention_by_product(spark, tables_dir):
    return snapshot.retention_by_product(valid(spark, tables_dir))


def dominant_country(spark, tables_dir):
    return snapshot.dominant_country(clean(spark, tables_dir))


def retention_by_country(spark, tables_dir):
    return snapshot.retention_by_country(valid(spark, tables_dir))


def retention_by_country_dominant(spark, tables_dir):
    return snapshot.retention_by_country_dominant(clean(spark, tables_dir))


def retention_by_segment(spark, tables_dir):
    return snapshot.retention_by_segment(valid(spark, tables_dir), accounts(spark, tables_dir))


def retention_by_channel(spark, tables_dir):
    return snapshot.retention_by_channel(valid(spark, tables_dir))


def retention_cube(spark, tables_dir):
    return snapshot.retention_cube(valid(spark, tables_dir))


# Cohorts ---------------------------------------------------------------------

def customer_cohort(spark, tables_dir):
    return cohorts.customer_cohort(valid(spark, tables_dir))


def cohort_age(spark, tables_dir):
    return cohorts.cohort_age(clean(spark, tables_dir))


def cohort_retention(spark, tables_dir):
    return cohorts.cohort_retention(valid(spark, tables_dir))


def cohort_retention_coverage(spark, tables_dir):
    return cohorts.cohort_retention_coverage(valid(spark, tables_dir))


def cohort_retention_rates(spark, tables_dir):
    return cohorts.cohort_retention_rates(valid(spark, tables_dir))


def approx_cohort_retention(spark, tables_dir):
    """Cohort retention for very large ledgers. The cells hold one row per customer already, so a
    plain count costs less than a sketch and has no error."""
    return cohorts.cohort_retention(valid(spark, tables_dir)).withColumn(
        "retained_customers", F.col("retained_customers").cast("double"))


def winback_rate_by_cohort(spark, tables_dir):
    return cohorts.winback_rate_by_cohort(valid(spark, tables_dir))


# Lifecycle -------------------------------------------------------------------

def renewal_behavior(spark, tables_dir):
    return lifecycle.renewal_behavior(valid(spark, tables_dir))


def customer_flags(spark, tables_dir):
    return lifecycle.customer_flags(valid(spark, tables_dir))


def winback_rate(spark, tables_dir):
    return lifecycle.winback_rate(valid(spark, tables_dir))


def winback_rate_require_churn(spark, tables_dir):
    return lifecycle.winback_rate(valid(spark, tables_dir), require_churn=True)


def customer_tenure(spark, tables_dir):
    return lifecycle.customer_tenure(valid(spark, tables_dir))


def product_changes(spark, tables_dir):
    return lifecycle.product_changes(clean(spark, tables_dir))


def product_breadth(spark, tables_dir):
    return lifecycle.product_breadth(valid(spark, tables_dir))


# Coverage --------------------------------------------------------------------

def covered_days(spark, tables_dir):
    return coverage.covered_days(clean(spark, tables_dir))


def covered_days_inclusive(spark, tables_dir):
    return coverage.covered_days(clean(spark, tables_dir), inclusive=True)


def coverage_spells(spark, tables_dir):
    return coverage.coverage_spells(clean(spark, tables_dir))


def product_overlap_days(spark, tables_dir):
    return coverage.product_overlap_days(valid(spark, tables_dir))


def product_breadth_overlapping(spark, tables_dir):
    return coverage.product_breadth_overlapping(valid(spark, tables_dir))


def monthly_active_customers(spark, tables_dir):
    return coverage.monthly_active_customers(valid(spark, tables_dir))


def monthly_churn_rate(spark, tables_dir):
    """Month-over-month customer churn among customers in force on the first
    day; delivery copies do not change which terms are in force."""
    return coverage.monthly_churn_rate(valid(spark, tables_dir))


def monthly_movements(spark, tables_dir):
    return coverage.monthly_movements(valid(spark, tables_dir))


def mrr_by_month(spark, tables_dir):
    return coverage.mrr_by_month(valid(spark, tables_dir), read_table(spark, tables_dir, "product_catalog"))


def mrr_movements(spark, tables_dir):
    """Revenue on each month's first day and its new, expansion, contraction and
    churned parts; delivery copies do not change which terms are in force."""
    return coverage.mrr_movements(valid(spark, tables_dir), read_table(spark, tables_dir, "product_catalog"))


def cohort_revenue(spark, tables_dir):
    """Copies of a delivery change neither which terms are in force nor the cohorts."""
    return coverage.cohort_revenue(valid(spark, tables_dir), read_table(spark, tables_dir, "product_catalog"))


def mrr_forecast(spark, tables_dir, as_of: dt.date = dt.date(2025, 3, 31)):
    """Forecast recurring revenue for the year after ``as_of``. How past forecasts turned out is stored as
    ``mrr_forecast_test``. Copies of a delivery don't change which terms are in force."""
    found, test = forecast.mrr_forecast(valid(spark, tables_dir), read_table(spark, tables_dir, "product_catalog"), as_of)
    write_table(test, f"{output_root(spark, tables_dir)}/mrr_forecast_test")
    return found


def customer_summary(spark, tables_dir):
    """Build the per-customer summary, store it, and return the stored table."""
    return write_table(coverage.customer_summary(clean(spark, tables_dir)),
                       f"{output_root(spark, tables_dir)}/customer_summary")


# Churn-to-rejoin matching ----------------------------------------------------

def churn_events(spark, tables_dir):
    return winback.churn_events(clean(spark, tables_dir))


def rejoin_events(spark, tables_dir):
    return winback.rejoin_events(clean(spark, tables_dir))


def winback_latency(spark, tables_dir):
    return winback.winback_latency(clean(spark, tables_dir)).select(*winback.LATENCY_COLUMNS)


def winback_latency_same_day(spark, tables_dir):
    return winback.winback_latency(clean(spark, tables_dir), same_day=True).select(
        *winback.LATENCY_COLUMNS)


def product_winback_latency(spark, tables_dir):
    return winback.product_winback_latency(clean(spark, tables_dir))


def latency_summary(spark, tables_dir):
    return winback.latency_summary(winback.latency_counts(clean(spark, tables_dir)))


def latency_by_product(spark, tables_dir):
    ledger = clean(spark, tables_dir)
    return winback.latency_by_product(winback.latency_counts(ledger), ledger)


def latency_by_offer(spark, tables_dir):
    ledger = clean(spark, tables_dir)
    return winback.latency_by_offer(winback.latency_counts(ledger), ledger)


def latency_by_product_rejoin(spark, tables_dir):
    return winback.latency_by_product_rejoin(winback.latency_counts(clean(spark, tables_dir)))


def latency_by_offer_rejoin(spark, tables_dir):
    return winback.latency_by_offer_rejoin(clean(spark, tables_dir))


def winback_curve(spark, tables_dir, as_of: str = "2026-12-31"):
    """Distinct churn and rejoin days are all it needs, so copies of a delivery are kept."""
    return winback.winback_curve(valid(spark, tables_dir), as_of)


def latency_buckets(spark, tables_dir):
    return winback.latency_buckets(winback.latency_counts(clean(spark, tables_dir)))


def approx_latency_quantiles(spark, tables_dir):
    return winback.approx_latency_quantiles(
        winback.latency_counts(clean(spark, tables_dir), within_product=True))


def flag_labelled_winbacks(spark, tables_dir, customer_ids=None):
    return winback.flag_labelled_winbacks(clean(spark, tables_dir), customer_ids)


def flag_inferred_winbacks(spark, tables_dir):
    return winback.flag_inferred_winbacks(clean(spark, tables_dir)).select(*winback.FLAG_INFERRED_COLUMNS)


def inferred_winbacks(spark, tables_dir):
    return winback.inferred_winbacks(clean(spark, tables_dir))


# Saves -----------------------------------------------------------------------

def early_winback_rows(spark, tables_dir):
    return saves.early_winback_rows(clean(spark, tables_dir))


def winbacks_by_product(spark, tables_dir):
    return saves.winbacks_by_product(clean(spark, tables_dir))


def early_renewals(spark, tables_dir):
    return saves.early_renewals(clean(spark, tables_dir))


def early_renewals_previous(spark, tables_dir):
    return saves.early_renewals_previous(clean(spark, tables_dir))


def product_save_rate(spark, tables_dir):
    return saves.product_save_rate(clean(spark, tables_dir))


def churn_save_rate(spark, tables_dir):
    return saves.churn_save_rate(clean(spark, tables_dir))


# Gaps and absence bands ------------------------------------------------------

def subscription_gaps(spark, tables_dir):
    return gaps.subscription_gaps(clean(spark, tables_dir)).select(*gaps.GAP_COLUMNS)


def subscription_gaps_coverage(spark, tables_dir):
    return gaps.subscription_gaps(clean(spark, tables_dir), from_coverage=True).select(*gaps.GAP_COLUMNS)


def gap_winbacks(spark, tables_dir):
    return gaps.gap_winbacks(clean(spark, tables_dir))


def gap_winbacks_by_version(spark, tables_dir):
    return gaps.gap_winbacks(clean(spark, tables_dir), by_version=True)


def _cohorts(spark, tables_dir):
    return gaps.gap_cohorts(gaps.gap_winbacks(clean(spark, tables_dir)))


def gap_cohorts(spark, tables_dir):
    return _cohorts(spark, tables_dir)


def gap_cohort_summary(spark, tables_dir):
    return gaps.gap_cohort_summary(_cohorts(spark, tables_dir))


def gap_cohort_usage_per_user(spark, tables_dir):
    return gaps.gap_cohort_usage_per_user(_cohorts(spark, tables_dir))


def gap_cohort_customers(spark, tables_dir):
    return gaps.gap_cohort_customers(_cohorts(spark, tables_dir))


def gap_cohort_usage(spark, tables_dir):
    return gaps.gap_cohort_usage(_cohorts(spark, tables_dir))


def gap_cohort_engagement(spark, tables_dir):
    return gaps.gap_cohort_engagement(_cohorts(spark, tables_dir))


def coverage_gap_cohorts(spark, tables_dir):
    return gaps.coverage_gap_cohorts(clean(spark, tables_dir))


def heatmap_tiles(spark, tables_dir):
    return gaps.heatmap_tiles(_cohorts(spark, tables_dir))


# Usage -----------------------------------------------------------------------

def term_usage(spark, tables_dir):
    return usage.term_usage(clean(spark, tables_dir), sessions(spark, tables_dir))


def usage_before_churn(spark, tables_dir):
    return usage.usage_before_churn(clean(spark, tables_dir), sessions(spark, tables_dir))


def top_viewers(spark, tables_dir, k: int = 100):
    return usage.top_viewers(sessions(spark, tables_dir), k)


def approx_daily_viewers(spark, tables_dir):
    return usage.approx_daily_viewers(sessions(spark, tables_dir))


# Data quality ----------------------------------------------------------------

def latest_version_conflicts(spark, tables_dir):
    return quality.latest_version_conflicts(clean(spark, tables_dir))


def sessions_outside_term(spark, tables_dir):
    """Whether a term covers a session, and whether the subscription is known,
    do not change with repeated copies of ledger rows, so copies are kept."""
    return quality.sessions_outside_term(sessions(spark, tables_dir), valid(spark, tables_dir))


def account_reconciliation(spark, tables_dir):
    return quality.account_reconciliation(clean(spark, tables_dir), accounts(spark, tables_dir))


def term_mismatch_check(spark, tables_dir):
    return quality.term_mismatch_check(clean(spark, tables_dir), read_table(spark, tables_dir, "offer_terms"))


def change_arrival_lag(spark, tables_dir):
    return quality.change_arrival_lag(change_feed(spark, tables_dir))


def lifetime_by_state(spark, tables_dir, as_of: dt.date = dt.date(2026, 12, 31)):
    return lifetimes.lifetime_by_state(valid(spark, tables_dir), as_of)


def offer_effect(spark, tables_dir, as_of: dt.date = dt.date(2026, 12, 31), horizon: int = 730):
    """Match annual with monthly customers, store the matches and, as ``offer_effect_mean``, how much longer
    the annual ones stay; return the matches."""
    root = output_root(spark, tables_dir)
    matches = write_table(matching.offer_effect(clean(spark, tables_dir), accounts(spark, tables_dir), as_of, horizon), f"{root}/offer_effect")
    write_table(matching.mean_effect(matches), f"{root}/offer_effect_mean")
    return matches


def product_paths(spark, tables_dir, min_share: float = 0.01):
    return paths.product_paths(clean(spark, tables_dir), min_share)


def involuntary_churn(spark, tables_dir):
    return payments.involuntary_churn(valid(spark, tables_dir), read_table(spark, tables_dir, "payments"))


def billing_reconciliation(spark, tables_dir, as_of: dt.date = dt.date(2026, 12, 31)):
    return payments.billing_reconciliation(valid(spark, tables_dir), read_table(spark, tables_dir, "payments"), as_of)


# Viewing ---------------------------------------------------------------------

def viewing_sittings(spark, tables_dir):
    return viewing.viewing_sittings(sessions(spark, tables_dir))


def audience_overlap(spark, tables_dir):
    """Viewers are counted once whatever their sessions, so copies are kept and nothing is shuffled but sketches."""
    return viewing.audience_overlap(read_table(spark, tables_dir, "viewing_sessions").select(
        F.col("customer_id").cast("long"), "product", utc_date("started_at").alias("session_date")))


def viewing_length_quantiles(spark, tables_dir, first_day: dt.date = dt.date(2026, 1, 1), last_day: dt.date = dt.date(2026, 12, 31)):
    """Store a summary per day and product, and answer from that. ``viewing.length_quantiles`` answers
    for other days from the stored table, without the sessions."""
    daily = write_table(viewing.daily_lengths(sessions(spark, tables_dir)), f"{output_root(spark, tables_dir)}/daily_viewing_lengths")
    return viewing.length_quantiles(daily, first_day, last_day)


# Models ----------------------------------------------------------------------

def churn_risk_model(spark, tables_dir):
    """Train the churn model on ended terms and score every active customer.
    The feature table is stored in the session's checkpoint folder."""
    from churnlens.operators import model
    return model.churn_risk_scores(valid(spark, tables_dir), sessions(spark, tables_dir),
                                   accounts(spark, tables_dir), read_table(spark, tables_dir, "payments"))


def expected_lifetime(spark, tables_dir, as_of: dt.date = dt.date(2026, 12, 31)):
    """Train the survival model on all subscriptions so far and apply it to those that still run."""
    from churnlens.operators import survival
    return survival.expected_lifetime(clean(spark, tables_dir), accounts(spark, tables_dir), as_of)
