"""Results on the sample ledger (see ``samples.py``), worked out by hand."""

import datetime as dt

import pytest

from churnlens.operators import coverage, lifecycle, winback
from churnlens.sources.ledger import clean_ledger
from samples import sample


@pytest.fixture(scope="module")
def clean(spark):
    return clean_ledger(sample(spark)).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols or df.columns) for r in df.collect())


def d(s):
    return dt.date.fromisoformat(s)


def test_lifecycle(clean):
    assert rows(lifecycle.renewal_behavior(clean), "customer_id", "behavior") == [
        (10, "continuous_renewal"), (20, "break_and_rejoin"), (30, "break_and_rejoin"), (40, "single_term"), (50, "break_and_rejoin")]
    assert rows(lifecycle.winback_rate(clean), "winback_customers", "churned_customers") == [(2, 4)]
    changed = rows(lifecycle.product_changes(clean).where("product_change"), "row_seq")
    assert changed == [(6,), (7,), (9,)]
    assert rows(lifecycle.product_breadth(clean), "concurrent_products", "n") == [(1, 3), (2, 2)]


def test_time_in_the_system(clean):
    # From first start to last expiry, and the days really covered: 20 and 50 were away in between.
    assert rows(lifecycle.customer_tenure(clean), "customer_id", "lifetime_days") == [(10, 731), (20, 81), (30, 375), (40, 10), (50, 242)]
    assert rows(coverage.covered_days(clean), "customer_id", "total_days_in_system") == [(10, 731), (20, 61), (30, 375), (40, 10), (50, 62)]
    assert rows(coverage.customer_summary(clean).where("winback_count > 0"), "customer_id", "avg_days_to_winback") == [(20, 20.0), (50, 180.0)]


def test_products_held_together(clean):
    # 30 held uhd from June 1 to July 1 and base from June 11 on: 20 days of both.
    assert rows(coverage.product_overlap_days(clean)) == [("base", "uhd", 1, 20)]


def test_winback_latency(clean):
    found = winback.winback_latency(clean)
    assert rows(found, "churn_row_seq", "rejoin_row_seq", "days_to_winback") == [(3, 4, 20), (10, 9, 180)]
    assert rows(winback.product_winback_latency(clean), "product", "days_to_winback") == [("sport", 20)]
    assert tuple(winback.latency_summary(found).first()) == (2, 100.0, 100.0, 140.0)
    assert rows(winback.latency_by_product(found, clean), "product", "customers", "avg_days") == [("base", 2, 180.0), ("sport", 2, 20.0), ("uhd", 1, 180.0)]
    # Two rows of 20 and three of 50, all monthly.
    assert rows(winback.latency_by_offer(found, clean), "offer_period", "avg_days") == [("monthly", 116.0)]
    assert rows(winback.latency_buckets(found), "rejoin_type", "n") == [("long_gap", 1), ("short_gap", 1)]


def test_winback_flags(clean):
    # The row before row 9 is version 1 of the churned subscription, which is active, unless versions decide.
    assert rows(winback.flag_labelled_winbacks(clean).where("winback_flag"), "row_seq") == [(4,)]
    assert rows(winback.inferred_winbacks(clean), "row_seq", "external_id") == [(4, 1020), (9, 1050)]
