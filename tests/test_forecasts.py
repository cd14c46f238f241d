"""Forecasts against what came true later, and matched customers against each other."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import coverage, forecast, matching, survival
from churnlens.operators.model import ranking_quality
from churnlens.plans import jobs
from churnlens.sources.ledger import clean_ledger
from churnlens.sources.tables import read_table
from samples import raw_ledger

AS_OF = dt.date(2025, 3, 31)


@pytest.fixture(scope="module")
def clean(spark, sf01):
    return jobs.clean(spark, sf01).cache()


def test_revenue_forecast_comes_true(spark, sf01, clean):
    rows = jobs.mrr_forecast(spark, sf01, AS_OF).collect()
    catalog = read_table(spark, sf01, "product_catalog")
    later = {(r.month, r.product): r for r in coverage.mrr_by_month(clean, catalog).collect()}
    contracted = {(r.month, r.product): r.mrr for r in coverage.mrr_by_month(forecast.known_rows(clean, AS_OF), catalog).collect()}
    assert len(rows) == len({(r.month, r.product) for r in rows}) and {r.month for r in rows} == {
        dt.date(2025 + m // 12, m % 12 + 1, 1) for m in range(3, 15)}
    for r in rows:
        assert r.contracted_mrr == pytest.approx(contracted.get((r.month, r.product), 0.0)) and r.expected_mrr >= r.contracted_mrr
    for product in {r.product for r in rows}:
        own = [(r.expected_mrr, later[r.month, product]) for r in rows if r.product == product]
        if sum(x.active_subscriptions for _, x in own) >= 1200:
            assert sum(e for e, _ in own) == pytest.approx(sum(x.mrr for _, x in own), rel=0.15)


def test_rows_that_came_later_dont_change_the_forecast(spark, sf01, clean):
    catalog = read_table(spark, sf01, "product_catalog")
    both = [forecast.mrr_forecast(rows, catalog, AS_OF)[0] for rows in (clean, forecast.known_rows(clean, AS_OF))]
    assert both[0].exceptAll(both[1]).isEmpty() and both[1].exceptAll(both[0]).isEmpty()


def test_matched_customers_are_alike(spark, sf01, clean):
    begun = matching.beginners(clean, jobs.accounts(spark, sf01), dt.date(2024, 12, 31)).toPandas().set_index("customer_id")
    pairs = matching.match_customers(spark.createDataFrame(begun.reset_index())).toPandas()
    annual = begun[begun.offer_period == "annual"]
    assert sorted(pairs.customer_id) == sorted(annual.index)
    partners = begun.loc[pairs.matched_customer_id]
    assert (partners.offer_period == "monthly").all()
    for column in matching.SIMILAR:
        a, b = (x[column].value_counts(normalize=True, dropna=False) for x in (annual, partners))
        assert a.sub(b, fill_value=0).abs().max() < 0.05, column


def test_days_of_a_matched_pair(spark):
    # Made up: 1 begins annually and stays 366 days; 2, 3 and 4 begin monthly. 2 is the only one with the
    # same product: 31 days, then from the 90th day to beyond the horizon. 5 began too late.
    rows = [(1, 1, "Peru", "base", "annual", 1, 1, 1, "active", "new", "2024-01-01", "2025-01-01"),
            (2, 2, "Peru", "base", "monthly", 2, 1, 1, "active", "new", "2024-01-01", "2024-02-01"),
            (3, 2, "Peru", "base", "annual", 3, 1, 1, "active", "winback", "2024-03-31", "2027-01-01"),
            (4, 3, "Peru", "uhd", "monthly", 4, 1, 1, "active", "new", "2024-01-01", "2024-02-01"),
            (5, 4, "Peru", "uhd", "monthly", 5, 1, 1, "active", "new", "2024-01-01", "2024-02-01"),
            (6, 5, "Peru", "base", "annual", 6, 1, 1, "active", "new", "2025-06-01", "2026-06-01")]
    accounts = spark.createDataFrame([(i, "Peru", "Direct", "family") for i in range(1, 6)], "customer_id long, country string, channel string, segment string")
    clean = clean_ledger(raw_ledger(spark, rows))
    found = matching.offer_effect(clean, accounts, dt.date(2026, 12, 31), 730)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 366, 31 + 730 - 90)]
    alone = matching.offer_effect(clean.where("offer_period = 'annual' and customer_id = 1"), accounts, dt.date(2026, 12, 31), 730)
    assert [tuple(r) for r in alone.collect()] == [(1, None, 366, None)]


def test_standard_error_counts_partners_once(spark):
    rng = np.random.default_rng(5)
    partner, days = rng.integers(0, 40, 300), rng.integers(0, 700, 300)
    matches = spark.createDataFrame([(i, int(p), int(d), 10 * int(p)) for i, (p, d) in enumerate(zip(partner, days))],
                                    "customer_id long, matched_customer_id long, days long, matched_days long")
    gain = days - 10 * partner
    sums = [(gain[partner == p] - gain.mean()).sum() for p in set(partner)]
    found = matching.mean_effect(matches).first()
    assert (found.customers, found.mean_days) == (300, pytest.approx(gain.mean()))
    assert found.standard_error == pytest.approx(np.sqrt(np.square(sums).sum()) / 300)


def test_expected_lifetime_comes_true(spark, sf01, clean):
    then, now = dt.date(2023, 12, 31), dt.date(2026, 6, 30)
    accounts = jobs.accounts(spark, sf01)
    expected = survival.expected_lifetime(clean, accounts, then)
    real = survival.outcomes(clean, accounts, then, now).select("customer_id", "label", F.col("spell_end"))
    both = expected.join(real, "customer_id").withColumn("days", F.datediff("spell_end", "active_since")).cache()
    means = both.agg(F.avg("expected_days").alias("expected"), F.avg("days").alias("days"), F.avg("renewal_probability").alias("p"), F.avg("label").alias("label")).first()
    assert means.expected == pytest.approx(means.days, rel=0.1) and abs(means.p - means.label) < 0.05
    assert ranking_quality(both, "renewal_probability") > 0.6


def test_nothing_to_learn_from(spark, clean, sf01):
    young = clean.where("start_date > '2023-06-01'")
    found = survival.expected_lifetime(young, jobs.accounts(spark, sf01), dt.date(2023, 12, 31)).collect()
    assert found and all(r.expected_days is None for r in found)
