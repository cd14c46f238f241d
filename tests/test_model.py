"""Churn model: it ranks held-out terms, no single fact gives the outcome away, and every active
customer gets a score."""

import pytest

from churnlens.operators import model
from churnlens.plans import jobs
from churnlens.sources.tables import read_table


@pytest.fixture(scope="module")
def examples(spark, sf01):
    clean = jobs.clean(spark, sf01)
    as_of = model.as_of_date(clean)
    terms = model.subscription_terms(clean, jobs.sessions(spark, sf01), jobs.accounts(spark, sf01),
                                     read_table(spark, sf01, "payments"), as_of)
    return model.training_examples(terms, as_of).checkpoint()


def test_model_ranks_terms_of_held_out_customers(examples):
    train, held = model.holdout_split(examples)
    fitted = model.fit_churn_model(train)
    assert model.ranking_quality(fitted.transform(held), "rawPrediction") > 0.6


def test_no_single_feature_gives_the_outcome_away(examples):
    for feature in model.NUMERIC:
        assert 0.2 < model.ranking_quality(examples, feature) < 0.8, feature
    for feature in model.CATEGORICAL:
        shares = examples.groupBy(feature).agg({"label": "avg", "*": "count"}).where("`count(1)` > 200").collect()
        assert all(0.05 < r["avg(label)"] < 0.8 for r in shares), feature


def test_every_active_customer_has_one_score(spark, sf001):
    rows = jobs.churn_risk_model(spark, sf001).collect()
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert len({r.customer_id for r in rows}) == len(rows) == jobs.retention_kpi(spark, sf001).first().active_customers


def test_terms_are_shuffled_by_subscription_and_customer_only(spark, sf001):
    """A join back by row would move them, and all columns, once more for every kind of feature."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ledger = jobs.valid(spark, sf001)
        terms = model.subscription_terms(ledger, jobs.sessions(spark, sf001), jobs.accounts(spark, sf001),
                                         read_table(spark, sf001, "payments"), model.as_of_date(ledger))
        plan = terms._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(customer_id" in plan and "hashpartitioning(row_seq" not in plan
