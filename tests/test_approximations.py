"""Approximate results stay within their bounds in every row, and counted matches
give the same summaries as single ones."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators import winback
from churnlens.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_daily_viewers_are_within_five_percent_everywhere(spark, folder):
    exact = jobs.sessions(spark, folder).groupBy("session_date", "product").agg(F.count_distinct("customer_id").alias("n"))
    keys = [F.col(f"a.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ("session_date", "product")]
    joined = jobs.approx_daily_viewers(spark, folder).alias("a").join(exact.alias("e"), keys, "full")
    assert joined.where("viewers IS NULL OR n IS NULL OR abs(viewers - n) > 0.05 * n").count() == 0


def test_latency_percentiles_have_their_rank(spark, folder):
    days = {}
    for r in winback.product_winback_latency(jobs.clean(spark, folder)).select("product", "days_to_winback").collect():
        days.setdefault(r[0], []).append(r[1])
    found = {r["product"]: r for r in jobs.approx_latency_quantiles(spark, folder).collect()}
    assert {p: r["matches"] for p, r in found.items()} == {p: len(d) for p, d in days.items()}
    for product, own in days.items():
        for share, name in [(0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")]:
            value = found[product][name]
            assert sum(d < value for d in own) < share * len(own) <= sum(d <= value for d in own) + 1e-9


def test_latency_summaries_never_pair_rows(spark, folder):
    plan = jobs.latency_summary(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "churn_row_seq" not in plan and "rejoin_row_seq" not in plan
