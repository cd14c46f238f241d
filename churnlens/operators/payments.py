"""Charges against subscriptions: lost revenue, and churn caused by failed payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import safe_ratio
from churnlens.sources.ledger import with_clean

SUBSCRIPTION = ("customer_id", "subscription_id")


def involuntary_churn(clean: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month: churned subscriptions, and how many of them were lost to a failed payment.

    The last charge due by the day of a churn tells: failed makes it involuntary, paid voluntary, and
    without one it is unknown. Subscriptions with a churn are few, so only their charges are kept, and the
    last one is found by aggregation, without ordering anybody's charges."""
    churns = clean.where(F.col("status") == "churned").select(*SUBSCRIPTION, "expiry_date").distinct()
    charges = payments.select(*SUBSCRIPTION, "due_on", "payment_id", "outcome")
    last = (churns.join(charges, [*SUBSCRIPTION], "left")
            .groupBy(*SUBSCRIPTION, "expiry_date")
            .agg(F.max_by("outcome", F.when(F.col("due_on") <= F.col("expiry_date"), F.struct("due_on", "payment_id"))).alias("outcome")))
    months = last.groupBy(F.trunc("expiry_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("churned"), F.count_if(F.col("outcome") == "failed").alias("involuntary"),
        F.count_if(~F.coalesce(F.col("outcome").isin("failed", "paid"), F.lit(False))).alias("unknown"))
    return months.withColumn("involuntary_share", safe_ratio("involuntary", F.col("churned") - F.col("unknown")))


def billing_reconciliation(clean: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Charges that are missing, unpaid, paid twice, or belong to no term, per subscription and day due.

    A subscription is due when a term starts, and when one runs out before the subscription's last day. Days
    due and charges are put in one table and compared by one aggregation per subscription and day."""
    terms = clean.select(*SUBSCRIPTION, "start_date", "expiry_date").distinct()
    last = terms.groupBy(*SUBSCRIPTION).agg(F.max("expiry_date").alias("last_day"))
    starts = terms.select(*SUBSCRIPTION, F.col("start_date").alias("due_on"))
    renewals = (terms.where("expiry_date > start_date").join(last, [*SUBSCRIPTION]).where("expiry_date < last_day")
                .select(*SUBSCRIPTION, F.col("expiry_date").alias("due_on")))
    charges = payments.dropDuplicates(["payment_id"]).select(*SUBSCRIPTION, "due_on", F.lit(1).alias("charge"), (F.col("outcome") == "paid").alias("paid"))
    days = (starts.unionByName(renewals).withColumn("due", F.lit(True)).unionByName(charges, allowMissingColumns=True)
            .where(F.col("due_on") <= F.lit(as_of)).groupBy(*SUBSCRIPTION, "due_on")
            .agg(F.coalesce(F.max("due"), F.lit(False)).alias("due"), F.count("charge").alias("charges"), F.count_if("paid").alias("paid")))
    issue = (F.when(~F.col("due"), "no_term").when(F.col("charges") == 0, "not_charged").when(F.col("paid") == 0, "unpaid")
             .when(F.col("paid") > 1, "paid_twice"))
    return days.select(*SUBSCRIPTION, "due_on", issue.alias("issue"), "charges").where("issue is not null")


_CHARGES_CTE = "charges AS (SELECT DISTINCT * FROM payments)"

INVOLUNTARY_CHURN_SQL = with_clean("""
SELECT CAST(date_trunc('month', expiry_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS churned,
       CAST(count_if(outcome = 'failed') AS BIGINT) AS involuntary,
       CAST(count_if(coalesce(outcome NOT IN ('failed', 'paid'), true)) AS BIGINT) AS unknown,
       CAST(count_if(outcome = 'failed') AS DOUBLE) / nullif(count_if(outcome IN ('failed', 'paid')), 0) AS involuntary_share
FROM (SELECT c.customer_id, c.subscription_id, c.expiry_date,
             (SELECT outcome FROM charges p WHERE p.customer_id = c.customer_id AND p.subscription_id = c.subscription_id
                AND p.due_on <= c.expiry_date ORDER BY due_on DESC, payment_id DESC LIMIT 1) AS outcome
      FROM (SELECT DISTINCT customer_id, subscription_id, expiry_date FROM clean WHERE status = 'churned') AS c)
GROUP BY 1
""", _CHARGES_CTE)

BILLING_RECONCILIATION_SQL = with_clean("""
SELECT coalesce(d.customer_id, p.customer_id) AS customer_id, coalesce(d.subscription_id, p.subscription_id) AS subscription_id,
       coalesce(d.due_on, p.due_on) AS due_on,
       CASE WHEN d.due_on IS NULL THEN 'no_term' WHEN p.n IS NULL THEN 'not_charged' WHEN p.paid = 0 THEN 'unpaid' ELSE 'paid_twice' END AS issue,
       CAST(coalesce(p.n, 0) AS BIGINT) AS charges
FROM due d FULL JOIN (SELECT customer_id, subscription_id, due_on, count(*) AS n, count_if(outcome = 'paid') AS paid FROM charges GROUP BY ALL) AS p
  ON d.customer_id = p.customer_id AND d.subscription_id = p.subscription_id AND d.due_on = p.due_on
WHERE coalesce(d.due_on, p.due_on) <= DATE '2026-12-31' AND (d.due_on IS NULL OR p.n IS NULL OR p.paid <> 1)
""", _CHARGES_CTE, """due AS (
  SELECT customer_id, subscription_id, start_date AS due_on FROM clean
  UNION SELECT customer_id, subscription_id, expiry_date FROM (
    SELECT *, max(expiry_date) OVER (PARTITION BY customer_id, subscription_id) AS last_day FROM clean)
  WHERE expiry_date > start_date AND expiry_date < last_day)""")
