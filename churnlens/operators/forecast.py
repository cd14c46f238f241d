"""Recurring revenue of the coming months: what is contracted, and what to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import month_index, utc_date
from churnlens.operators.coverage import _in_force_months, _month_start
from churnlens.sources.tables import stored

MONTHS = 12
TRENDS = (0.0, 0.5, 1.0)  # how much of last year's change is carried on
TEST_YEARS = (1, 2)  # how long before the forecast the past ones start that test it


def known_rows(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Ledger rows loaded by ``as_of``."""
    return clean.where(utc_date("loaded_at") <= F.lit(as_of))


def monthly_counts(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """``n`` subscriptions in force per ``product`` and month ``m``, as known at ``as_of`` and, to test forecasts,
    a year and two years before (``origin``).

    One scan serves all three: subscriptions are counted by the day on which they became known."""
    rows = known_rows(clean, as_of).withColumn("known_on", utc_date("loaded_at"))
    by_day = (_in_force_months(rows, ["product", "known_on"])
              .groupBy("customer_id", "subscription_id", "product", "m").agg(F.min("known_on").alias("known_on"))
              .groupBy("product", "m", "known_on").agg(F.count(F.lit(1)).alias("n")))
    origins = F.array(*[F.add_months(F.lit(as_of), -12 * years) for years in (0, *TEST_YEARS)])
    return (by_day.select("product", "m", "known_on", "n", F.explode(origins).alias("origin")).where("known_on <= origin")
            .groupBy("product", "origin", "m").agg(F.sum("n").alias("n")))


def expected_counts(counts: DataFrame) -> DataFrame:
    """Subscriptions to expect in the twelve months after each ``origin``, for each of ``TRENDS``.

    The level of the last three months goes on, moved by a share of its change within a year."""
    ahead = F.col("m") - month_index("origin")

    def level(first: int, last: int):
        return F.sum(F.when(ahead.between(first, last), F.col("n")).otherwise(0)) / (last - first + 1)

    levels = counts.groupBy("product", "origin").agg(level(-2, 0).alias("recent"), level(-14, -12).alias("year_before"))
    steps = (levels.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(MONTHS))))
             .withColumn("trend", F.explode(F.array(*map(F.lit, TRENDS)))))
    change = F.col("trend") * (F.col("recent") - F.col("year_before")) / 12
    return steps.select("product", "origin", "trend", (month_index("origin") + F.col("ahead")).alias("m"),
                        F.greatest(F.lit(0.0), F.col("recent") + change * (F.col("ahead") + 1)).alias("expected"))


def forecast_test(counts: DataFrame, as_of: dt.date) -> DataFrame:
    """How past forecasts, made from what was known then, turned out: per product, origin and trend, the
    year's ``expected`` and ``actual`` subscription months."""
    actual = counts.where(F.col("origin") == F.lit(as_of)).select("product", "m", "n")
    past = expected_counts(counts).where(F.col("origin") < F.lit(as_of))
    return (past.join(actual, ["product", "m"], "left").groupBy("product", "origin", "trend")
            .agg(F.sum("expected").alias("expected"), F.coalesce(F.sum("n"), F.lit(0)).alias("actual")))


def mrr_forecast(clean: DataFrame, catalog: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Recurring revenue per product and month for the twelve months after ``as_of``: ``contracted_mrr`` of terms
    known by then, and ``expected_mrr`` with renewals and customers still to come. Also returns the test
    (see ``forecast_test``) by which the trend was chosen.

    Rows loaded after ``as_of`` change nothing. After one pass over the ledger only counts per product and
    month are left."""
    counts = stored(monthly_counts(clean, as_of))
    test = stored(forecast_test(counts, as_of))
    best = test.groupBy("trend").agg(F.sum(F.abs(F.col("expected") - F.col("actual"))).alias("error")).orderBy("error", "trend").first()
    now = F.col("origin") == F.lit(as_of)
    expected = expected_counts(counts).where(now & (F.col("trend") == F.lit(best["trend"] if best else 0.0))).select("product", "m", "expected")
    contracted = counts.where(now).select("product", "m", "n")
    months = (known_rows(clean, as_of).select("product").distinct().join(catalog.select("product", "monthly_price"), "product")
              .withColumn("m", F.explode(F.sequence(month_index(F.lit(as_of)) + 1, month_index(F.lit(as_of)) + MONTHS))))
    n = F.coalesce("n", F.lit(0))
    found = months.join(contracted, ["product", "m"], "left").join(expected, ["product", "m"], "left")
    return found.select(_month_start(F.col("m")).alias("month"), "product", (n * F.col("monthly_price")).alias("contracted_mrr"),
                        (F.greatest(n, F.coalesce("expected", F.lit(0.0))) * F.col("monthly_price")).alias("expected_mrr")), test
