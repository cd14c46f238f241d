"""A small made-up ledger whose results can be worked out by hand.

Customer 10 renews on time; 20 leaves and is back after 20 days; 30 holds terms that overlap and one
inside another; 40 leaves for good; 50 is back after 180 days, and its versions were loaded out
of order. Usage is 100 * row_seq.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = ("row_seq long, customer_id long, external_id long, country string, channel string, "
              "product string, offer_period string, subscription_id long, version int, "
              "is_latest int, status string, sub_type string, start_date string, "
              "expiry_date string, event_date string, usage_minutes long, loaded_at timestamp")

# row_seq, customer, country, product, offer, subscription, version, latest, status, type, start, expiry
SAMPLE = [
    (1, 10, "Norway", "base", "annual", 1, 1, 0, "active", "new", "2024-01-01", "2025-01-01"),
    (2, 10, "Norway", "base", "annual", 1, 2, 1, "active", "renewal", "2025-01-01", "2026-01-01"),
    (3, 20, "Peru", "sport", "monthly", 2, 1, 1, "churned", "churned", "2024-03-01", "2024-04-01"),
    (4, 20, "Peru", "sport", "monthly", 3, 1, 1, "active", "winback", "2024-04-21", "2024-05-21"),
    (5, 30, "Peru", "uhd", "monthly", 4, 1, 1, "active", "new", "2024-06-01", "2024-07-01"),
    (6, 30, "Chile", "base", "annual", 5, 1, 1, "active", "new", "2024-06-11", "2025-06-11"),
    (7, 30, "Chile", "uhd", "monthly", 6, 1, 1, "churned", "churned", "2024-06-15", "2024-06-25"),
    (8, 40, "Chile", "base", "cust", 7, 1, 1, "churned", "churned", "2024-02-01", "2024-02-11"),
    (9, 50, "Norway", "uhd", "monthly", 9, 1, 1, "active", "winback", "2024-08-08", "2024-09-08"),
    (10, 50, "Norway", "base", "monthly", 8, 2, 1, "churned", "churned", "2024-01-10", "2024-02-10"),
    (11, 50, "Norway", "base", "monthly", 8, 1, 0, "active", "new", "2024-01-10", "2024-02-10"),
]


def mdy(iso: str) -> str:
    d = dt.date.fromisoformat(iso)
    return f"{d.month}/{d.day}/{d.year}"


def raw_ledger(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows in the raw ledger's shape: text dates, 0/1 latest flag."""
    loaded = dt.datetime(2026, 1, 1)
    out = []
    for (seq, cust, country, product, offer, sub, ver, latest, status, kind, start, expiry) in rows:
        event = expiry if status == "churned" else start
        out.append((seq, cust, cust + 1000, country, "Direct", product, offer, sub, ver, latest, status,
                    kind, mdy(start), mdy(expiry), mdy(event), 100 * seq, loaded))
    return spark.createDataFrame(out, RAW_SCHEMA)


def sample(spark: SparkSession) -> DataFrame:
    return raw_ledger(spark, SAMPLE)


def ranges_ledger(spark: SparkSession, ranges: list[tuple[int, int]], customer: int = 1,
                  status: str = "active", kind: str = "renewal") -> DataFrame:
    """A one-customer ledger whose rows are the given [start, expiry) day
    offsets from 2024-01-01."""
    base = dt.date(2024, 1, 1)
    rows = []
    for i, (s, e) in enumerate(ranges, start=1):
        rows.append((i, customer, "USA", "base", "monthly", 100 + i, 1, 1, status, kind,
                     (base + dt.timedelta(days=s)).isoformat(), (base + dt.timedelta(days=e)).isoformat()))
    return raw_ledger(spark, rows)
