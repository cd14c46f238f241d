"""Streaming jobs: deliveries in several files, a restart between deliveries
and a replayed delivery give the same rows as the batch jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from churnlens.plans import jobs

STREAMED = {"subscription_ledger": "loaded_at", "ledger_changes": "received_at",
            "viewing_sessions": "started_at"}
STATIC = ["accounts", "product_catalog", "offer_terms"]


def _split_folder(spark, sf001, streamed):
    """A table folder whose ``streamed`` tables arrive as folders of files:
    the first half (by arrival time) now, the rest later, then one replay.
    The other tables are complete from the start."""
    root = tempfile.mkdtemp(prefix="churnlens-stream-")
    halves = {}
    for name in [*STREAMED, *STATIC]:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name not in streamed:
            df.write.parquet(f"{root}/{name}.parquet")
            continue
        ts = STREAMED[name]
        cut = df.agg(F.percentile_approx(ts, 0.5)).first()[0]
        halves[name] = (df.where(F.col(ts) <= cut), df.where((F.col(ts) > cut) | F.col(ts).isNull()))
        halves[name][0].repartition(3).write.parquet(f"{root}/{name}.parquet")

    def deliver_rest():
        for name, (first, rest) in halves.items():
            rest.repartition(2).write.mode("append").parquet(f"{root}/{name}.parquet")

    def replay():
        for name, (first, _) in halves.items():
            first.limit(50).write.mode("append").parquet(f"{root}/{name}.parquet")

    return root, deliver_rest, replay


@pytest.fixture(scope="module")
def deliveries(spark, sf001):
    return _split_folder(spark, sf001, ["subscription_ledger", "viewing_sessions"])


@pytest.fixture(scope="module")
def change_deliveries(spark, sf001):
    return _split_folder(spark, sf001, ["ledger_changes"])


def _sorted(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_stream_homes_are_separate_per_dataset(spark, sf001, deliveries):
    from churnlens.sources.tables import output_root
    assert output_root(spark, sf001) != output_root(spark, deliveries[0])
    assert os.path.basename(output_root(spark, sf001)).startswith("sf0.001-")
