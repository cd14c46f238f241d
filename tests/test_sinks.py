"""CSV export round trip and stored-table reruns."""

import datetime as dt
import os
import tempfile

from churnlens.plans import jobs
from churnlens.sources.ledger import (EXPORT_COLUMNS, clean_ledger, export_csv, read_exported_csv)
from churnlens.sources.tables import output_root
from samples import RAW_SCHEMA


def test_csv_round_trip_is_exact(spark):
    loaded = dt.datetime(2026, 1, 1)
    # Made-up rows with awkward text: commas, quotes, line breaks, spaces, accents, empty text.
    raw = spark.createDataFrame([
        (1, 7, None, 'Côte d’Ivoire, "CI"', "Direct", "base", "monthly", 1, 1, 1, "active", "new",
         "1/2/2024", "2/2/2024", "1/2/2024", None, loaded),
        (2, 7, 107, "multi\nline", "Indirect", "uhd", " annual ", 2, 2, 0, "churned", "churned",
         "12/31/2024", "1/1/2024", "n/a", 5, loaded),
        (3, 8, 108, "", "Direct", "sport", "", 3, 1, 1, "active", "winback",
         "2/29/2024", "3/29/2024", None, 0, loaded),
        (4, 8, 108, None, "Direct", "sport", None, 3, 1, 1, "active", "winback",
         "2/29/2024", "3/29/2024", None, 0, loaded),
        (5, 9, 109, "back\\slash", "Direct", "sport", "cust", 4, 1, 1, "active", "new",
         "3/1/2024", "3/1/2024", "3/1/2024", 10, loaded),
    ], RAW_SCHEMA)
    clean = clean_ledger(raw).select(*EXPORT_COLUMNS)
    path = os.path.join(tempfile.mkdtemp(prefix="churnlens-csv-"), "ledger")
    export_csv(clean, path)
    export_csv(clean, path)
    back = read_exported_csv(spark, path)
    assert back.schema == clean.schema
    assert sorted(back.collect()) == sorted(clean.collect())


def test_export_job_reads_back_the_clean_ledger(spark, sf001):
    back = jobs.export_ledger_csv(spark, sf001)
    clean = jobs.clean(spark, sf001).select(*EXPORT_COLUMNS)
    assert back.schema == clean.schema

    def key(r):
        return tuple((x is None, str(x)) for x in r)
    assert sorted(back.collect(), key=key) == sorted(clean.collect(), key=key)


def test_ingest_rerun_replaces(spark, sf001):
    first = jobs.ingest_ledger(spark, sf001).count()
    second = jobs.ingest_ledger(spark, sf001).count()
    quarantined = spark.read.parquet(f"{output_root(spark, sf001)}/ledger_quarantine").count()
    assert first == second
    assert quarantined + second == spark.read.parquet(f"{sf001}/subscription_ledger.parquet") \
        .select("row_seq").distinct().count()


def test_report_writes_every_table_and_summaries_match_the_jobs(spark, sf001):
    from churnlens.plans import report
    written = {r.table: r.rows for r in report.retention_report(spark, sf001).collect()}
    assert set(written) == set(report.report_metrics()) | set(report.derived_metrics())
    root = f"{output_root(spark, sf001)}/report"

    def rows(df):
        return sorted(tuple((x is None, str(x)) for x in r) for r in df.collect())

    for name in ["latency_summary", "latency_by_product", "latency_by_offer", "latency_buckets",
                 "gap_cohort_summary", "gap_cohort_usage_per_user", "gap_cohort_engagement",
                 "heatmap_tiles", "retention_kpi", "cohort_retention"]:
        stored = spark.read.parquet(f"{root}/{name}")
        assert stored.count() == written[name]
        assert rows(stored) == rows(getattr(jobs, name)(spark, sf001)), name


def test_report_writes_finish_before_an_error_is_raised(spark):
    import pytest
    from churnlens.plans.report import _write_all
    root = tempfile.mkdtemp(prefix="churnlens-report-")
    inputs = {"n": spark.range(5)}

    def broken(t):
        raise ValueError("metric failed")
    metrics = {"a": lambda t: t["n"], "bad": broken, "b": lambda t: t["n"].selectExpr("id * 2 AS id")}
    with pytest.raises(ValueError, match="metric failed"):
        _write_all(metrics, inputs, root, parallelism=2)
    assert spark.read.parquet(f"{root}/report/a").count() == 5
    assert spark.read.parquet(f"{root}/report/b").count() == 5
