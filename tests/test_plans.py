"""Physical plans: no Python in the hot path, no Cartesian products, and the
ledger scan reads only the columns and rows a job needs."""

import inspect

import pytest

from churnlens.plans import jobs

# Jobs that write tables or train models are checked elsewhere.
SKIP = {"ingest_ledger", "export_ledger_csv", "ingest_viewing_sessions", "apply_ledger_changes",
        "customer_summary", "churn_risk_model"}
NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == jobs.__name__ and not n.startswith("_")
               and n not in SKIP and n not in {"raw_ledger", "clean", "valid", "sessions", "accounts", "change_feed"})


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_or_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.churn_events(spark, sf001))
    assert "PushedFilters" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "usage_minutes" not in scan and "country" not in scan


def test_ordered_history_shuffles_by_customer_and_day(spark, sf001):
    import re
    # Without broadcasts, as on a large ledger, the join back is a shuffle join.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.product_changes(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    # Rows are windowed by (customer, start day), carried as (is NULL, value) pairs.
    assert re.search(r"hashpartitioning\(_h_n0#\d+, _h_v0#\d+L?, _h_n1#\d+, _h_v1#\d+, \d+\)", plan)
    # The join back to the rows reuses that partitioning: nothing is shuffled by
    # the expressions a NULL-safe join would add.
    assert not re.search(r"hashpartitioning\(coalesce\(", plan)


def test_duplicate_insensitive_jobs_skip_the_copy_shuffle(spark, sf001):
    import re
    copy_shuffle = re.compile(r"hashpartitioning\([^)]*row_seq")
    assert not copy_shuffle.search(_plan(jobs.retention_kpi(spark, sf001)))
    assert copy_shuffle.search(_plan(jobs.customer_status(spark, sf001)))


def test_event_filters_reach_the_scan_below_the_copy_shuffle(spark, sf001):
    plan = _plan(jobs.early_winback_rows(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(sub_type,winback)" in scan


def test_mrr_movements_carry_from_month_to_month(spark, sf01):
    rows = sorted(jobs.mrr_movements(spark, sf01).collect(), key=lambda r: r.month)
    assert rows
    by_month = {}
    for r in jobs.mrr_by_month(spark, sf01).collect():
        by_month[r.month] = by_month.get(r.month, 0.0) + r.mrr
    prev = 0.0
    for r in rows:
        expected = prev + r.new_mrr + r.expansion_mrr - r.contraction_mrr - r.churned_mrr
        assert abs(r.mrr - expected) < 1e-6 * max(1.0, r.mrr)
        assert abs(r.mrr - by_month.get(r.month, 0.0)) < 1e-6 * max(1.0, r.mrr)
        assert min(r.new_mrr, r.expansion_mrr, r.contraction_mrr, r.churned_mrr) >= 0
        prev = r.mrr
    assert rows[-1].mrr == 0 and rows[-1].paying_customers == 0


@pytest.mark.parametrize("name", ["mrr_by_month", "monthly_churn_rate", "mrr_movements"])
def test_months_in_force_are_listed_after_the_last_shuffle_by_customer(spark, sf001, name):
    """Else a term is stored once for each of its months."""
    above = _plan(getattr(jobs, name)(spark, sf001)).partition("explode(sequence(")
    assert above[1] and "hashpartitioning(customer_id" not in above[0]


def test_cube_levels_are_listed_after_the_last_step_by_customer(spark, sf001):
    """Else each of a customer's combinations is held, and spilled, once for each of the 16 levels."""
    above = _plan(jobs.retention_cube(spark, sf001)).partition("explode([0,1,2,")
    assert above[1] and "keys=[customer_id" not in above[0]
