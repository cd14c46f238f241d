"""Property tests: the two-level history and as-of matching equal their plain
single-window forms on random ledgers with a dominant key, and results do not
depend on partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlens.operators import coverage, winback
from churnlens.operators.history import HistorySpec, history, match_next
from churnlens.sources.ledger import clean_ledger
from samples import raw_ledger

BASE = dt.date(2024, 1, 1)

row = st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 40), st.integers(1, 3),
                st.integers(-5, 60), st.sampled_from(["a", "b", None]))


def frame(spark, rows):
    data = [(i, c, BASE + dt.timedelta(days=d), v, BASE + dt.timedelta(days=d + e), p)
            for i, (c, d, v, e, p) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, c long, sd date, v int, ed date, p string")


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=60))
def test_history_equals_single_window(spark, rows):
    df = frame(spark, rows)
    spec = HistorySpec(previous=["p", "ed"], max_before={"mb": "ed"}, max_through={"mt": "ed"},
                       position="pos")
    got = history(df, ["c"], ["sd", "v", "seq"], spec)
    w = Window.partitionBy("c").orderBy("sd", "v", "seq")
    exp = (df.withColumn("prev_p", F.lag("p").over(w)).withColumn("prev_ed", F.lag("ed").over(w))
           .withColumn("mb", F.max("ed").over(w.rowsBetween(Window.unboundedPreceding, -1)))
           .withColumn("mt", F.max("ed").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("pos", F.row_number().over(w)))
    cols = ["seq", "prev_p", "prev_ed", "mb", "mt", "pos"]
    assert sorted(got.select(cols).collect()) == sorted(exp.select(cols).collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=60), st.booleans())
def test_match_next_equals_brute_force(spark, rows, same_day):
    df = frame(spark, rows)
    left = df.where(F.col("p") == "a").select("seq", "c", F.col("sd").alias("ld"))
    right = df.where(F.col("p") == "b").select(F.col("seq").alias("rseq"), "c", F.col("sd").alias("rd"))
    got = match_next(left, right, ["c"], "ld", "rd", same_day=same_day)
    pairs = left.join(right, "c").where(F.col("rd") >= F.col("ld") if same_day else F.col("rd") > F.col("ld"))
    best = pairs.withColumn("m", F.min("rd").over(Window.partitionBy("seq"))).where("rd = m")
    cols = ["seq", "rseq"]
    assert sorted(got.select(cols).collect()) == sorted(best.select(cols).collect())


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 1, 2]), st.integers(0, 50), st.integers(-5, 40)),
                min_size=1, max_size=40))
def test_covered_days_equals_day_set(spark, terms):
    rows = [(i + 1, c, "USA", "base", "monthly", i, 1, 1, "active", "renewal",
             (BASE + dt.timedelta(days=s)).isoformat(), (BASE + dt.timedelta(days=s + e)).isoformat())
            for i, (c, s, e) in enumerate(terms)]
    clean = clean_ledger(raw_ledger(spark, rows))
    got = {r.customer_id: r.total_days_in_system for r in coverage.covered_days(clean).collect()}
    expected = {}
    for c, s, e in terms:
        expected.setdefault(c, set()).update(range(s, s + e))
    assert got == {c: len(v) for c, v in expected.items()}
    spells = coverage.coverage_spells(clean).groupBy("customer_id").agg(F.sum("days").alias("d"))
    assert {r.customer_id: r.d for r in spells.collect()} == {c: len(v) for c, v in expected.items() if v}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from churnlens.plans import jobs
    clean = jobs.clean(spark, sf001)
    one = clean.repartition(1)
    many = clean.repartition(13, "row_seq")
    for op in (winback.winback_latency, coverage.covered_days, winback.flag_inferred_winbacks):
        assert sorted(op(one).collect()) == sorted(op(many).collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 30), st.integers(-3, 20),
                          st.sampled_from(["base", "uhd", "sport"]), st.integers(1, 2)),
                min_size=1, max_size=40))
def test_product_breadth_overlapping_equals_day_by_day_count(spark, rows):
    # Made-up terms with empty, inverted, touching and repeated ranges; n > 1 repeats a row.
    data = [(c, p, BASE + dt.timedelta(days=d), BASE + dt.timedelta(days=d + e))
            for c, d, e, p, n in rows for _ in range(n)]
    df = spark.createDataFrame(data, "customer_id long, product string, start_date date, expiry_date date")
    got = {r.concurrent_products: r.n for r in coverage.product_breadth_overlapping(df).collect()}
    peak = {}
    for c, p, s, e in data:
        peak.setdefault(c, 0)
    for c in peak:
        for day in range(-5, 60):
            d = BASE + dt.timedelta(days=day)
            held = {p for cc, p, s, e in data if cc == c and s <= d < e}
            peak[c] = max(peak[c], len(held))
    exp = {}
    for v in peak.values():
        exp[v] = exp.get(v, 0) + 1
    assert got == exp


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 1, 1, 2]), st.integers(0, 6), st.integers(-3, 20),
                          st.integers(1, 3), st.integers(1, 3), st.sampled_from(["active", "churned"])),
                min_size=1, max_size=40))
def test_customer_summary_equals_separate_passes(spark, rows):
    # Made-up terms crowded on a few start days, so ties on the start date are common.
    data = [(i, c, sub, v, s, BASE + dt.timedelta(days=d), BASE + dt.timedelta(days=d + e))
            for i, (c, d, e, sub, v, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "row_seq long, customer_id long, subscription_id long, version int, "
                                     "status string, start_date date, expiry_date date")
    got = sorted(tuple(r) for r in coverage.customer_summary(df).collect())
    wins = winback.inferred_winbacks(df.withColumn("external_id", F.lit(None).cast("long"))
                                     .withColumn("product", F.lit("base")))
    per = wins.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.avg("days_to_winback").alias("a"))
    exp = sorted(tuple(r) for r in coverage.covered_days(df).join(per, "customer_id", "left").select(
        "customer_id", "total_days_in_system", "n", "a").collect())
    assert got == exp


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 1, 2, None]), st.sampled_from([0, 1, 2, 5, None]),
                          st.sampled_from([1, 2, None]), st.integers(-5, 30)),
                min_size=1, max_size=40))
def test_history_with_null_keys_and_slices_equals_single_window(spark, rows):
    # Made-up rows whose key, start day and version can be NULL: NULL keys form
    # one group, NULL slices sort last.
    data = [(i, c, None if d is None else BASE + dt.timedelta(days=d), v, BASE + dt.timedelta(days=e))
            for i, (c, d, v, e) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, c long, sd date, v int, ed date")
    spec = HistorySpec(previous=["ed"], max_before={"mb": "ed"}, position="pos")
    got = history(df, ["c"], ["sd", "v", "seq"], spec)
    w = Window.partitionBy("c").orderBy(F.col("sd").asc_nulls_last(), F.col("v").asc_nulls_last(), "seq")
    exp = (df.withColumn("prev_ed", F.lag("ed").over(w))
           .withColumn("mb", F.max("ed").over(w.rowsBetween(Window.unboundedPreceding, -1)))
           .withColumn("pos", F.row_number().over(w)))
    cols = ["seq", "prev_ed", "mb", "pos"]
    assert sorted(got.select(cols).collect()) == sorted(exp.select(cols).collect())
