"""Hand-worked edge cases: range unions, matching ties, band edges, parsing."""

import datetime as dt

import pytest

from churnlens.functions import parse_mdy
from churnlens.operators import coverage, winback
from churnlens.sources.ledger import clean_ledger, normalize_dates, quarantine
from samples import RAW_SCHEMA, mdy, ranges_ledger, raw_ledger


def days(spark, ranges, inclusive=False):
    clean = clean_ledger(ranges_ledger(spark, ranges))
    return coverage.covered_days(clean, inclusive=inclusive).first().total_days_in_system


@pytest.mark.parametrize("ranges,expected", [
    ([(0, 30)], 30),
    ([(0, 10), (10, 20)], 20),
    ([(0, 100), (10, 20), (30, 40)], 100),
    ([(0, 10), (0, 10), (15, 20)], 15),
    ([(5, 5), (20, 10)], 0),
])
def test_covered_days_unions(spark, ranges, expected):
    assert days(spark, ranges) == expected


def test_covered_days_inclusive_counts_both_ends(spark):
    assert days(spark, [(0, 10), (10, 20)], inclusive=True) == 21
    assert days(spark, [(5, 5)], inclusive=True) == 1
    assert days(spark, [(20, 10)], inclusive=True) == 0


def test_coverage_spells_merge_touching_and_nested(spark):
    clean = clean_ledger(ranges_ledger(spark, [(0, 10), (10, 20), (30, 40), (32, 35), (50, 50)]))
    got = sorted((r.days, r.terms) for r in coverage.coverage_spells(clean).collect())
    assert got == [(10, 2), (20, 2)]


def _events(spark, churns, rejoins):
    """One customer with churned rows expiring on ``churns`` and winback rows
    starting on ``rejoins`` (day offsets)."""
    base = dt.date(2024, 1, 1)
    rows, seq = [], 0
    for c in churns:
        seq += 1
        e = base + dt.timedelta(days=c)
        rows.append((seq, 1, "USA", "base", "monthly", seq, 1, 1, "churned", "churned",
                     (e - dt.timedelta(days=30)).isoformat(), e.isoformat()))
    for r in rejoins:
        seq += 1
        s = base + dt.timedelta(days=r)
        rows.append((seq, 1, "USA", "base", "monthly", seq, 1, 1, "active", "winback",
                     s.isoformat(), (s + dt.timedelta(days=30)).isoformat()))
    return clean_ledger(raw_ledger(spark, rows))


def test_matching_strict_and_same_day(spark):
    clean = _events(spark, [10], [10, 15, 20])
    assert [r.days_to_winback for r in winback.winback_latency(clean).collect()] == [5]
    assert [r.days_to_winback for r in winback.winback_latency(clean, same_day=True).collect()] == [0]


def test_matching_keeps_all_ties(spark):
    clean = _events(spark, [10, 10], [15, 15])
    assert winback.winback_latency(clean).count() == 4


def test_one_rejoin_serves_several_churns(spark):
    clean = _events(spark, [10, 12], [15])
    assert sorted(r.days_to_winback for r in winback.winback_latency(clean).collect()) == [3, 5]


def test_latency_buckets_edges(spark):
    m = spark.createDataFrame([(1, d) for d in [1, 30, 31, 90, 91]], "customer_id long, days_to_winback int")
    got = dict((r.rejoin_type, r.n) for r in winback.latency_buckets(m).collect())
    assert got == {"short_gap": 2, "medium_gap": 2, "long_gap": 1}


def test_parse_mdy_is_strict(spark):
    df = spark.createDataFrame([("1/2/2024",), ("2/30/2025",), ("x",), ("13/1/2024",), ("7/4/24",),
                                ("2024-01-02",), ("",), (None,), ("01/02/2024",)], "s string")
    got = [r.d for r in df.select(parse_mdy("s").alias("d")).collect()]
    assert got == [dt.date(2024, 1, 2), None, None, None, None, None, None, None, dt.date(2024, 1, 2)]


def test_quarantine_reasons_in_order_and_disjoint_from_clean(spark):
    loaded = dt.datetime(2026, 1, 1)
    # Deliberately broken rows, made up for the test.
    raw = spark.createDataFrame([
        (1, 1, None, "USA", "Direct", "base", "monthly", 1, 1, 1, "active", "new", "1/2/2024", "2/2/2024", None, 1, loaded),
        (2, 1, None, "USA", "Direct", "base", "monthly", 1, 1, 1, "active", "new", "2/30/2025", "x", None, 1, loaded),
        (3, 1, None, "USA", "Direct", "base", "monthly", 1, 1, 1, "active", "new", "1/2/2024", "n/a", None, 1, loaded),
        (4, 1, None, "USA", "Direct", "Base", "monthly", 1, 1, 1, "active", "new", "1/2/2024", "2/2/2024", None, 1, loaded),
        (5, 1, None, "USA", "Direct", "base", "monthly", 1, 1, 1, "suspended", "new", "1/2/2024", "2/2/2024", None, 1, loaded),
        (6, 1, None, "USA", "Direct", "base", "monthly", 1, 1, 1, "active", None, "1/2/2024", "2/2/2024", None, 1, loaded),
        (6, 1, None, "USA", "Direct", "base", "monthly", 1, 1, 1, "active", None, "1/2/2024", "2/2/2024", None, 1, loaded),
        (7, 1, None, " USA ", "direct ", "uhd", "annual", 2, 1, 0, "churned", "churned", "12/31/2024", "1/1/2024", "x", None, loaded),
    ], RAW_SCHEMA)
    q = sorted((r.row_seq, r.reason) for r in quarantine(raw).collect())
    assert q == [(2, "bad_start_date"), (3, "bad_expiry_date"), (4, "bad_product"),
                 (5, "bad_status"), (6, "bad_sub_type")]
    clean = clean_ledger(raw).collect()
    assert sorted(r.row_seq for r in clean) == [1, 7]
    seven = [r for r in clean if r.row_seq == 7][0]
    assert (seven.country, seven.channel, seven.is_latest, seven.event_date) == ("USA", "direct", False, None)
    assert normalize_dates(raw).count() == 7


def test_mdy_helper_round_trips():
    assert mdy("2024-01-02") == "1/2/2024"


def test_version_order_changes_previous_row(spark):
    from churnlens.operators import lifecycle
    from samples import sample
    clean = clean_ledger(sample(spark))
    by_start = {r.row_seq: r.prev_product for r in lifecycle.product_changes(clean).collect()}
    by_version = {r.row_seq: r.prev_product
                  for r in lifecycle.product_changes(clean, by_version=True).collect()}
    # Rows 10 and 11 start on the same day; version 1 (row 11) comes first by version.
    assert by_start[11] == "base" and by_start[10] is None
    assert by_version[10] == "base" and by_version[11] is None
    # By version, row 9 also directly follows a churned row of its customer.
    flags = winback.flag_labelled_winbacks(clean, by_version=True).where("winback_flag")
    assert sorted(r.row_seq for r in flags.collect()) == [4, 9]


def test_load_ledger_orders_rows_that_have_no_load_positions(spark):
    from churnlens.sources.ledger import LEGACY_COLUMNS, load_ledger
    kinds = {"CustomerID": "long", "CusExtID": "long", "Subscription_ID": "long", "Subscription_version": "int",
             "Subscription_latest": "int", "Usage_minutes": "long"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in LEGACY_COLUMNS)

    def row(customer, version, start, usage, product="base"):
        return (customer, None, " US ", "Direct", product, "monthly", 5, version, 1, "active", "new", start, "3/1/2024", start, usage)
    rows = [row(1, 2, "2/1/2024", 7), row(1, 1, "2/1/2024", None), row(1, 1, "2/1/2024", 9), row(1, 1, "1/15/2024", 3),
            row(1, 1, "1/15/2024", 3), row(2, 1, "2/30/2024", 1), row(2, 1, "2/1/2024", 1), row(3, 1, "2/1/2024", 1, "radio")]
    found = load_ledger(spark.createDataFrame(rows, schema)).orderBy("customer_id", "position").collect()
    assert [(r.customer_id, r.position, r.usage_minutes) for r in found] == [(1, 1, 3), (1, 2, 9), (1, 3, None), (1, 4, 7), (2, 1, 1)]
    assert len({r.row_seq for r in found}) == 5 and [r.row_seq for r in found[:4]] == sorted(r.row_seq for r in found[:4])
    assert found == load_ledger(spark.createDataFrame(rows[::-1], schema)).orderBy("customer_id", "position").collect()


def test_latency_clean_keeps_non_negative(spark):
    m = spark.createDataFrame([(1, 0), (1, 5), (1, -2)], "customer_id long, days_to_winback int")
    assert sorted(r.days_to_winback for r in winback.latency_clean(m).collect()) == [0, 5]


def test_norm_country_composes_trims_and_lowers(spark):
    import unicodedata
    from churnlens.functions import norm_country
    # Made-up country spellings: decomposed accents, stray spaces, case, empty and NULL.
    values = ["Co\u0302te d\u2019Ivoire", "  USA ", "usa", "", "   ", None, " Ko\u0308ln",
              "\u65e5\u672c", "ESPAN\u0303A "]
    df = spark.createDataFrame([(v,) for v in values], "country string")
    got = [r.k for r in df.select(norm_country("country").alias("k")).collect()]

    def expect(v):
        if v is None:
            return None
        s = unicodedata.normalize("NFC", v.strip()).lower()
        return s or None
    assert got == [expect(v) for v in values]


def test_persons_follow_chains_of_billing_ids(spark):
    from churnlens.operators.identities import customer_identities
    ledger = spark.createDataFrame([(1, 10), (2, 10), (2, 10), (4, None), (5, None)], "customer_id long, external_id long")
    accounts = spark.createDataFrame([(2, 11), (3, 11), (6, 12)], "customer_id long, external_id long")
    found = {r.customer_id: (r.person_id, r.customer_ids) for r in customer_identities(ledger, accounts).collect()}
    assert found == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}
