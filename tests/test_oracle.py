"""Each job equals its reference SQL, run by DuckDB over the same raw tables."""

import math
import os

import duckdb
import pytest

from churnlens.operators import ( lifetimes, payments,
                                 )
from churnlens.plans import jobs
from churnlens.sources import ledger

TABLES = ["subscription_ledger", "ledger_changes", "viewing_sessions", "accounts", "payments", "product_catalog",
          "offer_terms"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def test_lifetimes_match_a_walk_through_the_moves(spark, folder):
    """The expected months of every state, summed up month by month from moves that DuckDB counts."""
    found = jobs.lifetime_by_state(spark, folder).collect()
    moves = {}
    for product, offer, *to, n in _duck(folder).execute(lifetimes.MONTHLY_MOVES_SQL).fetchall():
        moves.setdefault((product, offer), {})[tuple(to) if to[0] else None] = n
    assert {(r["product"], r["offer_period"]): r["customer_months"] for r in found} == {s: sum(m.values()) for s, m in moves.items()}
    here = {s: {s: 1.0} for s in moves}
    months = dict.fromkeys(moves, 0.0)
    for _ in range(3000):
        for start, chances in here.items():
            months[start] += sum(chances.values())
            after = {}
            for state, chance in chances.items():
                for to, n in moves.get(state, {}).items():
                    if to:
                        after[to] = after.get(to, 0) + chance * n / sum(moves[state].values())
            here[start] = after
    for r in found:
        start = (r["product"], r["offer_period"])
        if r["expected_months"] is None:
            assert sum(here[start].values()) > 1e-9 or any(to and to not in moves for m in moves.values() for to in m)
        else:
            assert r["expected_months"] == pytest.approx(months[start], rel=1e-6)


def test_product_paths_match_a_search_per_customer(spark, folder):
    histories = {}
    rows = _duck(folder).execute(ledger.with_clean("SELECT customer_id, product FROM clean ORDER BY customer_id, start_date, row_seq")).fetchall()
    for customer, product in rows:
        own = histories.setdefault(customer, [])
        if own[-1:] != [product]:
            own.append(product)

    def follows(own, path):
        rest = iter(own)
        return all(product in rest for product in path)
    want, common = {}, [(p,) for p in ("base", "uhd", "sport")]
    while common:
        counts = {path: sum(follows(own, path) for own in histories.values()) for path in common}
        counts = {path: n for path, n in counts.items() if n >= 0.05 * len(histories)}
        want |= {" > ".join(path): n for path, n in counts.items() if len(path) > 1}
        common = [(*path, p) for path in counts for p in ("base", "uhd", "sport")]
    found = jobs.product_paths(spark, folder, min_share=0.05).collect()
    assert {r["path"]: r["customers"] for r in found} == want and len(found) == len(want)
    assert all(r["share"] == pytest.approx(r["customers"] / len(histories)) for r in found)


def test_lifetime_of_a_simple_chain():
    import numpy as np
    # Left for away in half its moves; to the first in half, else away; never left.
    steps = lifetimes.expected_steps(np.array([[1, 0, 0], [1, 0, 0], [0, 0, 4]]), np.array([1, 1, 0]))
    assert steps[:2] == pytest.approx([2, 2]) and np.isnan(steps[2])
