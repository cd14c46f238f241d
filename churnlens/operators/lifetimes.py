"""Expected lifetimes of customers from how they moved between products and offers."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import month_index
from churnlens.sources.ledger import with_clean

STATE = ("product", "offer_period")


def monthly_moves(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """From which state (product and offer period) to which customers went from one month's first day to
    the next, and how often; the next state is null for those who were away.

    A customer's state on a day is that of the active term in force that began last. States are found per
    customer and month, and each is set against the next month's in one aggregation, so a large account
    is split by month."""
    first = month_index("start_date") + F.when(F.dayofmonth("start_date") == 1, 0).otherwise(1)
    until = F.least(month_index(F.date_sub("expiry_date", 1)), month_index(F.lit(as_of)))
    terms = (clean.where((F.col("status") == "active") & (F.col("expiry_date") > F.col("start_date")))
             .select("customer_id", F.struct("start_date", "row_seq").alias("rank"), F.struct(*STATE).alias("state"),
                     first.alias("first"), until.alias("until")).where("first <= until"))
    states = (terms.select("customer_id", "rank", "state", F.explode(F.sequence("first", "until")).alias("month"))
              .groupBy("customer_id", "month").agg(F.max_by("state", "rank").alias("state")))
    none = F.lit(None).cast(states.schema["state"].dataType)
    both = states.select("customer_id", F.explode(F.array(
        F.struct("month", F.col("state").alias("from"), none.alias("to")),
        F.struct((F.col("month") - 1).alias("month"), none.alias("from"), F.col("state").alias("to")))).alias("_e")).select("customer_id", "_e.*")
    return (both.where(F.col("month") < month_index(F.lit(as_of)))
            .groupBy("customer_id", "month").agg(F.max("from").alias("from"), F.max("to").alias("to"))
            .where("from is not null").groupBy("from", "to").agg(F.count(F.lit(1)).alias("moves")))


def expected_steps(moves: np.ndarray, away: np.ndarray) -> np.ndarray:
    """Mean number of steps until away from each state, for counts of moves between states and to away;
    NaN where getting away isn't certain."""
    n = len(moves)
    reach = np.eye(n, dtype=bool) | (moves > 0)
    for _ in range(n.bit_length()):
        reach = reach @ reach
    certain = ~(reach & ~(reach @ (away > 0))[None, :]).any(axis=1)
    steps = np.full(n, np.nan)
    if certain.any():
        chance = (moves / (moves.sum(axis=1) + away)[:, None])[np.ix_(certain, certain)]
        steps[certain] = np.linalg.solve(np.eye(len(chance)) - chance, np.ones(len(chance)))
    return steps


def lifetime_by_state(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected months until a customer leaves, from each product and offer period they can be on,
    allowing for moves between them; null where leaving isn't certain.

    All counting runs on the cluster. What is left is one number per pair of states, so their equations
    are solved at once; there are as many states as products times offer periods, however many customers."""
    counts = monthly_moves(clean, as_of).collect()
    states = sorted({tuple(r["from"]) for r in counts}, key=lambda s: tuple((v is not None, v) for v in s))
    # A state that is only seen on the last day has no moves of its own and leads nowhere.
    ends = sorted({tuple(r["to"]) for r in counts if r["to"]} - set(states), key=str)
    place = {state: i for i, state in enumerate(states + ends)}
    moves, away = np.zeros((len(place), len(place))), np.zeros(len(place))
    for r in counts:
        if r["to"]:
            moves[place[tuple(r["from"])], place[tuple(r["to"])]] += r["moves"]
        else:
            away[place[tuple(r["from"])]] += r["moves"]
    with np.errstate(invalid="ignore"):
        steps = expected_steps(moves, away)
    rows = [(*state, int(moves[i].sum() + away[i]), None if np.isnan(steps[i]) else float(steps[i])) for i, state in enumerate(states)]
    return clean.sparkSession.createDataFrame(rows, "product string, offer_period string, customer_months bigint, expected_months double")


MONTHLY_MOVES_SQL = with_clean("""
SELECT a.product, a.offer_period, b.product AS next_product, b.offer_period AS next_offer_period, count(*) AS moves
FROM states a LEFT JOIN states b ON b.customer_id = a.customer_id AND b.day = a.day + INTERVAL 1 MONTH
WHERE a.day + INTERVAL 1 MONTH <= DATE '2026-12-31' GROUP BY ALL
""", """states AS (
  SELECT customer_id, day, arg_max(product, (start_date, row_seq)) AS product, arg_max(offer_period, (start_date, row_seq)) AS offer_period
  FROM clean JOIN (SELECT unnest(generate_series(DATE '2010-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS day)
    ON start_date <= day AND day < expiry_date
  WHERE status = 'active' GROUP BY customer_id, day)""")
