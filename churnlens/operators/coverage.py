"""Time covered by subscriptions: overlap-free days, continuous spells, products
held at once, and month-start snapshots (active customers, recurring revenue).

A term is the half-open day range ``[start_date, expiry_date)``; a range that
ends on or before its start is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import month_index, months_apart, safe_ratio
from churnlens.operators.cohorts import customer_cohort
from churnlens.operators.history import HistorySpec, history
from churnlens.operators.lifecycle import ORDERS
from churnlens.operators.winback import _INFERRED_CTE, inferred_flag
from churnlens.sources.ledger import with_clean


def _month_start(idx) -> F.Column:
    return F.make_date((idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))


def covered_days(clean: DataFrame, inclusive: bool = False) -> DataFrame:
    """Distinct days in the union of each customer's terms.

    Along the start order, a row adds the days of its range beyond the greatest
    expiry among earlier rows; summing those gives the size of the union with
    no interval list per customer. With ``inclusive`` the expiry day counts too
    (``[start, expiry]``)."""
    if inclusive:
        end = F.when(F.col("expiry_date") >= F.col("start_date"),
                     F.date_add("expiry_date", 1)).otherwise(F.col("start_date"))
    else:
        end = F.col("expiry_date")
    rows = clean.select("customer_id", "row_seq", "start_date", end.alias("_end"))
    h = history(rows, ["customer_id"], ["start_date", "row_seq"],
                HistorySpec(max_before={"_covered_to": "_end"}))
    new_days = F.greatest(F.lit(0), F.datediff("_end", F.greatest("start_date", "_covered_to")))
    return h.groupBy("customer_id").agg(F.sum(new_days).cast("long").alias("total_days_in_system"))


def spells(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Maximal continuous periods per group of ``keys``, merging overlapping and
    touching non-empty terms: keys, spell_start, spell_end (exclusive), terms.

    A row opens a spell when it starts after every earlier row has expired. The
    next opening row's "expired by" date is the current spell's end, so one
    history pass plus a window over spell openings (one row per spell) suffices."""
    rows = (clean.where(F.col("expiry_date") > F.col("start_date"))
            .select(*keys, "row_seq", "start_date", "expiry_date"))
    h = history(rows, keys, ["start_date", "row_seq"],
                HistorySpec(max_before={"_reach": "expiry_date"}, position="_pos"))
    opens = h.where(F.col("_reach").isNull() | (F.col("start_date") > F.col("_reach")))
    w = Window.partitionBy(*keys).orderBy("start_date")
    opens = opens.select(*keys, F.col("start_date").alias("spell_start"), "_pos",
                         F.lead("_reach").over(w).alias("_next_reach"),
                         F.lead("_pos").over(w).alias("_next_pos"))
    totals = rows.groupBy(*keys).agg(F.max("expiry_date").alias("_last_end"),
                                     F.count(F.lit(1)).alias("_n"))
    return (opens.join(totals, keys)
            .select(*keys, "spell_start",
                    F.coalesce("_next_reach", "_last_end").alias("spell_end"),
                    (F.coalesce(F.col("_next_pos"), F.col("_n") + 1) - F.col("_pos"))
                    .cast("long").alias("terms")))


def coverage_spells(clean: DataFrame) -> DataFrame:
    """Each customer's continuous periods of subscription with their length."""
    s = spells(clean, ["customer_id"])
    return s.select("customer_id", "spell_start", "spell_end",
                    F.datediff("spell_end", "spell_start").alias("days"), "terms")


def _held_changes(clean: DataFrame) -> DataFrame:
    """Days on which a customer begins (+1) or stops (-1) to hold a product, as ``change``.

    A sweep per (customer, product) over term starts and expiries, pre-summed per day: the product is
    held while some term is open. The window holds one row per distinct event day, whatever the
    customer's size, and repeated copies of a row change nothing."""
    terms = (clean.where(F.col("expiry_date") > F.col("start_date"))
             .select("customer_id", "product", "start_date", "expiry_date"))
    events = terms.select("customer_id", "product", F.explode(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.col("expiry_date").alias("day"), F.lit(-1).alias("delta")),
    )).alias("_e")).select("customer_id", "product", "_e.*")
    per_product = events.groupBy("customer_id", "product", "day").agg(F.sum("delta").alias("delta"))
    w_p = Window.partitionBy("customer_id", "product").orderBy("day")
    held = (F.sum("delta").over(w_p.rowsBetween(Window.unboundedPreceding, 0)) > 0).cast("int")
    return (per_product.withColumn("_held", held)
            .withColumn("change", F.col("_held") - F.coalesce(F.lag("_held").over(w_p), F.lit(0)))
            .select("customer_id", "product", "day", "change"))


def product_breadth_overlapping(clean: DataFrame) -> DataFrame:
    """Histogram of customers by the most distinct products held on one day.

    The changes of what a customer holds, summed per day and run along the days, give the number of
    products held each day. Customers without a non-empty term count with 0."""
    changes = _held_changes(clean).groupBy("customer_id", "day").agg(F.sum("change").alias("_change"))
    w_c = (Window.partitionBy("customer_id").orderBy("day")
           .rowsBetween(Window.unboundedPreceding, 0))
    daily = changes.select("customer_id", F.sum("_change").over(w_c).alias("held"))
    everyone = clean.select("customer_id", F.lit(0).cast("long").alias("held"))
    per = (daily.unionByName(everyone).groupBy("customer_id")
           .agg(F.max("held").cast("long").alias("concurrent_products")))
    return per.groupBy("concurrent_products").agg(F.count(F.lit(1)).alias("n"))


def product_overlap_days(clean: DataFrame) -> DataFrame:
    """Per pair of products: customers who held both on one day, and for how many days in all.

    A day counts once per customer and pair, however many terms cover it. Terms never meet each other:
    the days on which a customer begins or stops to hold either product are run through in order, and
    both are held between a day that leaves two and the next. A customer has at most one such row per
    day and pair."""
    changes = _held_changes(clean).where("change != 0")
    other = changes.select("customer_id", F.col("product").alias("other")).distinct()
    pairs = (changes.join(other, "customer_id").where("product != other")
             .groupBy("customer_id", F.least("product", "other").alias("product_a"), F.greatest("product", "other").alias("product_b"), "day")
             .agg(F.sum("change").alias("change")))
    days = Window.partitionBy("customer_id", "product_a", "product_b").orderBy("day")
    both = F.sum("change").over(days.rowsBetween(Window.unboundedPreceding, 0)) == 2
    held = pairs.select("customer_id", "product_a", "product_b", both.alias("both"), F.datediff(F.lead("day").over(days), "day").alias("days"))
    return (held.where("both").groupBy("customer_id", "product_a", "product_b").agg(F.sum("days").alias("days"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers"), F.sum("days").alias("overlap_days")))


def _in_force_spans(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Months on whose first day an active row is in force (``start_date <= day < expiry_date``), as spans
    ``m_from`` to ``m_to`` of month indexes per group of ``keys``, which don't overlap.

    Along the order of their first months, a span keeps the months beyond the last one that earlier spans
    reach. So no month is listed twice, and none has to be stored to find that out."""
    m_from = F.when(F.dayofmonth("start_date") == 1, month_index("start_date")).otherwise(
        month_index("start_date") + 1)
    m_to = month_index(F.date_sub("expiry_date", 1))
    spans = (clean.where((F.col("status") == "active") & (F.col("expiry_date") > F.col("start_date")))
             .select(*keys, m_from.alias("m_from"), m_to.alias("m_to")).where(F.col("m_from") <= F.col("m_to"))
             .groupBy(*keys, "m_from").agg(F.max("m_to").alias("m_to")))
    before = Window.partitionBy(*keys).orderBy("m_from").rowsBetween(Window.unboundedPreceding, -1)
    return (spans.withColumn("_reach", F.max("m_to").over(before))
            .select(*keys, F.greatest("m_from", F.col("_reach") + 1).alias("m_from"), "m_to")
            .where(F.col("m_from") <= F.col("m_to")))


def _in_force_months(clean: DataFrame, extra: list[str]) -> DataFrame:
    """Distinct (customer, subscription, extra..., month index) for active rows in
    force on the month's first day (``start_date <= day < expiry_date``)."""
    keys = ["customer_id", "subscription_id", *extra]
    return _in_force_spans(clean, keys).select(*keys, F.explode(F.sequence("m_from", "m_to")).alias("m"))


def monthly_active_customers(clean: DataFrame) -> DataFrame:
    """Active customers and subscriptions on the first day of each month."""
    months = _in_force_months(clean, [])
    per_customer = months.groupBy("m", "customer_id").agg(F.count(F.lit(1)).alias("subs"))
    return per_customer.groupBy("m").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("subs").cast("long").alias("active_subscriptions")).select(
        _month_start(F.col("m")).alias("month"), "active_customers", "active_subscriptions")


def _contracted(clean: DataFrame, months_ahead: int = 0) -> Column:
    """Whether ``month``, or the one ``months_ahead``, lies after the month in which the ledger's last
    term starts. Such months show only what is contracted so far; later terms will change them."""
    return (F.add_months("month", months_ahead) > clean.agg(F.max("start_month")).scalar()).alias("contracted")


def monthly_churn_rate(clean: DataFrame) -> DataFrame:
    """Per month: customers with an active row in force on its first day, those
    still in force on the next month's first day, the rest (churned) and their
    share. A customer stays on in every month of a span but the last, and in that one if the
    next span follows at once. A month whose next one is ``contracted`` compares with terms
    still to be renewed, so it is marked too."""
    following = F.lead("m_from").over(Window.partitionBy("customer_id").orderBy("m_from"))
    months = (_in_force_spans(clean, ["customer_id"]).withColumn("_next", following)
              .select("m_to", "_next", F.explode(F.sequence("m_from", "m_to")).alias("m")))
    counts = months.groupBy("m").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if((F.col("m") < F.col("m_to")) | (F.col("_next") == F.col("m") + 1)).alias("retained_customers"))
    return counts.select(
        _month_start(F.col("m")).alias("month"), "active_customers", "retained_customers",
        (F.col("active_customers") - F.col("retained_customers")).alias("churned_customers"),
        safe_ratio(F.col("active_customers") - F.col("retained_customers"), "active_customers")
        .alias("churn_rate")).select("*", _contracted(clean, months_ahead=1))


def mrr_by_month(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Subscriptions in force on each month's first day, per product, times the
    product's list price. The catalog is a fixed-size table, which Spark's size
    estimate turns into a broadcast join on its own."""
    months = _in_force_months(clean, ["product"])
    counts = months.groupBy("m", "product").agg(F.count(F.lit(1)).alias("active_subscriptions"))
    prices = catalog.select("product", "monthly_price")
    return counts.join(prices, "product").select(
        _month_start(F.col("m")).alias("month"), "product", "active_subscriptions",
        (F.col("active_subscriptions") * F.col("monthly_price")).alias("mrr"))


def cohort_revenue(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per acquisition cohort and months since joining: customers who pay, their revenue, the
    cohort's revenue so far, and that per customer acquired. Months still to come count as
    contracted.

    Revenue is summed per customer and month before it meets the cohorts, as decimals, so that the
    order of the sums doesn't show. The running total holds one row per month of a cohort."""
    prices = catalog.select("product", "monthly_price")
    paid = (_in_force_months(clean, ["product"]).join(prices, "product").groupBy("customer_id", "m")
            .agg(F.sum(F.col("monthly_price").cast("decimal(18,6)")).alias("paid")))
    cohort = customer_cohort(clean)
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    cells = (paid.join(cohort, "customer_id")
             .groupBy("cohort_month", months_apart("cohort_month", _month_start(F.col("m"))).alias("months_since_start"))
             .agg(F.count(F.lit(1)).alias("paying_customers"), F.sum("paid").alias("revenue")))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since_start").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("revenue").over(so_far).cast("double")
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_start", "paying_customers", F.col("revenue").cast("double").alias("revenue"), total.alias("cumulative_revenue"),
        "cohort_size", (total / F.col("cohort_size")).alias("revenue_per_customer"))


def mrr_movements(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per month: recurring revenue on its first day and how it moved since the
    previous month's first day, per customer: new (from nothing), expansion
    (up), contraction (down, not to nothing) and churned (to nothing), so that
    ``mrr = previous mrr + new + expansion - contraction - churned``.

    A customer's revenue on a month's first day is the list price of each
    distinct (subscription, product) in force then. It is summed along the months in
    which it changes, as decimals, so that nothing is left of prices that were added and taken
    away again; only those months are shuffled. Products missing from the catalog are left out;
    ``contracted`` marks months after the last loaded term."""
    keys = ["customer_id", "subscription_id", "product"]
    price = F.coalesce(F.col("monthly_price").cast("decimal(28,12)"), F.lit(0).cast("decimal(28,12)"))
    changes = (_in_force_spans(clean, keys).join(catalog.select("product", "monthly_price"), "product")
               .select("customer_id", F.explode(F.array(
                   F.struct(F.col("m_from").alias("m"), price.alias("change"), F.lit(1).alias("held")),
                   F.struct((F.col("m_to") + 1).alias("m"), (-price).alias("change"), F.lit(-1).alias("held")),
               )).alias("_e")).select("customer_id", "_e.*")
               .groupBy("customer_id", "m").agg(F.sum("change").alias("change"), F.sum("held").alias("held")))
    months = Window.partitionBy("customer_id").orderBy("m")
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.select("m", "change", F.sum("change").over(so_far).alias("_level"), F.sum("held").over(so_far).alias("_held"),
                            F.lead("m").over(months).alias("_next"))
    last = F.when(F.col("_held") > 0, F.col("_next") - 1).otherwise(F.col("m"))
    pairs = (levels.select("m", "change", "_level", F.explode(F.sequence("m", last)).alias("month"))
             .select(F.col("month").alias("m"), F.col("_level").cast("double").alias("cur"),
                     F.when(F.col("month") == F.col("m"), F.col("_level") - F.col("change")).otherwise(F.col("_level")).cast("double").alias("prev")))
    cur, prev = F.col("cur"), F.col("prev")

    def part(cond, value):
        return F.sum(F.when(cond, value).otherwise(F.lit(0.0)))
    return pairs.groupBy("m").agg(
        F.sum("cur").alias("mrr"),
        part(prev == 0, cur).alias("new_mrr"),
        part((prev > 0) & (cur > prev), cur - prev).alias("expansion_mrr"),
        part((cur > 0) & (cur < prev), prev - cur).alias("contraction_mrr"),
        part(cur == 0, prev).alias("churned_mrr"),
        F.count_if(cur > 0).alias("paying_customers")).select(
        _month_start(F.col("m")).alias("month"), "mrr", "new_mrr", "expansion_mrr",
        "contraction_mrr", "churned_mrr", "paying_customers").select("*", _contracted(clean))


def monthly_movements(clean: DataFrame) -> DataFrame:
    """Per month: customers acquired, customers with a churn expiring in it, and
    customers with a winback starting in it.

    One scan emits each row's start month, churn month and winback month as
    events; after removing repeats, a customer's acquisition month is the
    earliest start event, found by a window that holds at most three rows per
    month of the customer."""
    event = F.explode(F.array(
        F.struct(F.col("start_month").alias("month"), F.lit("start").alias("kind")),
        F.when(F.col("status") == "churned",
               F.struct(F.trunc("expiry_date", "month").alias("month"), F.lit("churned").alias("kind"))),
        F.when(F.col("sub_type") == "winback",
               F.struct(F.col("start_month").alias("month"), F.lit("winback").alias("kind"))),
    ))
    events = (clean.select("customer_id", event.alias("_e")).where(F.col("_e").isNotNull())
              .select("customer_id", "_e.*").distinct())
    is_start = F.col("kind") == "start"
    first = F.min(F.when(is_start, F.col("month"))).over(Window.partitionBy("customer_id"))
    moves = events.withColumn("_first", first).where(~is_start | (F.col("month") == F.col("_first")))
    return moves.groupBy("month").agg(
        F.count_if(is_start).alias("new_customers"),
        F.count_if(F.col("kind") == "churned").alias("churned_customers"),
        F.count_if(F.col("kind") == "winback").alias("winback_customers"))


def customer_summary(clean: DataFrame) -> DataFrame:
    """Per customer: overlap-free days subscribed, and the number and mean days
    of inferred winbacks (both NULL, not 0, without any).

    Both come from one ordered pass, by start date, version and row_seq: the
    covered days need only the start order (ties on a start day may come in any
    order without changing the union), the inferred winbacks need the version
    order. One aggregation per customer then gives all three columns."""
    rows = clean.select("customer_id", "row_seq", "subscription_id", "status", "version",
                        "start_date", "expiry_date")
    h = history(rows, ["customer_id"], ORDERS["version"],
                HistorySpec(previous=["subscription_id", "status", "expiry_date"],
                            max_before={"_covered_to": "expiry_date"}))
    new_days = F.greatest(F.lit(0), F.datediff("expiry_date", F.greatest("start_date", "_covered_to")))
    won = F.coalesce(inferred_flag(), F.lit(False))
    wins = F.count_if(won)
    return h.groupBy("customer_id").agg(
        F.sum(new_days).cast("long").alias("total_days_in_system"),
        F.when(wins > 0, wins).cast("long").alias("winback_count"),
        F.avg(F.when(won, F.datediff("start_date", "prev_expiry_date"))).alias("avg_days_to_winback"))


COVERED_DAYS_SQL = with_clean("""
SELECT c.customer_id, CAST(count(DISTINCT d.day) AS BIGINT) AS total_days_in_system
FROM (SELECT DISTINCT customer_id FROM clean) AS c
LEFT JOIN (
  SELECT customer_id, unnest(generate_series(start_date, expiry_date - 1, INTERVAL 1 DAY)) AS day
  FROM clean WHERE expiry_date > start_date) AS d ON d.customer_id = c.customer_id
GROUP BY c.customer_id
""")

COVERED_DAYS_INCLUSIVE_SQL = with_clean("""
SELECT c.customer_id, CAST(count(DISTINCT d.day) AS BIGINT) AS total_days_in_system
FROM (SELECT DISTINCT customer_id FROM clean) AS c
LEFT JOIN (
  SELECT customer_id, unnest(generate_series(start_date, expiry_date, INTERVAL 1 DAY)) AS day
  FROM clean WHERE expiry_date >= start_date) AS d ON d.customer_id = c.customer_id
GROUP BY c.customer_id
""")

# Gaps-and-islands over the covered days themselves: consecutive days form one spell.
_DAYS_CTE = """days AS (
  SELECT DISTINCT customer_id, CAST(unnest(generate_series(start_date, expiry_date - 1,
                                                           INTERVAL 1 DAY)) AS DATE) AS day
  FROM clean WHERE expiry_date > start_date)"""

_ISLANDS_CTE = """islands AS (
  SELECT customer_id, day,
         day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS grp
  FROM days)"""

_SPELLS_CTE = """sp AS (
  SELECT customer_id, min(day) AS spell_start, CAST(max(day) + 1 AS DATE) AS spell_end
  FROM islands GROUP BY customer_id, grp)"""

COVERAGE_SPELLS_SQL = with_clean("""
SELECT s.customer_id, s.spell_start, s.spell_end,
       CAST(s.spell_end - s.spell_start AS INTEGER) AS days,
       CAST(count(c.row_seq) AS BIGINT) AS terms
FROM sp s JOIN clean c ON c.customer_id = s.customer_id AND c.expiry_date > c.start_date
  AND c.start_date >= s.spell_start AND c.expiry_date <= s.spell_end
GROUP BY s.customer_id, s.spell_start, s.spell_end
""", _DAYS_CTE, _ISLANDS_CTE, _SPELLS_CTE)

PRODUCT_BREADTH_OVERLAPPING_SQL = with_clean("""
SELECT concurrent_products, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT c.customer_id, CAST(coalesce(max(p.held), 0) AS BIGINT) AS concurrent_products
  FROM (SELECT DISTINCT customer_id FROM clean) AS c
  LEFT JOIN (
    SELECT customer_id, day, count(DISTINCT product) AS held FROM (
      SELECT customer_id, product,
             unnest(generate_series(start_date, expiry_date - 1, INTERVAL 1 DAY)) AS day
      FROM clean WHERE expiry_date > start_date) AS d
    GROUP BY customer_id, day) AS p ON p.customer_id = c.customer_id
  GROUP BY c.customer_id) AS per
GROUP BY concurrent_products
""")

_MONTHS_CTE = """months AS (
  SELECT DISTINCT customer_id, subscription_id, product, CAST(m AS DATE) AS month FROM (
    SELECT customer_id, subscription_id, product,
           unnest(generate_series(date_trunc('month', start_date), date_trunc('month', expiry_date),
                                  INTERVAL 1 MONTH)) AS m, start_date, expiry_date
    FROM clean WHERE status = 'active') AS x
  WHERE CAST(m AS DATE) >= start_date AND CAST(m AS DATE) < expiry_date)"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = with_clean("""
SELECT month, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT (customer_id, subscription_id)) AS BIGINT) AS active_subscriptions
FROM months GROUP BY month
""", _MONTHS_CTE)

# Each customer-month joined to the same customer's next month.
MONTHLY_CHURN_RATE_SQL = with_clean("""
SELECT a.month, CAST(count(*) AS BIGINT) AS active_customers,
       CAST(count(b.customer_id) AS BIGINT) AS retained_customers,
       CAST(count(*) - count(b.customer_id) AS BIGINT) AS churned_customers,
       CAST(count(*) - count(b.customer_id) AS DOUBLE) / count(*) AS churn_rate,
       a.month + INTERVAL 1 MONTH > (SELECT max(start_month) FROM clean) AS contracted
FROM cm a LEFT JOIN cm b
  ON b.customer_id = a.customer_id AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)
GROUP BY a.month
""", _MONTHS_CTE, "cm AS (SELECT DISTINCT customer_id, month FROM months)")

MRR_BY_MONTH_SQL = with_clean("""
SELECT m.month, m.product, m.active_subscriptions,
       m.active_subscriptions * p.monthly_price AS mrr
FROM (SELECT month, product, CAST(count(DISTINCT (customer_id, subscription_id)) AS BIGINT)
             AS active_subscriptions FROM months GROUP BY ALL) AS m
JOIN product_catalog p ON p.product = m.product
""", _MONTHS_CTE)

COHORT_REVENUE_SQL = with_clean("""
SELECT cohort_month, months_since_start, paying_customers, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER so_far AS DOUBLE) AS cumulative_revenue, cohort_size,
       CAST(sum(revenue) OVER so_far AS DOUBLE) / cohort_size AS revenue_per_customer
FROM (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since_start,
             CAST(count(DISTINCT customer_id) AS BIGINT) AS paying_customers, sum(CAST(monthly_price AS DECIMAL(18,6))) AS revenue
      FROM (SELECT DISTINCT customer_id, subscription_id, product, month FROM months)
      JOIN product_catalog USING (product) JOIN joined USING (customer_id) GROUP BY ALL)
JOIN (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM joined GROUP BY ALL) USING (cohort_month)
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY months_since_start)
""", _MONTHS_CTE, "joined AS (SELECT customer_id, min(start_month) AS cohort_month FROM clean GROUP BY customer_id)")

# Each customer-month paired with the month before by a full outer join.
MRR_MOVEMENTS_SQL = with_clean("""
SELECT month, sum(cur) AS mrr,
       sum(CASE WHEN prev = 0 THEN cur ELSE 0 END) AS new_mrr,
       sum(CASE WHEN prev > 0 AND cur > prev THEN cur - prev ELSE 0 END) AS expansion_mrr,
       sum(CASE WHEN cur > 0 AND cur < prev THEN prev - cur ELSE 0 END) AS contraction_mrr,
       sum(CASE WHEN cur = 0 THEN prev ELSE 0 END) AS churned_mrr,
       CAST(count(*) FILTER (WHERE cur > 0) AS BIGINT) AS paying_customers,
       month > (SELECT max(start_month) FROM clean) AS contracted
FROM (
  SELECT coalesce(a.month, b.next_month) AS month, coalesce(a.mrr, 0) AS cur, coalesce(b.mrr, 0) AS prev
  FROM per a FULL OUTER JOIN (SELECT *, CAST(month + INTERVAL 1 MONTH AS DATE) AS next_month FROM per) b
    ON a.customer_id = b.customer_id AND a.month = b.next_month) AS pairs
GROUP BY month
""", _MONTHS_CTE, """per AS (
  SELECT m.customer_id, m.month, sum(p.monthly_price) AS mrr
  FROM months m JOIN product_catalog p ON p.product = m.product GROUP BY ALL)""")

MONTHLY_MOVEMENTS_SQL = with_clean("""
SELECT month,
       CAST(count(DISTINCT customer_id) FILTER (WHERE kind = 'new') AS BIGINT) AS new_customers,
       CAST(count(DISTINCT customer_id) FILTER (WHERE kind = 'churned') AS BIGINT) AS churned_customers,
       CAST(count(DISTINCT customer_id) FILTER (WHERE kind = 'winback') AS BIGINT) AS winback_customers
FROM (
  SELECT min(start_month) AS month, customer_id, 'new' AS kind FROM clean GROUP BY customer_id
  UNION ALL
  SELECT CAST(date_trunc('month', expiry_date) AS DATE), customer_id, 'churned' FROM clean
  WHERE status = 'churned'
  UNION ALL
  SELECT start_month, customer_id, 'winback' FROM clean WHERE sub_type = 'winback') AS m
GROUP BY month
""")

CUSTOMER_SUMMARY_SQL = with_clean("""
SELECT c.customer_id, c.total_days_in_system, w.winback_count, w.avg_days_to_winback
FROM (SELECT c.customer_id, CAST(count(DISTINCT d.day) AS BIGINT) AS total_days_in_system
      FROM (SELECT DISTINCT customer_id FROM clean) AS c
      LEFT JOIN (SELECT customer_id,
                        unnest(generate_series(start_date, expiry_date - 1, INTERVAL 1 DAY)) AS day
                 FROM clean WHERE expiry_date > start_date) AS d ON d.customer_id = c.customer_id
      GROUP BY c.customer_id) AS c
LEFT JOIN (SELECT customer_id, CAST(count(*) AS BIGINT) AS winback_count,
                  avg(days_to_winback) AS avg_days_to_winback
           FROM inferred WHERE winback_flag GROUP BY customer_id) AS w ON w.customer_id = c.customer_id
""", _INFERRED_CTE)

PRODUCT_OVERLAP_DAYS_SQL = with_clean("""
SELECT a.product AS product_a, b.product AS product_b, CAST(count(DISTINCT a.customer_id) AS BIGINT) AS customers,
       CAST(count(*) AS BIGINT) AS overlap_days
FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.day = b.day AND a.product < b.product
GROUP BY ALL
""", """held AS (
  SELECT DISTINCT customer_id, product, unnest(generate_series(start_date, expiry_date - 1, INTERVAL 1 DAY)) AS day
  FROM clean WHERE expiry_date > start_date)""")
