"""Churn-to-rejoin matching, latency statistics, and winbacks found from
consecutive rows.

A churn event is a row with status ``churned``, dated at its expiry; a rejoin
event is a row with sub_type ``winback``, dated at its start. The ledger has
four distinct dated notions of a winback, kept apart here:

* ``winback_latency``: a churn matched to the customer's earliest later rejoin.
* ``flag_labelled_winbacks``: a winback row right after a churned row.
* ``flag_inferred_winbacks``: any new subscription id right after a churned row.
* absence-band winbacks, in ``churnlens.operators.gaps``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import bands
from churnlens.operators.history import HistorySpec, history, match_next
from churnlens.operators.lifecycle import ORDERS
from churnlens.sources.ledger import with_clean


def churn_events(clean: DataFrame) -> DataFrame:
    """Every churned-status row, latest or not, dated at its expiry."""
    return clean.where(F.col("status") == "churned").select(
        "row_seq", "customer_id", F.col("subscription_id").alias("churn_subscription_id"),
        "product", F.col("expiry_date").alias("churn_date"))


def winback_curve(clean: DataFrame, as_of: str = "2026-12-31") -> DataFrame:
    """Per product and number of days, the share of churned customers who are back on the product
    within them, allowing for those who may still return (the Kaplan-Meier estimate).

    A customer who is still away on ``as_of`` counts as at risk for the days until then. The
    search for the next rejoin runs on distinct days per customer and product, the running
    product and sum on distinct days per product, so no task holds a large account's rows."""
    churned = F.when(F.col("status") == "churned", F.struct(F.col("expiry_date").alias("on"), F.lit(True).alias("churn")))
    back = F.when(F.col("sub_type") == "winback", F.struct(F.col("start_date").alias("on"), F.lit(False).alias("churn")))
    days = (clean.select("customer_id", "product", F.explode(F.array_compact(F.array(churned, back))).alias("event"))
            .select("customer_id", "product", "event.*").where(F.col("on") <= F.lit(as_of).cast("date"))
            .groupBy("customer_id", "product", "on").agg(F.max("churn").alias("churn"), F.max(~F.col("churn")).alias("back")))
    later = (Window.partitionBy("customer_id", "product").orderBy(F.desc("on"))
             .rowsBetween(Window.unboundedPreceding, -1))
    waits = days.withColumn("next", F.min(F.when(F.col("back"), F.col("on"))).over(later)).where("churn")
    end = F.coalesce("next", F.lit(as_of).cast("date"))
    per_day = waits.groupBy("product", F.datediff(end, "on").alias("day")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count("next").alias("returned"))
    still = Window.partitionBy("product").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("product").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (per_day.withColumn("at_risk", F.sum("leaving").over(still)).where("returned > 0")
            .select("product", "day", "at_risk", "returned",
                    (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)).alias("share_returned")))


WINBACK_CURVE_SQL = with_clean("""
SELECT product, day, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY product ORDER BY day) AS share_returned
FROM (SELECT r.product, r.day, CAST(count(*) AS BIGINT) AS at_risk,
             CAST(count(*) FILTER (WHERE w.day = r.day AND w.came_back) AS BIGINT) AS returned
      FROM (SELECT DISTINCT product, day FROM waits WHERE came_back) r
      JOIN waits w ON w.product = r.product AND w.day >= r.day GROUP BY ALL) AS counted
""", """churns AS (
  SELECT DISTINCT customer_id, product, expiry_date AS churn_date FROM clean
  WHERE status = 'churned' AND expiry_date <= DATE '2026-12-31')""", """waits AS (
  SELECT c.product, min(r.start_date) IS NOT NULL AS came_back,
         CAST(coalesce(min(r.start_date), DATE '2026-12-31') - c.churn_date AS INTEGER) AS day
  FROM churns c LEFT JOIN clean r ON r.customer_id = c.customer_id AND r.product = c.product
    AND r.sub_type = 'winback' AND r.start_date > c.churn_date AND r.start_date <= DATE '2026-12-31'
  GROUP BY c.customer_id, c.product, c.churn_date)""")


def latency_by_offer_rejoin(clean: DataFrame) -> DataFrame:
    """Mean latency per offer period of the rejoining row, with distinct customers: which offers bring
    customers back soonest."""
    matches = latency_counts(clean.withColumn("product", F.col("offer_period")))
    return latency_by_product_rejoin(matches).withColumnRenamed("product", "offer_period")


def rejoin_events(clean: DataFrame) -> DataFrame:
    """Every winback-type row, whatever its status, dated at its start."""
    return clean.where(F.col("sub_type") == "winback").select(
        "row_seq", "customer_id", F.col("subscription_id").alias("rejoin_subscription_id"),
        "product", F.col("start_date").alias("rejoin_date"))


def winback_latency(clean: DataFrame, same_day: bool = False) -> DataFrame:
    """Each churn with the customer's rejoins on the earliest date after it
    (on or after with ``same_day``), ties kept, and the days between."""
    churns = churn_events(clean).select(
        F.col("row_seq").alias("churn_row_seq"), "customer_id", "churn_subscription_id",
        "churn_date", F.col("product").alias("churn_product"))
    rejoins = rejoin_events(clean).select(
        F.col("row_seq").alias("rejoin_row_seq"), "customer_id", "rejoin_subscription_id",
        "rejoin_date", F.col("product").alias("rejoin_product"))
    m = match_next(churns, rejoins, ["customer_id"], "churn_date", "rejoin_date", same_day=same_day)
    return m.select("churn_row_seq", "rejoin_row_seq", "customer_id", "churn_subscription_id",
                    "churn_date", "rejoin_subscription_id", "rejoin_date",
                    F.datediff("rejoin_date", "churn_date").alias("days_to_winback"),
                    "rejoin_product")


LATENCY_COLUMNS = ["churn_row_seq", "rejoin_row_seq", "customer_id", "churn_subscription_id",
                   "churn_date", "rejoin_subscription_id", "rejoin_date", "days_to_winback"]


def product_winback_latency(clean: DataFrame) -> DataFrame:
    """As ``winback_latency``, within the same product."""
    churns = churn_events(clean).select(F.col("row_seq").alias("churn_row_seq"), "customer_id",
                                        "product", "churn_date")
    rejoins = rejoin_events(clean).select(F.col("row_seq").alias("rejoin_row_seq"), "customer_id",
                                          "product", "rejoin_date")
    m = match_next(churns, rejoins, ["customer_id", "product"], "churn_date", "rejoin_date")
    return m.select("churn_row_seq", "rejoin_row_seq", "customer_id", "product", "churn_date",
                    "rejoin_date", F.datediff("rejoin_date", "churn_date").alias("days_to_winback"))


def latency_clean(matches: DataFrame) -> DataFrame:
    """Matches with a non-negative latency. With strict or same-day matching
    every match qualifies; the filter guards matches built by other rules."""
    return matches.where(F.col("days_to_winback") >= 0)


def latency_counts(clean: DataFrame, within_product: bool = False) -> DataFrame:
    """How many churn-to-rejoin matches there are (``matches``) per customer, product of the
    rejoining row and days to winback, without building them.

    Churns are counted per day before they are matched, and so are rejoins, so a customer with very
    many of both adds a row per pair of days, not one per pair of rows. The summaries below take
    this table as well as single matches. ``within_product`` matches rejoins of the same product."""
    keys = ["customer_id", "product"] if within_product else ["customer_id"]
    churns = churn_events(clean).groupBy(*keys, "churn_date").agg(F.count(F.lit(1)).alias("_churns"))
    rejoins = rejoin_events(clean)
    if not within_product:
        rejoins = rejoins.withColumnRenamed("product", "rejoin_product")
    product = "product" if within_product else "rejoin_product"
    rejoins = rejoins.groupBy("customer_id", product, "rejoin_date").agg(F.count(F.lit(1)).alias("_rejoins"))
    days = F.datediff("rejoin_date", "churn_date").alias("days_to_winback")
    return (match_next(churns, rejoins, keys, "churn_date", "rejoin_date")
            .groupBy("customer_id", product, days).agg(F.sum(F.col("_churns") * F.col("_rejoins")).alias("matches")))


def _count_of(matches: DataFrame) -> Column:
    """How many matches a row stands for."""
    return F.col("matches") if "matches" in matches.columns else F.lit(1).cast("long")


def _mean_days(matches: DataFrame) -> Column:
    return F.sum(F.col("days_to_winback") * _count_of(matches)).cast("double") / F.sum(_count_of(matches))


def latency_summary(matches: DataFrame) -> DataFrame:
    """Customers won back and the mean, median and 75th percentile of days
    (exact, linearly interpolated); one row even when there are no matches."""
    return matches.agg(
        F.count_distinct("customer_id").alias("winback_customers"),
        _mean_days(matches).alias("avg_days"),
        F.percentile("days_to_winback", 0.5, _count_of(matches)).alias("median_days"),
        F.percentile("days_to_winback", 0.75, _count_of(matches)).alias("p75_days"))


def _weighted_by_ledger_rows(matches: DataFrame, clean: DataFrame, dim: str) -> DataFrame:
    """Pair each match with every ledger row of its customer, grouped by ``dim``
    of the ledger row, without building the pairs: matches and ledger rows are
    first reduced per customer (and per ``dim``), then joined one row to a few."""
    per_customer = matches.groupBy("customer_id").agg(
        F.sum(F.col("days_to_winback") * _count_of(matches)).alias("_days"), F.sum(_count_of(matches)).alias("_matches"))
    rows = clean.groupBy("customer_id", dim).agg(F.count(F.lit(1)).alias("_rows"))
    pairs = rows.join(per_customer, "customer_id")
    return pairs.groupBy(dim).agg(
        (F.sum(F.col("_days") * F.col("_rows")).cast("double")
         / F.sum(F.col("_matches") * F.col("_rows"))).alias("avg_days"),
        F.sum(F.col("_matches") * F.col("_rows")).cast("long").alias("customers"))


def latency_by_product(matches: DataFrame, clean: DataFrame) -> DataFrame:
    """Mean latency per product of the customer's ledger rows; each match counts
    once per ledger row of its customer, and ``customers`` counts those pairs."""
    return _weighted_by_ledger_rows(matches, clean, "product")


def latency_by_offer(matches: DataFrame, clean: DataFrame) -> DataFrame:
    """Mean latency per offer period, weighted like ``latency_by_product``."""
    return _weighted_by_ledger_rows(matches, clean, "offer_period").select("offer_period", "avg_days")


def latency_by_product_rejoin(matches: DataFrame) -> DataFrame:
    """Mean latency per product of the rejoining row, with distinct customers."""
    return matches.groupBy(F.col("rejoin_product").alias("product")).agg(
        _mean_days(matches).alias("avg_days"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(_count_of(matches)).alias("matches"))


# Latency buckets in days, inclusive bounds.
LATENCY_BUCKETS = [(0, 0, "immediate"), (1, 30, "short_gap"), (31, 90, "medium_gap"),
                   (91, None, "long_gap")]


def latency_buckets(matches: DataFrame) -> DataFrame:
    """Matches counted by length of absence."""
    return matches.groupBy(bands("days_to_winback", LATENCY_BUCKETS).alias("rejoin_type")).agg(
        F.sum(_count_of(matches)).alias("n"))


def flag_labelled_winbacks(clean: DataFrame, customer_ids: list[int] | None = None,
                           by_version: bool = False) -> DataFrame:
    """Flag winback rows that directly follow a churned row (by start date, then
    row_seq; with ``by_version`` by start date, version, row_seq) and start
    after its expiry, in three-valued logic. ``customer_ids`` keeps only those
    customers."""
    rows = clean
    if customer_ids is not None:
        rows = rows.where(F.col("customer_id").isin(list(customer_ids)))
    h = history(rows.select("row_seq", "customer_id", "sub_type", "status", "version", "start_date",
                            "expiry_date"),
                ["customer_id"], ORDERS["version" if by_version else "start"],
                HistorySpec(previous=["status", "expiry_date"]))
    flag = ((F.col("sub_type") == "winback") & (F.col("prev_status") == "churned")
            & (F.col("start_date") > F.col("prev_expiry_date")))
    return h.select("row_seq", "customer_id", "prev_status",
                    F.col("prev_expiry_date").alias("prev_expiry"), flag.alias("winback_flag"),
                    F.when(flag, F.datediff("start_date", "prev_expiry_date")).alias("days_to_winback"))


def inferred_flag() -> Column:
    """A row on a new subscription id right after a churned row, starting after
    its expiry (three-valued), over the ``prev_`` columns of the version order."""
    return ((F.col("subscription_id") != F.col("prev_subscription_id"))
            & (F.col("prev_status") == "churned")
            & (F.col("start_date") > F.col("prev_expiry_date")))


def flag_inferred_winbacks(clean: DataFrame) -> DataFrame:
    """Flag rows on a new subscription id right after a churned row (by start
    date, version, row_seq) that start after its expiry; labels are not read."""
    h = history(clean.select("row_seq", "customer_id", "subscription_id", "status", "version",
                             "start_date", "expiry_date", "external_id", "product"),
                ["customer_id"], ORDERS["version"],
                HistorySpec(previous=["subscription_id", "status", "expiry_date"]))
    flag = inferred_flag()
    return h.select("row_seq", "customer_id", F.col("prev_subscription_id").alias("prev_sub_id"),
                    "prev_status", F.col("prev_expiry_date").alias("prev_expiry"),
                    flag.alias("winback_flag"),
                    F.when(flag, F.datediff("start_date", "prev_expiry_date")).alias("days_to_winback"),
                    "external_id", "start_date", "product")


FLAG_INFERRED_COLUMNS = ["row_seq", "customer_id", "prev_sub_id", "prev_status", "prev_expiry",
                         "winback_flag", "days_to_winback"]


def inferred_winbacks(clean: DataFrame) -> DataFrame:
    """The inferred winbacks: customer, billing id, previous expiry, new start,
    days to winback and product."""
    return flag_inferred_winbacks(clean).where(F.col("winback_flag")).select(
        "row_seq", "customer_id", "external_id", "prev_expiry", "start_date", "days_to_winback",
        "product")


# Reference SQL, written in the direct form: all pairs, then the earliest.
_MATCH_CTE = """churns AS (
  SELECT row_seq, customer_id, subscription_id AS churn_subscription_id, product,
         expiry_date AS churn_date FROM clean WHERE status = 'churned'),
rejoins AS (
  SELECT row_seq, customer_id, subscription_id AS rejoin_subscription_id, product,
         start_date AS rejoin_date FROM clean WHERE sub_type = 'winback')"""


def _latency_sql(op: str) -> str:
    return f"""matches AS (
  SELECT churn_row_seq, rejoin_row_seq, customer_id, churn_subscription_id, churn_date,
         rejoin_subscription_id, rejoin_date, days_to_winback, rejoin_product FROM (
    SELECT c.row_seq AS churn_row_seq, r.row_seq AS rejoin_row_seq, c.customer_id,
           c.churn_subscription_id, c.churn_date, r.rejoin_subscription_id, r.rejoin_date,
           CAST(r.rejoin_date - c.churn_date AS INTEGER) AS days_to_winback,
           r.product AS rejoin_product,
           rank() OVER (PARTITION BY c.row_seq ORDER BY r.rejoin_date) AS rk
    FROM churns c JOIN rejoins r ON r.customer_id = c.customer_id AND r.rejoin_date {op} c.churn_date
  ) AS p WHERE rk = 1)"""


_STRICT = _latency_sql(">")

CHURN_EVENTS_SQL = with_clean("SELECT row_seq, customer_id, churn_subscription_id, product, churn_date "
                              "FROM churns", _MATCH_CTE)

REJOIN_EVENTS_SQL = with_clean("SELECT row_seq, customer_id, rejoin_subscription_id, product, "
                               "rejoin_date FROM rejoins", _MATCH_CTE)

_LAT_SELECT = """SELECT churn_row_seq, rejoin_row_seq, customer_id, churn_subscription_id, churn_date,
       rejoin_subscription_id, rejoin_date, days_to_winback FROM matches"""

WINBACK_LATENCY_SQL = with_clean(_LAT_SELECT, _MATCH_CTE, _STRICT)

WINBACK_LATENCY_SAME_DAY_SQL = with_clean(_LAT_SELECT, _MATCH_CTE, _latency_sql(">="))

PRODUCT_WINBACK_LATENCY_SQL = with_clean("""
SELECT churn_row_seq, rejoin_row_seq, customer_id, product, churn_date, rejoin_date, days_to_winback
FROM (
  SELECT c.row_seq AS churn_row_seq, r.row_seq AS rejoin_row_seq, c.customer_id, c.product,
         c.churn_date, r.rejoin_date, CAST(r.rejoin_date - c.churn_date AS INTEGER) AS days_to_winback,
         rank() OVER (PARTITION BY c.row_seq ORDER BY r.rejoin_date) AS rk
  FROM churns c JOIN rejoins r
    ON r.customer_id = c.customer_id AND r.product = c.product AND r.rejoin_date > c.churn_date
) AS p WHERE rk = 1
""", _MATCH_CTE)

LATENCY_SUMMARY_SQL = with_clean("""
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS winback_customers,
       avg(days_to_winback) AS avg_days,
       quantile_cont(days_to_winback, 0.5) AS median_days,
       quantile_cont(days_to_winback, 0.75) AS p75_days
FROM matches
""", _MATCH_CTE, _STRICT)

LATENCY_BY_PRODUCT_SQL = with_clean("""
SELECT l.product, avg(m.days_to_winback) AS avg_days, CAST(count(*) AS BIGINT) AS customers
FROM matches m LEFT JOIN clean l ON l.customer_id = m.customer_id
GROUP BY l.product
""", _MATCH_CTE, _STRICT)

LATENCY_BY_OFFER_SQL = with_clean("""
SELECT l.offer_period, avg(m.days_to_winback) AS avg_days
FROM matches m LEFT JOIN clean l ON l.customer_id = m.customer_id
GROUP BY l.offer_period
""", _MATCH_CTE, _STRICT)

LATENCY_BY_PRODUCT_REJOIN_SQL = with_clean("""
SELECT l.product, avg(m.days_to_winback) AS avg_days,
       CAST(count(DISTINCT m.customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS matches
FROM matches m JOIN clean l ON l.row_seq = m.rejoin_row_seq
GROUP BY l.product
""", _MATCH_CTE, _STRICT)

LATENCY_BY_OFFER_REJOIN_SQL = with_clean("""
SELECT l.offer_period, avg(m.days_to_winback) AS avg_days,
       CAST(count(DISTINCT m.customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS matches
FROM matches m JOIN clean l ON l.row_seq = m.rejoin_row_seq
GROUP BY l.offer_period
""", _MATCH_CTE, _STRICT)

LATENCY_BUCKETS_SQL = with_clean("""
SELECT CASE WHEN days_to_winback = 0 THEN 'immediate' WHEN days_to_winback <= 30 THEN 'short_gap'
            WHEN days_to_winback <= 90 THEN 'medium_gap' ELSE 'long_gap' END AS rejoin_type,
       CAST(count(*) AS BIGINT) AS n
FROM matches GROUP BY ALL
""", _MATCH_CTE, _STRICT)

FLAG_LABELLED_WINBACKS_SQL = with_clean("""
SELECT row_seq, customer_id, prev_status, prev_expiry, winback_flag,
       CASE WHEN winback_flag THEN CAST(start_date - prev_expiry AS INTEGER) END AS days_to_winback
FROM (SELECT *, sub_type = 'winback' AND prev_status = 'churned' AND start_date > prev_expiry
                AS winback_flag
      FROM (SELECT row_seq, customer_id, sub_type, start_date,
                   lag(status) OVER w AS prev_status, lag(expiry_date) OVER w AS prev_expiry
            FROM clean WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, row_seq)) AS a) AS b
""")

_INFERRED_CTE = """inferred AS (
  SELECT *, CASE WHEN winback_flag THEN CAST(start_date - prev_expiry AS INTEGER) END AS days_to_winback
  FROM (SELECT *, subscription_id <> prev_sub_id AND prev_status = 'churned'
                  AND start_date > prev_expiry AS winback_flag
        FROM (SELECT row_seq, customer_id, external_id, subscription_id, start_date, product,
                     lag(subscription_id) OVER w AS prev_sub_id, lag(status) OVER w AS prev_status,
                     lag(expiry_date) OVER w AS prev_expiry
              FROM clean
              WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, version, row_seq)) AS a) AS b)"""

FLAG_INFERRED_WINBACKS_SQL = with_clean("""
SELECT row_seq, customer_id, prev_sub_id, prev_status, prev_expiry, winback_flag, days_to_winback
FROM inferred
""", _INFERRED_CTE)

INFERRED_WINBACKS_SQL = with_clean("""
SELECT row_seq, customer_id, external_id, prev_expiry, start_date, days_to_winback, product
FROM inferred WHERE winback_flag
""", _INFERRED_CTE)


def approx_latency_quantiles(matches: DataFrame) -> DataFrame:
    """Per product: the number of matches and the 50th, 90th and 99th percentiles of days to winback.

    A percentile is the smallest number of days that at least that share of matches doesn't exceed. It is
    read from counts per product and day, whose number doesn't grow with the ledger."""
    days = matches.groupBy("product", "days_to_winback").agg(F.sum(_count_of(matches)).alias("n"))
    product = Window.partitionBy("product")
    upto = F.sum("n").over(product.orderBy("days_to_winback")) / F.sum("n").over(product)
    at = lambda share: F.min(F.when(F.col("upto") >= share, F.col("days_to_winback"))).cast("int")
    return days.withColumn("upto", upto).groupBy("product").agg(
        F.sum("n").alias("matches"), at(0.5).alias("p50_days"), at(0.9).alias("p90_days"), at(0.99).alias("p99_days"))


def daily_churns(clean: DataFrame) -> DataFrame:
    """Churned rows and distinct churned customers per churn day and product."""
    return churn_events(clean).groupBy("churn_date", "product").agg(
        F.count(F.lit(1)).alias("churned_rows"),
        F.count_distinct("customer_id").alias("churned_customers"))


DAILY_CHURNS_SQL = with_clean("""
SELECT churn_date, product, CAST(count(*) AS BIGINT) AS churned_rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS churned_customers
FROM churns GROUP BY churn_date, product
""", _MATCH_CTE)

STREAM_WINBACK_LATENCY_SQL = with_clean("""
SELECT churn_row_seq, rejoin_row_seq, customer_id, churn_date, rejoin_date, days_to_winback
FROM matches
""", _MATCH_CTE, _STRICT)
