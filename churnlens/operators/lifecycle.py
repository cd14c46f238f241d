"""Customer lifecycle: renewal behaviour, churn/winback flags, tenure, product changes.

Per-customer aggregates here are plain ``groupBy`` aggregations, which Spark
combines map-side, so a large account costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import safe_ratio
from churnlens.operators.history import HistorySpec, history
from churnlens.sources.ledger import with_clean

# Orders of a customer's rows. The last column is the unique tiebreak.
ORDERS = {
    "start": ["start_date", "row_seq"],
    "version": ["start_date", "version", "row_seq"],
    "product": ["product", "start_date", "row_seq"],
}


def renewal_behavior(clean: DataFrame) -> DataFrame:
    """Classify each customer from their subscription ids and versions: several
    ids is break-and-rejoin; one id with a version above 1 is continuous renewal;
    else a single term. Statuses and dates are not read."""
    per = clean.groupBy("customer_id").agg(
        F.count_distinct("subscription_id").alias("subscriptions"),
        F.max("version").alias("max_version"))
    behavior = (F.when(F.col("subscriptions") > 1, "break_and_rejoin")
                .when(F.col("max_version") > 1, "continuous_renewal")
                .otherwise("single_term"))
    return per.select("customer_id", "subscriptions", "max_version", behavior.alias("behavior"))


def customer_flags(clean: DataFrame) -> DataFrame:
    """Whether each customer ever had a churned-type and a winback-type row."""
    return clean.groupBy("customer_id").agg(
        F.coalesce(F.max(F.col("sub_type") == "churned"), F.lit(False)).alias("churned"),
        F.coalesce(F.max(F.col("sub_type") == "winback"), F.lit(False)).alias("winback"))


def winback_rate(clean: DataFrame, require_churn: bool = False) -> DataFrame:
    """Customers with a winback row over customers with a churned row.

    By default every winback customer counts, churned or not, so the rate can
    exceed 1; ``require_churn`` counts only customers who both churned and came
    back, which keeps it within 0 and 1."""
    flags = customer_flags(clean)
    won = (F.col("churned") & F.col("winback")) if require_churn else F.col("winback")
    return flags.agg(F.count_if("churned").alias("churned_customers"),
                     F.count_if(won).alias("winback_customers")).select(
        "churned_customers", "winback_customers",
        safe_ratio("winback_customers", "churned_customers").alias("winback_rate"))


def customer_tenure(clean: DataFrame) -> DataFrame:
    """Days from a customer's first start to their last expiry, gaps included."""
    per = clean.groupBy("customer_id").agg(F.min("start_date").alias("first_start"),
                                           F.max("expiry_date").alias("last_expiry"))
    return per.withColumn("lifetime_days", F.datediff("last_expiry", "first_start"))


def customer_timeline(clean: DataFrame, order: str = "start") -> DataFrame:
    """Number each customer's rows 1, 2, ... in the named order."""
    out = history(clean.select("row_seq", "customer_id", "start_date", "version", "product"),
                  ["customer_id"], ORDERS[order], HistorySpec(position="position"))
    return out.select("row_seq", "customer_id", "position")


def product_changes(clean: DataFrame, by_version: bool = False) -> DataFrame:
    """Whether each row's product differs from the customer's previous row's
    (by start date, then row_seq; with ``by_version`` by start date, version,
    row_seq); NULL on a customer's first row."""
    out = history(clean.select("row_seq", "customer_id", "start_date", "version", "product"),
                  ["customer_id"], ORDERS["version" if by_version else "start"],
                  HistorySpec(previous=["product"]))
    return out.select("row_seq", "customer_id", "product", "prev_product",
                      (F.col("product") != F.col("prev_product")).alias("product_change"))


def product_breadth(clean: DataFrame) -> DataFrame:
    """Histogram of customers by the number of distinct products ever held."""
    per = clean.groupBy("customer_id").agg(F.count_distinct("product").alias("concurrent_products"))
    return per.groupBy("concurrent_products").agg(F.count(F.lit(1)).alias("n"))


RENEWAL_BEHAVIOR_SQL = with_clean("""
SELECT customer_id, subscriptions, max_version,
       CASE WHEN subscriptions > 1 THEN 'break_and_rejoin'
            WHEN max_version > 1 THEN 'continuous_renewal' ELSE 'single_term' END AS behavior
FROM (SELECT customer_id, CAST(count(DISTINCT subscription_id) AS BIGINT) AS subscriptions,
             max(version) AS max_version FROM clean GROUP BY customer_id) AS p
""")

CUSTOMER_FLAGS_SQL = with_clean("""
SELECT customer_id, bool_or(sub_type = 'churned') AS churned, bool_or(sub_type = 'winback') AS winback
FROM clean GROUP BY customer_id
""")

_FLAGS_CTE = """flags AS (
  SELECT customer_id, bool_or(sub_type = 'churned') AS churned, bool_or(sub_type = 'winback') AS winback
  FROM clean GROUP BY customer_id)"""

WINBACK_RATE_SQL = with_clean("""
SELECT CAST(count(*) FILTER (WHERE churned) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE winback) AS BIGINT) AS winback_customers,
       CAST(count(*) FILTER (WHERE winback) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE churned), 0) AS winback_rate
FROM flags
""", _FLAGS_CTE)

WINBACK_RATE_REQUIRE_CHURN_SQL = with_clean("""
SELECT CAST(count(*) FILTER (WHERE churned) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE churned AND winback) AS BIGINT) AS winback_customers,
       CAST(count(*) FILTER (WHERE churned AND winback) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE churned), 0) AS winback_rate
FROM flags
""", _FLAGS_CTE)

CUSTOMER_TENURE_SQL = with_clean("""
SELECT customer_id, min(start_date) AS first_start, max(expiry_date) AS last_expiry,
       CAST(max(expiry_date) - min(start_date) AS INTEGER) AS lifetime_days
FROM clean GROUP BY customer_id
""")

CUSTOMER_TIMELINE_SQL = with_clean("""
SELECT row_seq, customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY start_date, row_seq) AS INTEGER)
         AS position
FROM clean
""")

PRODUCT_CHANGES_SQL = with_clean("""
SELECT row_seq, customer_id, product, prev_product, product <> prev_product AS product_change
FROM (SELECT row_seq, customer_id, product,
             lag(product) OVER (PARTITION BY customer_id ORDER BY start_date, row_seq) AS prev_product
      FROM clean) AS t
""")

PRODUCT_BREADTH_SQL = with_clean("""
SELECT concurrent_products, CAST(count(*) AS BIGINT) AS n
FROM (SELECT customer_id, CAST(count(DISTINCT product) AS BIGINT) AS concurrent_products
      FROM clean GROUP BY customer_id) AS p
GROUP BY concurrent_products
""")
