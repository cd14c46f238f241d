"""The orders in which customers take products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import PRODUCTS
from churnlens.operators.history import HistorySpec, history
from churnlens.sources.tables import stored


def product_steps(clean: DataFrame) -> DataFrame:
    """Each customer's products in the order taken, equal neighbours merged: ``customer_id``, ``at`` and ``product``."""
    rows = history(clean.select("customer_id", "start_date", "row_seq", "product"), ["customer_id"], ["start_date", "row_seq"],
                   HistorySpec(previous=["product"], position="at"))
    return rows.where(~F.col("product").eqNullSafe(F.col("prev_product"))).select("customer_id", "at", "product")


def product_paths(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Paths of two or more products that at least ``min_share`` of all customers follow, each with its
    customers and their share. A customer follows a path if their steps hold its products in that order,
    whatever lies between.

    Paths grow by one product per round. Only common ones are kept, since no longer path is commoner
    than its beginning. A customer has one row for each of them, with the earliest step at which the path is
    complete, so that the next product is looked up and not searched for. Ordering a customer's steps
    takes one task, but only their places and products pass through it."""
    steps = product_steps(clean)
    everyone = clean.select("customer_id").distinct().count()
    later = Window.partitionBy("customer_id").orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    coming = F.array(*[F.struct(F.lit(p).alias("product"), F.min(F.when(F.col("product") == p, F.col("at"))).over(later).alias("then")) for p in PRODUCTS])
    following = stored(steps.select("customer_id", "at", coming.alias("_next")).select("customer_id", "at", F.inline("_next")).where("then is not null"))

    held = steps.groupBy("customer_id", F.col("product").alias("path")).agg(F.min("at").alias("at"))
    found = []
    while True:
        common = stored(held.groupBy("path").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= min_share * everyone))
        if common.isEmpty():
            break
        found.append(common)
        held = (stored(held.join(common.select("path"), "path", "left_semi")).join(following, ["customer_id", "at"])
                .select("customer_id", F.concat_ws(" > ", "path", "product").alias("path"), F.col("then").alias("at")))
    paths = reduce(DataFrame.unionByName, found[1:]) if found[1:] else held.limit(0).select("path", F.lit(0).cast("long").alias("customers"))
    return paths.withColumn("share", F.col("customers") / F.lit(everyone))
