"""Persons behind several customer ids, found through shared billing ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.components import connected_components
from churnlens.sources.ledger import CLEAN_LEDGER_CTE


def customer_identities(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each customer id with its person: the smallest customer id that shared billing ids lead to,
    over any number of steps, and how many customer ids the person has.

    A billing id links each of its customers to the smallest of them, so one that very many share
    gives as many links as customers, not all pairs."""
    ids = clean.select("customer_id", "external_id").union(accounts.select("customer_id", "external_id")).distinct()
    least = ids.where("external_id is not null").groupBy("external_id").agg(F.min("customer_id").alias("least"))
    roots = connected_components(ids.join(least, "external_id").select(
        F.col("customer_id").alias("a"), F.col("least").alias("b")))
    persons = (ids.select("customer_id").distinct().join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left")
               .select("customer_id", F.coalesce("root", "customer_id").alias("person_id")))
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("customer_ids"))
    return persons.join(sizes, "person_id").select("customer_id", "person_id", "customer_ids")


CUSTOMER_IDENTITIES_SQL = "WITH RECURSIVE " + CLEAN_LEDGER_CTE + """, ids AS (
  SELECT customer_id, external_id FROM clean UNION SELECT customer_id, external_id FROM accounts),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM ids a JOIN ids b USING (external_id)),
reached AS (
  SELECT customer_id, customer_id AS other FROM ids
  UNION SELECT r.customer_id, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT customer_id, min(other) AS person_id, CAST(count(DISTINCT other) AS BIGINT) AS customer_ids
FROM reached GROUP BY customer_id
"""
