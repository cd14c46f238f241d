"""How long active customers will have stayed in the end.

Terms are paid for ahead, and most customers who leave do so when theirs runs out. So the forecast has
two parts: whether a customer goes on after that day, and for how long. Both are learnt from those who
were customers a year ago. Of those who went on, many are still there; they count as "at least this
long", since leaving them out would favour short stays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import strip_ws
from churnlens.operators.coverage import spells
from churnlens.operators.forecast import known_rows
from churnlens.sources.tables import stored

CATEGORICAL = ["product", "offer_period", "sub_type", "segment", "channel"]
NUMERIC = ["terms", "days_so_far", "days_ahead"]


def _running(clean: DataFrame, day: dt.date, known_on: dt.date) -> DataFrame:
    """Continuous subscriptions that include ``day``, one per customer, from rows known on ``known_on``."""
    return spells(known_rows(clean, known_on), ["customer_id"]).where(F.lit(day).between(F.col("spell_start"), F.date_sub("spell_end", 1)))


def subscribers(clean: DataFrame, accounts: DataFrame, day: dt.date) -> DataFrame:
    """Customers subscribed on ``day`` as known then: ``active_since``, ``contracted_until``, and what tells
    whether they go on: their latest term in force, their account, and how long they have stayed."""
    past = clean.where(F.col("start_date") <= F.lit(day))
    latest = (known_rows(past, day).where(F.col("expiry_date") > F.lit(day)).groupBy("customer_id")
              .agg(F.max_by(F.struct("product", "offer_period", "sub_type"), F.struct("start_date", "row_seq")).alias("term")))
    about = accounts.groupBy("customer_id").agg(F.min(F.struct("segment", F.lower(strip_ws("channel")).alias("channel"))).alias("account"))
    return (_running(past, day, day).join(latest, "customer_id").join(about, "customer_id", "left")
            .select("customer_id", F.col("spell_start").alias("active_since"), F.col("spell_end").alias("contracted_until"), "terms",
                    F.datediff(F.lit(day), "spell_start").alias("days_so_far"), F.datediff("spell_end", F.lit(day)).alias("days_ahead"), "term.*", "account.*"))


def outcomes(clean: DataFrame, accounts: DataFrame, day: dt.date, as_of: dt.date) -> DataFrame:
    """``subscribers`` of ``day`` whose terms had run out by ``as_of``: whether they went on (``label``), how many
    days (``further``), and whether they have ``left`` since."""
    now = _running(clean, day, as_of).select("customer_id", "spell_end")
    return (subscribers(clean, accounts, day).where(F.col("contracted_until") <= F.lit(as_of)).join(now, "customer_id")
            .withColumns({"label": (F.col("spell_end") > F.col("contracted_until")).cast("double"), "left": F.col("spell_end") <= F.lit(as_of),
                          "further": F.greatest(F.lit(0), F.datediff(F.least("spell_end", F.lit(as_of)), "contracted_until"))}))


def fit_renewals(examples: DataFrame) -> PipelineModel:
    """Who goes on after the terms paid for, by logistic regression over all examples."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    return Pipeline(stages=[*indexers, encoder, assembler, LogisticRegression(regParam=0.01)]).fit(examples)


def further_days(examples: DataFrame) -> float | None:
    """The mean further stay of those who go on: all days they stayed, per customer who has left. This is
    the likeliest mean for stays of which some aren't over, if customers leave at a constant rate."""
    sums = examples.where("label = 1").agg(F.sum("further").alias("days"), F.count_if("left").alias("left")).first()
    return sums["days"] / sums["left"] if sums["left"] else None


def expected_lifetime(clean: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer subscribed on ``as_of``: since when (``active_since``), until when terms are paid for
    (``contracted_until``), the ``renewal_probability`` after that, and the ``expected_days`` of the whole
    subscription without a break.

    Only what was known at ``as_of`` is used, so older dates show how good the forecast was. Without
    customers a year before there is nothing to learn from, and the last two columns are null."""
    examples = stored(outcomes(clean, accounts, as_of - dt.timedelta(days=365), as_of))
    current = subscribers(clean, accounts, as_of)
    names = ["customer_id", "active_since", "contracted_until"]
    if examples.isEmpty():
        return current.select(*names, *[F.lit(None).cast("double").alias(c) for c in ("renewal_probability", "expected_days")])
    chance = F.get(vector_to_array("probability"), F.lit(1))
    further = further_days(examples)
    paid = F.datediff("contracted_until", "active_since")
    return (fit_renewals(examples).transform(current).withColumn("renewal_probability", F.coalesce(chance, F.lit(0.0)))
            .select(*names, "renewal_probability", (paid + F.col("renewal_probability") * F.lit(further or 0.0)).alias("expected_days")))
