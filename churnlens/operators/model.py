"""Churn risk: a logistic regression over past subscription terms.

Each active ledger row is a term that runs to its expiry. It is labelled churned when the same
subscription has a churned row with that expiry. Features describe the term as it stood the day
before its expiry, or on the as-of date while it still runs, and never read the churned row, later
versions or flags that are set at the outcome. Training is Spark ML's distributed L-BFGS, so
examples never leave the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import strip_ws
from churnlens.sources.ledger import DEDUPE_KEYS
from churnlens.sources.tables import stored_in_columns

CATEGORICAL = ["product", "offer_period", "sub_type", "segment", "channel"]
NUMERIC = ["term_days", "tenure_days", "renewals", "churned_before", "recent_minutes", "charges",
           "attempts", "failed", "manual_pay"]
VIEWING_DAYS = 30


SUBSCRIPTION = ["customer_id", "subscription_id"]


def _viewing(sessions: DataFrame) -> DataFrame:
    """The minutes watched on each subscription, by day."""
    return (sessions.select(*SUBSCRIPTION, "session_date", "minutes").where("subscription_id is not null").repartition(*SUBSCRIPTION)
            .groupBy(*SUBSCRIPTION, "session_date").agg(F.sum("minutes").alias("minutes"))
            .groupBy(*SUBSCRIPTION).agg(F.collect_list(F.struct("session_date", "minutes")).alias("viewing")))


def _charges(payments: DataFrame) -> DataFrame:
    """The charges due on each subscription and how they went."""
    charges = payments.select(
        *SUBSCRIPTION, "due_on", "payment_id", "attempts", (F.col("outcome") == "failed").cast("double").alias("failed"),
        (~F.col("auto_pay")).cast("double").alias("manual_pay"))
    return (charges.repartition(*SUBSCRIPTION).dropDuplicates(["payment_id", *SUBSCRIPTION]).groupBy(*SUBSCRIPTION)
            .agg(F.collect_list(F.struct("due_on", "payment_id", "attempts", "failed", "manual_pay")).alias("due")))


def subscription_terms(clean: DataFrame, sessions: DataFrame, accounts: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """One row per active ledger row with its features, whether it churned at its expiry
    (``label``), and whether it is the subscription's latest.

    Copies of ledger rows may still be there. Terms meet all that is known of their subscription in one
    place, so they are shuffled twice: by subscription, and by customer. ``recent_minutes`` covers the ``VIEWING_DAYS``
    days before a term was seen, ``charges`` those due before; ``attempts`` and ``failed`` are those of the last one."""
    churned = clean.where("status = 'churned'").groupBy(*SUBSCRIPTION).agg(F.collect_set("expiry_date").alias("churned_on"))
    customers = clean.groupBy("customer_id").agg(
        F.min("start_date").alias("first_start"), F.min(F.when(F.col("status") == "churned", F.col("expiry_date"))).alias("first_churn"))
    terms = (clean.where("status = 'active'").select("row_seq", *SUBSCRIPTION, "product", "offer_period", "sub_type", "status", "channel",
                                                     "version", "is_latest", "start_date", "expiry_date")
             .repartition(*SUBSCRIPTION).dropDuplicates([*DEDUPE_KEYS, "subscription_id"])
             .withColumn("seen_on", F.least(F.col("expiry_date"), F.lit(as_of).cast("date"))))
    recent = F.filter("viewing", lambda x: F.datediff("seen_on", x.session_date).between(1, VIEWING_DAYS))
    known = (terms.join(churned, SUBSCRIPTION, "left").join(_viewing(sessions), SUBSCRIPTION, "left").join(_charges(payments), SUBSCRIPTION, "left")
             .withColumn("due", F.filter("due", lambda x: x.due_on < F.col("seen_on"))).withColumn("last", F.array_max("due"))
             .withColumns({
                 "label": F.array_contains("churned_on", F.col("expiry_date")).cast("double"),
                 "recent_minutes": F.log1p(F.aggregate(recent, F.lit(0).cast("long"), lambda sum, x: sum + F.coalesce(x.minutes, F.lit(0)))),
                 "charges": F.log1p(F.size("due")), "attempts": F.col("last.attempts"), "failed": F.col("last.failed"),
                 "manual_pay": F.col("last.manual_pay")})
             .drop("churned_on", "viewing", "due", "last"))
    features = {
        "channel": F.lower(strip_ws("channel")),
        "term_days": F.datediff("expiry_date", "start_date"),
        "tenure_days": F.datediff("seen_on", "first_start"),
        "renewals": F.col("version") - 1,
        "churned_before": F.coalesce(F.col("first_churn") < F.col("start_date"), F.lit(False)),
    }
    known = known.join(customers, "customer_id").join(accounts.select("customer_id", "segment"), "customer_id", "left").withColumns(features)
    return known.select("row_seq", "customer_id", "subscription_id", "expiry_date", F.coalesce("is_latest", F.lit(False)).alias("is_latest"),
                        F.coalesce("label", F.lit(0.0)).alias("label"), *CATEGORICAL,
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC])


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL],
                                outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                            elasticNetParam=0.0, maxIter=50, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def training_examples(terms: DataFrame, as_of) -> DataFrame:
    """Terms that ended by ``as_of``, so that their outcome is known."""
    return terms.where(F.col("expiry_date") <= F.lit(as_of))


def holdout_split(examples: DataFrame, share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Split by a hash of the customer, so a customer's terms stay on one side
    and the split is the same under any partitioning."""
    held = F.pmod(F.xxhash64("customer_id", F.lit("holdout")), F.lit(1000)) < int(share * 1000)
    return examples.where(~held), examples.where(held)


def fit_churn_model(examples: DataFrame) -> PipelineModel:
    return _pipeline().fit(examples)


def ranking_quality(examples: DataFrame, score: str) -> float:
    """Area under the ROC curve of the column ``score`` (a number, or a model's raw prediction)."""
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=score,
                                         metricName="areaUnderROC").evaluate(examples)


def as_of_date(clean: DataFrame):
    """The ledger's present: its latest start date (one scalar)."""
    return clean.agg(F.max("start_date")).first()[0]


def churn_risk_scores(clean: DataFrame, sessions: DataFrame, accounts: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    """Each active customer's probability of churning at the next expiry.

    A customer is active with a latest row of status ``active``. Of several, the one that expires
    next after ``as_of`` counts, or the one that expired last if none still runs; ``running`` tells
    them apart. The model learns from the terms that ended by ``as_of``."""
    as_of = as_of or as_of_date(clean)
    terms = stored_in_columns(subscription_terms(clean, sessions, accounts, payments, as_of))
    model = fit_churn_model(training_examples(terms, as_of))
    days = F.datediff("expiry_date", F.lit(as_of).cast("date"))
    next_first = F.struct((days <= 0).alias("ended"), F.abs(days).alias("days"), "row_seq")
    current = terms.where("is_latest")
    chosen = current.groupBy("customer_id").agg(F.min_by("row_seq", next_first).alias("row_seq"))
    scored = model.transform(current.join(chosen, ["customer_id", "row_seq"]))
    return scored.select("customer_id", "subscription_id", "product", "offer_period",
                         F.col("expiry_date").alias("next_expiry"), (days > 0).alias("running"),
                         vector_to_array("probability")[1].alias("churn_probability"))
