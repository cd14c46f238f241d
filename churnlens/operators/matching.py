"""What an offer changes: customers who began on it against similar ones who began on another.

Annual and monthly customers differ in more than their offer, so plain means don't compare. Each annual
customer is set against a monthly one who agrees in ``SIMILAR``; where there is none, in as many of these
as possible.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import norm_country, strip_ws
from churnlens.operators.coverage import covered_days
from churnlens.operators.history import HistorySpec, history
from churnlens.sources.tables import stored

# The last are given up first. Who lacks a partner mostly lives in a rare country, and giving that up would
# move them all to common ones; start years are even, so giving those up changes little.
SIMILAR = ("product", "country", "channel", "segment", "start_year")


def beginners(clean: DataFrame, accounts: DataFrame, begun_by: dt.date) -> DataFrame:
    """Customers whose first term began by ``begun_by`` on an annual or a monthly offer, with ``SIMILAR``."""
    first = (clean.groupBy("customer_id").agg(F.min_by(F.struct("offer_period", "product", "start_date"), F.struct("start_date", "row_seq")).alias("first"))
             .select("customer_id", "first.*").where(F.col("offer_period").isin("annual", "monthly") & (F.col("start_date") <= F.lit(begun_by))))
    about = (accounts.groupBy("customer_id").agg(F.min(F.struct("segment", "channel", "country")).alias("account"))
             .select("customer_id", "account.segment", F.lower(strip_ws("account.channel")).alias("channel"), norm_country("account.country").alias("country")))
    return first.join(about, "customer_id", "left").withColumn("start_year", F.year("start_date"))


def match_customers(begun: DataFrame) -> DataFrame:
    """``customer_id`` of each annual customer and ``matched_customer_id`` of a similar monthly one.

    Customers who agree in all of ``SIMILAR`` form a cell. Both sides of a cell are numbered by start date, and
    the two orders are laid over each other from end to end, so that partners began at about the same
    time and all monthly customers serve equally often. A cell without monthly customers borrows those
    of the one that agrees in the most columns. Cells may have any size: numbering splits them by day."""
    kinds = [list(kept) for n in range(len(SIMILAR), -1, -1) for kept in combinations(SIMILAR, n)]
    key = lambda columns: F.to_json(F.struct(*columns)) if columns else F.lit("{}")
    placed = stored(history(begun.select("customer_id", "start_date", "offer_period", key(SIMILAR).alias("cell")),
                            ["offer_period", "cell"], ["start_date", "customer_id"], HistorySpec(position="place")))
    annual = F.col("offer_period") == "annual"
    cells = (begun.groupBy(*SIMILAR).agg(F.count_if(annual).alias("n_annual"), F.count_if(~annual).alias("n_monthly"))
             .select("n_annual", "n_monthly", key(SIMILAR).alias("cell"),
                     F.explode(F.array(*[F.struct(F.lit(i).alias("less"), key(k).alias("alike")) for i, k in enumerate(kinds)])).alias("x"))
             .select("cell", "n_annual", "n_monthly", "x.*"))
    # One lender each, drawn by hash in proportion to size, so that no large cell serves all who need one.
    draw = (F.pmod(F.xxhash64("alike", "cell"), F.lit(1 << 30)) + 0.5) / (1 << 30)
    lenders = (cells.where("n_monthly > 0").groupBy("less", "alike")
               .agg(F.max_by(F.struct("n_monthly", F.col("cell").alias("lender")), F.struct(F.ln(draw) / F.col("n_monthly"), "cell")).alias("best")))
    chosen = (cells.where("n_annual > 0").select("cell", "n_annual", "less", "alike").join(lenders, ["less", "alike"])
              .groupBy("cell", "n_annual").agg(F.min_by("best", "less").alias("best")).select("cell", "n_annual", "best.*"))
    seekers = (placed.where(annual).join(chosen, "cell", "left")
               .select("customer_id", "lender", F.expr("(place - 1) * n_monthly div n_annual + 1").alias("place")))
    partners = placed.where(~annual).select(F.col("customer_id").alias("matched_customer_id"), F.col("cell").alias("lender"), F.col("place").cast("long").alias("place"))
    return seekers.join(partners, ["lender", "place"], "left").select("customer_id", "matched_customer_id")


def offer_effect(clean: DataFrame, accounts: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """Days subscribed within ``horizon`` days of their start, for each customer who began on an annual offer
    (``days``) and a similar one who began on a monthly offer (``matched_days``).

    Only customers take part whose horizon has passed by ``as_of``."""
    begun = stored(beginners(clean, accounts, as_of - dt.timedelta(days=horizon)))
    until = begun.select("customer_id", F.date_add("start_date", horizon).alias("until"))
    terms = (clean.select("customer_id", "row_seq", "start_date", "expiry_date").join(until, "customer_id").where("start_date < until")
             .withColumn("expiry_date", F.least("expiry_date", "until")))
    days = stored(covered_days(terms).withColumnRenamed("total_days_in_system", "days"))
    partners = days.select(F.col("customer_id").alias("matched_customer_id"), F.col("days").alias("matched_days"))
    return (match_customers(begun).join(days, "customer_id").join(partners, "matched_customer_id", "left")
            .select("customer_id", "matched_customer_id", "days", "matched_days"))


def mean_effect(matches: DataFrame) -> DataFrame:
    """The mean of ``days - matched_days`` with its standard error, in one row.

    Customers with the same partner don't vary on their own, so the error is that of sums per partner."""
    per = (matches.where("matched_customer_id is not null").groupBy("matched_customer_id")
           .agg(F.sum(F.col("days") - F.col("matched_days")).cast("double").alias("sum"), F.count(F.lit(1)).alias("n")))
    sums = per.agg(F.sum("n").alias("customers"), F.sum("sum").alias("sum"), F.sum(F.col("sum") ** 2).alias("ss"),
                   F.sum(F.col("sum") * F.col("n")).alias("sn"), F.sum(F.col("n") ** 2).alias("nn"))
    mean = F.try_divide("sum", "customers")
    spread = F.col("ss") - 2 * mean * F.col("sn") + mean ** 2 * F.col("nn")
    return sums.select("customers", mean.alias("mean_days"),
                       F.try_divide(F.sqrt(F.greatest(spread, F.lit(0.0))), "customers").alias("standard_error"))
