"""Ordered per-customer history without putting one customer in one task.

Many metrics look at a customer's rows in time order: the previous row, the
latest expiry so far, a row's position, the next rejoin after a churn. The plain
form is a window partitioned by customer, which sends every row of a customer
to one task; a reseller account with a tenth (or a third) of the ledger then
becomes one huge straggler.

Here the order is split into two levels. The order is a list of columns whose
last one is a unique tiebreak (``row_seq``); the others form the *slice*
(usually the start date). Rows are windowed per (keys, slice), and a compact
summary with one row per (keys, slice) carries state from earlier slices. A task
therefore holds at most one customer-day of rows, and the summary window holds
at most one row per distinct day of a customer, whatever the customer's size.
The results equal the single-window form exactly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class HistorySpec:
    """What to compute along the order.

    ``previous``: columns whose value on the previous row is added as
    ``<prefix><name>`` (NULL on the first row).
    ``max_before``: output name -> column; greatest value over strictly earlier
    rows (NULL on the first row).
    ``max_through``: output name -> column; greatest value over earlier rows and
    the current one.
    ``position``: output name for the 1-based position in the order.
    """

    previous: list[str] = field(default_factory=list)
    prefix: str = "prev_"
    max_before: dict[str, str | Column] = field(default_factory=dict)
    max_through: dict[str, str | Column] = field(default_factory=dict)
    position: str | None = None


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _filler(dtype: T.DataType) -> Column:
    """A non-NULL stand-in of ``dtype`` for a NULL key value; a separate flag
    tells it apart from a real value equal to it."""
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.DateType):
        return F.lit(dt.date(1970, 1, 1))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(dt.datetime(1970, 1, 1)).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    raise TypeError(f"ordered history cannot key on {dtype.simpleString()} columns")


def history(df: DataFrame, keys: list[str], order: list[str], spec: HistorySpec) -> DataFrame:
    """Add the columns of ``spec`` along ``order`` within each group of ``keys``.

    NULLs in order columns sort last. The last order column must be unique
    within a group of keys.

    Each key and slice column is carried as a pair (is NULL, value with NULL
    filled in), so NULLs group together and the join back to the rows is a
    plain equi-join on the very columns the rows' window is partitioned by:
    the rows are shuffled once, and only the per-slice summary moves again.
    The original key and slice columns leave the rows before the shuffle and
    are rebuilt from the pairs at the end, and named columns are used in place
    rather than copied, so the shuffled rows are no wider than the input."""
    slices, tiebreak = order[:-1], order[-1]
    part = keys + slices
    types = {f.name: f.dataType for f in df.schema.fields}
    x = df
    pairs = {}
    for j, p in enumerate(part):
        x = (x.withColumn(f"_h_n{j}", F.col(p).isNull())
             .withColumn(f"_h_v{j}", F.coalesce(F.col(p), _filler(types[p]))))
        pairs[p] = (f"_h_n{j}", f"_h_v{j}")
    surrogate = [c for p in part for c in pairs[p]]
    key_cols = [c for p in keys for c in pairs[p]]

    def value_of(c: str) -> Column:
        if c not in pairs:
            return F.col(c)
        is_null, value = pairs[c]
        return F.when(~F.col(is_null), F.col(value))

    # A max over a named column reads it in place; an expression is computed
    # while every input column is still there.
    def measure(prefix: str, i: int, v: str | Column) -> Column:
        nonlocal x
        if isinstance(v, str):
            return value_of(v)
        x = x.withColumn(f"{prefix}{i}", v)
        return F.col(f"{prefix}{i}")
    mb = [measure("_h_mbv", i, v) for i, v in enumerate(spec.max_before.values())]
    mt = [measure("_h_mtv", i, v) for i, v in enumerate(spec.max_through.values())]
    x = x.drop(*part)

    w_in = Window.partitionBy(*surrogate).orderBy(F.col(tiebreak).asc_nulls_last())
    w_in_before = w_in.rowsBetween(Window.unboundedPreceding, -1)
    w_in_through = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_h_rn", F.row_number().over(w_in))
    for k, c in enumerate(spec.previous):
        x = x.withColumn(f"_h_p_in{k}", F.lag(value_of(c)).over(w_in))
    for i, v in enumerate(mb):
        x = x.withColumn(f"_h_mb_in{i}", F.max(v).over(w_in_before))
    for i, v in enumerate(mt):
        x = x.withColumn(f"_h_mt_in{i}", F.max(v).over(w_in_through))

    if not slices:
        # One level is enough: the tiebreak alone orders the group.
        out = x
        for k in range(len(spec.previous)):
            out = out.withColumn(f"_h_p{k}", F.col(f"_h_p_in{k}"))
        for i in range(len(mb)):
            out = out.withColumn(f"_h_mb{i}", F.col(f"_h_mb_in{i}"))
        for i in range(len(mt)):
            out = out.withColumn(f"_h_mt{i}", F.col(f"_h_mt_in{i}"))
        if spec.position:
            out = out.withColumn("_h_pos", F.col("_h_rn"))
        return _finish(out, df.columns, spec, pairs)

    # Level 2: one summary row per slice, then carry across the slices of a group.
    # A flag-then-value order is the slice order with NULLs last. The tiebreak is
    # unique, so the last row's previous-columns all come from one row.
    aggs = [F.count(F.lit(1)).alias("_h_n")]
    aggs += [F.max_by(value_of(c), F.col(tiebreak)).alias(f"_h_last{k}")
             for k, c in enumerate(spec.previous)]
    aggs += [F.max(v).alias(f"_h_smb{i}") for i, v in enumerate(mb)]
    aggs += [F.max(v).alias(f"_h_smt{i}") for i, v in enumerate(mt)]
    summary = x.groupBy(*surrogate).agg(*aggs)

    w_s = Window.partitionBy(*key_cols).orderBy(*[F.col(c) for p in slices for c in pairs[p]])
    w_s_before = w_s.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.coalesce(F.sum("_h_n").over(w_s_before), F.lit(0)).alias("_h_cn")]
    carry_cols += [F.lag(f"_h_last{k}").over(w_s).alias(f"_h_cp{k}") for k in range(len(spec.previous))]
    carry_cols += [F.max(f"_h_smb{i}").over(w_s_before).alias(f"_h_cmb{i}") for i in range(len(mb))]
    carry_cols += [F.max(f"_h_smt{i}").over(w_s_before).alias(f"_h_cmt{i}") for i in range(len(mt))]
    carry = summary.select(*surrogate, *carry_cols)

    out = x.join(carry, on=surrogate, how="left")
    first = F.col("_h_rn") == 1
    for k in range(len(spec.previous)):
        out = out.withColumn(f"_h_p{k}", F.when(first, F.col(f"_h_cp{k}")).otherwise(F.col(f"_h_p_in{k}")))
    for i in range(len(mb)):
        out = out.withColumn(f"_h_mb{i}", F.greatest(f"_h_mb_in{i}", f"_h_cmb{i}"))
    for i in range(len(mt)):
        out = out.withColumn(f"_h_mt{i}", F.greatest(f"_h_mt_in{i}", f"_h_cmt{i}"))
    if spec.position:
        out = out.withColumn("_h_pos", (F.col("_h_rn") + F.col("_h_cn")).cast("int"))
    return _finish(out, df.columns, spec, pairs)


def _finish(out: DataFrame, base_cols: list[str], spec: HistorySpec,
            pairs: dict[str, tuple[str, str]]) -> DataFrame:
    def base(c):
        if c not in pairs:
            return F.col(c)
        is_null, value = pairs[c]
        return F.when(~F.col(is_null), F.col(value)).alias(c)
    cols = [base(c) for c in base_cols]
    cols += [F.col(f"_h_p{k}").alias(spec.prefix + c) for k, c in enumerate(spec.previous)]
    cols += [F.col(f"_h_mb{i}").alias(name) for i, name in enumerate(spec.max_before)]
    cols += [F.col(f"_h_mt{i}").alias(name) for i, name in enumerate(spec.max_through)]
    if spec.position:
        cols.append(F.col("_h_pos").alias(spec.position))
    return out.select(*cols)


def match_next(left: DataFrame, right: DataFrame, keys: list[str], left_date: str,
               right_date: str, same_day: bool = False) -> DataFrame:
    """Forward as-of join: each ``left`` row with every ``right`` row of the same
    keys dated on the smallest ``right_date`` after its ``left_date`` (on or
    after with ``same_day``). Left rows without such a date drop out; ties on
    that date are all kept; one right row can serve several left rows.

    The search runs on distinct (keys, date) pairs only, so its window holds at
    most one row per distinct date of a group; the two equi-joins that follow
    are keyed by (keys, date), which spreads a large group over its dates."""
    l_days = left.where(F.col(left_date).isNotNull()).select(
        *keys, F.col(left_date).alias("_m_day"), F.lit(False).alias("_m_r"))
    r_days = right.where(F.col(right_date).isNotNull()).select(
        *keys, F.col(right_date).alias("_m_day"), F.lit(True).alias("_m_r"))
    days = (l_days.unionByName(r_days).groupBy(*keys, "_m_day")
            .agg(F.max("_m_r").alias("_m_has_r"), F.min(F.col("_m_r")).alias("_m_only_r")))
    w = (Window.partitionBy(*keys).orderBy(F.col("_m_day").desc())
         .rowsBetween(Window.unboundedPreceding, 0 if same_day else -1))
    nxt = (days.withColumn("_m_next", F.min(F.when(F.col("_m_has_r"), F.col("_m_day"))).over(w))
           .where(~F.col("_m_only_r") & F.col("_m_next").isNotNull())
           .select(*[F.col(k).alias(f"_m_k_{k}") for k in keys],
                   F.col("_m_day").alias("_m_lday"), "_m_next"))
    lj = left.join(nxt, on=[left[k] == nxt[f"_m_k_{k}"] for k in keys]
                   + [left[left_date] == nxt["_m_lday"]], how="inner")
    lj = lj.drop(*[f"_m_k_{k}" for k in keys], "_m_lday")
    rr = right.select(*[F.col(k).alias(f"_m_rk_{k}") for k in keys],
                      *[c for c in right.columns if c not in keys])
    out = lj.join(rr, on=[lj[k] == rr[f"_m_rk_{k}"] for k in keys]
                  + [lj["_m_next"] == rr[right_date]], how="inner")
    return out.drop("_m_next", *[f"_m_rk_{k}" for k in keys])
