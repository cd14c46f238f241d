"""The subscription ledger: raw load, validation, de-duplication, clean table.

A raw ledger row is one version of one subscription of one customer, as loaded
from billing: dates are ``M/d/yyyy`` text, re-delivered batches repeat rows with
the same ``row_seq``, and a few rows are broken. ``clean_ledger`` turns that into
the typed table every metric reads; ``quarantine`` lists what it rejects and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import PRODUCTS, STATUSES, SUB_TYPES, parse_mdy, strip_ws
from churnlens.operators.history import HistorySpec, history

CLEAN_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("external_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("offer_period", T.StringType()),
    T.StructField("subscription_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("is_latest", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("sub_type", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("expiry_date", T.DateType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("start_month", T.DateType()),
    T.StructField("usage_minutes", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]


# Column names of the legacy wide ledger export, mapped to ours.
LEGACY_COLUMNS = {
    "CustomerID": "customer_id",
    "CusExtID": "external_id",
    "Country": "country",
    "Direct_Indirect": "channel",
    "Product_name": "product",
    "Offer_period": "offer_period",
    "Subscription_ID": "subscription_id",
    "Subscription_version": "version",
    "Subscription_latest": "is_latest",
    "Subscription_status": "status",
    "Subscription_type": "sub_type",
    "Subscription_start_date": "start_date",
    "Expiry_date": "expiry_date",
    "Subsc_Cal_date": "event_date",
    "Usage_minutes": "usage_minutes",
}


def _in_vocab(c: str, values: tuple[str, ...]):
    return F.coalesce(F.col(c).isin(*values), F.lit(False))


def rejection_reason():
    """First failing check of a raw row, NULL when the row is valid."""
    return (F.when(parse_mdy("start_date").isNull(), F.lit("bad_start_date"))
            .when(parse_mdy("expiry_date").isNull(), F.lit("bad_expiry_date"))
            .when(~_in_vocab("product", PRODUCTS), F.lit("bad_product"))
            .when(~_in_vocab("status", STATUSES), F.lit("bad_status"))
            .when(~_in_vocab("sub_type", SUB_TYPES), F.lit("bad_sub_type")))


def is_valid():
    return (parse_mdy("start_date").isNotNull() & parse_mdy("expiry_date").isNotNull()
            & _in_vocab("product", PRODUCTS) & _in_vocab("status", STATUSES)
            & _in_vocab("sub_type", SUB_TYPES))


def typed_columns():
    """Raw columns cast to the clean schema (dates parsed, flags as booleans)."""
    start = parse_mdy("start_date")
    return [
        F.col("row_seq").cast("long").alias("row_seq"),
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("external_id").cast("long").alias("external_id"),
        strip_ws("country").alias("country"),
        strip_ws("channel").alias("channel"),
        F.col("product"),
        F.col("offer_period"),
        F.col("subscription_id").cast("long").alias("subscription_id"),
        F.col("version").cast("int").alias("version"),
        F.when(F.col("is_latest") == 1, True).when(F.col("is_latest") == 0, False).alias("is_latest"),
        F.col("status"),
        F.col("sub_type"),
        start.alias("start_date"),
        parse_mdy("expiry_date").alias("expiry_date"),
        parse_mdy("event_date").alias("event_date"),
        F.trunc(start, "month").alias("start_month"),
        F.col("usage_minutes").cast("long").alias("usage_minutes"),
        F.col("loaded_at"),
    ]


# Columns metrics filter on. Copies of a row_seq agree on them, so adding them
# to the de-duplication key changes nothing, but it lets Spark push a metric's
# filter on them below the de-duplication shuffle.
DEDUPE_KEYS = ["row_seq", "customer_id", "status", "sub_type", "is_latest"]


def dedupe_rows(raw: DataFrame) -> DataFrame:
    """One row per ``row_seq``. Rows sharing a ``row_seq`` are copies of one
    delivery, so keeping any one of them loses nothing. The shuffle is keyed
    by ``row_seq`` (with columns the copies share), which spreads evenly
    whatever the customer skew."""
    return raw.dropDuplicates(DEDUPE_KEYS)


def clean_ledger(raw: DataFrame) -> DataFrame:
    """Valid raw rows, one per ``row_seq``, typed as ``CLEAN_SCHEMA``.

    Validation runs before de-duplication so rejected rows never reach the
    shuffle; copies are identical, so they are all valid or all rejected."""
    return dedupe_rows(raw.where(is_valid())).select(*typed_columns())


def valid_rows(raw: DataFrame) -> DataFrame:
    """Valid raw rows typed as ``CLEAN_SCHEMA``, copies of a delivery kept.

    Copies of one ``row_seq`` are identical, so metrics built only from
    aggregates that ignore repeated rows (maximum, minimum, logical OR,
    distinct counts) give the same result on these rows as on
    ``clean_ledger``, without the shuffle that drops the copies."""
    return raw.where(is_valid()).select(*typed_columns())


# Columns that order a customer's rows where a ledger has no load positions; those after the start
# date decide between equal ones.
LOAD_ORDER = ["start_date", "version", "subscription_id", "external_id", "country", "channel", "product",
              "offer_period", "is_latest", "status", "sub_type", "expiry_date", "event_date", "usage_minutes"]


def load_ledger(source: DataFrame, columns: dict[str, str] | None = None, buckets: int = 4096) -> DataFrame:
    """A clean ledger from a source with other column names and without load positions.

    ``columns`` maps the source's names to the raw ledger's (``LEGACY_COLUMNS`` by default). Rows that
    are equal in every column count once; rows that fail validation are left out. ``position`` numbers
    a customer's rows along ``LOAD_ORDER``, NULLs last, and ``row_seq`` is unique and rises with it, so
    every metric job can run on the result. The same rows in any order give the same result.

    Positions are found per start day and carried on, so a large account is split. A row's ``row_seq`` is
    its customer's bucket followed by its place in the bucket; more customers call for more ``buckets``,
    at most 32,768."""
    mapping = LEGACY_COLUMNS if columns is None else columns
    raw = source.select([F.col(c).alias(mapping.get(c, c)) for c in source.columns]).distinct()
    typed = (raw.withColumns({"row_seq": F.lit(None).cast("long"), "loaded_at": F.lit(None).cast("timestamp")})
             .where(is_valid()).select(*typed_columns()).drop("row_seq", "loaded_at"))
    rest = F.struct(*[x for c in LOAD_ORDER[1:] for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    placed = history(typed.withColumn("_rest", rest), ["customer_id"], ["start_date", "_rest"], HistorySpec(position="position"))
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets))
    before = Window.partitionBy("_bucket").orderBy("customer_id").rowsBetween(Window.unboundedPreceding, -1)
    first = (typed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows")).withColumn("_bucket", bucket)
             .select("customer_id", (F.shiftleft("_bucket", 48) + F.coalesce(F.sum("_rows").over(before), F.lit(0))).alias("_first")))
    return placed.join(first, "customer_id").select(
        "customer_id", "position", (F.col("_first") + F.col("position")).alias("row_seq"), "external_id", "country", "channel",
        "product", "offer_period", "subscription_id", "version", "is_latest", "status", "sub_type", "start_date", "expiry_date",
        "event_date", "start_month", "usage_minutes")


def quarantine(raw: DataFrame) -> DataFrame:
    """Rejected raw rows, one per ``row_seq``, with the first failing check."""
    rejected = raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    return dedupe_rows(rejected).select(
        F.col("row_seq").cast("long").alias("row_seq"),
        F.col("customer_id").cast("long").alias("customer_id"),
        "reason",
        F.col("start_date").alias("raw_start_date"),
        F.col("expiry_date").alias("raw_expiry_date"),
    )


def normalize_dates(raw: DataFrame) -> DataFrame:
    """Every received row (valid or not), one per ``row_seq``, with its text dates
    parsed (NULL where not a real ``M/d/yyyy`` date) and the start month."""
    start = parse_mdy("start_date")
    return dedupe_rows(raw).select(
        F.col("row_seq").cast("long").alias("row_seq"),
        F.col("customer_id").cast("long").alias("customer_id"),
        start.alias("start_date"),
        parse_mdy("expiry_date").alias("expiry_date"),
        parse_mdy("event_date").alias("event_date"),
        F.trunc(start, "month").alias("start_month"),
    )


def ledger_size(raw: DataFrame) -> DataFrame:
    """Rows as received, rows after dropping copies, and customers.

    Counted in three combinable aggregation steps (per ``row_seq``, per
    customer, total) instead of two DISTINCT aggregates, which Spark would
    run by copying every row once per distinct column."""
    per_seq = raw.groupBy("row_seq").agg(F.count(F.lit(1)).alias("copies"),
                                         F.first("customer_id").alias("customer_id"))
    per_customer = per_seq.groupBy("customer_id").agg(F.sum("copies").alias("copies"),
                                                      F.count(F.lit(1)).alias("seqs"))
    return per_customer.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.sum("seqs"), F.lit(0)).cast("long").alias("rows"),
        F.count("customer_id").cast("long").alias("customers"),
    )


# CSV layout that round-trips the clean ledger exactly: header per file, ISO
# dates, empty field for NULL, quoted empty string, RFC 4180 quote doubling,
# white space kept as is.
CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}

EXPORT_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("start_month", "loaded_at")]
EXPORT_SCHEMA = T.StructType([f for f in CLEAN_SCHEMA.fields if f.name in EXPORT_COLUMNS])


def export_csv(clean: DataFrame, path: str) -> None:
    """Write the clean ledger as a folder of CSV files, replacing the folder."""
    clean.select(*EXPORT_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_exported_csv(spark, path: str) -> DataFrame:
    """Read a folder written by ``export_csv`` back with the clean types.

    The reader returns an unquoted empty field as its ``nullValue`` and a
    quoted ``""`` as its ``emptyValue``; naming a NUL character as the NULL
    marker keeps the two apart, so NULL and empty text both survive."""
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = ""
    opts["nullValue"] = "\u0000"
    return spark.read.schema(EXPORT_SCHEMA).options(**opts).csv(path)


# DuckDB form of ``clean_ledger`` over the raw table ``subscription_ledger``:
# the validation, parsing and de-duplication written plainly, as a CTE that the
# reference SQL of the metrics builds on.
CLEAN_LEDGER_CTE = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END AS p_start,
    CASE WHEN regexp_full_match(expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(expiry_date, '%m/%d/%Y') AS DATE) END AS p_expiry,
    CASE WHEN regexp_full_match(event_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(event_date, '%m/%d/%Y') AS DATE) END AS p_event
  FROM subscription_ledger
),
checked AS (
  SELECT *,
    CASE WHEN p_start IS NULL THEN 'bad_start_date'
         WHEN p_expiry IS NULL THEN 'bad_expiry_date'
         WHEN product IS NULL OR product NOT IN ('base', 'uhd', 'sport') THEN 'bad_product'
         WHEN status IS NULL OR status NOT IN ('active', 'churned') THEN 'bad_status'
         WHEN sub_type IS NULL OR sub_type NOT IN ('new', 'renewal', 'winback', 'churned')
           THEN 'bad_sub_type'
    END AS reason
  FROM parsed
),
clean AS (
  SELECT DISTINCT
    CAST(row_seq AS BIGINT) AS row_seq,
    CAST(customer_id AS BIGINT) AS customer_id,
    CAST(external_id AS BIGINT) AS external_id,
    regexp_replace(country, '^\s+|\s+$', '', 'g') AS country,
    regexp_replace(channel, '^\s+|\s+$', '', 'g') AS channel,
    product, offer_period,
    CAST(subscription_id AS BIGINT) AS subscription_id,
    CAST(version AS INTEGER) AS version,
    CASE WHEN is_latest = 1 THEN true WHEN is_latest = 0 THEN false END AS is_latest,
    status, sub_type,
    p_start AS start_date, p_expiry AS expiry_date, p_event AS event_date,
    CAST(date_trunc('month', p_start) AS DATE) AS start_month,
    CAST(usage_minutes AS BIGINT) AS usage_minutes,
    timezone('UTC', loaded_at) AS loaded_at
  FROM checked WHERE reason IS NULL
)
"""

INGEST_LEDGER_SQL = "WITH " + CLEAN_LEDGER_CTE + "SELECT * FROM clean"

LEDGER_QUARANTINE_SQL = "WITH " + CLEAN_LEDGER_CTE + """
SELECT DISTINCT CAST(row_seq AS BIGINT) AS row_seq, CAST(customer_id AS BIGINT) AS customer_id,
       reason, start_date AS raw_start_date, expiry_date AS raw_expiry_date
FROM checked WHERE reason IS NOT NULL
"""

NORMALIZE_DATES_SQL = "WITH " + CLEAN_LEDGER_CTE + """
SELECT DISTINCT CAST(row_seq AS BIGINT) AS row_seq, CAST(customer_id AS BIGINT) AS customer_id,
       p_start AS start_date, p_expiry AS expiry_date, p_event AS event_date,
       CAST(date_trunc('month', p_start) AS DATE) AS start_month
FROM parsed
"""

LEDGER_SIZE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(DISTINCT row_seq) AS BIGINT) AS rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM subscription_ledger
"""

EXPORT_LEDGER_CSV_SQL = "WITH " + CLEAN_LEDGER_CTE + """
SELECT row_seq, customer_id, external_id, country, channel, product, offer_period,
       subscription_id, version, is_latest, status, sub_type, start_date, expiry_date,
       event_date, usage_minutes
FROM clean
"""


def with_clean(select_sql: str, *ctes: str) -> str:
    """DuckDB query over the clean ledger: ``WITH <clean>, <ctes> <select_sql>``."""
    parts = [CLEAN_LEDGER_CTE.strip()] + [c.strip() for c in ctes]
    return "WITH " + ",\n".join(parts) + "\n" + select_sql


LATEST_CTE = "latest AS (SELECT * FROM clean WHERE is_latest)"
