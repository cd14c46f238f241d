"""Column-level building blocks shared by all operators.

Everything here returns a ``Column`` made of Spark built-ins, so expressions stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vocabularies of the ledger, matched exactly (case-sensitive, no trimming).
PRODUCTS = ("base", "uhd", "sport")
STATUSES = ("active", "churned")
SUB_TYPES = ("new", "renewal", "winback", "churned")

# Month/day/year text: one or two digit month and day, four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text into a date; anything that is not a real calendar
    day in that shape (two-digit years, ISO text, ``2/30/2025``, blanks) is NULL."""
    s = col(c)
    return F.when(s.rlike(MDY_PATTERN), F.try_to_date(s, "M/d/yyyy"))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, keeping case and Unicode."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def nfc(c: str | Column) -> Column:
    """Unicode NFC composition, evaluated in the JVM by ICU (bundled with Spark).

    ASCII text is already composed; it is recognised by its character count
    equalling its UTF-8 byte count and passes through, so the reflective call
    runs only on the rare values with other characters."""
    s = col(c)
    return (F.when(F.length(s) == F.octet_length(s), s)
            .when(s.isNotNull(), F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"),
                                                 F.lit("compose"), s, F.lit(False))))


def norm_country(c: str | Column) -> Column:
    """Comparable country key: trimmed, NFC-composed, lower-cased; empty becomes NULL."""
    s = F.lower(nfc(strip_ws(c)))
    return F.when(s != "", s)


def month_index(d: str | Column) -> Column:
    """Months since year 0 for a date, so month differences are plain subtraction."""
    d = col(d)
    return F.year(d) * 12 + F.month(d) - 1


def months_apart(earlier: str | Column, later: str | Column) -> Column:
    """Whole calendar months between the months of two dates (12 * years + months)."""
    return (month_index(later) - month_index(earlier)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("long"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def bands(value: str | Column, edges: list[tuple[int | None, int | None, str]]) -> Column:
    """First band whose inclusive [low, high] holds value; NULL bounds are open."""
    v = col(value)
    expr = None
    for low, high, label in edges:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (v >= low)
        if high is not None:
            cond = cond & (v <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def seeded_uniform_int(seed: int, key: str | Column, low: int, high: int, purpose: str = "") -> Column:
    """Integer in [low, high] drawn from a hash of (seed, purpose, key).

    Unlike ``rand(seed)``, the value depends only on the key, so it is the same
    under any partitioning, row order or task retry."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), col(key))
    return (F.lit(low) + F.pmod(h, F.lit(high - low + 1))).cast("long")
