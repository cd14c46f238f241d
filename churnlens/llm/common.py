"""Helpers that the training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
KEY = ["__key1", "__key2"]


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with two 64-bit hashes of id and text, which name a row in joins.

    Unlike ``doc_id`` they are never null, and tell apart rows that share an id but not a text."""
    return docs.withColumns({KEY[0]: F.xxhash64("doc_id", "text"), KEY[1]: F.xxhash64(F.lit("text"), "text", "doc_id")})


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth, by the CRC-32 of its id as text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """About ``bound`` rows at most, chosen by a hash of ``key``, so that reruns agree."""
    n = rows.count()
    share = min(1.0, bound / max(n, 1))
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
