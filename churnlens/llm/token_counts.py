"""Token counts of whole documents, attributed to their sections.

Encoding sections one by one would give other tokens than encoding the document, so each document
is encoded once. Byte-level tokens add up to the text, which gives every token its characters.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What counts as white space in that pattern, very many in a row.
LONG_BLANK = re.compile(r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{100000,}")
SECTION = "struct<section:int,first_char:bigint,n_tokens:bigint>"


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: per line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode(text: str, encoding: tiktoken.Encoding, whole: tiktoken.Encoding) -> list[int]:
    """The tokens of ``text``. White space by the hundred thousand is too much for the pattern that cuts
    texts into pieces, so it is cut here, by the same rule: all of it but the last character, which
    belongs to the word that follows. ``whole`` encodes such a piece."""
    tokens, at = [], 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end() if blank.end() == len(text) else blank.end() - 1
        tokens += encoding.encode_ordinary(text[at:blank.start()]) + whole.encode_ordinary(text[blank.start():end])
        at = end
    return tokens + encoding.encode_ordinary(text[at:])


def token_starts(text: str, tokens: list[int], sizes: np.ndarray) -> np.ndarray:
    """The character in which each token begins."""
    tokens = np.array(tokens, np.int64)
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return character[np.cumsum(sizes[tokens]) - sizes[tokens]]


def section_starts(text: str) -> np.ndarray:
    """Where sections begin: at the start of the text and after each run of line breaks."""
    breaks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 10) + 1
    own = breaks[np.append(np.diff(breaks) > 1, True)] if len(breaks) else breaks
    return np.unique(np.concatenate([[0], own[own < len(text)]])).astype(np.int64)


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``sections``: each section's number from 0, first character and
    tokens. One row per row of ``docs``; reads ``text``, in full, and ignores other columns.

    A section is a paragraph with the line breaks after it. A token belongs to the section in which
    it begins, also if it reaches into the next, so the sections' tokens add up to the document's.
    Null and empty texts have no tokens and no sections.

    ``vocabulary`` is a rank file of a byte-level tokenizer, by default the 50,000 tokens in the
    folder that TOKENIZER_DIR names. It is read once and sent along; its size doesn't depend on the
    documents."""
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, whole = [tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                           for pattern in (SPLIT, r"(?s:.+)")]
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        for batch in batches:
            totals, sections = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                own = []
                if text:
                    starts = section_starts(text)
                    tokens = token_starts(text, encode(text, encoding, whole), sizes)
                    counts = np.bincount(np.searchsorted(starts, tokens, side="right") - 1, minlength=len(starts))
                    own = [{"section": i, "first_char": a, "n_tokens": n} for i, (a, n) in enumerate(zip(starts.tolist(), counts.tolist()))]
                totals.append(sum(s["n_tokens"] for s in own))
                sections.append(own)
            kind = pa.list_(pa.struct([("section", pa.int32()), ("first_char", pa.int64()), ("n_tokens", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(sections, kind)],
                                             ["doc_id", "n_tokens", "sections"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(run, f"doc_id {kind}, n_tokens bigint, sections array<{SECTION}>")
