"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of slots serves all languages: a slot holds a bit for each, in as many 64-bit masks as
they need. An n-gram of a language sets that language's bit in a few slots, so one lookup of the
same slots returns every language that contains the n-gram. The share of a text's n-grams that each
language contains, less what chance would give in a filter as full as that language's, decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20
HASHES = 3
GRAM = 4
BITS = np.int64(1) << np.arange(64)
CHUNK = 1 << 20
#: N-grams of a language that count as few.
FEW = 100_000
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass
class LanguageFilters:
    languages: list[str]
    slots: np.ndarray
    masks: np.ndarray
    by_chance: np.ndarray

    def table(self) -> np.ndarray:
        """The languages' bits by slot, a row for every 64 languages."""
        table = np.zeros((len(self.masks), SLOTS), np.int64)
        table[:, self.slots] = self.masks
        return table


def _letters(text: str | None) -> str:
    """Lower-case letters, with a space for each run of anything else."""
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return letters if any(c.isalpha() for c in letters) else ""


def _grams(letters: str) -> Iterator[np.ndarray]:
    """The n-grams of words and their borders as numbers, in chunks; one at least for any letter."""
    codes = np.frombuffer(f" {letters} ".ljust(GRAM).encode("utf-32-le"), np.uint32).astype(np.uint64)
    for at in range(0, len(codes) - GRAM + 1, CHUNK):
        part = codes[at:at + CHUNK + GRAM - 1]
        value = np.zeros(len(part) - GRAM + 1, np.uint64)
        for i in range(GRAM):
            value = value * np.uint64(0x100000001B3) + part[i:len(part) - GRAM + 1 + i]
        yield value


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(HASHES):
        mixed = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * i * 0x632BE59BD9B4E019 & (1 << 64) - 1)
        yield (mixed >> np.uint64(44)).astype(np.int64)


def train_language(docs: DataFrame, max_documents: int = 20_000, least_share: float = 0.05) -> LanguageFilters:
    """Filters from ``doc_id``, ``text`` and ``lang``; rows without a language are left out.

    Every language is learnt, however rare. Counts n-grams in all rows of a language, or in about
    ``max_documents`` of them, chosen by a hash, if it has more. A language contains an n-gram if it
    is at least ``least_share`` as frequent there as in the language that has it most, so that a few
    wrong labels or quotations don't blur the filters. A language of few texts says little about how
    frequent an n-gram is, so it hardly takes any from others. The driver gets the slots in use, whose
    number is fixed, and never texts or n-grams."""
    labelled = docs.where("lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).sort("lang").collect()}
    languages = list(sizes)
    place = {lang: i for i, lang in enumerate(languages)}
    shares = docs.sparkSession.createDataFrame([(lang, max_documents / n) for lang, n in sizes.items()], "lang string, taken double")
    drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    rows = labelled.join(F.broadcast(shares), "lang").where(drawn < F.col("taken"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                parts = [g for text in texts if (letters := _letters(text)) for g in _grams(letters)]
                if parts:
                    grams, counts = np.unique(np.concatenate(parts), return_counts=True)
                    yield pd.DataFrame({"gram": grams.view(np.int64), "lang": place[lang], "n": counts})

    counted = rows.select("text", "lang").mapInPandas(count, "gram long, lang int, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    counted = counted.persist()
    totals = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    total = F.array(*[F.lit(float(totals.get(i, 1))) for i in range(max(1, len(languages)))])
    shares = counted.select("gram", "lang", (F.col("n") / F.get(total, F.col("lang"))).alias("share"),
                            (F.col("n") / (F.get(total, F.col("lang")) + FEW)).alias("sure"))
    by_gram = shares.groupBy("gram").agg(F.max("sure").alias("most"), F.collect_list(F.struct("lang", "share")).alias("own"))

    def mask(first: int) -> Column:
        """The bits of the 64 languages from ``first`` on that contain the n-gram."""
        own = F.filter("own", lambda x: x["lang"].between(first, first + 63) & (x["share"] >= least_share * F.col("most")))
        return F.aggregate(own, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), x["lang"] - first)))

    columns = [f"mask{first}" for first in range(0, max(1, len(languages)), 64)]
    masks = by_gram.select("gram", *[mask(64 * i).alias(name) for i, name in enumerate(columns)])

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for slots in _slots(batch["gram"].to_numpy().view(np.uint64)):
                yield pd.DataFrame({"slot": slots, **{name: batch[name] for name in columns}})

    found = (masks.mapInPandas(spread, ", ".join(f"{name} long" for name in ["slot", *columns]))
             .groupBy("slot").agg(*[F.bit_or(name).alias(name) for name in columns]).toPandas())
    counted.unpersist()
    bits = np.ascontiguousarray(found[columns].to_numpy(np.int64).T)
    full = np.array([np.count_nonzero(bits[i // 64] & BITS[i % 64]) / SLOTS for i in range(len(languages))])
    return LanguageFilters(languages, found["slot"].to_numpy(np.int64), bits, full ** HASHES)


def identify(letters: str, table: np.ndarray, by_chance: np.ndarray) -> np.ndarray:
    """Per language, the share of the text's n-grams that it contains, corrected for chance."""
    hits, n = np.zeros(len(by_chance)), 0
    for grams in _grams(letters):
        first, *others = _slots(grams)
        for at, part in zip(range(0, len(hits), 64), table):
            masks = part[first]
            for slots in others:
                masks &= part[slots]
            hits[at:at + 64] += [np.count_nonzero(masks & bit) for bit in BITS[:len(hits) - at]]
        n += len(grams)
    return np.clip((hits / n - by_chance) / (1 - by_chance), 0, 1)


def _judge(texts: pa.Array, filters: LanguageFilters, table: np.ndarray) -> tuple[list[str], list[float]]:
    names, scores = [], []
    for text in texts:
        letters = _letters(text.as_py())
        shares = identify(letters, table, filters.by_chance) if letters and filters.languages else np.zeros(0)
        names.append(filters.languages[int(shares.argmax())] if len(shares) else UNKNOWN)
        scores.append(float(shares.max(initial=0.0)))
    return names, scores


def predict_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, one row per row of ``docs``.

    Reads only ``text``, in full. The score is the corrected share of n-grams that the language
    contains, 0 to 1. Texts that are null or hold no letters are ``und`` with score 0, as is
    everything if no language was learnt; ties go to the first language by name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = filters.table()
        for batch in batches:
            names, scores = _judge(batch.column(1), filters, table)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, filters: LanguageFilters, least_score: float = 0.5) -> DataFrame:
    """``docs`` without texts that have no letters or whose best language contains less than
    ``least_score`` of their n-grams. Columns stay as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = filters.table()
        for batch in batches:
            names, scores = _judge(batch.column("text"), filters, table)
            yield batch.filter(pa.array([n != UNKNOWN and s >= least_score for n, s in zip(names, scores)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
