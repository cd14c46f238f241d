"""Removing passages that repeat across documents, by sliding sentence spans.

Every run of several consecutive sentences gets a hash. Runs that occur more than once keep their
first occurrence; the sentences that any other occurrence covers go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import KEY, with_key
from churnlens.sources.tables import stored

MARKS = re.compile(rb"[.!?\n]+")
SPACES = b" \t\n\v\f\r"
LONGEST = 25
SENTENCES, WORDS = 3, 20

# Patterns on UTF-8. Chinese and Japanese characters count as half a word, those of Tibetan, Thai, Lao,
# Khmer and Burmese as a quarter: these scripts put no spaces between words.
HALVES = rb"[\xe3-\xe9]..|\xf0[\xa0-\xb3].."
QUARTERS = rb"\xe0[\xb8-\xbf].|\xe1[\x80\x81\x9e\x9f].|\xe1\x82[\x80-\x9f]"
LENGTHS = {None: 1, 1: 1 / 2, 2: 1 / 4}
WORD = re.compile(rb"[^ \t\n\v\f\r]+")
WORD_OR_CHARACTER = re.compile(rb"(%b)|(%b)|(?:[^ \t\n\v\f\r\xe0\xe1\xe3-\xe9\xf0]+|(?!%b|%b)[^ \t\n\v\f\r])+"
                               % (HALVES, QUARTERS, HALVES, QUARTERS), re.DOTALL)
OTHER_MARKS = re.compile(rb"(?:[.!?\n]|%b)+" % b"|".join(mark.encode() for mark in "。｡．！？؟۔।॥።፧།။។៕"))
OTHER_SCRIPTS = re.compile(rb"[\xd8-\xdb\xe0\xe1\xe3-\xe9\xef\xf0]")


def _cuts(words: list[bytes], total: list[float]) -> list[int]:
    """Before which words to cut a long sentence. ``total`` is the length up to each word.

    These are the words that, hashed with the two after them, are the least of some stretch of
    ``LONGEST`` words. Whatever stands around a passage, it is cut at the same words, and no piece is
    longer than a stretch. Where few words recur all the time, equal ones are cut as rarely as that allows."""
    values = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3])) for i in range(len(words))]
    above, least = [], []
    for i, value in enumerate([*values, -1]):
        while above and values[above[-1]] >= value:
            at = above.pop()
            if total[i] - total[above[-1] + 1 if above else 0] >= LONGEST:
                least.append(at)
        above.append(i)
    least.sort()
    cuts: list[int] = []
    for at, after in zip(least, [*least[1:], len(words)]):
        if not cuts or values[at] != values[cuts[-1]] or total[after] - total[cuts[-1]] > LONGEST:
            cuts.append(at)
    return cuts


def sentences(text: bytes) -> tuple[list[int], list[bytes], list[float]]:
    """Where each sentence starts, its words with single spaces, and its length in words.

    Sentences end after ``.``, ``!`` or ``?`` before white space, after the marks of other scripts, and at
    line breaks. One of more than ``LONGEST`` words counts as several, cut where its words say so."""
    starts, lines, lengths, at = [], [], [], 0
    others = OTHER_SCRIPTS.search(text)
    marks = [m.end() for m in (OTHER_MARKS if others else MARKS).finditer(text)]
    for end in [*(end for end in marks if text[end - 1] == 10 or text[end - 1] > 127 or text[end:end + 1] in SPACES), len(text)]:
        words = text[at:end].split()
        if words and (others or len(words) > LONGEST):
            found = (WORD_OR_CHARACTER if others else WORD).finditer(text, at, end)
            words, places, sizes = zip(*((m[0], m.start(), LENGTHS[m.lastindex]) for m in found))
            total = [0, *accumulate(sizes)]
            cuts = [0, *(_cuts(words, total) if total[-1] > LONGEST else []), len(words)]
            for a, b in pairwise(cuts):
                if a < b:
                    starts.append(places[a] if a else at)
                    lines.append(b" ".join(words[a:b]))
                    lengths.append(total[b] - total[a])
        elif words:
            starts.append(at)
            lines.append(b" ".join(words))
            lengths.append(len(words))
        at = end
    return starts, lines, lengths


def spans(lines: list[bytes], lengths: list[float]) -> np.ndarray:
    """Hash, first and last sentence (as rows) of every run that has ``SENTENCES`` sentences and
    ``WORDS`` words and is the shortest such run from its first or to its last sentence."""
    n = len(lines)
    total = np.zeros(n + 1)
    np.cumsum(lengths, out=total[1:])
    at = np.arange(n)
    last = np.maximum(at + SENTENCES, np.searchsorted(total, total[:-1] + WORDS)) - 1
    first = np.minimum(at - SENTENCES + 1, np.searchsorted(total, total[1:] - WORDS, side="right") - 1)
    runs = np.unique(np.concatenate([(at * n + last)[last < n], (first * n + at)[first >= 0]]))
    ends = list(accumulate(len(line) + 1 for line in lines))
    starts, text = [0, *ends], b" ".join(lines)
    a, b = np.divmod(runs, max(n, 1))
    hashes = [xxhash.xxh64_intdigest(text[starts[i]:ends[j] - 1]) for i, j in zip(a.tolist(), b.tolist())]
    return np.array([np.array(hashes, np.uint64).view(np.int64), a, b])


def _occurrences(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [spans(*sentences(text.as_py() or b"")[1:]) for text in part.column(2)]
                rows = np.repeat(np.arange(len(found)), [x.shape[1] for x in found])
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), part.column(1).take(pa.array(rows)),
                                                  *map(pa.array, np.concatenate(found, axis=1))], [*KEY, "span", "first", "last"])

    return docs.select(*KEY, F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"{KEY[0]} long, {KEY[1]} long, span long, first long, last long")


def repeated_sentences(docs: DataFrame) -> DataFrame:
    """Per document with any, the runs of sentences (``first``, ``last``) that repeat an earlier
    one. ``docs`` needs ``doc_id``, ``text`` and the keys of ``with_key``.

    Earlier means a smaller id, then an earlier place. The first pass counts only hashes. The
    second keeps the occurrences of hashes that repeat, which are few; a passage that very many
    documents share is one row of the small side of both joins, so Spark can split the other."""
    repeated = stored(_occurrences(docs).groupBy("span").agg(F.count("*").alias("n")).where("n > 1").select("span"))
    found = stored(_occurrences(docs).join(repeated, "span")
                   .join(docs.select("doc_id", *KEY).distinct(), KEY))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *KEY, "first")
    original = stored(found.groupBy("span").agg(F.min(place).alias("original")))
    return (found.join(original, "span").where(place != F.col("original"))
            .groupBy(*KEY).agg(F.collect_set(F.struct("first", "last")).alias("runs")))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the sentences that repeat a passage of an earlier document or place.

    A passage is a run of at least three sentences and 20 words (a long sentence counts as
    several, so that repeats are found without sentence marks too). ``text`` loses its repeats, and ``n_chars``, where there is such a column, follows.
    Other columns and texts without repeats stay as they are, null and empty ones too. A document
    of which nothing is left stays with an empty text. Rows with equal id and text are one document
    and keep equal texts."""
    keyed, columns = with_key(docs), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, runs in zip(batch.column("text"), batch.column("__runs")):
                text, runs = text.as_py(), runs.as_py()
                if runs:
                    data = text.encode()
                    starts = [*sentences(data)[0], len(data)]
                    gone = np.zeros(len(starts), np.int64)
                    for r in runs:
                        gone[r["first"]] += 1
                        gone[r["last"] + 1] -= 1
                    gone = np.cumsum(gone)
                    text = b"".join(data[a:b] for a, b, g in zip(starts, starts[1:], gone) if not g).decode().strip()
                texts.append(text)
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))
            yield batch.select(columns)

    runs = repeated_sentences(keyed.select("doc_id", "text", *KEY)).withColumnRenamed("runs", "__runs")
    left = keyed.join(runs, KEY, "left").drop(*KEY).mapInArrow(cut, docs.schema)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left
