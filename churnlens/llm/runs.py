"""Periodic runs: stretches of a text that repeat the same few words over and over.

Stretches of 1, 2, 4 ... words get numbers, equal stretches equal ones. At each of these scales a hash
of the numbers selects positions by what stands around them, so equal surroundings have equal
selected positions (a string synchronising set). Two neighbouring selected positions with equal
surroundings propose a period, and the stretch is extended word by word from there. Nothing is
selected inside stretches with a much smaller period: smaller scales have found those, and the
smallest periods are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMES = 4  # how often a run holds its period at least
DIRECT = 8  # smaller periods are compared directly; a power of two
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
GOLDEN = np.int64(0x1E3779B97F4A7C15)
NEVER = np.int64((1 << 63) - 1)


def _direct(words: np.ndarray) -> list[np.ndarray]:
    """Runs with periods below ``DIRECT``, as rows of start, length and period."""
    found: list[np.ndarray] = []
    for period in range(1, min(DIRECT, len(words) // TIMES + 1)):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        first, last = np.flatnonzero(np.diff(same)).reshape(-1, 2).T
        long = last - first >= (TIMES - 1) * period
        runs = np.stack([first, last - first + period, np.full(len(first), period)], axis=1)[long]
        for divisor in range(1, period // 2 + 1):  # such a run has that period already
            if period % divisor == 0 and len(runs) and len(found[divisor - 1]):
                known = found[divisor - 1]
                at = np.searchsorted(known[:, 0], runs[:, 0], side="right") - 1
                runs = runs[(at < 0) | (known[at, 0] + known[at, 1] < runs[:, 0] + runs[:, 1])]
        found.append(runs)
    return found


def _covered(first: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any stretch from ``first`` to before ``end``."""
    return np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0


def _selected(names: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The positions whose hash, or that of the position ``scale`` later, is the least from one to
    the other. Positions where a period of at most a quarter of ``scale`` holds don't take part."""
    hashes = (names + np.int64(1)) * GOLDEN & NEVER
    dense = runs[(runs[:, 2] * TIMES <= scale) & (runs[:, 1] >= scale)]
    hashes[_covered(dense[:, 0], dense[:, 0] + dense[:, 1] - scale + 1, len(hashes))] = NEVER
    least, width = hashes, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], hashes[scale:])
    return np.flatnonzero((least != NEVER) & ((least == hashes[:-scale]) | (least == hashes[scale:])))


def _proposed(names: list[np.ndarray], scale: int, runs: np.ndarray) -> np.ndarray:
    """Runs with periods from ``scale`` to twice as much, found from equal surroundings."""
    level = len(names) - 2
    at = _selected(names[level], scale, runs)
    at = at[np.argsort(names[level + 1][at], kind="stable")]
    around = names[level + 1][at]
    period = np.diff(at)
    pair = (around[1:] == around[:-1]) & (period >= scale) & (period < 2 * scale)
    first, period = at[:-1][pair], period[pair]
    if not len(first):
        return np.zeros((0, 3), np.int64)

    # Pairs whose surroundings touch lie in one run.
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    apart = np.append(True, (np.diff(period) != 0) | (np.diff(first) > 2 * scale))
    last = first[np.append(apart[1:], True)] + 2 * scale
    first, period = first[apart], period[apart]
    for back in range(level, -1, -1):
        size, own = 1 << back, names[back]
        to = np.maximum(first - size, 0)
        first = np.where((first >= size) & (own[to] == own[to + period]), to, first)
        room = last + period + size <= len(names[0])
        to = np.where(room, last, 0)
        last = np.where(room & (own[to] == own[to + period]), last + size, last)
    length = last - first + period
    return np.stack([first, length, period], axis=1)[length >= TIMES * period]


def periodic_runs(words: np.ndarray, shortest: int = 6) -> np.ndarray:
    """Every run of ``words`` (numbers, equal for equal words) as rows of start, length and smallest
    period, by start and period.

    A run holds its period at least four times, has at least ``shortest`` words, and can't be
    extended to either side."""
    runs = np.concatenate([np.zeros((0, 3), np.int64), *_direct(words)])
    names, scale = [words.astype(np.int64)], 1
    while TIMES * scale <= len(words):
        pairs = names[-1][:-scale] * len(words) + names[-1][scale:]
        distinct, renamed = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):  # no stretch this long occurs twice
            break
        names.append(renamed)
        if scale >= DIRECT:
            runs = np.concatenate([runs, _proposed(names, scale, runs)])
        scale *= 2
    runs = runs[runs[:, 1] >= shortest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(docs: DataFrame, shortest: int = 6) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (start, length and period in words, by start and period) and
    ``collapsed``: the words joined by one space, of each run only those of its first period.

    Words end at ASCII white space. See ``periodic_runs`` for what a run is. One row per row of
    ``docs``, each by itself: repeated rows have equal results, other columns are ignored, and an
    empty table has an empty result. Null and empty texts have no words, no runs and an empty
    ``collapsed``. Time grows with n log^2 n in a text's words, memory with n log n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, texts = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                numbers: dict[bytes, int] = {}
                runs = periodic_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), shortest)
                if len(runs):
                    extra = _covered(runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1], len(words))
                    kept = [words[i] for i in np.flatnonzero(~extra)]
                else:
                    kept = words
                sizes.append(len(words))
                found.append([{"start": a, "length": n, "period": p} for a, n, p in runs.tolist()])
                texts.append(b" ".join(kept))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, n_words bigint, runs {RUNS}, collapsed string"))
