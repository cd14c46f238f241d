"""Near-duplicate documents by SimHash, found through anchor points.

A fingerprint has 64 bits. Two blocks of 23 of them are covered by the binary Golay code: every
block value lies within 3 bits of exactly one code word. A pair of code words is an anchor, and
there are 2^24. Each fingerprint has its home at the nearest anchor (within the covering radius)
and visits every anchor that can be the home of a fingerprint within the threshold (within the
covering radius plus the threshold). Comparing the residents of an anchor with its visitors
therefore finds every pair within the threshold, and no other rows meet.

All joins merge sorted rows, because either side grows with the documents and none should pass through
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import KEY, with_key
from churnlens.operators.components import connected_components
from churnlens.sources.tables import stored

SEED = 42
CHUNK = 1 << 16
VISITORS = 10_000  # fingerprints per task
BLOCK_BITS, RADIUS = 23, 3
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of UTF-8 text: a bit is 1 if it is set in over half of the shingles' hashes.

    A-Z are lower-cased, words end at ASCII white space, and shingles count as often as they
    occur. A text with fewer words than a shingle is one shingle; without words it has 0."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    width = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    n = len(words) - width + 1
    counts = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        spans = zip(starts[at:min(at + CHUNK, n)], ends[at + width - 1:])
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b - 1], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, names: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``names`` and the fingerprint of ``text`` as a long, one row per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.int64())], [*names, "fp"])

    kinds = [f"{name} {docs.schema[name].dataType.simpleString()}" for name in names]
    return docs.select(F.col("text").cast("binary").alias("text"), *names).mapInArrow(run, ", ".join([*kinds, "fp bigint"]))


def _remainder(value: np.ndarray) -> np.ndarray:
    """``value`` modulo the generator: 0 for code words, and the same for equal errors."""
    value = value.copy()
    for bit in range(BLOCK_BITS - 1, 10, -1):
        value ^= np.where(value >> bit & 1, GENERATOR << (bit - 11), 0)
    return value


@cache
def _errors(threshold: int) -> dict[int, list[np.ndarray]]:
    """Per remainder, the bit patterns that lead from a value to code words: first those within
    the covering radius, then those 1, 2 ... ``threshold`` bits beyond it."""
    found: dict[int, list[list[int]]] = {}
    for weight in range(RADIUS + threshold + 1):
        masks = np.array([sum(1 << b for b in bits) for bits in combinations(range(BLOCK_BITS), weight)], np.int64)
        for mask, rest in zip(masks.tolist(), _remainder(masks).tolist()):
            found.setdefault(rest, [[] for _ in range(threshold + 1)])[max(0, weight - RADIUS)].append(mask)
    return {rest: [np.array(x, np.int64) for x in levels] for rest, levels in found.items()}


def anchors(fp: int, threshold: int) -> np.ndarray:
    """The anchors a fingerprint visits; the first is its home."""
    errors = _errors(threshold)
    blocks = np.array([fp & (1 << BLOCK_BITS) - 1, fp >> BLOCK_BITS & (1 << BLOCK_BITS) - 1], np.int64)
    near = [[(block ^ e) >> 11 for e in errors[rest]] for block, rest in zip(blocks, _remainder(blocks).tolist())]
    return np.concatenate([np.add.outer(near[0][i] << 12, near[1][j]).ravel()
                           for i in range(threshold + 1) for j in range(threshold + 1 - i)])


def near_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs ``a`` < ``b`` of different fingerprints (column ``fp``) at most ``max_bits`` apart."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                own = batch.column(0).slice(at, 4096).to_numpy(zero_copy_only=False)
                to = [anchors(int(fp), max_bits) for fp in own]
                sizes = np.array([len(x) for x in to])
                first = np.zeros(sizes.sum(), bool)
                first[np.cumsum(sizes) - sizes] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(to), pa.int32()), pa.array(np.repeat(own, sizes)), pa.array(first)],
                    ["anchor", "fp", "home"])

    # A fingerprint makes many visits, so the work is spread by rows, not by their small size.
    different = stored(prints.select("fp").distinct())
    visits = different.repartition(max(1, different.count() // VISITORS)).mapInArrow(visit, "anchor int, fp bigint, home boolean")
    residents = visits.where("home").select("anchor", F.col("fp").alias("a"))
    return (residents.join(visits.select("anchor", F.col("fp").alias("b")).hint("merge"), "anchor")
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b"))


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fp`` and ``root``, the least fingerprint of its group, for fingerprints that are not it themselves."""
    return connected_components(near_pairs(prints, max_bits)).select(F.col("node").alias("fp"), "root")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id``, ``fingerprint`` as 16 hex digits and
    ``component_id``, the smallest id that links of at most ``max_bits`` bits reach.

    One row per row of ``docs``, which needs ``doc_id`` and ``text``; other columns are ignored.
    Null and empty texts have fingerprint 0 and link like any other. Repeated rows are in one
    group. A null id never names a group unless all ids of the group are null. Equal
    fingerprints are compared once, however many documents share them."""
    prints = stored(fingerprints(docs, shingle_words))
    classes = (prints.groupBy("fp").agg(F.min("doc_id").alias("least")).join(_groups(prints, max_bits).hint("merge"), "fp", "left")
               .withColumn("root", F.coalesce("root", "fp")))
    groups = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    return (prints.join(classes.join(groups.hint("merge"), "root").select("fp", "component_id").hint("merge"), "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id, null ids
    last; of different texts with that id, one by hash.

    Columns stay as they are. Documents that share an id but not a group all stay. Of repeated rows
    one stays."""
    keyed = with_key(docs)
    prints = stored(fingerprints(keyed, shingle_words, ("doc_id", *KEY)))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *KEY)).alias("first")
    kept = (prints.groupBy("fp").agg(first).join(_groups(prints, max_bits).hint("merge"), "fp", "left")
            .groupBy(F.coalesce("root", "fp").alias("root")).agg(F.min("first").alias("first")).select("first.*"))
    return keyed.join(kept.select(*KEY).hint("merge"), KEY, "left_semi").dropDuplicates(KEY).select(*docs.columns)
