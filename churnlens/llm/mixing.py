"""Mixing sources to target weights: how often each document is taken.

A source's target divided by its size gives each of its documents a number of copies, of which
the whole part is certain. The fractions are settled by dependent rounding: two documents meet,
and one passes words to the other until the fraction of either is 0 or 1. The direction is drawn
so that each document's expected copies stay what they were. What is passed on is words, not
copies, so the source's total doesn't move. Blocks of some dozen documents are settled side by
side; each leaves one unsettled document, which goes on to the next, much smaller level.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import KEY, SPACE, with_key
from churnlens.sources.tables import stored

BLOCK_BITS = 6
UNIT = "struct<id:{id},h:bigint,size:bigint,rows:bigint,whole:bigint,part:double>"


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACE), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """Per source: ``source_size`` and ``target`` in words.

    ``sizes`` has ``source`` and ``size``. Sources take the weights in turn, by code point, null
    last, and share the words of all sources. No target exceeds ``max_copies`` times its source's
    size: sources are capped in the order in which a growing share reaches their caps, until what
    is left, shared by weight among the others, caps no more."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * max_copies
    by_cap = Window.orderBy("cap_share", F.asc_nulls_last("source"))
    before, everyone = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    shares = (totals.withColumn("weight", weight).withColumn("cap_share", cap / F.col("weight"))
              .withColumn("left", F.sum("source_size").over(everyone) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
              .withColumn("open", F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
              .withColumn("share", F.col("left") / F.col("open"))
              .withColumn("level", F.min(F.when(F.col("share") <= F.col("cap_share"), F.struct("cap_share", "share")))
                          .over(everyone)["share"]))
    return shares.select("source", "source_size",
                         F.least(cap, F.coalesce("level", F.lit(0.0)) * F.col("weight")).cast("double").alias("target"))


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _meet(state: Column, new: Column) -> Column:
    """The unsettled document of ``state`` and the next one pass words until one is settled."""
    old = state["open"]
    draw = F.pmod(F.xxhash64(old["h"], new["h"], F.lit("meet")), F.lit(1 << 40)) / F.lit(float(1 << 40))

    def with_words(unit: Column, words: Column) -> Column:
        part = unit["part"] + words / unit["size"]
        part = F.when(part < 1e-9, 0.0).when(part > 1 - 1e-9, 1.0).otherwise(part)
        return F.struct(unit["id"].alias("id"), unit["h"].alias("h"), unit["size"].alias("size"),
                        unit["rows"].alias("rows"), unit["whole"].alias("whole"), part.alias("part"))

    def settle(pair: Column) -> Column:
        done = pair["old"]["part"].isin(0.0, 1.0)
        return F.struct(F.concat(state["done"], F.array(F.when(done, pair["old"]).otherwise(pair["new"]))).alias("done"),
                        F.when(done, pair["new"]).otherwise(pair["old"]).alias("open"))

    rise = F.least((1 - old["part"]) * old["size"], new["part"] * new["size"])
    fall = F.least(old["part"] * old["size"], (1 - new["part"]) * new["size"])
    words = F.when(draw * (rise + fall) < fall, rise).otherwise(-fall)
    return _let(words, lambda x: _let(F.struct(with_words(old, x).alias("old"), with_words(new, -x).alias("new")), settle))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``size``, ``source``, ``source_size``,
    ``target`` (its source's, in words), ``copies`` and ``taken`` (words, repeats counted).

    One row per row of ``docs``, which needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored. Null is a source like any other. Texts that are null or hold no words take part with
    size 0 and the whole part of their copies. Equal rows share their copies evenly. No document is
    taken more than ``max_copies`` times. An empty table gives an empty result.

    Documents meet others of their source and octave of size, so one very long document doesn't
    outweigh its block. Each octave leaves one unsettled document a source. These, a few dozen at
    most, are rounded from long to short, each so that the words taken so far stay nearest to the
    target. A source misses its target by half of its longest document at most, and by far less
    where it has documents of all sizes."""
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")))
    targets = source_targets(sizes, weights, max_copies)
    unit = UNIT.format(id=docs.schema["doc_id"].dataType.simpleString())
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)) * F.col("rows")
    units = (sizes.groupBy("source", "doc_id", "size").agg(F.count("*").alias("rows"))
             .join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
             .withColumn("whole", F.floor(copies + 1e-9)).withColumn("part", F.greatest(copies - F.col("whole"), F.lit(0.0)))
             .withColumn("h", F.xxhash64("doc_id", "size", F.lit("mix")))
             .withColumn("unit", F.struct(F.col("doc_id").alias("id"), "h", "size", "rows", "whole",
                                          F.when((F.col("size") > 0) & (F.col("part") > 1e-9), F.col("part"))
                                          .otherwise(0.0).alias("part")).cast(unit))
             .select("source", "source_size", "target", "unit"))
    group = ["source", "source_size", "target"]
    bits = max(0, ceil(log2(max(1, units.count()))) - BLOCK_BITS)
    settled = units.where("unit.part = 0")
    waiting = units.where("unit.part > 0").withColumn("octave", F.floor(F.log2(F.col("unit.size"))))
    while True:
        block = F.shiftrightunsigned(F.col("unit.h"), 64 - bits) if bits else F.lit(0).cast("long")
        met = (waiting.groupBy(*group, "octave", block.alias("block"))
               .agg(F.array_sort(F.collect_list(F.struct("unit.h", "unit"))).alias("all"))
               .withColumn("all", F.col("all.unit"))
               .withColumn("met", F.aggregate(F.slice("all", 2, F.greatest(F.size("all") - 1, F.lit(0))),
                                              F.struct(F.array().cast(f"array<{unit}>").alias("done"),
                                                       F.col("all")[0].alias("open")).cast(f"struct<done:array<{unit}>,open:{unit}>"),
                                              lambda state, new: _meet(state, new).cast(f"struct<done:array<{unit}>,open:{unit}>")))
               .select(*group, "octave", "met"))
        met = stored(met)
        settled = settled.union(met.select(*group, F.explode("met.done").alias("unit")))
        waiting = met.select(*group, "octave", F.col("met.open").alias("unit"))
        if not bits:
            break
        bits = max(0, bits - BLOCK_BITS)
    rest = waiting.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("unit.size", "unit.h", "unit")), False).alias("all"))

    def round_next(state: Column, new: Column) -> Column:
        due = state["due"] + new["unit"]["part"] * new["size"]
        take = F.when(due >= new["size"] / 2, 1.0).otherwise(0.0)
        return F.struct((due - take * new["size"]).alias("due"), F.concat(state["taken"], F.array(take)).alias("taken"))

    rounded = (rest.withColumn("taken", F.aggregate("all", F.struct(F.lit(0.0).alias("due"), F.array().cast("array<double>").alias("taken")),
                                                    round_next)["taken"])
               .select(*group, F.explode(F.arrays_zip(F.col("all.unit").alias("unit"), "taken")).alias("x"))
               .select(*group, F.col("x.unit").withField("part", F.col("x.taken")).cast(unit).alias("unit")))
    total = F.col("unit.whole") + F.col("unit.part").cast("long")
    return (settled.union(rounded)
            .select(*group, "unit", F.explode(F.sequence(F.lit(1).cast("long"), F.col("unit.rows"))).alias("row"))
            .withColumn("copies", F.floor((total + F.col("row") - 1) / F.col("unit.rows")))
            .select(F.col("unit.id").alias("doc_id"), F.col("unit.size").alias("size"), "source_size", "target",
                    (F.col("copies") * F.col("unit.size")).alias("taken"), "copies", "source"))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """The documents that the mix takes, with ``copies``, how often each counts.

    Columns of ``docs`` stay as they are. Rows with equal id and text become one with their copies
    together."""
    keyed = with_key(docs)
    mix = mix_sources(keyed.select(F.col(KEY[0]).alias("doc_id"), "source", "text"), weights, max_copies)
    taken = mix.groupBy(F.col("doc_id").alias(KEY[0])).agg(F.sum("copies").alias("__copies")).where("__copies > 0")
    return (keyed.dropDuplicates([KEY[0]]).join(taken, KEY[0])
            .select(*[c for c in docs.columns if c != "copies"], F.col("__copies").alias("copies")))
