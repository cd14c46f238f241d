"""License notices in documents, by an exact set-similarity join.

Documents are read in overlapping blocks of words. A notice is found in every block that holds a
given share of its different words. All words are ordered by how few documents hold them; a block
that shares enough words with a notice then shares one of the notice's first few, which are rare, so
blocks and notices are joined on those alone. Lengths and places in that order rule out most of the
pairs that meet, and the rest are counted. Short phrases must stand word for word.

Only built-in functions run, so texts never leave the JVM.
"""

from __future__ import annotations

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import KEY, with_key
from churnlens.llm.decontamination import NOT_WORD

# Phrases that name a license wherever they stand: label and words.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Opening words of common license notices, by family.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gnu", "licensed under the gnu general public license version"),
    ("gnu", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mozilla", "this source code form is subject to the terms of the mozilla public license"),
    ("creative-commons", "this work is licensed under a creative commons license"),
]


def _split(text: Column) -> Column:
    return F.coalesce(F.array_remove(F.split(text, NOT_WORD), ""), F.array().cast("array<string>"))


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: list[tuple[str, str]] = PHRASES,
                  share: float = 0.8) -> DataFrame:
    """Which licenses each document names: ``doc_id``, ``n_words``, ``n_base`` (places where a phrase
    stands), ``first_word`` and ``last_word`` (the first and last of these places, in words from 0),
    ``base_labels`` (of the phrases), ``labels`` (of phrases and notices) and ``score`` (the greatest share of
    a notice's or phrase's words in one block; 0 without a find).

    ``notices`` and ``phrases`` are pairs of a label and words; of a notice, ``share`` of the different words
    must stand in one block. A block has twice as many words as the longest of them all, and begins in
    the middle of the one before, so a notice of usual length is never cut. Labels are distinct,
    sorted and joined by commas.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. One row per
    row of ``docs``. Null and empty texts have no words and no licenses, repeated rows have equal results,
    other columns are ignored, and an empty table has an empty result."""
    wanted = [(label, words.split(), 1.0) for label, words in phrases] + [(label, words.split(), share) for label, words in notices]
    stride = max(len(words) for _, words, _ in wanted)
    known = sorted({w for _, words, _ in wanted for w in words})
    # The number of rows is bounded by the words of the notices.
    held = dict(docs.select(F.explode(F.array_intersect(_strings(known), _split(F.lower("text")))).alias("word")).groupBy("word").count().collect())
    order = sorted(known, key=lambda w: (held.get(w, 0), w))

    index = []
    for number, (label, words, least) in enumerate(wanted):
        own = sorted(set(words), key=order.index)
        need = ceil(least * len(own) - 1e-9)
        index += [(word, place, label, own, need, words if number < len(phrases) else None)
                  for place, word in enumerate(own[:len(own) - need + 1])]
    first = sorted({entry[0] for entry in index})
    # Small enough to broadcast: it holds the notices' own words, however many documents there are.
    index = F.broadcast(docs.sparkSession.createDataFrame(index, "word string, place int, label string, own array<string>, need int, phrase array<string>"))

    # One row for each document itself, and one for each block of those that hold one of the rare words.
    texts = with_key(docs.select("doc_id", "text")).select("doc_id", *KEY, "text", _split(F.lower("text")).alias("words"))
    exact = F.when(F.arrays_overlap("words", _strings(first)), _split(F.translate("text", ascii_uppercase, ascii_lowercase)))
    texts = texts.select("doc_id", *KEY, F.size("words").cast("long").alias("n_words"), exact.alias("words"))
    begins = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1, F.lit(stride)))
    blocks = F.transform(begins, lambda at: F.struct(at.alias("at"), F.slice("words", at + 1, 2 * stride).alias("block")))
    itself = F.array(F.struct(F.lit(-1).alias("at"), F.array().cast("array<string>").alias("block")))
    rows = (texts.select("doc_id", *KEY, "n_words", F.explode(F.concat(itself, F.coalesce(blocks, F.array().cast("array<struct<at:int,block:array<string>>>")))).alias("x"))
            .select("doc_id", *KEY, "n_words", "x.*").withColumn("sorted", F.array_intersect(_strings(order), "block")))

    met = (rows.select("*", F.posexplode_outer(F.array_intersect("sorted", _strings(first))).alias("_", "word"))
           .where("at < 0 or word is not null").join(index, "word", "left"))
    beside = F.array_position("sorted", F.col("word")).cast("int") - 1
    most = 1 + F.least("place", beside) + F.least(F.size("own") - F.col("place") - 1, F.size("sorted") - beside - 1)
    common = F.when(most >= F.col("need"), F.size(F.array_intersect("own", "sorted")))
    # A phrase counts in the block in whose first half it begins.
    starts = F.filter(F.sequence(F.lit(0), F.lit(stride - 1)), lambda i: F.slice("block", i + 1, F.size("phrase")) == F.col("phrase"))
    found = (met.withColumn("common", common).where("at < 0 or common >= need")
             .withColumn("starts", F.when(F.col("phrase").isNotNull(), starts)).where("phrase is null or size(starts) > 0")
             .withColumn("share", F.col("common") / F.size("own")))
    copies = F.count_if(F.col("at") < 0)
    sums = found.groupBy("doc_id", *KEY, "n_words").agg(
        copies.alias("copies"), (F.coalesce(F.sum(F.size("starts")), F.lit(0)) / copies).cast("long").alias("n_base"),
        F.min(F.col("at") + F.get("starts", F.lit(0))).cast("long").alias("first_word"),
        F.max(F.col("at") + F.element_at("starts", -1)).cast("long").alias("last_word"),
        *[F.array_join(F.array_sort(F.collect_set(label)), ",").alias(name)
          for name, label in (("base_labels", F.when(F.col("phrase").isNotNull(), F.col("label"))), ("labels", F.col("label")))],
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
    return (sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))
