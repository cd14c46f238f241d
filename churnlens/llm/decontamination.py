"""Benchmark decontamination: find the words of documents that also stand in benchmark items.

Winnowing picks fingerprints of both sides: of the hashes of all runs of five words, the least in
every window. A document and an item that share ten words in a row share a whole window, so they
share its fingerprint. Around the fingerprints that both sides have, whole windows are compared.
Equal windows are one, however many items hold them; item ids are added last, once for all
documents that hit the same windows' items. Only built-in functions run, so texts never leave the JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import KEY, with_key
from churnlens.sources.tables import stored

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM = 5


def _words(text: str | Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII."""
    return F.coalesce(F.array_remove(F.split(text, NOT_WORD), ""), F.array().cast("array<string>"))


def _pairs(words: str, singles: bool) -> Column:
    """Neighbouring words as structs; with ``singles`` every word also stands alone."""
    pairs = F.arrays_zip(F.col(words).alias("word"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("next"))
    return F.concat(pairs, F.transform(words, lambda w: F.struct(w.alias("word"), F.lit("").alias("next")))) if singles else pairs


def _markers(items: DataFrame, span: int) -> DataFrame:
    """The neighbouring words with most letters in each window of ``span`` words of the items.

    A document without any of these pairs can't hold a window, and pairs of long words are rare."""
    width = F.least(F.size("words"), F.lit(span))
    pair = lambda at: F.struct((F.length(F.get("words", at)) + F.length(F.get("words", at + 1))).alias("letters"),
                               F.lower(F.get("words", at)).alias("word"), F.lower(F.get("words", at + 1)).alias("next"))
    long = F.array_max(F.transform(F.sequence(F.col("at"), F.col("at") + F.col("width") - 2), pair))
    windows = items.select("words", width.alias("width"), F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("at"))
    return (windows.where("width > 1").select(long.alias("x")).select("x.word", "x.next")
            .union(windows.where("width = 1").select(F.lower(F.get("words", F.lit(0))), F.lit(""))).distinct()
            .toDF("marker", "marker_next"))


def _winnowed(rows: DataFrame, keys: list[str], span: int) -> DataFrame:
    """Fingerprints of ``words``: ``hash``, its place ``at``, and the words from ``span - gram``
    before it to as many after it, null beyond the text."""
    gram = min(GRAM, span)
    beside = span - gram
    # The last argument never varies. Used more than once, ``words`` is split once, not per word.
    hashes = F.transform(F.sequence(F.lit(0), F.size("words") - gram),
                         lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(gram)], F.size("words") < 0))
    least = F.transform(F.sequence(F.lit(0), F.size("hashes") - beside - 1),
                        lambda i: F.array_min(F.array(*[F.get("hashes", i + j) for j in range(beside + 1)])))

    def fingerprint(value: Column, i: Column) -> Column:
        chosen = F.array_contains(F.array(*[F.get("least", i - j) for j in range(beside + 1)]), value)
        around = F.array(*[F.get("words", i + j) for j in range(-beside, gram + beside)])
        return F.when(chosen, F.struct(value.alias("hash"), i.alias("at"), around.alias("around")))

    return (rows.where(F.size("words") >= span).withColumn("hashes", hashes).withColumn("least", least)
            .select(*keys, F.explode(F.transform("hashes", fingerprint)).alias("x"))
            .where("x is not null").select(*keys, "x.*"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """What each document shares with benchmark items: ``doc_id``, ``n_words``, ``n_hit`` (words
    within a shared window), ``n_items``, ``items_sha256`` (of the sorted, comma-joined ids of
    those items) and ``contaminated``.

    A window is ``span`` item words in a row, A-Z lower-cased; an item with fewer words is one
    window, and one without words has none. One row per row of ``docs``. Null and empty texts have
    no words, repeated rows have equal results, and other columns are ignored. Items without an
    id count for words, not as items. Empty tables are fine on either side."""
    counted, hits, windows = _hits(with_key(docs.select("doc_id", "text")), benchmark, span)
    n_hit = (hits.select(*KEY, F.explode(F.sequence("first", "last")).alias("at")).distinct()
             .groupBy(*KEY).agg(F.count("*").alias("n_hit")))
    # Documents that hit the same sets of items share their digest.
    of_docs = hits.select(*KEY, "holders").distinct().groupBy(*KEY).agg(F.array_sort(F.collect_set("holders")).alias("sets"))
    items = windows.select("holders", "items").dropDuplicates(["holders"])
    digests = (of_docs.select("sets").distinct().select("sets", F.explode("sets").alias("holders")).join(items, "holders")
               .groupBy("sets").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
               .select("sets", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256")))
    found = (counted.join(n_hit, KEY, "left").join(of_docs.join(digests, "sets").drop("sets"), KEY, "left")
             .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))))
    return found.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
                        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
                        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def _hits(docs: DataFrame, benchmark: DataFrame, span: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents with ``n_words`` and ``copies`` (equal rows); where they hold windows of the benchmark, from
    word ``first`` to ``last``; and those windows with the ``items`` that hold them, a set named ``holders``."""
    lower = lambda text: F.translate(text, ascii_uppercase, ascii_lowercase)
    items = stored(benchmark.select("item_id", _words(lower("text")).alias("words")).where(F.size("words") > 0).distinct())
    window = F.least(F.size("words"), F.lit(span))
    spans = [r[0] for r in items.select(window).distinct().collect()]
    starts = F.sequence(F.lit(1), F.size("words") - window + 1)
    windows = stored(items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("window"))
                     .groupBy("window").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
                     .withColumn("holders", F.sha2(F.to_json("items"), 256)))

    # One scan counts every document's words and looks for markers among them. Rows with equal id and
    # text are one document; its first pairs tell how many they are.
    words = docs.select("doc_id", *KEY, _words("text").alias("words"))
    counted = stored(words.select("doc_id", *KEY, F.size("words").cast("long").alias("n_words"), F.posexplode_outer(_pairs("words", 1 in spans)).alias("place", "x"))
                     .join(_markers(items, span), (F.lower("x.word") == F.col("marker")) & (F.lower("x.next") == F.col("marker_next")), "left")
                     .groupBy("doc_id", *KEY, "n_words").agg(F.count("marker").alias("markers"), F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("copies")))
    maybe = (docs.join(counted.where("markers > 0").select(*KEY), KEY, "left_semi")
             .select(*KEY, _words(lower("text")).alias("words")))

    hits = docs.sparkSession.createDataFrame([], docs.select(*KEY, F.lit(0).alias("first"), F.lit(0).alias("last"), F.lit("").alias("holders")).schema)
    for width in spans:
        beside = width - min(GRAM, width)
        of_items = _winnowed(items.where(window == width), [], width).select("hash").distinct()
        around = F.array(*[F.struct((F.col("at") - j).alias("first"), F.slice("around", beside - j + 1, width).alias("window")) for j in range(beside + 1)])
        met = (_winnowed(maybe, KEY, width).join(of_items, "hash", "left_semi")
               .select(*KEY, F.explode(around).alias("x")).select(*KEY, "x.*"))
        hits = hits.union(met.join(windows.select("window", "holders"), "window")
                          .select(*KEY, "first", (F.col("first") + width - 1).alias("last"), "holders"))
    return counted, stored(hits.distinct()), windows


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """``docs`` without the documents that share a window with the benchmark (see
    ``benchmark_hits``). Columns stay as they are."""
    keyed = with_key(docs)
    _, hits, _ = _hits(keyed.select("doc_id", "text", *KEY), benchmark, span)
    return keyed.join(hits.select(*KEY).distinct(), KEY, "left_anti").select(*docs.columns)
