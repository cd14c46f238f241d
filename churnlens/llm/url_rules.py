"""Allow and block rules for URLs, by a sort-merge range join.

A host with its labels reversed starts with the reversed host of every rule that covers it, so a
rule covers one interval of sorted hosts. Pages are dealt out in ranges of that order, rules to
every range that they touch. Each range is then read once in order, with a stack of the rules
whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.sources.tables import stored

AFTER = "\U0010ffff"
SAMPLE = 20_000


def host_and_path(url: str | Column = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://`` or for null."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def reversed_host(host: str | Column) -> Column:
    """``www.example.org`` as ``org.example.www.`` with a separator below all other characters. A host that
    holds this character itself gets two others for it."""
    host = F.replace(F.replace(host, F.lit("\x01"), F.lit("\x01\x02")), F.lit("\x00"), F.lit("\x01\x01"))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x00"), F.lit("\x00"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, one row per row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the
    path starts with the rule's. The longest host wins, then the longest path; of rules that are equal
    in both, the first verdict by name. Without a rule that fits, ``rule`` is null and the verdict is
    ``otherwise``, as for URLs that are null or have no host. An empty rule host fits nothing.

    Ranges are cut at the quantiles of a bounded sample, between URLs, not hosts, and equal URLs are
    spread by page, so one host may hold any share of the pages. A range is streamed in batches; what a task
    keeps are the rules of one host and its parents."""
    host, path = host_and_path()
    keyed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("key", reversed_host("host"))
    spot = F.concat_ws("\x00", "key", "path", F.hex(F.xxhash64("page_id")))
    n = pages.count()
    ranges = max(1, min(SAMPLE // 10, n // 500))
    drawn = F.pmod(F.xxhash64("page_id", "path"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / max(n, 1)) * (1 << 30))
    sample = sorted(r[0] for r in keyed.where(drawn).select(F.substring(spot, 1, 200)).limit(2 * SAMPLE).collect())
    cuts = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []

    def place(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: bisect_right(cuts, key))

    range_of = F.pandas_udf(place, "int")
    known = (rules.where("host != ''").groupBy("host", F.coalesce("path", F.lit("")).alias("path")).agg(F.min("verdict").alias("verdict"))
             .withColumn("key", reversed_host("host")))
    dealt = known.withColumn("range", F.explode(F.sequence(range_of("key"), range_of(F.concat("key", F.lit(AFTER))))))
    rows = (dealt.select("range", "key", F.lit(0).alias("kind"), F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"), "host", "path", "verdict")
            .union(keyed.select(range_of(spot), "key", F.lit(1), "page_id", "host", "path", F.lit(None).cast("string"))))

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, stack = None, []  # per open host: its key, its name, and its rules by path
        for batch in batches:
            found = []
            for at, key, kind, host, path, verdict in zip(*(batch[c] for c in ("range", "key", "kind", "host", "path", "verdict"))):
                if at != current:
                    current, stack = at, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if kind == 0:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, host, {}))
                    stack[-1][2][path] = verdict
                    continue
                found.append(_longest(stack, path) or (None, otherwise))
            if not found:  # a batch of rules alone
                continue
            pages = batch[batch["kind"] == 1]
            yield pd.DataFrame({"page_id": pages["page_id"], "host": pages["host"], "path": pages["path"],
                                "rule": [x[0] for x in found], "verdict": [x[1] for x in found]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return (rows.repartition("range").sortWithinPartitions("range", "key", "kind")
            .mapInPandas(sweep, f"page_id {kind}, host string, path string, rule string, verdict string"))


def _longest(stack: list, path: str) -> tuple[str, str] | None:
    for _, host, rules in reversed(stack):
        for size in sorted({len(p) for p in rules}, reverse=True):
            if path[:size] in rules and len(path) >= size:
                return host + path[:size], rules[path[:size]]
    return None
