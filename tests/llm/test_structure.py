"""License scans, conversation repair and periodic runs against brute-force versions, on small made-up rows."""

import heapq
import random
import re

import numpy as np
import pytest

from churnlens.llm.conversations import Repair, cheapest_edits, repair_conversations
from churnlens.llm.licenses import NOTICES, PHRASES, scan_licenses
from churnlens.llm.runs import find_runs, periodic_runs

ODD = [None, "", "  \n\t ", "one", "Ünï çødé 漢字", "same text here", "same text here", "!!! ??? ...", "w " * 30_000]


def documents(spark, texts):
    """Rows with columns whose names the operators also use for their own results."""
    return spark.createDataFrame([(i, t, "x", 7, [1], "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, labels string, n_words int, runs array<int>, collapsed string")


# Licenses ---------------------------------------------------------------------

def plain_scan(text, share=0.8):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, base, labels, score = [], set(), set(), 0.0
    for label, phrase in PHRASES:
        own = phrase.split()
        found = [i for i in range(len(words)) if words[i:i + len(own)] == own]
        places += found
        if found:
            base.add(label)
            score = 1.0
    stride = max(len(own.split()) for _, own in PHRASES + NOTICES)
    for at in range(0, len(words), stride):
        block = set(words[at:at + 2 * stride])
        for label, notice in NOTICES:
            own = set(notice.split())
            if len(own & block) >= share * len(own):
                labels.add(label)
                score = max(score, len(own & block) / len(own))
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), score)


def test_licenses_match_brute_force(spark):
    draw = random.Random(4)
    known = [words for _, words in NOTICES + PHRASES]
    texts = [*ODD, "Under the MIT\nLicense, under the mit license", "cc-by-nc", "CC BY", "the apache license, version 2.0", "K under the mit license"]
    for _ in range(150):
        parts = []
        for _ in range(draw.randrange(1, 5)):
            own = draw.choice(known).split()
            own = [w for w in own if draw.random() > draw.choice([0, 0.1, 0.25])]
            parts += [draw.choice(["river", "stone", "the", "of"]) for _ in range(draw.randrange(60))] + own
        texts.append(" ".join(parts))
    found = scan_licenses(documents(spark, texts)).collect()
    want = {i: plain_scan(t) for i, t in enumerate(texts)}
    assert {r[0]: tuple(r[1:]) for r in found} == want and len(found) == len(texts)
    assert {"bsd", "gnu", "mozilla", "creative-commons"} <= {label for w in want.values() for label in w[5].split(",")}


def test_licenses_of_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, [*ODD[:-1], "under the mit license, cc by nc"])
    once = scan_licenses(docs).collect()
    assert sorted(map(str, scan_licenses(docs.union(docs).union(docs)).collect())) == sorted(map(str, once * 3))
    assert scan_licenses(docs.limit(0)).count() == 0


# Conversations ------------------------------------------------------------------

def plain_edits(turns):
    """Tries edits by cost and alphabet until the turns are used up and the roles are in order."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return edits
        if (at, roles) in seen:
            continue
        seen.add((at, roles))
        steps = [(cost + 3, edits + "I", at, roles + r) for r in "ua"]
        if at < len(turns):
            initial, unusable, unfinished = turns[at]
            steps.append((cost + 4, edits + "D", at + 1, roles))
            if not unusable:
                stays = cost + 3 * unfinished
                steps += [(stays, edits + "K", at + 1, roles + initial)] if initial else []
                steps += [(stays + 3, edits + "R", at + 1, roles + r) for r in "ua"]
        for step in steps:
            if re.fullmatch("s?(ua)*u?", step[3]):
                heapq.heappush(waiting, step)


def test_edits_are_the_cheapest_and_first_by_alphabet():
    draw = random.Random(5)
    for _ in range(1500):
        turns = [(draw.choice(["s", "u", "a", "u", "a", "x", ""]), draw.random() < 0.15, draw.random() < 0.2) for _ in range(draw.randrange(8))]
        assert cheapest_edits(turns) == plain_edits(turns), turns


def test_edits_that_are_certain_can_be_taken_early():
    draw = random.Random(6)
    turns = [(draw.choice("suauau"), draw.random() < 0.1, False) for _ in range(3000)]
    repair, taken = Repair(), ""
    for at, turn in enumerate(turns):
        repair.add(*turn)
        if at % 97 == 0:
            taken += repair.settled()
    assert len(taken) > 2500 and taken + repair.finish() == cheapest_edits(turns)


def conversations(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, edit string, place int")


def test_conversations_are_repaired(spark):
    # Made-up turns with every fault.
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
            (2, 0, "system", "Be brief."), (2, 1, "assistant", "Yes."), (2, 3, "user", "And now"), (2, 4, "assistant", " \n"),
            (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", "Fine."), (3, 2, None, None),
            (None, None, "tool", "Found."), (None, 2, "assistant", "So it is.")]
    found = sorted(repair_conversations(conversations(spark, rows)).collect(), key=lambda r: (r["conv_id"] or 0, r["place"]))
    edits = {}
    for r in found:
        edits[r["conv_id"]] = edits.get(r["conv_id"], "") + r["edit"]
    assert edits == {1: "KK", 2: "KIKDD", 3: "KDKD", None: "RK"}
    second = [(r["role"], r["text"], r["fault"], r["cost"], r["jump"]) for r in found if r["conv_id"] == 2]
    assert second == [("system", "Be brief.", None, 0, False), ("user", "", None, 3, False), ("assistant", "Yes.", None, 0, True),
                      ("user", "And now", "truncated", 4, False), ("assistant", " \n", "blank", 4, False)]
    assert [r["fault"] for r in found if r["conv_id"] == 3] == [None, "duplicate", None, "blank"]
    assert repair_conversations(conversations(spark, rows[:2]).limit(0)).count() == 0


def test_long_conversation_keeps_every_turn(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}. " + "w " * (60_000 if i == 5 else 1) + ".") for i in range(9000)]
    found = sorted(repair_conversations(conversations(spark, rows)).collect(), key=lambda r: r["place"])
    assert [(r["conv_id"], r["turn"], r["role"], r["text"]) for r in found] == rows
    assert {r["edit"] for r in found} == {"K"}


# Periodic runs -------------------------------------------------------------------

def plain_runs(words, shortest=6):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            own = words[at:end + period]
            if len(own) >= max(shortest, 4 * period) and not any(own[q:] == own[:-q] for q in range(1, period)):
                found.append((at, len(own), period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(draw, n, kinds):
    words = [draw.randrange(kinds) for _ in range(n)]
    for _ in range(draw.randrange(5) if n else 0):
        at = draw.randrange(n)
        period = 1 + draw.randrange(max(1, (n - at) // 3))
        for i in range(at + period, min(n, at + int(period * draw.uniform(2, 9)))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("kinds", [1, 2, 3, 40])
def test_runs_match_brute_force(kinds):
    draw = random.Random(kinds)
    for n in [0, 1, 5, 6, 8, 31, 32, 33] * 10 + [100, 260, 400] * 40:
        words = repetitive(draw, n, kinds)
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
        found = periodic_runs(np.array([numbers[w] for w in words], np.int64))
        assert [tuple(r) for r in found.tolist()] == plain_runs(words)


def test_runs_of_documents(spark):
    texts = [*ODD, "a b c a b c a b c a b c x", "é é é é é é é", "x " + "one two three four five six seven eight nine ten " * 5 + "one y"]
    rows = {r["doc_id"]: r for r in find_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert rows[i]["n_words"] == len(words)
        if i == ODD.index(ODD[-1]):
            assert [tuple(r) for r in rows[i]["runs"]] == [(0, 30_000, 1)] and rows[i]["collapsed"] == "w"
            continue
        runs = plain_runs(words)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        assert rows[i]["collapsed"] == " ".join(w for at, w in enumerate(words) if at not in dropped)
    docs = documents(spark, texts[-3:])
    assert sorted(map(str, find_runs(docs.union(docs)).collect())) == sorted(map(str, find_runs(docs).collect() * 2))
    assert find_runs(docs.limit(0)).count() == 0
