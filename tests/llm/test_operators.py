"""The training-data operators against brute-force versions, on small made-up rows."""

import hashlib
import os
import random
import re

import corpus_pipeline
import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from churnlens.llm import simhash
from churnlens.llm.common import with_key
from churnlens.llm.decontamination import _hits, benchmark_hits, drop_contaminated
from churnlens.llm.embeddings import DEALT, dealt_rows, near_vectors
from churnlens.llm.language import drop_unidentified, predict_language, train_language
from churnlens.llm.mixing import mix_sources, take_mix
from churnlens.llm.passages import drop_repeated_passages, sentences
from churnlens.llm.quality import fit_ordinal, grade_quality, train_quality
from churnlens.llm.simhash import anchors, drop_near_duplicates, fingerprint, near_pairs, simhash_groups
from churnlens.llm.token_counts import SPLIT, count_tokens, read_ranks
from churnlens.llm.toxicity import score_toxicity, train_toxicity
from churnlens.llm.url_rules import judge_urls
from churnlens.operators import components
from churnlens.operators.components import connected_components
from churnlens.sources.tables import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, copies int, words int"
VOCABULARY = "river stone cloud market window garden letter number answer morning paper silver".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"{draw.choice(VOCABULARY)}{draw.randrange(400)}" for _ in range(n))


def documents(spark, texts, source="a", lang="en"):
    """Rows with columns whose names the operators also use for their own results."""
    rows = [(i, t, lang, source, len(t or ""), "x", 7, 8) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", "  \n\t ", "one", "Ünï çødé 漢字", "same text here", "same text here", "!!! ??? ...", "w " * 30_000]


def groups_of(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_match_brute_force(spark):
    draw = random.Random(3)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(130)] + [(i, i + 1) for i in range(300, 340)] + [(5, 5)]
    want = groups_of(links, {x for link in links for x in link})
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: r for n, r in want.items() if n != r}


def test_near_duplicates_send_no_table_through_the_driver(spark, monkeypatch):
    plans = []

    def noted(rows):
        out = stored(rows)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(components, "stored", noted)
    monkeypatch.setattr(simhash, "stored", noted)
    docs = documents(spark, [prose(i // 3, 200) + " end" * (i % 3) for i in range(30)])
    noted(simhash_groups(docs))
    noted(drop_near_duplicates(docs))
    assert sum("SortMergeJoin" in plan for plan in plans) > 4
    assert not any("Broadcast" in plan for plan in plans)


def test_fingerprint_follows_its_definition():
    def plain(text):
        words = text.encode().lower().split()
        width = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), 42) for i in range(len(words) - width + 1)]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if words else 0

    for text in ["", "One", "a b", "É b C d", prose(1, 300), "x y z " * 50]:
        assert fingerprint(text.encode()) % (1 << 64) == plain(text)


def test_anchors_bring_all_pairs_within_two_bits_together(spark):
    draw = random.Random(1)
    values = [draw.getrandbits(63) for _ in range(150)]
    values += [v ^ 1 << draw.randrange(63) ^ 1 << draw.randrange(63) for v in values] + [v ^ 7 << 9 for v in values[:40]]
    values = sorted(set(values))
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1:] if (a ^ b).bit_count() <= 2}
    found = [tuple(r) for r in near_pairs(spark.createDataFrame([(v,) for v in values], "fp long"), 2).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert all(len(set(anchors(v, 2).tolist())) == len(anchors(v, 2)) for v in values[:20])


def test_near_duplicates_leave_one_document_per_group(spark):
    long = prose(5, 800)
    docs = documents(spark, [*ODD, long, long + " end", prose(6, 800)])
    found = {r["doc_id"]: r["component_id"] for r in simhash_groups(docs).collect()}
    assert len(found) == len(ODD) + 3
    assert found[0] == found[1] == found[2] == 0 and found[6] == 5
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, root in found.items() if i == root}
    assert simhash_groups(docs.limit(0)).count() == 0


def test_documents_that_share_an_id_are_told_apart(spark):
    shared, other = prose(21, 200), prose(22, 200)
    rows = [(1, shared), (1, other), (2, prose(23, 200)), (3, shared), (None, prose(24, 200)), (None, other), (2, prose(23, 200))]
    docs = spark.createDataFrame([(i, t, "en", "a", 1, "x", 1, 1) for i, t in rows], DOCS)
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in drop_near_duplicates(docs).collect())
    assert kept == sorted([(1, shared), (1, other), (2, prose(23, 200)), (0, prose(24, 200))])


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    passage = prose(40, 30)
    texts = {i: prose(100 + i, 80) for i in range(60)}
    rows = [(i, t) for i, t in texts.items()]
    rows += [(5, prose(300, 80)), (70, texts[7]), (71, f"{prose(301, 40)} {passage}"), (72, None), (73, "?!")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # One source alone gets what it has: every document that is left once.
    assert sorted(r["doc_id"] for r in mix) == sorted([*texts, 5]) and {r["copies"] for r in mix} == {1}
    assert {r["text"] for r in mix} == {*texts.values(), prose(300, 80)}


def test_benchmark_hits_match_brute_force(spark):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    passage = prose(8, 40)
    items = [(1, passage), (2, "the lazy DOG"), (3, "Fox"), (4, None), (5, ""), (None, prose(9, 12)), (6, "a b c d e f g")]
    texts = [*ODD, f"{prose(10, 30)} {' '.join(passage.split()[7:17])} {prose(11, 9)}", " ".join(passage.split()[:9]),
             f"a fox, the lazy-dog. {prose(9, 12).upper()}", "z a b c d e f g h", "É " + passage]
    docs = documents(spark, texts)
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(item)
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at:at + size])):
                    hit |= {*range(at, at + size)}
                    found |= {str(x) for x in own if x is not None}
        want[i] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in benchmark_hits(docs, benchmark).collect()} == want
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, w in want.items() if not w[4]}
    assert benchmark_hits(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_benchmark_hits_keep_repeated_rows(spark):
    docs = documents(spark, [*ODD[:-1], prose(12, 30)])
    benchmark = spark.createDataFrame([(1, prose(12, 12)), (2, "one")], "item_id long, text string")
    once = benchmark_hits(docs, benchmark).collect()
    assert sum(r["contaminated"] for r in once) == 2
    assert sorted(benchmark_hits(docs.union(docs).union(docs), benchmark).collect()) == sorted(once * 3)
    assert benchmark_hits(docs.union(docs), benchmark.limit(0)).count() == 2 * len(once)


def test_items_that_share_a_sentence_dont_multiply_rows(spark):
    shared = prose(21, 14)
    benchmark = spark.createDataFrame([(i, f"{prose(1000 + i, 6)} {shared} {prose(9000 + i, 6)}") for i in range(2000)], "item_id long, text string")
    docs = documents(spark, [f"{prose(50 + i, 20)} {shared}" for i in range(40)])
    found = benchmark_hits(docs, benchmark).collect()
    ids = hashlib.sha256(",".join(sorted(map(str, range(2000)))).encode()).hexdigest()
    assert len(found) == 40 and {(r["n_items"], r["items_sha256"]) for r in found} == {(2000, ids)} and min(r["n_hit"] for r in found) >= 14
    _, hits, _ = _hits(with_key(docs), benchmark, 10)
    assert hits.count() < 40 * 10  # five shared windows each, and chance ones


def test_mix_reaches_its_targets_without_exceeding_copies(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.choice([1, 5, 20, 90, 400]), draw.choice(["a", "b", "c", None])) for i in range(600)]
    rows += [(i, "w w w", "tiny") for i in range(600, 604)] + [(700, None, "a"), (701, "", "b"), (702, "w " * 7, "a"), (702, "w " * 7, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs).collect()
    assert len(mix) == len(rows)
    sources = {}
    for r in mix:
        assert 0 <= r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"] + 1e-6
        sources.setdefault(r["source"], [r["target"], r["source_size"], 0])[2] += r["taken"]
    assert sum(t for t, *_ in sources.values()) == pytest.approx(sum(s for _, s, _ in sources.values()))
    assert sources["tiny"][0] == 3 * 12 == sources["tiny"][2]
    assert sources["a"][0] / sources["b"][0] == pytest.approx(5 / 2)
    assert all(abs(taken - target) <= 400 / 2 for target, _, taken in sources.values())  # half the longest document
    assert sorted(map(str, mix)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    assert take_mix(docs).agg(F.sum("copies")).first()[0] == sum(r["copies"] for r in mix)
    assert mix_sources(docs.limit(0)).count() == 0


def test_repeated_passages_keep_their_first_occurrence(spark):
    passage = ". ".join(prose(i, 14).capitalize() for i in range(20, 25)) + "."
    line = prose(30, 70)
    texts = [*ODD, f"Own start. {passage} Own end.", f"Another start. {passage} Another end.", f"Title\n{line}\nx", f"{line}\nrest of it"]
    docs = documents(spark, texts)
    left = {r["doc_id"]: r["text"] for r in drop_repeated_passages(docs).collect()}
    n = len(ODD)
    assert {i: left[i] for i in range(n - 1)} == dict(enumerate(ODD[:-1]))
    assert left[n] == texts[n] and left[n + 1] == "Another start. Another end."
    assert left[n + 2] == texts[n + 2] and left[n + 3] == "rest of it"
    assert drop_repeated_passages(docs).columns == docs.columns
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_repeats_without_sentence_marks_are_found_wherever_they_start(spark):
    """The characters are drawn at random, they are no real text."""
    draw = random.Random(7)
    written = lambda first, n: "".join(chr(first + draw.randrange(40)) for _ in range(n))
    chinese = "。".join(written(0x4E00, 15) for _ in range(20)) + "。"
    passages = [prose(40, 500), written(0x4E00, 600), written(0x0E01, 1200), chinese]
    texts = [f"{lead}{passage}" for passage in passages for lead in ("one two three ", "four five ")]
    left = [r["text"] for r in drop_repeated_passages(documents(spark, texts)).sort("doc_id").collect()]
    assert left[::2] == texts[::2]
    assert len(left[1].split()) <= 2 + 27 and len(left[3]) <= 10 + 54 and len(left[5]) <= 10 + 108
    assert left[7] == f"four five {chinese[:16]}"


def test_long_sentences_are_cut_in_bounded_pieces():
    for text in [prose(41, 700), "w " * 700, "a b c " * 200, "漢字 " * 300, "ก" * 999, "नमस्ते दुनिया। " * 40]:
        data = text.encode()
        starts, lines, lengths = sentences(data)
        assert max(lengths) <= 26 and len(lengths) <= 2.5 * sum(lengths) / 25 + 40
        assert b"".join(b"".join(lines).split()) == b"".join(data.split())
        assert all(data[a:b].decode() for a, b in zip(starts, [*starts[1:], len(data)]))


def test_vectors_are_dealt_to_many_tiles_in_small_frames():
    part = pd.DataFrame({"node": range(300), "embedding": [[float(i)] for i in range(300)]})
    tiles = [[i, *range(1000, 1000 + 7 * i)] for i in range(300)]
    frames = list(dealt_rows(part, iter(tiles)))
    assert max(map(len, frames)) <= DEALT + max(map(len, tiles))
    dealt = pd.concat(frames)
    assert dealt.groupby("node")["tile"].apply(list).to_list() == tiles
    assert dealt[dealt["home"]]["tile"].to_list() == [own[0] for own in tiles]
    assert [x[0] for x in dealt["embedding"]] == dealt["node"].to_list()


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(60, 20))
    rows = np.concatenate([base, base[:30] + draw.normal(size=(30, 20)) * 0.2, base[:5], np.repeat(base[:1], 40, 0) + draw.normal(size=(40, 20)) * 0.1])
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    units = np.array([v for _, v in data])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = [(a, b) for a, b in zip(*np.nonzero(units @ units.T >= 0.95)) if a != b]
    root = groups_of(links, range(len(data)))
    odd = [(900, None), (901, []), (902, [0.0] * 20), (903, [float("nan")] * 20), (904, [1.0, None]), (905, [float("inf")] * 20), (906, [1.0]), (907, [2.0])]
    frame = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>").withColumn("node", F.lit(1))
    for size in (4096, 8):
        found = {r["vec_id"]: r for r in near_vectors(frame, tile_rows=size).collect()}
        assert [found[i]["n_links"] for i in range(len(data))] == [sum(a == i for a, _ in links) for i in range(len(data))]
        assert [found[i]["component_id"] for i in range(len(data))] == [root[i] for i in range(len(data))]
        assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 906))
        assert found[907]["component_id"] == 906 and not found[907]["kept"]
    assert near_vectors(frame.limit(0)).count() == 0


def test_url_rules_match_brute_force(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    hosts = ["example.org", "www.EXAMPLE.org", "notexample.org", "a.com", "com", "org", "example.net", "b.a.com", ""]
    urls = [f"https://{h}{p}" for h in hosts for p in ["", "/", "/es/1", "/en/12?x=/es/", "/fr/", "/de/#a", "?q"]] + [None, "", "no scheme", "http://a.com/de/x"] * 3

    def plain(url):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = host.lower()
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
        return (host, path, best and best[0] + best[1], best[2] if best else "allow")

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("verdict", F.lit(1))
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    assert {r[0]: tuple(r[1:]) for r in judge_urls(pages, table).collect()} == {i: plain(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), table).count() == 0
    assert judge_urls(pages, table.limit(0)).where("rule is null").count() == len(urls)


def test_url_rules_take_odd_hosts_and_repeated_rows(spark):
    urls = ["http://example\x00x.org/a", "http://x\x00.example.org/a", "http://\x01\x01.org/", "http://" + "a." * 5_000 + "example.org/" + "b" * 90_000]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id long, url string")
    table = spark.createDataFrame([("example.org", "/", "block"), ("example.org", "/", "allow"), ("example.org", "/", "block"), ("\x00.org", "/", "block")],
                                  "host string, path string, verdict string")
    found = sorted((r["page_id"], r["rule"], r["verdict"]) for r in judge_urls(pages, table, otherwise="none").collect() if r["rule"])
    # Of equal rules the first verdict by name counts.
    assert found == [(i, "example.org/", "allow") for i in (1, 1, 3, 3)]


def test_section_tokens_add_up_to_the_document(spark):
    texts = [*ODD[:-1], "First line.\nSecond, longer line.\n\n\nThird 漢字 line", "\n\nstart"]
    found = {r["doc_id"]: r for r in count_tokens(documents(spark, texts)).collect()}
    assert all(r["n_tokens"] == sum(s["n_tokens"] for s in r["sections"]) for r in found.values())
    assert found[0]["n_tokens"] == found[1]["n_tokens"] == 0 and found[3]["n_tokens"] == 1
    assert [s["first_char"] for s in found[len(texts) - 2]["sections"]] == [0, 12, 35]


def test_token_counts_match_a_plain_encoding(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    short = [*ODD[:-1], prose(31, 90), "One\n\ntwo, three.\n漢字 four\n"]
    long = [ODD[-1], "x" + " " * 100_001 + "y\n" + "\n" * 120_000 + "z", "\u3000" * 100_000]
    docs = documents(spark, short + long)
    found = {r["doc_id"]: r for r in count_tokens(docs).collect()}
    for i, text in enumerate(short):
        data, at = (text or "").encode(), 0
        counts = {m.end(): 0 for m in re.finditer("^|\n+", text or "") if text and m.end() < len(text)}
        for token in encoding.encode_ordinary(text or ""):
            counts[max(start for start in counts if start <= len(data[:at].decode(errors="ignore")))] += 1
            at += len(encoding.decode_single_token_bytes(token))
        assert {s["first_char"]: s["n_tokens"] for s in found[i]["sections"]} == counts
    for i, text in enumerate(short + long):
        assert found[i]["n_tokens"] == len(encoding.encode_ordinary(text or ""))
    endless = documents(spark, ["a" + " " * 10_000_000 + "b"])
    assert count_tokens(endless).first()["n_tokens"] > 5_000_000
    assert sorted(map(str, count_tokens(docs.limit(5).union(docs.limit(5))).collect())) == sorted(map(str, count_tokens(docs.limit(5)).collect() * 2))
    assert count_tokens(docs.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    words = {"aa": "kalo mira tuna selo rika".split(), "bb": "strong width growth length thrust".split()}
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choices(words[lang], k=12)), lang) for i in range(80) for lang in ["aa" if i % 2 else "bb"]]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = train_language(train)
    found = {r["doc_id"]: r for r in predict_language(documents(spark, [*ODD, "mira TUNA kalo", "growth, width!", "42 ²"]), filters).collect()}
    n = len(ODD)
    assert (found[n]["lang_pred"], found[n + 1]["lang_pred"]) == ("aa", "bb") and found[n]["score"] > 0.8
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (0, 1, 2, 7, n + 2))
    assert drop_unidentified(train, filters).count() == 80
    assert drop_unidentified(documents(spark, ODD), train_language(train.limit(0))).count() == 0


def made_up_language(seed, n):
    """Words that no other seed has."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(n)]


def test_rare_languages_are_learnt_from_large_tables(spark):
    common, rare = made_up_language(0, 20), {f"r{i}": made_up_language(i, 8) for i in range(1, 6)}
    draw = random.Random(8)
    rows = [(i, " ".join(draw.choices(common, k=6)), "common") for i in range(3000)]
    rows += [(9000 + i, " ".join(words), lang) for i, (lang, words) in enumerate(rare.items())]
    filters = train_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_documents=100)
    found = predict_language(documents(spark, [" ".join(words[::-1]) for words in rare.values()]), filters).sort("doc_id").collect()
    assert [r["lang_pred"] for r in found] == list(rare) and all(r["score"] > 0.5 for r in found)


def test_more_languages_than_a_mask_has_bits(spark):
    shared = made_up_language(0, 8)
    words = {f"l{i:03}": made_up_language(i, 8) for i in range(1, 131)}
    rows = [(i, " ".join(own + shared), lang) for i, (lang, own) in enumerate(words.items())]
    filters = train_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = predict_language(documents(spark, [" ".join(shared + own[::-1]) for own in words.values()]), filters).sort("doc_id").collect()
    assert [r["lang_pred"] for r in found] == list(words) and all(r["score"] > 0.8 for r in found)


def test_toxicity_holds_on_unseen_documents(spark):
    """The marked words are stand-ins made up for the test."""
    def row(i):
        toxic = int(i % 5 == 0)
        return i, prose(i, 60) + (" badword" if toxic else "") + " end", toxic

    rows = spark.createDataFrame([row(i) for i in range(400)], "doc_id long, text string, toxic int")
    model = train_toxicity(rows.where("doc_id < 300"))
    scored = score_toxicity(rows.where("doc_id >= 300"), model).join(rows, "doc_id")
    assert scored.where("predicted = toxic").count() == 100
    odd = score_toxicity(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)
    assert score_toxicity(rows, train_toxicity(rows.limit(0))).where("score = 0.5").count() == 400


def test_ordinal_grades_follow_the_scale(spark):
    marks = ["awful", "plain", "fine", "great"]
    rows = [(i, f"{prose(i, 5)} {' '.join([marks[i % 4]] * 12)}", i % 4) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = train_quality(frame.where("doc_id < 300"))
    graded = grade_quality(frame.where("doc_id >= 300"), model).join(frame, "doc_id").collect()
    assert np.mean([abs(r["expected_grade"] - r["grade"]) for r in graded]) < 0.3
    assert all(r["at_least"] == sorted(r["at_least"], reverse=True) for r in graded)
    assert all(r["expected_grade"] == 0 for r in grade_quality(documents(spark, ODD[:3]), model).collect())
    assert len(fit_ordinal([], 3)[1]) == 2
