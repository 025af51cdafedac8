"""Every corpus operator on small rows: results against plain Python, and odd input."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeload.llm import (
    curriculum,
    edit_fingerprint,
    language_id,
    packing,
    pii,
    quality,
    shingle_join,
    toxicity,
    url_templates,
    warc,
)
from lakeload.llm.components import component_labels

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "time year people way day man thing woman life child world school state family student group".split()


def made_text(seed: int, words: int) -> str:
    """Invented text for the tests."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly"]) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """NULLs, an empty, a blank and a very long text, repeated texts."""
    same = made_text(1, 40)
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t", "en", "a", 3), (4, same, "en", None, 1),
            (5, same, "en", "b", 1), (6, "x" * 300_000, "en", "b", 1), (7, made_text(2, 30_000), "en", "b", 1)]
    return spark.createDataFrame(rows, DOCS).withColumn("key", F.lit(0)).withColumn("size", F.lit(5)).repartition(3)


def repeated(words: list[str]) -> int:
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    return len({i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)})


def test_quality_counts_equal_plain_python(spark, odd_docs):
    line = made_text(3, 12)
    more = spark.createDataFrame([(8, f"{line}\n{line}\nend # & |", None, None, None)], DOCS)
    docs = odd_docs.select("doc_id", "text").unionByName(more.select("doc_id", "text"))
    got = {r.doc_id: r for r in quality.judge_quality(docs, docs.where("doc_id = 4")).collect()}
    assert len(got) == 8
    for doc_id, text in docs.collect():
        text = text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = got[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == repeated(words)
    assert got[8].base_failed and not got[8].kept and got[4].kept


def test_packing_is_an_exact_round_trip(odd_docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    docs = odd_docs
    pieces = packing.pack(docs, folder, capacity=256).collect()
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text in docs.select("doc_id", "text").collect():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = b"".join(p.token_ids for p in own)
        want = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == want
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) <= 256


def test_placing_balances_cost_and_pads_less_than_one_sequence():
    rng = random.Random(4)
    lengths = [rng.randint(1, 900) for _ in range(500)]
    rows = packing.place(lengths, 512)
    used = Counter()
    for _, _, length, sequence, _ in rows:
        used[sequence] += length
    assert sum(used.values()) == sum(lengths) and max(used.values()) <= 512
    assert len(used) * 512 - sum(lengths) < 512


def test_url_rules_and_templates(spark):
    urls = ["http://A.b.com/x?y", "https://b.com", None, "no url", "http://ab.com/en/1#t", "http://b.com/en/1"]
    rules = [("allow", "com/"), ("block", "b.com/en/")]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "id int, url string")
    host, path = url_templates.host_of(F.col("url")), url_templates.path_of(F.col("url"))
    got = df.select(host, path, url_templates.longest_rule(host, path, rules)["rule"]).collect()
    assert [tuple(r) for r in got] == [
        ("a.b.com", "/x", "com/"), ("b.com", "", None), ("", "", None), ("", "", None), ("ab.com", "/en/1", "com/"),
        ("b.com", "/en/1", "b.com/en/"),
    ]
    pages = [("h", f"/{part}/{i}", bad) for part, bad in (("ads", True), ("news", False), ("new", None)) for i in range(40)]
    judged = url_templates.judge_templates(spark.createDataFrame(pages, "host string, path string, unwanted boolean"))
    assert {tuple(r) for r in judged.select("template", "rejected").distinct().collect()} == {
        ("/ads/*", True), ("/news/*", False), ("/new/*", False)
    }


@pytest.mark.parametrize("sections", [5, 64, 65, 200])
def test_url_verdicts_do_not_depend_on_the_size_of_a_host(spark, sections):
    name = lambda i: chr(97 + i // 26) + chr(97 + i % 26)
    pages = [("h", f"/{name(i)}/{k}", None) for i in range(sections) for k in range(3)] + [("h", "/7", None), ("h", "/shop/123", True)]
    pages += [("g", f"/{name(i)}/{k}", i % 2 == 0) for i in range(sections) for k in range(20)]
    judged = url_templates.judge_templates(spark.createDataFrame(pages, "host string, path string, unwanted boolean"))
    assert judged.where("host = 'h' and rejected").count() == 0
    assert judged.where("host = 'g' and rejected != unwanted").count() == 0
    labelled = judged.where("host = 'h' and unwanted").first().template
    assert judged.where(F.col("template") == labelled).where("host = 'h'").count() == 1


def test_languages_are_told_apart(spark, odd_docs):
    french = "le temps des cerises et la vie est belle pour les enfants dans leur monde".split()
    rows = [(100 + i, made_text(i, 30) if i % 2 else " ".join(random.Random(i).choices(french, k=30)), "en" if i % 2 else "fr")
            for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 180"))
    got = language_id.identify(docs.where("doc_id >= 180"), model)
    assert got.where("lang_pred != lang or score > 1").count() == 0
    assert {r.doc_id for r in language_id.identify(odd_docs, model).where("lang_pred = 'und'").collect()} == {1, 2, 3}
    assert language_id.train(docs.limit(0)) is None
    assert language_id.identify(docs, None).where("lang_pred = 'und' and score = 0").count() == 120


def test_toxicity_knows_unseen_misspellings(spark, odd_docs):
    rows = [(i, made_text(i, 40) + (" you stupid idiot" if i % 2 else " you kind person"), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odds = toxicity.train(docs, 0.5)
    fresh = spark.createDataFrame([(1, made_text(900, 40) + " stupidd idiott"), (2, made_text(901, 40) + " you kind persson")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score(fresh, odds).collect()}
    assert got[1] > 0.5 > got[2]
    assert toxicity.score(odd_docs, odds).where("score between 0 and 1").count() == 7
    assert toxicity.train(docs.limit(0), 0.0).shape == odds.shape


def test_archives_round_trip(spark, scratch):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    rows = [(1, "http://a/\r\nX: 1", page), (2, None, page), (3, "http://b/", None), (4, "http://c/", ""), (9, "http://a/", page)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w")
    got = {warc_id(r.capture_id): r for r in warc.assemble(warc.read_records(spark, f"{scratch}/w")).collect()}
    assert {k: r.response.type for k, r in got.items()} == {1: "revisit", 2: "revisit", 3: "response", 4: "response", 9: "response"}
    assert bytes(got[9].response.payload).decode() == page and warc_id(got[1].response.refers_to) == 9
    for k, _, html in rows:
        data = (html or "").encode()
        assert (got[k].response.payload_bytes, got[k].response.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[k].request.type == "request" and got[k].metadata.type == "metadata"


def test_a_repeated_record_is_kept_whole(spark):
    # Made-up records: two responses with one id, and their request and metadata.
    kind = "record_id string, type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
    answers = [("r", "response", None, None, "z", "1", 9, b"a"), ("r", "response", None, "x", "a", "2", 1, b"zz")]
    rows = [*answers, ("q", "request", "r", None, "z", None, 0, b""), ("m", "metadata", "r", None, "z", None, 3, b"abc")]
    (capture,) = warc.assemble(spark.createDataFrame(rows, kind)).collect()
    assert tuple(capture.response) == ("r", "response", "x", "a", "2", 1, b"zz")
    assert (capture.request.record_id, capture.metadata.record_id, bytes(capture.metadata.payload)) == ("q", "m", b"abc")


def warc_id(record: str) -> int:
    return int(record.split(":")[2])


def test_fingerprints_follow_edits(spark, odd_docs):
    text = made_text(5, 600)
    rows = [(1, text), (2, text[:900] + "inserted " + text[900:]), (3, made_text(6, 600)), (4, text), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    prints = edit_fingerprint.fingerprints(docs, {"text": "fingerprint"})
    by_id = dict(prints.collect())
    assert by_id[1] == by_id[4] and by_id[5] == by_id[6]
    assert {r.doc_id: r.duplicate_of for r in edit_fingerprint.near_duplicates(prints).collect()} == {2: 1, 4: 1, 6: 5}
    following = edit_fingerprint.with_next(odd_docs.select("doc_id"), "doc_id", ["doc_id"])
    assert dict(following.collect()) == {1: 2, 2: 3, 3: 4, 4: 5, 5: 6, 6: 7, 7: 1}


@pytest.mark.parametrize(("threshold", "members", "leaves"), [(0.8, 2_000, 10_000), (0.8, 7, 5), (0.7, 2_000, 10_000)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, threshold, members, leaves):
    monkeypatch.setattr(edit_fingerprint, "MEMBERS", members)
    monkeypatch.setattr(edit_fingerprint, "LEAVES", leaves)
    rng, prints = random.Random(9), []
    for _ in range(12):
        # Unrelated texts that agree in every fourth block of places, and edited copies of them.
        base = [7 if i % 16 < 4 else rng.randrange(256) for i in range(64)]
        prints += [bytes(rng.randrange(256) if rng.random() < 0.12 else b for b in base).hex() for _ in range(15)]
    rng.shuffle(prints)
    want = {}
    for i, own in enumerate(map(bytes.fromhex, prints)):
        alike = (k for k in range(i) if sum(a == b for a, b in zip(own, bytes.fromhex(prints[k]), strict=True)) >= 64 * threshold)
        if (first := next(alike, None)) is not None:
            want[i] = first
    docs = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint string")
    assert dict(edit_fingerprint.near_duplicates(docs, threshold=threshold).collect()) == want


def test_personal_data_is_found_and_masked(spark, odd_docs):
    # Invented numbers and addresses.
    rows = [(i, f"{made_text(i, 5)} reach me +4930 1234{i:04d} now") for i in range(20)]
    rows += [(100, "reach me 555-019-2837 now"), (101, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.find_personal_data(docs)
    got = {r.doc_id: r for r in found.collect()}
    assert [(s.start, s["end"], s.kind) for s in got[100].discovered] == [(9, 21, "id")]
    assert [(s.start, s["end"], s.kind) for s in got[101].known] == [(0, 5, "email"), (5, 11, "email"), (12, 19, "ip"), (20, 27, "ip")]
    assert dict(pii.mask(docs, found).collect())[100] == "reach me <id> now"
    assert pii.mask(odd_docs, pii.find_personal_data(odd_docs)).exceptAll(odd_docs).count() == 0


def test_a_label_at_the_start_of_a_line_marks_personal_data(spark):
    # Invented signatures.
    rows = [(i, f"{made_text(i, 5)}\nPhone: +4930 1234{i:04d}\n") for i in range(20)]
    rows += [(100, "Phone: 555-019-2837"), (101, "Regards\nPhone: 555-019-2838"), (102, "555-019-2839")]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 100")
    got = {r.doc_id: [(s.start, s["end"]) for s in r.discovered] for r in found.collect()}
    assert got == {100: [(7, 19)], 101: [(15, 27)], 102: []}


def test_mix_meets_targets(spark, odd_docs):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 10)] * 300 + [("b", 20)] * 10 + [(None, 7)] * 50 + [("c", 0)] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = curriculum.mix_sources(docs, curriculum.repeating_schedule(docs))
    got = {r.source: r for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    assert {k: round(r.target) for k, r in got.items()} == {"a": 3550 - 600 - 1050 + 0, "b": 600, "c": 0, None: 1050}
    assert all(abs(r.taken - r.target) <= 1 for r in got.values()) and mixed.where("taken > 3 * size").count() == 0
    assert curriculum.mix_sources(docs.limit(0), curriculum.repeating_schedule(docs.limit(0))).count() == 0
    assert curriculum.mix_sources(odd_docs, curriculum.repeating_schedule(odd_docs)).count() == 7


@pytest.mark.parametrize("bundle_tokens", [100_000, 400])
def test_shingle_join_equals_all_pairs(spark, odd_docs, monkeypatch, bundle_tokens):
    monkeypatch.setattr(shingle_join, "BUNDLE_TOKENS", bundle_tokens)
    monkeypatch.setattr(shingle_join, "LEAVES", bundle_tokens // 100)
    rng, texts = random.Random(8), []
    for base in range(12):
        words = made_text(base, rng.randint(3, 250)).split()
        for _ in range(12):
            copy = [w if rng.random() > 0.02 else "edit" for w in words]
            texts.append(" ".join(copy))
    texts += ["", None, "One", "one", " one"]
    similar = shingle_join.Similarity(width=4, percent=85)
    got = {r[0]: r[2] for r in shingle_join.link_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), similar).collect()}
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [got[i] for i in range(len(texts))] == group
    assert {r[0]: r[2] for r in shingle_join.link_texts(odd_docs).collect()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}
    assert shingle_join.link_texts(odd_docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = dict(component_labels(links).collect())
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
