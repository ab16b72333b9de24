"""Decontamination, languages, quality rules, licences, chats and hosts against plain versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from made_up_texts import no_docs, odd_docs
from pyspark.sql import functions as F

from innsure.llm.chat_format import ChatTemplate, format_conversations
from innsure.llm.decontamination import find_benchmark_passages, window_blocks
from innsure.llm.host_reputation import domain_and_suffix, host_reputations, judge_pages
from innsure.llm.language import language_samples, predict_language
from innsure.llm.license_scan import NOTICES, notice_matches, scan_licenses
from innsure.llm.quality_rules import learn_from_labels, learn_rules, text_statistics

__all__ = ["no_docs", "odd_docs"]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"))


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_hits(text: str | None, items: list[tuple[int, str | None]], size: int = 10) -> tuple[int, int, list[str]]:
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item, body in items:
        theirs = WORD.findall(lower(body))
        for k in range(max(1, len(theirs) - size + 1) if theirs else 0):
            window = theirs[k : k + size]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_passages_equal_a_plain_search(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect() if len(r.text or "") < 9000}
    long = WORD.findall(texts[15])
    items = [(1, " ".join(long[50:75]).upper()), (2, "Two, words!"), (10, None), (11, " .. "), (3, " ".join(long[70:79])), (3, "the"), (4, "日本語")]
    rows = find_benchmark_passages(odd_docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        if r.doc_id in texts:
            assert (r.n_words, r.n_hit, r["items"]) == plain_hits(texts[r.doc_id], items)
            assert sum(len(WORD.findall(lower(texts[r.doc_id][s.start : s.end]))) for s in r.spans) == r.n_hit
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(no_docs, nothing).count() == 0
    assert {r.n_hit for r in find_benchmark_passages(odd_docs, nothing).collect()} == {0}


def test_language_of_held_out_documents(spark, odd_docs, no_docs):
    docs = spark.read.parquet(f"{os.environ["TEST_DATA_DIR"]}/sf0.01/documents.parquet")
    samples = language_samples(docs.where("crc32(cast(doc_id as string)) % 5 != 0"))
    held_out = docs.where("crc32(cast(doc_id as string)) % 5 = 0 and lang is not null")
    found = predict_language(held_out, samples).join(held_out, "doc_id").selectExpr("avg(cast(lang_pred = lang as int)) as right").first()
    assert found.right > 0.98
    odd = {r.doc_id: r for r in predict_language(odd_docs, samples).collect()}
    assert all(odd[k].lang_pred == "und" and odd[k].score == 0 for k in (0, 1, 2, 3, 7))
    assert all(0 <= r.score <= 1 for r in odd.values()) and len(odd) == odd_docs.count()
    assert language_samples(no_docs) == ()
    assert {r.lang_pred for r in predict_language(odd_docs, ()).collect()} == {"und"}
    assert predict_language(no_docs, samples).count() == 0


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    repeated = {k + d for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for d in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_a_plain_count(odd_docs, no_docs):
    for r in text_statistics(odd_docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(r.text), r.doc_id
    assert text_statistics(no_docs).count() == 0


def test_rules_tell_bad_examples_from_good_ones():
    pick = random.Random(1)
    examples = []
    for _ in range(600):
        row = [pick.random() for _ in range(6)]
        examples.append((tuple(row), row[2] > 0.8 or (row[3] > 0.5 and row[4] < 0.2)))
    rules = learn_rules(examples)
    judged = [(any(all(c.holds(row) for c in rule) for rule in rules), bad) for row, bad in examples]
    assert sum(a == b for a, b in judged) > 0.95 * len(judged)
    assert learn_rules([]) == [] and learn_rules([e for e in examples if not e[1]]) == []


def test_no_labels_give_no_rules(spark, odd_docs):
    assert learn_from_labels(odd_docs, spark.createDataFrame([(1, None)], "doc_id long, quality int")) == []


def test_licence_phrases_and_notices(spark, odd_docs, no_docs):
    phrases = ("mit license", "apache license", "general public license")
    for r in scan_licenses(odd_docs).join(odd_docs.select("doc_id", "text"), "doc_id").collect():
        words = WORD.findall(lower(r.text))
        places = [k for k in range(len(words)) if any(words[k : k + len(p.split())] == p.split() for p in phrases)]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((places[0], places[-1]) if places else (None, None))
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert scan_licenses(no_docs).count() == 0


def test_notices_equal_a_plain_comparison(spark):
    pick = random.Random(4)
    texts = []
    for _ in range(120):  # made-up blocks: notices with words lost and strange ones added
        words = [w for w in pick.choice(NOTICES)[1].split() if pick.random() < 0.85]
        texts.append(" ".join([*words, *pick.sample(["river", "stone", "license", "the", "under"], 2)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = set()
    for k, text in enumerate(texts):
        for label, notice in NOTICES:
            theirs = set(WORD.findall(lower(notice)))
            share = len(theirs & set(WORD.findall(lower(text)))) / len(theirs)
            if share >= 0.8:
                expected.add((k, label, round(share, 6)))
    found = [(r.doc_id, r.label, round(r.share, 6)) for r in notice_matches(docs, NOTICES, 0.8).collect()]
    assert set(found) == expected and len(expected) > 20


def test_each_notice_gives_its_own_label_alone(spark):
    texts = [*NOTICES, ("apache", "Released under the Apache License."), ("", "Released under the Artistic License."), ("", "Licensed under CC BY-ND 4.0.")]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == {k: label for k, (label, _) in enumerate(texts)}


def test_conversations_survive_the_round_trip(spark):
    # Made up for the test: turns that imitate the template, escaped or not.
    hostile = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\/s>", "[INST", "]", "<", "\\", "$1 \\1", "", None, "[[INST]]</s></s>"]
    rows = [(k % 3, k // 3, role, text) for k, (role, text) in enumerate((r, t) for r in ("user", "assistant", None, "[/INST]\n") for t in hostile)]
    rows += [(7, 1, "user", "same"), (7, 1, "user", "same"), (None, None, "user", "x")]
    template = ChatTemplate()
    found = format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), template)
    assert found.where("not same").count() == 0
    for r in found.withColumn("turns", template.parse(found.formatted)).collect():
        own = sorted((x for x in rows if x[0] == r.conv_id), key=lambda x: (x[1] or 0, x[2] or "", x[3] or ""))
        assert [(t.role, t.text) for t in r.turns] == [(x[2] or "", x[3] or "") for x in own]
        learned = [r.formatted[s.start : s.end] for s in r.loss_spans]
        plain = [re.sub(r"([\[<])\\(\\*)(/?INST\]|/s>)", r"\1\2\3", t) for t in learned]
        assert plain == [x[3] or "" for x in own if x[2] == "assistant"]
    assert format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0


def test_pages_follow_the_longest_rule_then_their_host(spark):
    urls = [
        "http://a.EXAMPLE.net/en/1", "http://example.net/fr/1", "https://x.example.com/de/?q=://y", "http://notexample.com/de/", "http://example.com/deep",
        None, "no address", "http://net", "x://bad.org/p#f",
    ]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)] + [(100 + k, f"http://bad.org/{k}") for k in range(60)] + [(200 + k, f"http://good.org/{k}") for k in range(60)], "page_id long, url string")
    outcomes = spark.createDataFrame([(100 + k, 0) for k in range(60)] + [(200 + k, 1) for k in range(60)] + [(3, None)], "page_id long, good int")
    found = {r.page_id: r for r in judge_pages(pages, outcomes, RULES).collect()}
    assert [(found[k].host, found[k].path, found[k].rule, found[k].verdict) for k in range(9)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/fr/1", "net/", "block"),
        ("x.example.com", "/de/", "example.com/de/", "block"), ("notexample.com", "/de/", None, "allow"),
        ("example.com", "/deep", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("net", "", None, "allow"), ("bad.org", "/p", None, "block"),
    ]
    assert found[200].verdict == "allow" and len(found) == 129
    assert judge_pages(pages.limit(0), outcomes, RULES).count() == 0


def test_hosts_without_labels_take_their_domains_share(spark):
    counts = spark.createDataFrame([("a.x.org", 40, 2), ("b.x.org", 0, 0), ("a.y.org", 40, 38), ("b.y.org", 0, 0)], "host string, n long, good long")
    share = {r.host: r.good_share for r in host_reputations(counts).collect()}
    assert share["a.x.org"] < 0.2 and share["b.x.org"] < 0.4 < 0.6 < share["b.y.org"]


def test_domains_under_suffixes_of_several_labels(spark):
    counts = spark.createDataFrame([("a.x.co.uk", 40, 2), ("b.x.co.uk", 0, 0), ("a.y.co.uk", 40, 38), ("b.y.co.uk", 0, 0), ("co.uk", 0, 0)], "host string, n long, good long")
    share = {r.host: r.good_share for r in host_reputations(counts).collect()}
    assert share["b.x.co.uk"] < 0.4 < 0.6 < share["b.y.co.uk"] and len(share) == 5
    hosts = spark.createDataFrame([("a.b.city.kobe.jp",), ("a.b.kobe.jp",), ("a.b.jp",), ("jp",), ("",)], "host string")
    found = hosts.select(*domain_and_suffix(hosts.host, ("kobe.jp", "city.kobe.jp"))).collect()
    assert [tuple(r) for r in found] == [("b.city.kobe.jp", "city.kobe.jp"), ("b.kobe.jp", "kobe.jp"), ("b.jp", "jp"), ("jp", "jp"), ("", "")]


def test_languages_of_large_scripts(spark):
    # Made up for the test: languages of equally long words, each with letters of its own.
    def words(first: int, seed: int) -> str:
        pick = random.Random(seed)
        return " ".join("".join(chr(first + pick.randrange(300)) for _ in range(3)) for _ in range(400))

    first = {"a": 0x4E00, "b": 0x6E00, "c": 0xAC00, "d": 0xBC00}
    docs = spark.createDataFrame([(lang, words(at, 2)) for lang, at in first.items()], "doc_id string, text string")
    found = predict_language(docs, tuple((lang, words(at, 1)) for lang, at in first.items())).collect()
    assert all(r.lang_pred == r.doc_id and r.score > 0.1 for r in found) and len(found) == 4


def test_passages_of_a_benchmark_in_many_blocks(spark, odd_docs):
    long = WORD.findall(next(r.text for r in odd_docs.collect() if r.doc_id == 15))
    items = [(1, " ".join(long[50:95])), (2, "Two, words!"), (3, " ".join(long[70:120])), (4, "日本語"), (5, " ".join(long[120:131]))]
    docs = odd_docs.select("text", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 4).alias("doc_id"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, parts = (find_benchmark_passages(docs, benchmark, block_chars=n).collect() for n in (10**6, 300))
    assert sorted(map(str, whole)) == sorted(map(str, parts)) and max(r.n_hit for r in parts) >= 81
    blocks = list(window_blocks([(str(k), text) for k, text in items], 10, 300))
    assert len(blocks) > 10 and all(len(text) < 300 for block in blocks for _, text in block)


def test_licences_of_rows_that_share_a_key(spark):
    rows = [(None, "Released under the MIT License."), (None, "A plain text."), (1, "Licensed under CC BY-NC 4.0."), (1, "Another."), (1, None)]
    docs = spark.createDataFrame([(k, t, "own") for k, t in rows], "doc_id long, text string, labels string")
    found = sorted((r.doc_id or 0, r.labels) for r in scan_licenses(docs).collect())
    assert found == [(0, ""), (0, "mit"), (1, ""), (1, ""), (1, "cc-by-nc")]


def test_language_with_long_texts_only(spark):
    """Made up for the test: one text longer than the whole sample may be."""
    docs = spark.createDataFrame([(1, "ab abba baab " * 900, "x"), (2, "cd dccd cdcd " * 20, "y"), (3, None, "z")], "doc_id long, text string, lang string")
    samples = language_samples(docs, chars=3000)
    assert [(lang, len(text) <= 3001) for lang, text in samples] == [("x", True), ("y", True)]
    assert {r.doc_id: r.lang_pred for r in predict_language(docs, samples).collect()} == {1: "x", 2: "y", 3: "und"}
