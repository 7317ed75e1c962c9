"""URL rules, benchmark phrases and license notices against plain Python."""

import random
import re

from tidewater.llm import contamination, licenses, urls

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return WORD.findall((text or "").translate(LOWER))


def judge(url, rules):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = host.translate(LOWER)
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_url_rules_match_a_plain_loop(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/e", "block"), ("net", "", "allow"), ("a.b", "/x/y/z", "block"), ("a.b", "/x/y/z", "allow")]
    cases = [None, "", "no scheme", "http://", "http://COM/", "https://Example.com/en/1?q=/x", "http://www.example.com/en/",
             "http://notexample.com/en/", "http://x.www.example.com/en/a/b#c", "http://example.com", "http://q.net/es",
             "http://net?x", "ftp://r://a.b/x/y/zz", "http://a.b/x/y/zz", "http://a.b/x/y", "http://..com/", "http://a.b./x",
             "http://a.b/x/y/z/" + "deep/" * 3000, "http://example.com/en/\nline", "http://example.com/en/1", "http://example.com/en/1"]
    got = urls.judge_urls(spark.createDataFrame([(c,) for c in cases], "url string"),
                          spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(set(cases))
    assert {r.url: tuple(r)[1:] for r in got} == {c: judge(c, rules) for c in cases}


def test_urls_without_rules_or_rows(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    one = spark.createDataFrame([("http://a.b/",)], "url string")
    assert [tuple(r) for r in urls.judge_urls(one, none).collect()] == [("http://a.b/", "a.b", "/", None, "allow")]
    assert urls.judge_urls(one.where("false"), none).count() == 0


def brute_hits(text, items, window=10):
    words, hit, ids = split(text), set(), set()
    for item_id, item in items:
        own = split(item)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            phrase = own[i:i + window]
            for j in range(len(words) - len(phrase) + 1):
                if words[j:j + len(phrase)] == phrase:
                    hit |= set(range(j, j + len(phrase)))
                    ids.add(str(item_id))
    return len(words), len(hit), sorted(ids)


def test_contamination_matches_brute_force(spark):
    rng = random.Random(5)
    make = lambda n: " ".join(rng.choice(["a", "b", "c", "É", "7"]) for _ in range(n))
    items = [(i, make(n)) for i, n in enumerate([1, 2, 3, 4, 9, 10, 11, 14, 25, 40])] + [(10, None), (11, " ! "), (12, "xx Yy zz")]
    docs = [(i, make(rng.randint(0, 60))) for i in range(40)]
    for i in range(40, 60):
        words = rng.choice(items)[1]
        docs.append((i, f"q r s {(words or '').upper() if i % 2 else words}, t! {make(5)}"))
    docs += [(60, None), (61, ""), (62, "..."), (63, "xx-yy\nZZ " * 2000), (64, "xx yy")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for bank in (items, []):
        got = contamination.contamination_report(frame, spark.createDataFrame(bank, "item_id long, text string")).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {i: brute_hits(t, bank) for i, t in docs}
        assert len(got) == len(docs)


def test_an_edited_passage_is_a_near_match_and_does_not_drop_the_document(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, item.replace("six", "6 6")), (2, item), (3, "one two three and nothing else"), (3, "one two three and nothing else")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bank = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.doc_id: r for r in contamination.contamination_report(frame, bank).collect()}
    assert (got[1].n_hit, got[1].near_items) == (0, ["7"]) and got[2].n_hit == 12 and len(got) == 3
    kept = contamination.drop_contaminated(frame.selectExpr("*", "'x' as item_id", "1 as at"), bank)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 3] and kept.columns == ["doc_id", "text", "item_id", "at"]


def test_an_edited_passage_with_repeated_words_is_a_near_match(spark):
    item = "a b one of the c d e f one of the g h"
    docs = [(1, item.replace("d", "x")), (2, f"q r {item.replace('d', 'x y')} s"), (3, "a b one of the x one of the x one of the")]
    got = contamination.contamination_report(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_hit, r.near_items) for r in got} == {1: (0, ["7"]), 2: (0, ["7"]), 3: (0, [])}


def test_license_phrases_match_brute_force(spark):
    rng = random.Random(2)
    bits = ["under the MIT license", "Apache License, Version 2", "cc by nc", "CC-BY-NC", "under the", "mit", "license", "x", "É!"]
    docs = [(i, " ".join(rng.choice(bits) for _ in range(rng.randint(0, 30)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "word " * 30000 + "cc by nc")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.license_report(frame, licenses.license_templates(spark)).collect()}
    assert len(got) == len(docs)
    for i, text in docs:
        words = split(text)
        places = [(j, label) for label, phrase in licenses.EXACT_PHRASES for own in [split(phrase)]
                  for j in range(len(words)) if words[j:j + len(own)] == own]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == sorted({label for _, label in places}) and set(r.base_labels) <= set(r.labels)
        assert 0 <= r.score <= 1


def test_edited_notices_are_labelled_and_versions_kept_apart(spark):
    mit = dict(licenses.NOTICES)["mit"].replace("obtaining", "who is obtaining")
    docs = [(1, f"Intro. {mit}. End"), (2, "licensed under the GNU General Public License, version 3."), (3, "the license of the software")]
    got = {r.doc_id: r.labels for r in licenses.license_report(
        spark.createDataFrame(docs, "doc_id long, text string"), licenses.license_templates(spark)).collect()}
    assert got == {1: ["mit"], 2: ["gpl-3"], 3: []}


def test_a_notice_repeated_in_a_row_keeps_its_label(spark):
    docs = spark.createDataFrame([(i, "All rights reserved. " * i) for i in range(1, 6)], "doc_id long, text string")
    found = licenses.license_report(docs, licenses.license_templates(spark)).collect()
    assert len({tuple(r.labels) for r in found}) == 1 and found[0].labels
