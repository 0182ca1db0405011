"""Decontamination and license scans against plain Python versions on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from fieldobs.llm import decontamination, licenses, queries, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def py_words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def contamination(text, items, size=10):
    doc, hit, found = py_words(text), set(), set()
    for item, other in items:
        w = py_words(other)
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for at in range(len(doc) - n + 1):
                if doc[at : at + n] == w[i : i + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts over a small vocabulary, so that windows recur; with NULL, empty, short and very long ones."""
    rng = random.Random(5)
    vocabulary = ["The", "owl", "SAW", "école", "École", "x1", "mouse", "ran"]
    make = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ",", ".\n", " -"]) for _ in range(n))
    items = [(1, make(25)), (2, make(12)), (3, "Owl saw, mouse"), (4, None), (5, "..."), (5, make(11)), (30, "x1 École")]
    docs = [make(n) for n in (0, 1, 2, 9, 10, 30, 60, 3000)] + [None, "", " \n", "x1 École", "x1 école"]
    docs += [f"{make(7)} {items[0][1]} {make(5)}", f"{items[1][1]} {items[1][1]}", items[0][1], items[0][1]]
    return docs, items


def test_contamination_matches_brute_force(spark, texts):
    docs, items = texts
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_contamination(df, benchmark, ["doc_id"]).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {
        i: contamination(t, items) for i, t in enumerate(docs)
    }
    assert len(got) == len(docs)


def test_contamination_in_slices(spark, texts, monkeypatch):
    docs, items = texts
    monkeypatch.setattr(words, "MAX_BROADCAST_WINDOWS", 7)
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = decontamination.find_contamination(df, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"])
    assert {r.doc_id: r.n_hit for r in got.collect()} == {i: contamination(t, items)[1] for i, t in enumerate(docs)}


def test_decontaminate_removes_documents_or_spans(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, f"Start, {item.upper()}! End.", 9), (2, "clean Text\n", 9), (1, "clean too", 9), (None, None, 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    kept = decontamination.decontaminate(df, benchmark)
    assert kept.columns == df.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, df.filter("text not like 'Start%' or text is null").collect()))
    cut = decontamination.decontaminate(df, benchmark, remove="spans").collect()
    assert {r.text for r in cut} == {"Start! End.", "clean Text\n", "clean too", None}


def test_spans_are_cut_wherever_they_stand(spark):
    # Made-up items and texts: spans at both ends, next to each other, overlapping and apart.
    items = ["a b c", "c d", "x y"]
    texts = ["a b c", "A b, c d! e", "e a b c x y f.", "x y, x y; g x y\n", "(q) (x y) r (x y) s", "x", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    cut = {r.doc_id: r.text for r in decontamination.decontaminate(df, benchmark, remove="spans").collect()}
    plain = {}
    for i, text in enumerate(texts):
        words, found = py_words(text), set()
        for item in map(str.split, items):
            for at in range(len(words)):
                if words[at : at + len(item)] == item:
                    found.update(range(at, at + len(item)))
        parts = re.findall(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)
        plain[i] = "".join(p for k, p in enumerate(parts) if k not in found) + text[len("".join(parts)) :]
    assert cut == plain


def test_time_grows_with_the_number_of_spans(spark):
    def seconds(spans):
        df = spark.createDataFrame([(1, "x y z " * spans)], "doc_id long, text string")
        benchmark = spark.createDataFrame([(1, "x y")], "item_id long, text string")
        start = time.monotonic()
        (row,) = decontamination.find_contamination(df, benchmark, ["doc_id"]).collect()
        assert row.n_hit == 2 * spans and len(row.spans) == spans
        return time.monotonic() - start

    seconds(100)
    assert seconds(80_000) < 8 * seconds(20_000) + 2


def test_columns_named_like_the_steps_stay_as_they_are(spark):
    item = "one two three four five six seven eight nine ten"
    names = "doc_id text _id _text_hash _found_spans id doc spans n_hit found_id text_hash _doc _row words".split()
    rows = [(1, f"a {item} b", *names[2:]), (2, "clean", *names[2:])]
    df = spark.createDataFrame(rows, names)
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.decontaminate(df, benchmark).collect()] == rows[1:]
    cut = decontamination.decontaminate(df, benchmark, remove="spans")
    assert cut.columns == names and sorted(map(tuple, cut.collect())) == [(1, "a b", *names[2:]), rows[1]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_contamination(docs, items, ["doc_id"]).first().n_hit == 0
    assert decontamination.find_contamination(docs.limit(0), docs.toDF("item_id", "text"), ["doc_id"]).count() == 0


def test_contamination_query_on_table(spark, sf_small):
    items = [tuple(r) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").select("item_id", "text").collect()]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").orderBy(F.length("text")).limit(60).collect()
    got = {r.doc_id: r for r in queries.benchmark_contamination(spark, sf_small).collect()}
    for d in docs:
        n, hit, found = contamination(d.text, items)
        r = got[d.doc_id]
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n, hit, len(found), digest, hit > 0)


def test_license_names_and_notices(spark):
    mit = licenses.NOTICES[1][1]
    texts = [
        "The MIT License, mit-license MIT license!", "Apache\nLicense and General Public License", "a licence", None, "",
        f"intro words {mit} more", f"intro {mit.replace('free of charge', 'free of any charge')} end", mit[:60],
        "Licensed under CC BY-NC 4.0.", "license " * 50,
    ]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(df, licenses.notice_table(spark), ["doc_id"]).collect()}
    assert len(rows) == len(texts)
    assert [tuple(p) for p in rows[0].places] == [(1, "mit"), (3, "mit"), (5, "mit")]
    assert sorted(tuple(p) for p in rows[1].places) == [(0, "apache"), (3, "gpl")]
    for i in (2, 3, 4, 7, 9):
        assert not rows[i].places and not rows[i].spans
    assert [(s.label, s.first, s.cover) for s in rows[5].spans] == [("mit", 2, 1.0)]
    assert rows[6].spans[0].label == "mit" and rows[6].spans[0].cover > 0.8
    assert [s.label for s in rows[8].spans] == ["cc-by-nc"]


def test_reserved_rights_and_later_parts_of_licenses(spark):
    texts = {
        "Some words. All rights reserved.": {"all-rights-reserved"}, "All seats are reserved.": set(),
        "x THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.": {"mit"},
        "You must cause any modified files to carry prominent notices stating that You changed the files; and": {"apache"},
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.": {"bsd"},
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.scan_licenses(df, licenses.notice_table(spark), ["doc_id"]).collect()
    assert {r.doc_id: {s.label for s in r.spans} for r in rows} == dict(enumerate(texts.values()))


def test_license_query_base_matches_brute_force(spark, sf_small):
    got = {r.doc_id: r for r in queries.license_labels(spark, sf_small).collect()}
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    assert len(got) == len(docs)
    for d in docs:
        w = py_words(d.text)
        at = [(i, label) for name, label in licenses.NAMES.items() for i in range(len(w)) if w[i : i + len(name.split())] == name.split()]
        r, starts = got[d.doc_id], [i for i, _ in at]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(at), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in at}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
