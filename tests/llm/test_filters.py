"""Quality votes and URL verdicts."""

from __future__ import annotations

import re
import time
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from fieldobs.llm import quality, queries, urls


def signals(text):
    """The counted signals, written plainly."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_signals_match_plain_version():
    # Made-up texts: repeats, odd white space, symbols and characters beyond ASCII.
    texts = [None, "", " \n\t", "a b c d e f g h " * 3, "é\u00a0ü x\u2003y\n\n é\u00a0ü x\u2003y", "x # *\n#\n#\n \n", "same\nsame\nsame", "w " * 9]
    for t in texts + ["\n".join(f"{i % 7} {i % 5} x y z" for i in range(200))]:
        assert quality.text_signals(t)[:5] == signals(t)


def test_quality_query(spark, sf_small):
    rows = {r.doc_id: r for r in queries.quality_verdicts(spark, sf_small).collect()}
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    assert len(rows) == len(docs)
    for d in docs:
        r, s = rows[d.doc_id], signals(d.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == s
        assert r.base_failed == (s[0] < 20 or 100 * s[4] > 30 * s[0])
        assert not (r.base_failed and r.kept)


def test_votes_agree_with_labels(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    judged = queries.quality_verdicts(spark, sf_mid).join(labels, "doc_id").filter("not base_failed")
    kept = F.avg(F.col("kept").cast("int"))
    share = {r.good: r.share for r in judged.groupBy("good").agg(kept.alias("share")).collect()}
    assert share[1] > 0.98 and share.get(0, 0) < 0.5


def test_keep_good_keeps_columns_and_clean_rows(spark):
    clean = " ".join(f"Word{i} follows number {i * 7}." for i in range(40))
    rows = [(1, clean, 1), (1, clean, 1), (2, "junk", 2), (3, None, 3), (4, "## ** " * 60, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _signals int")
    kept = quality.keep_good(df)
    assert kept.columns == df.columns
    assert [r.doc_id for r in kept.collect()] == [1, 1]
    assert quality.keep_good(df.limit(0)).count() == 0


def test_host_path_and_rule(spark):
    cases = {
        "http://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/"),
        "https://x.net": ("x.net", "", None),
        "https://x.net/": ("x.net", "/", "net/"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None),
        "https://example.com/de/?q": ("example.com", "/de/", "example.com/de/"),
        "https://a.org/fr/1": ("a.org", "/fr/1", "org/fr/"),
        "no-scheme.net/": ("", "", None),
        "x://a?b://c/d": ("a", "", None),
        None: ("", "", None),
        "": ("", "", None),
    }
    df = spark.createDataFrame([(u, 1, "h") for u in cases], "url string, page_id long, host string")
    rows = urls.judge_urls(df, urls.example_urls(spark), ["url"]).collect()
    assert {r.url: (r["host"], r.path, r.rule) for r in rows} == cases
    assert {r.rule: r.verdict for r in rows if r.rule} == urls.SITE_RULES


def test_classifier_on_held_out_addresses(spark):
    # Addresses made up for this test; none is in the starting set, though some of its hosts are.
    held = urls.read_examples((Path(__file__).parent / "held_out_urls.txt").read_text())
    examples = urls.example_urls(spark)
    known = {r.url for r in examples.collect()}
    assert len(held) > 100 and not known & {url for url, _ in held}
    df = spark.createDataFrame(held, "url string, label double")
    rows = urls.judge_urls(df, examples, ["url", "label"], rules={}).collect()
    right = [r.host for r in rows if (r.verdict == "block") == (r.label == 1)]
    assert len(right) >= 0.9 * len(held)
    mixed = {r.host for r in rows if r.label == 1} & {r.host for r in rows if r.label == 0}
    assert len(mixed) >= 4 and sum(h in mixed for h in right) >= 0.85 * sum(r.host in mixed for r in rows)


def test_ngrams_match_plain_version_and_long_addresses_take_little_time(spark):
    cases = [("", ""), ("a.b", "/é\U0001f426x"), ("h", "/" + "ab" * 100_000)]
    start = time.monotonic()
    rows = urls._with_grams(spark.createDataFrame(cases, "host string, path string")).collect()
    assert time.monotonic() - start < 30
    for (host, path), row in zip(cases, rows):
        text = f"^{host}|{path}$"
        assert row.grams == [text[i : i + n] for n in urls.NGRAM_SIZES for i in range(max(1, len(text) - n + 1))]


def test_url_query_matches_plain_rules(spark, sf_small):
    def plain(url):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [r for r in urls.SITE_RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        return host, path, max(fits, key=len, default=None)

    pages = spark.read.parquet(f"{sf_small}/pages.parquet").select("page_id", "url").collect()
    rows = {r.page_id: r for r in queries.url_verdicts(spark, sf_small).collect()}
    assert len(rows) == len(pages)
    for p in pages:
        r = rows[p.page_id]
        assert (r.host, r.path, r.rule) == plain(p.url)
        assert r.verdict in ("allow", "block") and (r.rule is None or r.verdict == urls.SITE_RULES[r.rule])
    # The pages' own addresses name no trade to block.
    assert sum(r.verdict == "allow" for r in rows.values() if r.rule is None) > 0.9 * sum(r.rule is None for r in rows.values())


def test_no_urls(spark):
    none = spark.createDataFrame([], "url string, page_id long")
    assert urls.judge_urls(none, urls.example_urls(spark), ["page_id"]).count() == 0
