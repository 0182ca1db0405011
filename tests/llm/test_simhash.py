"""SimHash fingerprints and groups against brute force on made-up values."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from fieldobs.llm import queries, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks, distance=4):
    """Smallest member of each mark's component, comparing all pairs."""
    low = {m: m for m in marks}
    changed = True
    links = [(a, b) for a in low for b in low if a < b and (a ^ b).bit_count() <= distance]
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def signed(m):
    return m - (1 << 64) if m >> 63 else m


def test_fingerprints():
    for text in [None, "", " \n", "One two", "ONE two\tthree É é", "a b c d e f g " * 30, "x y z w v", "w " * 70_000]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_groups_of_close_fingerprints(spark):
    rng = random.Random(4)
    marks = [rng.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    for m in marks[:40]:  # chains whose links differ in 1 to 6 bits anywhere
        for _ in range(5):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                m ^= 1 << bit
            marks.append(m)
    for _ in range(300):  # a dense group
        marks.append(marks[0] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    df = spark.createDataFrame([(signed(m),) for m in marks * 2], "fingerprint long")
    want, members = groups(set(marks)), {}
    for m, low in want.items():
        members.setdefault(low, set()).add(signed(m))
    for crowded in (simhash.CROWDED, 20):  # all anchors in one piece, and the dense group's in blocks
        got = {r.fingerprint: r["group"] for r in simhash.similar_groups(df, crowded=crowded).collect()}
        for of in members.values():
            assert {got.get(m, m) for m in of} == {min(of)}


def test_crowded_anchors_are_dealt_out_and_lose_no_pair(spark):
    marks = range(1000)
    rows = spark.createDataFrame([(7, m) for m in marks] + [(9, m) for m in range(150)], "anchor long, fingerprint long")
    dealt = {}
    for r in simhash._in_blocks(rows, 100).collect():
        dealt.setdefault((r.anchor % (1 << 33), r.anchor), set()).add(r.fingerprint)
    groups_of_7 = [of for (anchor, _), of in dealt.items() if anchor == 7]
    assert len(groups_of_7) > 50 and max(map(len, groups_of_7)) < 300
    for anchor, size in ((7, 1000), (9, 150)):
        met = {(a, b) for (at, _), of in dealt.items() if at == anchor for a in of for b in of}
        assert len(met) == size * size


def test_groups_over_the_limit_are_passed_on_whole():
    rng = np.random.default_rng(3)
    groups = np.sort(rng.choice([1, 2, 2, 2, 5, 5, 8, 9, 9, 9, 9], 400))
    marks = np.arange(400, dtype=np.int64) << 20
    for size in (1, 7, 60, 400):
        batches = [pa.RecordBatch.from_arrays([pa.array(groups[i : i + size]), pa.array(marks[i : i + size])], names=["g", "m"]) for i in range(0, 400, size)]
        out = pa.Table.from_batches(simhash._links(iter(batches), 64, 80)).to_pylist()
        passed = sorted((r["crowded"], r["src"]) for r in out if r["crowded"] is not None)
        big = [g for g in np.unique(groups) if (groups == g).sum() > 80]
        assert len(big) > 1 and passed == [(g, m) for g, m in zip(groups.tolist(), marks.tolist()) if g in big]
        assert len(out) - len(passed) == sum((groups == g).sum() - 1 for g in np.unique(groups) if g not in big)


def test_near_duplicates_and_one_kept_of_each(spark):
    # Made-up texts: copies, a changed word in a long text, blanks and NULLs.
    long = " ".join(f"w{i}" for i in range(900))
    rows = [(5, long), (3, long.replace("w450", "other")), (9, long), (None, long), (7, "short text"), (7, "short text"), (8, None), (2, " "), (4, "unlike anything")]
    path = f"{simhash.work_path(spark, 'test-documents')}"
    spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fingerprint int").write.parquet(path)
    docs = spark.read.parquet(path)
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (9, 3), (None, 3), (7, 7), (7, 7), (8, 2), (2, 2), (4, 4)], key=str)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_query_matches_brute_force(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    marks = {d.doc_id: plain_fingerprint(d.text) for d in docs}
    low, first = groups(set(marks.values())), {}
    for doc, m in sorted(marks.items()):
        first.setdefault(low[m], doc)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.similar_documents(spark, sf_small).collect()}
    assert got == {doc: (f"{m:016x}", first[low[m]]) for doc, m in marks.items()}
    assert np.unique([c for _, c in got.values()]).size < len(docs)
