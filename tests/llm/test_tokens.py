"""Token ids, longest-match counts and packing, by round trips and plain versions."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldobs.llm import packing, queries, tokens

# Made-up texts with odd white space, special strings and long runs.
TEXTS = [
    None, "", " ", "  a  b ", "one two\n three\t four \n", "don't <|endoftext|> stop <|endoftext|>", "x\0y z", "é ü 東京 😀   w",
    " lead", "trail ", "a" * 5000, " " * 3000, "word " * 4000, "\n\n a", "1234 5,678.90", "a\u0085 b",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_document_ids_match_the_tokenizer(tokenizer):
    rng = random.Random(3)
    parts = ["a", "The", " ", "  ", "\n", "\t", "'s", "9", "ß", "!", "...", " ", "x1"]
    texts = TEXTS + ["".join(rng.choices(parts, k=30)) for _ in range(400)]
    for text in texts:
        assert tokens.document_ids(text, tokens.vocabulary_path()).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_longest_match_counts_match_plain_splitting():
    vocabulary = [b"ab", b"abcd", b"bc", b"cde", b"deab", b"aaaa", b"aa"]
    automaton = tokens.LongestMatch(dict.fromkeys(vocabulary))
    known = {*vocabulary, *(bytes([b]) for b in range(256))}
    rng = random.Random(1)
    for _ in range(2000):
        word, at, n = bytes(rng.choices(b"abcdex", k=rng.randrange(14))), 0, 0
        while at < len(word):
            at = next(end for end in range(len(word), at, -1) if word[at:end] in known)
            n += 1
        assert automaton.count(word) == n


def test_token_count_query(spark, sf_small):
    rows = {r.doc_id: r for r in queries.token_counts(spark, sf_small).collect()}
    known = tokens.read_vocabulary(tokens.vocabulary_path())
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(20).collect()
    for d in docs:
        n = 0
        for word in re.findall(rb" ?[^ \t-\r]+", d.text.encode()):
            while word:
                word = word[next(end for end in range(len(word), 0, -1) if word[:end] in known) :]
                n += 1
        assert rows[d.doc_id].n_tokens == n and rows[d.doc_id].n_words == len(d.text.encode().split())


def test_fits_against_plain_search():
    rng = random.Random(2)
    sizes = sorted((rng.randrange(1, 65) for _ in range(500)), reverse=True)
    first, best, room_first, room_best = packing.FirstFit(len(sizes), 64), packing.BestFit(64), [64] * 500, []
    for size in sizes:
        number = next(i for i, r in enumerate(room_first) if r >= size)
        assert first.place(size) == (number, room_first[number])
        room_first[number] -= size
        number, room = best.place(size)
        fitting = [r for r in room_best if r >= size]
        assert room == min(fitting, default=64)
        if number == len(room_best):
            room_best.append(64)
        room_best[number] -= size


def check_pieces(rows, ids_of):
    """Every document's ids lie in exactly one piece, and sequences have no gaps or overlaps."""
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append(r)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= 1024
    assert set(documents) == set(ids_of)
    for doc, parts in documents.items():
        at, ids = 0, ids_of[doc]
        for r in sorted(parts, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    return sum(map(len, ids_of.values())) / (1024 * len(sequences))


def test_pack_pieces(spark, sf_small, tokenizer):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    ids = {d.doc_id: tokenizer.encode(d.text, add_special_tokens=False).ids + [0] for d in docs}
    assert check_pieces(queries.packed_pieces(spark, sf_small).collect(), ids) > 0.97
    odd = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS)}
    check_pieces(packing.pack_pieces(odd, ["doc_id"], group_documents=5).collect(), ids)
    assert packing.pack_pieces(odd.limit(0), ["doc_id"]).count() == 0
    twice = spark.createDataFrame([(None, "same"), (None, "same")], "doc_id long, text string")
    assert packing.pack_pieces(twice, ["doc_id"]).count() == 2


def test_packed_token_ids_round_trip(spark, tokenizer):
    odd = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = {}
    for r in packing.pack_token_ids(odd).collect():
        ids, positions = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u4")
        assert len(ids) == len(positions) == 1024 and r.segment_ends[-1] == r.n_tokens and not ids[r.n_tokens :].any()
        for key, start, a, b in zip(r["keys"], r.starts, r.segment_ends, r.segment_ends[1:], strict=False):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(key, {})[start] = ids[a:b].tolist()
    whole = {k: sum((v[s] for s in sorted(v)), []) for k, v in found.items()}
    assert whole == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS)}
    assert packing.pack_token_ids(odd.limit(0)).count() == 0


def test_token_counts_of_odd_rows_and_of_english(spark, tokenizer):
    text = "The early birds were singing in the old garden, and nobody else was awake to hear them."
    rows = [(1, text, 3), (1, text, 3), (2, None, 3), (None, "", 3), (4, " \n\t", 3), (5, "a" * 100_000, 3), (6, " owl\nowl", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = [tuple(r) for r in tokens.longest_match_counts(df, ["doc_id"]).collect()]
    n = len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert [g[:2] for g in got] == [(1, 17), (1, 17), (2, 0), (None, 0), (4, 0), (5, 1), (6, 2)]
    assert got[0] == got[1] and abs(got[0][2] - n) <= 1 and [g[2] for g in got[2:5]] == [0, 0, 0]
    assert tokens.longest_match_counts(df.limit(0), ["doc_id"]).count() == 0
