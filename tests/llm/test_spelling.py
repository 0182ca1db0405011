"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from fieldobs.llm import spelling


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain_variants(counts):
    forms, rows = {}, []
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_apart(word, other))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        forms[word] = form
        rows.append((word, form, n, len(near), counts[form] if form else None))
    for word, form, n, near, form_n in rows:
        root = word
        while forms[root]:
            root = forms[root]
        yield word, form, root, n, near, form_n


def changed(word, rng, letters):
    i, kind = rng.randrange(len(word)), rng.randrange(3)
    return word[:i] + (rng.choice(letters) if kind else "") + word[i + (kind != 1) :]


def made_up_counts():
    rng, letters, counts = random.Random(12), "abcmnoàéÿ", {}
    for _ in range(60):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(7, 12)))
        counts[word] = rng.choice([50_000, 3_000, 40])
        for _ in range(25):
            word = changed(word if rng.random() < 0.3 else rng.choice(list(counts)), rng, letters)
            if len(word) >= 7:
                counts.setdefault(word, rng.choice([2, 3, 30, 400]))
    counts |= {"a" * n: 10**n for n in range(7, 12)}  # a chain of forms
    counts |= {"b" * 7: 5, "b" * 6 + "n": 5, "b" * 6 + "c": 500, "b" * 5 + "cb": 500}  # ties
    return counts | {"m" * 300: 2, "m" * 299: 90, "m" * 298 + "a": 90}


def test_variants_of_many_words(spark, monkeypatch):
    counts = made_up_counts()
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = sorted(plain_variants(counts), key=str)
    assert sum(w[1] is not None for w in want) > 100
    assert sorted(map(tuple, spelling.group_variants(words).collect()), key=str) == want
    monkeypatch.setattr(spelling, "SHARD_WORDS", 2)  # crowded shards are cut into pieces
    assert sorted(map(tuple, spelling.group_variants(words).collect()), key=str) == want


def test_small_and_large_blocks_find_the_same(monkeypatch):
    words = [w for w in made_up_counts() if len(w) == 9]
    letters, lengths = spelling._letters(spelling.pa.array([w.encode("latin-1") for w in words]))
    counts = spelling.letter_counts(letters, lengths)

    def found():
        return sorted((q, w, m) for block in spelling.CountTrie(counts).search(counts, True) for q, w, m in zip(*(x.tolist() for x in block)))

    whole = found()
    monkeypatch.setattr(spelling, "_STATES", 7)
    assert found() == whole


def test_words_of_texts(spark):
    text = "Gardens gardens GARDENSxgardens, ÉCOLIERS École écoliers écoliers short Straße×Straße naïveté1naïveté"
    rows = [(1, text, "x"), (1, text, "x"), (2, None, "x"), (None, "", "x"), (3, "long" * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    want = Counter()
    for _, t, _ in rows:
        want.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    got = {r.word: r.n for r in spelling.count_words(spelling.letter_runs(docs)).collect()}
    assert got == {w: n for w, n in want.items() if n >= 2}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert spelling.group_variants(spelling.count_words(spelling.letter_runs(docs))).collect() == []
