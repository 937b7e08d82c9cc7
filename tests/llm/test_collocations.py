"""Phrase collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from talkshelf.llm.collocations import collocations, distinct_rows, frequent_windows


def plain_collocations(rows, longest=4, least=30, top=2000, contained=80):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {
            p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * f[p] >= contained * f[p[i:j]]
        }
        scored = []
        for p in candidates - inner:
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(4)
    vocabulary = ["of", "the", "New", "new", "york", "é", "É", "ß'x", "𝔸", "a\x00b", "straße", "1"]
    rows = [(None, "en"), ("", None), (" \t\n..", "en"), ("word", None), ("the " * 3000, "en"), ("a.b.c", "de")]
    for i in range(400):
        words = rng.choices(vocabulary, weights=range(12, 0, -1), k=rng.randint(1, 40))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\v", "\r\n"]) for w in words)
        rows += [(text, rng.choice(["en", "en", "de", None, "und"]))] * rng.choice([1, 1, 1, 3])
    return rows


def test_collocations(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n long, phrase string").repartition(3)
    for arguments in ({"least": 30}, {"least": 5, "top": 7}, {"longest": 3, "least": 10, "contained": 50}):
        got = sorted(map(tuple, collocations(documents, **arguments).collect()))
        want = plain_collocations(rows, **arguments)
        assert got == want and len(want) > 10


def test_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([("only twice", "en"), (None, None)], "text string, lang string")).count() == 0


def test_rare_windows_of_frequent_triples_are_not_counted(spark):
    rng = random.Random(8)
    # Made up: each of the 216 triples occurs about 90 times, each run of four words about 15 times.
    texts = [(" ".join(rng.choices("abcdef", k=200)), "en") for _ in range(100)]
    windows = frequent_windows(spark.createDataFrame(texts, "text string, lang string").coalesce(1), 4, 40)
    assert windows.filter("w3 is not null").count() > 200
    assert windows.filter("w4 is not null").count() == 0


def test_distinct_rows_of_wide_columns():
    rng = np.random.default_rng(1)
    columns = [rng.integers(0, 3, 500) * (1 << 40) for _ in range(4)]
    first, counts = distinct_rows(columns)
    want = Counter(zip(*(c.tolist() for c in columns)))
    assert {tuple(int(c[i]) for c in columns): n for i, n in zip(first, counts)} == want
