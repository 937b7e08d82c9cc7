"""Every column of the corpus jobs against plain Python, on the table set with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest

from talkshelf.llm import jobs

BLANKS = " \t\n\v\f\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def texts(spark, base):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}


def test_repeated_lines(spark, base, texts):
    places = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            places[lower(line.strip(BLANKS))].add(i)
    want = {}
    for i, text in texts.items():
        keys = [(line, lower(line.strip(BLANKS))) for line in text.split("\n")]
        kept = [line for line, key in keys if len(key) < 20 or len(places[key]) < 3 or max(places[key]) == i]
        want[i] = (len(keys), len(keys) - len(kept), sha256("\n".join(kept)))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in jobs.documents_without_repeated_lines(spark, base).collect()}
    assert got == want


def test_contaminated_documents(spark, base, texts):
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{base}/benchmark.parquet").collect():
        words = find(lower(r.text or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(r.item_id))
    lengths = {len(w) for w in windows}
    want = {}
    for i, text in texts.items():
        words, hit, items = find(lower(text)), set(), set()
        for n in lengths:
            for at in range(len(words) - n + 1):
                if found := windows.get(tuple(words[at : at + n])):
                    hit.update(range(at, at + n))
                    items |= found
        want[i] = (len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
    assert {r[0]: tuple(r)[1:6] for r in jobs.contaminated_documents(spark, base).collect()} == want


def luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, base, texts):
    def digits(text: str) -> str:
        return re.sub("[^0-9]", "", text)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    want = {}
    for i, text in texts.items():
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, valid)) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if valid(m[0])
        ]
        counts = tuple(sum(s[1] == order for s in spans) for order in range(4))
        want[i] = (*counts, sha256(",".join(s[2] for s in sorted(spans))))
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in jobs.personal_data(spark, base).collect()}
    assert got == want


def test_token_limit(spark, base, texts):
    got = jobs.document_tokens(spark, base).collect()
    assert {r.doc_id: r.n_bytes for r in got} == {i: len(t.encode()) for i, t in texts.items()}
    assert all(r.over_limit == (r.n_tokens > 2048) for r in got)


def test_archived_pages(spark, base):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = {
        i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if first[p] == i else "revisit", None if first[p] == i else first[p])
        for i, p in pages.items()
    }
    assert {r[0]: tuple(r)[1:5] for r in jobs.archived_pages(spark, base).collect()} == want


def test_toxicity_on_held_out_labels(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    got = jobs.toxicity_scores(spark, base).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in got)
    bad, clean = ([r for r in got if r.held_out and toxic.get(r.doc_id) == t] for t in (1, 0))
    ranked = sum((b.score > c.score) + (b.score == c.score) / 2 for b in bad for c in clean)
    assert ranked / (len(bad) * len(clean)) > 0.93
    assert sum(r.predicted for r in clean) < 0.01 * len(clean)
    assert sum(r.predicted for r in bad) > 0.85 * len(bad)
