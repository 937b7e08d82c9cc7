"""Corpus operators against plain Python on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from talkshelf.llm import quality, toxicity
from talkshelf.llm.decontamination import benchmark_hits
from talkshelf.llm.exact_duplicates import exact_duplicates
from talkshelf.llm.mixing import mix_sources, source_targets
from talkshelf.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from talkshelf.llm.personal_data import anchors, find_personal_data, personal_spans
from talkshelf.llm.repeated_lines import without_repeated_lines
from talkshelf.llm.token_counts import count_tokens
from talkshelf.llm.web_archives import read_archives, write_archives

SCHEMA = "doc_id long, text string, source string, size long, row long"
BLANKS = " \t\n\v\f\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def make_texts(seed: int = 5) -> list[str | None]:
    """Invented prose with exact and near copies, repeated lines and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeiourstlnéßЖ", k=rng.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "ONE", "É one\vtwo", "x" * 300_000, "\n\n"]
    line = "This line is on Many pages of the site."
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 7, 8, 20, 60, 400]))
        text = " ".join(words)
        texts += [text, text.upper() if i % 9 == 0 else text.replace(" ", "\n", 2)]
        for _ in range(i % 4):
            near = list(words)
            for _ in range(max(1, len(near) // 60)):
                near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near) + (f"\n {line} \nend" if i % 3 == 0 else ""))
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i, t, None if i % 7 == 0 else f"s{i % 5}", 1, 2) for i, t in enumerate(make_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("ngram,similarity", [(4, 85), (5, 80)])
def test_near_duplicate_classes(documents, rows, ngram, similarity):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        sets[doc_id] = {tuple(words[i : i + ngram]) for i in range(max(1, len(words) - ngram + 1))} if words else set()
    label = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(documents, ngram, similarity).collect()}
    assert len(links) > 50
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_very_short_near_duplicates(spark):
    # made-up words; those of one text have hashes in the same half, under several hash functions
    texts = ["w1181 w1171 w819 w8 w22", "w575 w1914 w844 w101 w796", "w646 w434 w1220 w1784 w1399"]
    rows = [(10 * i + n, " ".join(t.split()[:5 - n])) for i, t in enumerate(texts) for n in (0, 1)]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), ngram=1, similarity=80).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 10 * 10 for i, _ in rows}


def test_exact_duplicates(documents, rows):
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t, *_ in rows}
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[plain[i]].append((-len(t or ""), i))
    got = {tuple(r) for r in exact_duplicates(documents).collect()}
    want = {(i, min(groups[p])[1], len(groups[p]), min(groups[p])[1] == i, hashlib.sha256(p.encode()).hexdigest()) for i, p in plain.items()}
    assert got == want


def test_repeated_lines(documents, rows):
    lines = {i: (t or "").split("\n") for i, t, *_ in rows}
    places = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            places[lower(line.strip(BLANKS))].add(i)

    def stays(i, line):
        key = lower(line.strip(BLANKS))
        return len(key) < 20 or len(places[key]) < 3 or max(places[key]) == i

    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in without_repeated_lines(documents).collect()}
    kept = {i: [line for line in own if stays(i, line)] for i, own in lines.items()}
    assert got == {i: ("\n".join(kept[i]), len(lines[i]), len(lines[i]) - len(kept[i])) for i in lines}
    assert sum(r[2] for r in got.values()) > 5


def filled_targets(totals):
    """Targets by weights 1, 2, 3 in turn, where full sources pass on what is above three times their size."""
    weights = {s: n % 3 + 1 for n, s in enumerate(sorted(totals, key=lambda s: (s is None, s)))}
    targets, free, left = {}, set(totals), sum(totals.values())
    while over := [s for s in free if left * weights[s] / sum(weights[x] for x in free) > 3 * totals[s]]:
        for s in over:
            targets[s] = 3 * totals[s]
            free.discard(s)
            left -= targets[s]
    targets |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
    return targets


@pytest.mark.parametrize("sizes", [(100, 200, 300), (50,) * 6, (10, 20, 300, 10, 20, 3000), (1, 2, 3, 1, 2, 3, 900), (0, 0, 5)])
def test_targets_of_tied_sources(spark, sizes):
    totals = {None if i == 4 else f"s{i}": size for i, size in enumerate(sizes)}
    got = source_targets(spark.createDataFrame(list(totals.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(filled_targets(totals))


def test_mix_reaches_capped_targets(documents, rows):
    got = mix_sources(documents).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mix_sources(documents).collect()), key=repr)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    totals = Counter()
    for i, _, source, *_ in rows:
        totals[source] += size[i]
    targets = filled_targets(totals)
    taken = Counter()
    for r in got:
        assert r["size"] == size[r.doc_id] and r.taken in (0, *(k * r["size"] for k in (1, 2, 3)))
        assert r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(size.values()) / 2 + 1


def test_mix_prefers_longer_documents(spark):
    # A third of the words of source b is taken, so most of its documents are left out.
    rows = [(i, "word " * (2 if i % 2 else 200), "a" if i < 1000 else "b") for i in range(4000)]
    got = [r for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), (1000, 1), 3).collect() if r.source == "b"]
    assert sum(r.taken for r in got) == pytest.approx(got[0].target, abs=200)
    part = {size: sum(r.copies for r in got if r["size"] == size) / sum(r["size"] == size for r in got) for size in (2, 200)}
    assert part[2] < part[200]


def test_benchmark_hits(spark, documents, rows):
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    texts = [t for _, t, *_ in rows if t and 50 < len(t) < 5000]
    items = [(1, texts[0]), (2, " ".join(texts[5].split()[3:15])), (3, "one"), (4, None), (5, ""), (6, "never seen here"), (10, texts[0])]
    windows = defaultdict(set)
    for item, text in items:
        words = re.findall(word, lower(text or ""))
        for i in range(max(0, len(words) - min(10, len(words)) + 1) if words else 0):
            windows[tuple(words[i : i + 10])].add(item)
    want = {}
    for i, text, *_ in rows:
        words, hit, found = re.findall(word, lower(text or "")), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if items_here := windows.get(tuple(words[at : at + n])):
                    hit |= set(range(at, at + n))
                    found |= items_here
        want[i] = (len(words), len(hit), frozenset(found))
    got = benchmark_hits(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, frozenset(r["items"])) for r in got} == want


def test_personal_data_equals_plain_patterns():
    rng = random.Random(3)
    digits = lambda s: re.sub("[^0-9]", "", s)
    for _ in range(3000):
        text = "".join(rng.choices(["@", ".", "a", "b-", "+", "1", "25", " ", "-", "(", ")", "4111 1111 1111 1111", "10.0.0.1", "é", "x@y.org"], k=25))
        spans = [s for s in personal_spans(text, anchors()) if s[1] in ("email", "ip", "phone")]
        want = [(m.start(), "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(m.start(), "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        want += [(m.start(), "phone", m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
        assert sorted(spans) == sorted(want), text


def test_personal_data_of_documents(spark):
    # made-up private data
    texts = [None, "", "mail é a.b@c.org, card 4111-1111-1111-1111", 'token = "abcdef123"']
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.spans for r in got] == ["", "", "email:7:16,card:23:42", "credential:9:18"]
    assert [(r.n_email, r.n_card) for r in got] == [(0, 0), (0, 0), (1, 1), (0, 0)]


def test_token_counts(documents, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents, path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows}


def test_archives_round_trip(spark, scratch_dir):
    html = ["a\r\n\r\n", "\r\n\r\n\r\n", "", None, "é\r\n" * 400, "é\r\n" * 400, "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "€" * 1000]
    pages = spark.createDataFrame([(i, "http://x/\r\n\r\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = os.path.join(scratch_dir, "archives")
    write_archives(pages, path, segment_bytes=100)
    written = "".join(r.value for r in spark.read.option("wholetext", True).text(path).collect())
    assert written.count("WARC-Date: 20") == written.count("WARC-Record-ID: ") > len(html)
    payloads, kinds = defaultdict(bytes), {}
    for r in sorted(read_archives(spark, path, chunk_bytes=50).collect(), key=lambda r: r.chunk):
        assert len(r.payload) == 50 or r.last
        payloads[int(r.page_id)] += r.payload
        if r.last:
            kinds[int(r.page_id)] = (r.record_type, r.refers_to)
            assert r.payload_digest == r.declared_digest
    assert kinds == {i: ("revisit", {3: "2", 5: "4"}[i]) if i in (3, 5) else ("response", None) for i in range(len(html))}
    assert all(payloads[i].decode() == (h or "") for i, h in enumerate(html) if i not in (3, 5))


def test_quality_classifier_on_held_out_labels(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    scores = quality.score_quality(spark.read.parquet(f"{base}/documents.parquet"))
    rows = scores.join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").select("keep", "quality").collect()
    good, poor = ([r.keep for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) / len(good) > 0.97 and sum(poor) / len(poor) < 0.2


def test_quality_sample_is_bounded_and_takes_each_text_once(spark, monkeypatch):
    fitted, fit = [], quality.fit_logistic
    monkeypatch.setattr(quality, "fit_logistic", lambda features, labels: fitted.append(features) or fit(features, labels))
    texts = [None] * 300 + [" \n"] * 50 + ["the same words again"] * 200 + [" ".join(["word"] * i + ["END"]) for i in range(1, 101)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert quality.score_quality(documents, sample_rows=40).count() == len(texts)
    quality.score_quality(documents)
    assert [len(f) for f in fitted] == [40, 101]
    assert all(f.any(axis=1).all() for f in fitted)


def test_toxicity_finds_misspelled_terms_and_quotation(spark):
    trie = toxicity.Trie({b"idiot": (3.0, False), b"lowe": (2.0, True)})
    assert trie.exact(b"idiot") == 3 and trie.exact(b"lowering") == 2 and trie.exact(b"idiots") == 0
    assert all(trie.within_one_edit(w) == 3 for w in (b"idiots", b"idot", b"1diot", b"idiiot")) and trie.within_one_edit(b"idt") == 0
    rng = random.Random(1)
    text = lambda *more: " ".join([*rng.choices(["sun", "moon", "river", "stone", "cloud", "tree"], k=30), *more])
    rows = [(i, text("idiot") if i % 4 == 0 else text(), int(i % 4 == 0)) for i in range(200)]
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    extra = [(900, "you idi0t go away"), (901, text()), (902, None), (903, "")]
    documents = spark.createDataFrame([r[:2] for r in rows] + extra, "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, labels).collect()}
    assert min(got[i] for i, _, t in rows if t) > 0.5 > max(got[i] for i, _, t in rows if not t)
    assert got[900] > got[901] == got[902] == got[903]


def test_toxicity_finds_misspelled_forms_of_inflected_terms(spark):
    rng = random.Random(2)
    text = lambda *more: " ".join([*rng.choices(["sun", "moon", "river", "stone", "cloud", "tree"], k=30), *more])
    forms = ["idiot", "idiots", "idiotic"]
    rows = [(i, text(forms[i // 4 % 3]) if i % 4 == 0 else text(), int(i % 4 == 0)) for i in range(240)]
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    extra = [(900, text()), (901, text("ideot")), (902, text("1diot")), (903, text("idjotic")), (904, text("idiotically"))]
    documents = spark.createDataFrame([r[:2] for r in rows] + extra, "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, labels).collect()}
    assert min(got[i] for i in (901, 902, 903, 904)) > got[900]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        near_duplicate_classes(empty), without_near_duplicates(empty), exact_duplicates(empty), without_repeated_lines(empty), mix_sources(empty),
        benchmark_hits(empty, items), find_personal_data(empty), quality.score_quality(empty), toxicity.score_toxicity(empty, labels),
    ):
        assert result.count() == 0
