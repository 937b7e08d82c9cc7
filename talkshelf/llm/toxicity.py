"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words, and beginnings of words, that labelled toxic documents
use and others don't. It is compiled into a trie. A word of a document matches a
term if the Levenshtein automaton for one edit accepts it on some path of the
trie. Every match is weighed by the words around it: next to marks of quotation
or report it counts as cited, not as abuse. A logistic model of the matches gives
the document's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.quality import fit_logistic
from talkshelf.llm.words import ALPHANUMERIC, Words, words

#: Least bytes of a term that one edit may change, and of a term that stands for all words it begins.
LEAST_FUZZY, LEAST_STEM = 5, 4
#: Words to each side of a match that tell whether it is cited.
CONTEXT = 6
#: Words that report what somebody else said (English, German, French, Spanish).
REPORTING = "said says wrote quoted quote called word term sagte schrieb zitat wort dit écrit mot cite dijo escribió palabra cita".split()
_QUOTES = re.compile("[\"“”„«»]")


class Trie:
    """Terms as nested dicts of byte values; a node holds the weight of a whole word under None, that of a stem under -1."""

    def __init__(self, terms: dict[bytes, tuple[float, bool]]):
        self.root: dict = {}
        for term, (weight, stem) in terms.items():
            self.add(term, weight, stem)

    def add(self, term: bytes, weight: float, stem: bool) -> None:
        """A term may be added both as a whole word and as a stem."""
        node = self.root
        for byte in term:
            node = node.setdefault(byte, {})
        kind = -1 if stem else None
        node[kind] = max(weight, node.get(kind, weight))

    def exact(self, word: bytes) -> float:
        """Weight of the heaviest term that equals the word or begins it; 0 if none does."""
        node, best = self.root, 0.0
        for i, byte in enumerate(word):
            if (node := node.get(byte)) is None:
                return best
            best = max(best, node.get(-1, 0.0), node.get(None, 0.0) if i == len(word) - 1 else 0.0)
        return best

    def within_one_edit(self, word: bytes) -> float:
        """Weight of the heaviest whole-word term at Levenshtein distance 1 at most.

        Walks trie and automaton together: a state is a place in the word and
        the number of edits so far.
        """
        best, states = 0.0, [(self.root, 0, 0, 0)]
        while states:
            node, at, edits, depth = states.pop()
            if at == len(word) and None in node and depth >= LEAST_FUZZY:
                best = max(best, node[None])
            if at < len(word) and (after := node.get(word[at])) is not None:
                states.append((after, at + 1, edits, depth + 1))
            if edits == 0:
                if at < len(word):
                    states.append((node, at + 1, 1, depth))
                for byte, after in node.items():
                    if byte is not None and byte != -1:
                        states.append((after, at, 1, depth + 1))
                        if at < len(word):
                            states.append((after, at + 1, 1, depth + 1))
        return best


class Matcher:
    """Weights of words, remembered by their hash."""

    MOST_WORDS = 2_000_000

    def __init__(self, terms: tuple[tuple[bytes, float, bool], ...]):
        self._trie = Trie({})
        for term in terms:
            self._trie.add(*term)
        # A word within one edit of a term has the term's first or second half unchanged, at its own start or end.
        whole = [t for t, _, stem in terms if not stem and len(t) >= LEAST_FUZZY]
        stems = [t for t, _, stem in terms if stem]
        either = [re.escape(t) for t in stems] + [re.escape(t[: len(t) // 2]) for t in whole]
        ends = [re.escape(t[len(t) // 2 :]) + b"$" for t in whole]
        short = [re.escape(t) + b"$" for t, _, stem in terms if not stem and len(t) < LEAST_FUZZY]
        self._starts = re.compile(b"|".join(either + short)) if either + short else None
        self._ends = re.compile(b"|".join(ends)) if ends else None
        self._lengths = {n for t in whole for n in (len(t) - 1, len(t), len(t) + 1)}
        self._hashes, self._weights = np.zeros(0, np.uint64), np.zeros(0, np.float32)

    def weight(self, word: bytes) -> float:
        """Positive for an exact match, negative for a misspelled one, 0 for none."""
        if self._starts is None:
            return 0.0
        begins = self._starts.match(word)
        if begins and (exact := self._trie.exact(word)):
            return exact
        if len(word) in self._lengths and (begins or self._ends.search(word)):
            return -self._trie.within_one_edit(word)
        return 0.0

    def weights(self, part: Words) -> np.ndarray:
        """The weight of every word of some texts."""
        hashes, first, place = np.unique(part.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), bool)
        if len(self._hashes):
            known = self._hashes[np.minimum(at, len(self._hashes) - 1)] == hashes
        new = np.flatnonzero(~known)
        if len(new):
            raw = part.data.tobytes().lower()
            spans = zip(part.starts[first[new]].tolist(), part.ends[first[new]].tolist())
            found = np.array([self.weight(raw[s:e]) for s, e in spans], np.float32)
            if len(self._hashes) > self.MOST_WORDS:
                keep = np.unique(at[known])
                self._hashes, self._weights = self._hashes[keep], self._weights[keep]
            where = np.searchsorted(self._hashes, hashes[new])
            self._hashes, self._weights = np.insert(self._hashes, where, hashes[new]), np.insert(self._weights, where, found)
            at = np.searchsorted(self._hashes, hashes)
        return self._weights[at][place]


@cache
def _matcher(terms: tuple) -> Matcher:
    """One per worker process and lexicon."""
    return Matcher(terms)


def match_features(part: Words, matcher: Matcher) -> np.ndarray:
    """Per text: its heaviest term, the sum of weights, misspelled and cited matches, and matches per word."""
    weights = matcher.weights(part)
    out = np.zeros((len(part.bounds) - 1, 6))
    hits = np.flatnonzero(weights)
    for hit, row in zip(hits.tolist(), (np.searchsorted(part.bounds, hits, side="right") - 1).tolist()):
        left, right = max(part.bounds[row], hit - CONTEXT), min(part.bounds[row + 1], hit + CONTEXT + 1) - 1
        around = part.data[part.starts[left] : part.ends[right]].tobytes().decode(errors="ignore").lower()
        cited = len(_QUOTES.findall(around)) >= 2 or any(w in REPORTING for w in around.split())
        weight = abs(float(weights[hit])) * (0.5 if weights[hit] < 0 else 1.0) * (0.3 if cited else 1.0)
        out[row] += [0, weight, weights[hit] < 0, cited, 1, 0]
        out[row, 0] = max(out[row, 0], weight)
    n_words = np.maximum(1, np.diff(part.bounds))
    out[:, 5] = np.minimum(1, 20 * out[:, 4] / n_words)
    out[:, 1:5] = np.log1p(out[:, 1:5])
    return out


def learn_lexicon(texts: DataFrame, least_documents: int = 4, least_share: float = 0.01, purity: float = 0.9) -> list[tuple[bytes, float, bool]]:
    """(term, weight, whether it stands for all words it begins) from labelled rows (text, toxic).

    A term occurs in at least ``least_documents`` toxic documents and the share
    ``least_share`` of them, and of the documents with it at least the share
    ``purity`` is toxic. A stem replaces the longer stems that it covers, unless
    one word makes up most of its occurrences. The whole words that it covers stay,
    as only they tell how a misspelled word should read.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            counts: dict[tuple[bytes, bool], list[int]] = {}
            for part in words(batch.column("text"), ALPHANUMERIC):
                raw = part.data.tobytes().lower()
                for i, (start, stop) in enumerate(zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist())):
                    own = {raw[s:e] for s, e in zip(part.starts[start:stop].tolist(), part.ends[start:stop].tolist())}
                    found = {(w, False) for w in own if len(w) >= 3}
                    found |= {(w[:n], True) for w in own for n in range(LEAST_STEM, min(len(w), 12))}
                    for term in found:
                        counts.setdefault(term, [0, 0])[toxic[part.first_row + i]] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([t for t, _ in counts], pa.binary()), pa.array([s for _, s in counts], pa.bool_()),
                    pa.array([c[0] for c in counts.values()], pa.int64()), pa.array([c[1] for c in counts.values()], pa.int64()),
                ],
                names=["term", "stem", "clean", "toxic"],
            )

    counted = texts.mapInArrow(terms, "term binary, stem boolean, clean long, toxic long").groupBy("term", "stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    least = max(least_documents, least_share * texts.filter("toxic = 1").count())
    pure = counted.filter((F.col("toxic") >= least) & (F.col("toxic") >= purity * (F.col("toxic") + F.col("clean"))))
    rows = sorted(pure.toPandas().itertuples(index=False), key=lambda r: (len(r.term), not r.stem, r.term))
    single = {bytes(r.term)[:n]: r.toxic for r in sorted(rows, key=lambda r: r.toxic) if not r.stem for n in range(LEAST_STEM, len(r.term))}
    rows = [r for r in rows if not r.stem or single.get(bytes(r.term), 0) < 0.9 * r.toxic]
    kept: list[tuple[bytes, float, bool]] = []
    support: dict[bytes, int] = {}
    for row in rows:
        term = bytes(row.term)
        shorter = next((term[:n] for n in range(LEAST_STEM, len(term) + 1) if support.get(term[:n], 0)), None)
        if shorter is None or not row.stem:
            weight = float(np.log((row.toxic + 0.5) / (row.clean + 0.5)))
            kept.append((term, max(weight, 0.1), bool(row.stem)))
            if row.stem:
                support[term] = row.toxic
    return kept


def score_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``documents`` (doc_id, text, any others).

    ``labels`` (doc_id, toxic) trains lexicon and model; at most ``sample_rows``
    of its labelled rows are used, chosen by a hash of doc_id. ``score`` lies
    between 0 and 1 and is higher where toxic = 1 is likelier; ``predicted`` is 1
    from 0.5 on. Only texts are inputs of a score. Null and empty texts get
    the score of a text without matches. Repeated rows are scored alike. Without
    labels of both kinds every score is the share of toxic labels, or 0.
    """
    chosen = (
        labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    # sample_rows bounds the broadcast
    sample = documents.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    lexicon = tuple(learn_lexicon(sample))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [match_features(part, _matcher(lexicon)) for part in words(batch.column("text"), ALPHANUMERIC)]
            columns = np.concatenate([np.zeros((0, 6)), *found]).T
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *[pa.array(c) for c in columns]], names=["toxic", *"abcdef"])

    measured = sample.mapInArrow(describe, "toxic int, " + ", ".join(f"{c} double" for c in "abcdef")).toPandas()
    weights = fit_logistic(measured[list("abcdef")].to_numpy(), measured["toxic"].to_numpy(float), penalty=1e-4) if len(measured) else np.array([0.0] * 6 + [-30.0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [match_features(part, _matcher(lexicon)) for part in words(batch.column("text"), ALPHANUMERIC)]
            z = np.concatenate([np.zeros((0, 6)), *found]) @ weights[:-1] + weights[-1]
            scores = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double, predicted int")
