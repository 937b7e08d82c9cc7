"""A quality classifier trained without labels.

Simple heuristics vote on every text or are silent. They overlap and
err, so expectation maximisation over the counts of all vote patterns estimates
how each heuristic votes on good and on bad texts, and with that the probability
that a text is good given its votes. These posteriors are the training labels of
a linear scorer on hashed word shapes, which also judges texts on which
the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.llm.storage import without
from talkshelf.llm.words import BLANK_SEPARATED, Words, mix, window_hashes, words

#: Finds a word in a text.
WORD = r"[^\x20\x09-\x0D]"
#: Buckets of hashed word shapes.
BUCKETS = 256

#: (name, low, high) of the measures of poor quality, all shares between 0 and 1. Each is one heuristic, which votes
#: "bad" above its high mark and is silent else. One more votes "good" if all measures are below their low marks.
MEASURES = (
    ("symbols per byte", 0.02, 0.06),
    ("words with symbols", 0.10, 0.30),
    ("words without letters or digits", 0.05, 0.20),
    ("capitals per letter or digit", 0.15, 0.40),
    ("words in capitals", 0.15, 0.40),
    ("words like the one before", 0.05, 0.25),
    ("repeated 3-word sequences", 0.20, 0.50),
)
#: Texts with fewer words get no votes.
LEAST_WORDS = 12

# One number per byte value that counts it as symbol, capital, and letter or digit, in 21 bits each.
_COUNTS = np.zeros(256, np.int64)
_COUNTS[list(b"#$%&*+<=>@[\\]^_`{|}~!")] = 1
_COUNTS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1 << 42
_COUNTS[65:91] += 1 << 21


def measures_and_shapes(part: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words per text, the heuristics' measures, shares of hashed word shapes) of some texts."""
    n_texts, n_words = len(part.bounds) - 1, np.diff(part.bounds)
    text_of = np.repeat(np.arange(n_texts), n_words)
    total = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum(_COUNTS[part.data], out=total[1:])
    counts = total[part.ends] - total[part.starts]
    symbols, capitals, alphanumeric = counts & 0x1FFFFF, counts >> 21 & 0x1FFFFF, counts >> 42
    again = np.zeros(len(text_of), bool)
    again[1:] = (part.hashes[1:] == part.hashes[:-1]) & (text_of[1:] == text_of[:-1])
    repeated = np.zeros(n_texts)
    triples = window_hashes(part.hashes, 3)
    for i in np.flatnonzero(n_words >= LEAST_WORDS):
        own = triples[part.bounds[i] : part.bounds[i + 1] - 2]
        repeated[i] = 1 - len(np.unique(own)) / len(own)

    def share(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.bincount(text_of, values, n_texts) / np.maximum(1, of)

    letters = np.bincount(text_of, alphanumeric, n_texts)
    measures = np.stack(
        [
            share(symbols, np.diff(part.offsets)), share(symbols > 0, n_words), share(alphanumeric == 0, n_words),
            share(capitals, letters), share((capitals > 1) & (alphanumeric == capitals), n_words), share(again, n_words), repeated,
        ],
        1,
    )
    # A word's shape: which kinds of bytes it has, whether it is short, and whether it repeats the last word.
    shape = (symbols > 0) + 2 * (capitals > 0) + 4 * (capitals > 1) + 8 * (alphanumeric > capitals) + 16 * (alphanumeric == 0) + 32 * again
    shape = shape + 64 * np.minimum(part.ends - part.starts, 24) + 2048 * np.where(symbols > 0, part.data[part.ends - 1].astype(np.int64), 0)
    bucket = (mix(shape.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)
    shapes = np.bincount(text_of * BUCKETS + bucket, minlength=n_texts * BUCKETS).reshape(n_texts, BUCKETS) / np.maximum(1, n_words)[:, None]
    return n_words, measures, np.concatenate([shapes, measures], 1)


def vote_patterns(n_words: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """The votes of all heuristics on each text as one number with a bit for each."""
    low, high = (np.array([m[i] for m in MEASURES]) for i in (1, 2))
    votes = np.concatenate([measures > high, (measures < low).all(1, keepdims=True)], 1) & (n_words >= LEAST_WORDS)[:, None]
    return votes @ (1 << np.arange(len(MEASURES) + 1))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-8) -> np.ndarray:
    """The probability of a good text for every possible pattern, by expectation maximisation.

    A text is good or bad, and each heuristic votes on it with a probability
    that depends on nothing else. The start assumes that heuristics are more
    often right than wrong, which settles which of the two classes is the good one.
    """
    n = len(MEASURES) + 1
    votes = (np.arange(1 << n)[:, None] >> np.arange(n) & 1).astype(float)  # pattern, heuristic
    weight = np.bincount(patterns, counts, len(votes))
    chance = np.array([[0.02] * (n - 1) + [0.8], [0.4] * (n - 1) + [0.05]])  # of a vote, for good and for bad texts
    prior, before = np.array([0.85, 0.15]), -np.inf
    while True:
        joint = votes @ np.log(chance).T + (1 - votes) @ np.log(1 - chance).T + np.log(prior)
        total = np.logaddexp(joint[:, 0], joint[:, 1])
        good = np.exp(joint[:, 0] - total)
        likelihood = float(weight @ total) / max(1.0, weight.sum())
        if likelihood - before < tolerance:
            return good
        before = likelihood
        shares = np.stack([good, 1 - good]) * weight
        chance = (shares @ votes + 0.5) / (shares.sum(1, keepdims=True) + 1)
        prior = (shares.sum(1) + 1) / (shares.sum() + 2)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights, the last for a constant, of a penalised logistic regression on labels between 0 and 1 (Newton's method)."""
    x = np.concatenate([features, np.ones((len(features), 1))], 1)
    ridge = np.full(x.shape[1], penalty * max(1, len(x)))
    ridge[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge), x.T @ (labels - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_quality(documents: DataFrame, sample_rows: int = 10_000) -> DataFrame:
    """(doc_id, posterior, score, keep) for every row of ``documents`` (doc_id, text, any others).

    ``posterior`` is the probability of a good text given the heuristics' votes,
    ``score`` that of the trained scorer; ``keep`` holds from 0.5 on. Votes are
    counted over all documents; the scorer is fitted on at most ``sample_rows``
    distinct texts with words, chosen by their hash. Null and empty texts are
    scored as texts without any marks of poor quality. Repeated rows are scored alike; an empty
    table gives an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vote_patterns(*measures_and_shapes(part)[:2]) for part in words(batch.column("text"), BLANK_SEPARATED)]
            patterns, counts = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(patterns), pa.array(counts.astype(np.int64))], names=["pattern", "n"])

    counted = documents.select("text").mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toPandas()
    good = estimate_accuracies(counted["pattern"].to_numpy(np.int64), counted["n"].to_numpy(float))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column("text"), BLANK_SEPARATED):
                n_words, measures, features = measures_and_shapes(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("place").slice(part.first_row, len(n_words)),
                        pa.array(good[vote_patterns(n_words, measures)]), pa.array([f.tobytes() for f in features.astype(np.float32)], pa.binary()),
                    ],
                    names=["place", "posterior", "features"],
                )

    # Texts come in the order of their hash. A hash limit that some more than sample_rows distinct texts pass keeps the rest from being sorted.
    worded = documents.select("text", F.xxhash64("text").alias("place")).filter(F.col("text").rlike(WORD))
    distinct = worded.agg(F.approx_count_distinct("place")).first()[0]
    share = min(1.0, (1.5 * sample_rows + 100) / max(1, distinct))
    nearby = worded.filter(F.pmod("place", F.lit(1 << 30)) < int(share * (1 << 30))).distinct()
    sample = (
        nearby.mapInArrow(describe, "place long, posterior double, features binary")
        .orderBy(F.pmod("place", F.lit(1 << 30)), "place", "features").limit(sample_rows).toPandas()
    )
    width = BUCKETS + len(MEASURES)
    features = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(-1, width).astype(float)
    weights = fit_logistic(features, sample["posterior"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors, scores = [np.zeros(0)], [np.zeros(0)]
            for part in words(batch.column("text"), BLANK_SEPARATED):
                n_words, measures, features = measures_and_shapes(part)
                posteriors.append(good[vote_patterns(n_words, measures)])
                scores.append(np.where(n_words > 0, 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30))), 1.0))
            scored = np.concatenate(scores)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(posteriors)), pa.array(scored), pa.array(scored >= 0.5)],
                names=["doc_id", "posterior", "score", "keep"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, posterior double, score double, keep boolean")


def without_poor_quality(documents: DataFrame, sample_rows: int = 10_000) -> DataFrame:
    """The rows of ``documents`` that the classifier keeps; rows without doc_id stay."""
    return without(documents, score_quality(documents, sample_rows).filter("not keep"))
