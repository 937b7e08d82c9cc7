"""Token counts from a memo of words.

A subword tokenizer that splits at blanks never joins characters across them, so
a text has as many tokens as its words together. The tokenizer counts a word when
it first occurs; later the count is found by the word's hash.

Long texts are cut at blanks into pieces whose counts are added, so memory doesn't
grow with a text's length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from talkshelf.llm.words import BLANK_SEPARATED, SLICE_BYTES, text_buffers, words


class WordCounts:
    """Number of tokens per word, counted on demand with a tokenizer file."""

    #: Words that are remembered; beyond, only those of the current texts stay.
    MOST_WORDS = 2_000_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if len(self._tokenizer.encode(" a \n\t  a ", add_special_tokens=False)) != 2 * len(self._tokenizer.encode("a", add_special_tokens=False)):
            raise ValueError(f"{path} gives tokens to blanks, so a text's tokens are not those of its words")
        self._hashes, self._counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def tokens(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Tokens of each distinct word, given by hash and place in ``data``; ``hashes`` ascend."""
        place = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), bool)
        if len(self._hashes):
            known = self._hashes[np.minimum(place, len(self._hashes) - 1)] == hashes
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            texts = [raw[s:e].decode() for s, e in zip(starts[new].tolist(), ends[new].tolist())]
            counts = np.array([len(e) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)], np.int64)
            if len(self._hashes) > self.MOST_WORDS:
                keep = np.unique(place[known])
                self._hashes, self._counts = self._hashes[keep], self._counts[keep]
            at = np.searchsorted(self._hashes, hashes[new])
            self._hashes, self._counts = np.insert(self._hashes, at, hashes[new]), np.insert(self._counts, at, counts)
            place = np.searchsorted(self._hashes, hashes)
        return self._counts[place]


@cache
def _word_counts(path: str) -> WordCounts:
    """One per worker process."""
    return WordCounts(path)


def cut_long_texts(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut at blanks into pieces of about SLICE_BYTES, and the row of each piece."""
    offsets, data = text_buffers(column)
    cuts = []
    for row in np.flatnonzero(np.diff(offsets) > SLICE_BYTES):
        at, end = int(offsets[row]) + SLICE_BYTES, int(offsets[row + 1])
        while at < end:
            # up to the next blank, looked for in steps
            step = data[at : min(end, at + SLICE_BYTES)]
            blank = np.flatnonzero(~BLANK_SEPARATED[step])
            if len(blank):
                cuts.append(at + int(blank[0]))
                at = cuts[-1] + SLICE_BYTES
            else:
                at += SLICE_BYTES
    pieces = np.insert(offsets, np.searchsorted(offsets, cuts), cuts)
    rows = np.repeat(np.arange(len(column)), 1 + np.bincount(np.searchsorted(offsets, cuts, side="right") - 1, minlength=len(column)).astype(np.int64))
    array = pa.Array.from_buffers(pa.large_string(), len(pieces) - 1, [None, pa.py_buffer(pieces), pa.py_buffer(data)])
    return array, rows


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``documents`` (doc_id, text, any others).

    ``tokenizer`` is the path of a tokenizer file for the ``tokenizers`` library
    that splits at blanks and drops them, readable on every executor; one that gives tokens to blanks is an error. Counts are
    those of the library for the whole text, without added special tokens. Null
    and empty texts have none. Repeated rows are counted one by one; an empty
    table gives an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            pieces, rows = cut_long_texts(text)
            totals = np.zeros(batch.num_rows, np.int64)
            for part in words(pieces, BLANK_SEPARATED, lower=False):
                distinct, first, place = np.unique(part.hashes, return_index=True, return_inverse=True)
                tokens = _word_counts(tokenizer).tokens(distinct, part.starts[first], part.ends[first], part.data)[place]
                sums = np.concatenate([[0], np.cumsum(tokens)])[part.bounds]
                np.add.at(totals, rows[part.first_row : part.first_row + len(part.bounds) - 1], np.diff(sums))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(text_buffers(text)[0])), pa.array(totals), pa.array(totals > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
