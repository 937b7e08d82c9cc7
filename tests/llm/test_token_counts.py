"""Token counts of unsuitable tokenizers and empty tables."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from talkshelf.llm.token_counts import count_tokens


@pytest.fixture
def tokenizer_file(scratch_dir):
    """Writes a tokenizer made up for the test, which knows three characters, with the given way to split texts."""

    def write(splitter) -> str:
        tokenizer = Tokenizer(models.BPE(vocab={"a": 0, "b": 1, "Ġ": 2}, merges=[]))
        tokenizer.pre_tokenizer = splitter
        path = os.path.join(scratch_dir, "tokenizer.json")
        tokenizer.save(path)
        return path

    return write


def test_a_tokenizer_that_counts_blanks_is_refused(spark, tokenizer_file):
    path = tokenizer_file(pre_tokenizers.ByteLevel(add_prefix_space=False))
    with pytest.raises(Exception, match="gives tokens to blanks"):
        count_tokens(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), path).collect()


def test_counts_of_odd_rows_and_of_an_empty_table(spark, tokenizer_file):
    path, schema = tokenizer_file(pre_tokenizers.WhitespaceSplit()), "text string, doc_id long, n_tokens int"
    rows = [("ab  a\n", 1, 9), ("ab  a\n", 1, 9), (None, 2, 9), ("", None, 9), ("a" * 3000, 3, 9)]
    got = sorted((tuple(r) for r in count_tokens(spark.createDataFrame(rows, schema), path).collect()), key=str)
    assert got == sorted([(1, 6, 3, False), (1, 6, 3, False), (2, 0, 0, False), (None, 0, 0, False), (3, 3000, 3000, True)], key=str)
    assert count_tokens(spark.createDataFrame([], schema), path).collect() == []
