"""Every stage that leaves documents out, on tables with odd columns."""

from __future__ import annotations

import pytest

from talkshelf.llm.decontamination import without_benchmark
from talkshelf.llm.exact_duplicates import without_exact_duplicates
from talkshelf.llm.mixing import mixed_corpus
from talkshelf.llm.near_duplicates import without_near_duplicates
from talkshelf.llm.quality import without_poor_quality
from talkshelf.llm.repeated_lines import without_repeated_lines

GOOD = "The river runs past the old mill and on to the sea, where boats wait for the tide to turn before they sail."
JUNK = "### $$$ %%% @@@ ### $$$ %%% @@@ ### $$$ %%% @@@ ### $$$ %%% @@@ ### $$$"
PASSAGE = "which of these ten planets has no moon at all and why"


@pytest.fixture(scope="module")
def documents(spark):
    near = " ".join(f"word{i}" for i in range(80))
    texts = {1: GOOD, 2: GOOD + " ", 3: near, 4: near + " more", 5: f"{near[::-1]} {PASSAGE}", 6: JUNK, 7: None, 8: ""}
    rows = [(9, i, t, "s", 7, "x") for i, t in texts.items()] + [(9, None, GOOD, None, 7, "x")]
    return spark.createDataFrame(rows, "copies int, doc_id long, text string, source string, `meta.lang` int, keep string")


def test_stages_keep_rows_and_columns(spark, documents):
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    for result, gone in (
        (without_poor_quality(documents), {6}),
        (without_exact_duplicates(documents), {1, 8}),
        (without_near_duplicates(documents), {2, 4}),
        (without_benchmark(documents, items), {5}),
    ):
        assert result.columns == documents.columns
        left = {r.doc_id for r in result.collect()}
        assert left == {*range(1, 9), None} - gone, gone
    assert without_repeated_lines(documents).count() == 9


def test_mixed_corpus_repeats_whole_rows(documents):
    rows = mixed_corpus(documents).collect()
    assert mixed_corpus(documents).columns == [*documents.columns, "copy"]
    by_id = {r.doc_id: r for r in documents.collect()}
    assert rows and all(tuple(r)[:-1] == tuple(by_id[r.doc_id]) for r in rows)
