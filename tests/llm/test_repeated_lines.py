"""How lines are compared, over all characters."""

from __future__ import annotations

import re

from talkshelf.llm.repeated_lines import line_key, without_repeated_lines


def test_only_ascii_letters_lose_their_case(spark):
    characters = [chr(i) for i in range(1, 0x110000) if not 0xD800 <= i < 0xE000]
    lines = ["a" + "".join(characters[i : i + 500]) + "Z" for i in range(0, len(characters), 500)]
    lines += [f" \t\v{c}Q\f\r" for c in "ÉİⰯǅ  "]
    got = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string").select("i", line_key("line")).collect()
    assert dict(map(tuple, got)) == {i: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r")) for i, line in enumerate(lines)}


def test_lines_that_differ_in_other_capitals_stay(spark):
    line = "a line with the letter {} in it"
    rows = [(1, line.format("Ⱟ")), (2, line.format("ⱟ")), (3, line.format("ⱟ"))]
    kept = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in kept} == dict(rows)
