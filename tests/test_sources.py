"""Readers and writers, by round trips through a fresh folder."""

from __future__ import annotations

import json
import os

import pytest

from talkshelf import schemas
from talkshelf.plans import talks
from talkshelf.jobs.videos import import_saved_responses
from talkshelf.sources import read_csv_strings, read_json_records, read_table, write_documents, write_json_lines
from tests.golden import frames


def test_csv_keeps_quotes_line_breaks_and_nulls(spark, scratch_dir):
    path = os.path.join(scratch_dir, "details.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,description,duration,publishedAt\n')
        f.write('1,"First line\nsecond line",600,2020-01-01\n')
        f.write('2,"Say ""hi"", then go",,2021-02-03\n')
        f.write('3,Élan,480,\n')
    rows = {r["id"]: r for r in read_csv_strings(spark, path, schemas.TALK_DETAILS, multiline=True).collect()}
    assert rows["1"]["description"] == "First line\nsecond line"
    assert rows["2"]["description"] == 'Say "hi", then go' and rows["2"]["duration"] is None
    assert rows["3"]["description"] == "Élan" and rows["3"]["publishedAt"] is None


def test_json_array_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "matches.json")
    with open(path, "w") as f:
        json.dump([{"slug": "a", "yt_id": "y1", "yt_title": "A", "score": 0.9},
                   {"slug": "c", "yt_id": None, "yt_title": None, "score": None}], f)
    rows = sorted(tuple(r) for r in read_json_records(spark, path, schemas.VIDEO_MATCHES).collect())
    assert rows == [("a", "y1", "A", 0.9), ("c", None, None, None)]


def test_documents_round_trip_as_parquet_and_json_lines(spark, scratch_dir):
    g = frames(spark)
    docs = talks.build_talks(g["talk_list"], g["talk_details"], g["talk_tags"], g["related_videos"])
    want = sorted(map(repr, docs.collect()))
    for fmt in ("parquet", "json"):
        out = os.path.join(scratch_dir, f"docs-{fmt}")
        write_documents(docs, out, fmt=fmt)
        write_documents(docs, out, fmt=fmt)
        back = read_table(spark, out, docs.schema, fmt, **({"multiline": False} if fmt == "json" else {}))
        assert sorted(map(repr, back.collect())) == want


def test_json_lines_items(spark, scratch_dir):
    g = frames(spark)
    from talkshelf.plans.videos import flatten_stats_responses

    items = flatten_stats_responses(g["stats_responses"])
    out = os.path.join(scratch_dir, "items")
    write_json_lines(items, out)
    back = spark.read.schema(items.schema).json(out)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, items.collect()))


def test_validation_splits_every_row_once(spark, data_dir, scratch_dir):
    from talkshelf.jobs import quality as quality_jobs

    base = os.path.join(data_dir, "odd")
    clean, rejected = quality_jobs.write_talk_list_validation(
        spark, base, os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "rejected")
    )
    total = spark.read.parquet(os.path.join(base, "talk_list.parquet")).count()
    assert clean + rejected == total and rejected > 0
    reasons = {r[0] for r in spark.read.parquet(os.path.join(scratch_dir, "rejected")).select("reason").distinct().collect()}
    assert reasons <= {"null_id", "bad_id", "null_slug", "repeat"}


def test_csv_fields_are_found_by_header_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "talk_tags.csv")
    os.mkdir(folder)
    for name, text in (("a", 'tag,note,id\n"a ""b"", \\c\nd",x,1\n,x,2\n"",x,3\n'), ("b b", "id,tag\n4, e \n"), ("c", "id,tag\n")):
        with open(os.path.join(folder, f"{name}.csv"), "w") as f:
            f.write(text)
    got = read_csv_strings(spark, folder, schemas.TALK_TAGS, multiline=True).collect()
    assert sorted(map(tuple, got)) == [("1", 'a "b", \\c\nd'), ("2", None), ("3", ""), ("4", " e ")]
    with pytest.raises(ValueError, match="slug"):
        read_csv_strings(spark, folder, schemas.TALK_LIST)


def test_csv_with_backslash_escapes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tags.csv")
    with open(path, "w") as f:
        f.write('id,tag\n1,"a \\"b\\""\n')
    assert read_csv_strings(spark, path, schemas.TALK_TAGS, escape="\\").first().tag == 'a "b"'
