"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "talk_list", "talk_details", "talk_tags", "related_videos", "video_matches",
    "stats_responses", "playlist_pages", "speaker_credits", "channel_info",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


def norm(v):
    """A hashable, order-stable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def rows_of(df) -> list:
    return sorted((norm(r) for r in df.collect()), key=repr)


def sql_rows(base: str, sql: str) -> list:
    return sorted((norm(r) for r in duck(base).execute(sql).fetchall()), key=repr)


def assert_same(df, base: str, sql: str) -> None:
    got = rows_of(df)
    want = sql_rows(base, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        bad = [(g, w) for g, w in zip(got, want) if g != w][:3]
        raise AssertionError(f"first differences: {bad}")
