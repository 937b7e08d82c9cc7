"""A seven-talk catalogue built in the tests, with its edge cases.

All names, titles and numbers are made up for the tests.
"""

from __future__ import annotations

from talkshelf import schemas

TALK_LIST = [
    ("1", "a", "Ann Lee", 'Culture of "code", revisited', "https://example.com/a"),
    ("2", "b", "Ann Lee and Bo Chan", "Media futures", "https://example.com/b"),
    ("3", "c", "Ann Leeds", "Quiet cities", "https://example.com/c"),
    ("4", "d", "Bo Chan, Cy Dow", "Deep oceans", "https://example.com/d"),
    ("5", "e", "Sandy Rand & Cy Dow", "Élan", "https://example.com/e"),
    ("6", "f", None, "Untagged", "https://example.com/f"),
    (None, "g", "Cy Dow + Di Fox", "No key", "https://example.com/g"),
]
TALK_DETAILS = [
    ("1", "First line\nsecond line", "600", "2020-01-01"),
    ("2", "How culture travels", "720", "2021-02-03"),
    ("3", "Less noise", "300", "2021-06-30"),
    ("4", "Life below", "900", "2022-11-05"),
    ("5", "On style", "480", "2023-03-14"),
]
TALK_TAGS = [
    ("1", "culture"), ("1", "media"), ("2", "culture"), ("2", "media"), ("3", "culture"), ("3", "media"),
    ("4", "culture"), ("4", "culture"), ("4", "culture"), ("4", "science"), ("5", "art"),
]
RELATED = [("1", "2", "b", "200"), ("1", "3", "c", "300"), ("2", "1", "a", "100"), ("3", "2", "b", "200"), ("4", "1", "a", "90")]
SPEAKERS = [
    ("Ann Lee",), ("Ann Leeds",), ("Bo Chan",), ("Cy Dow",), ("Zed Nobody",), ("Ann Lee and Bo Chan",),
    ("Bo Chan, Cy Dow",), ("Sandy Rand & Cy Dow",), ("Cy Dow + Di Fox",), (None,),
]
MATCHES = [("a", "y1", "A", 0.9), ("b", "y2", "B", 0.1), ("c", None, None, None), ("d", "y4", "D", 0.8), ("e", "y1", "A", 0.7)]
ITEMS = [
    ("y1", ("2020", "ch", "A", "chan"), ("3000000000", "10", "0", "2")),
    ("y2", ("2020", "ch", "B", "chan"), ("50", "5", "0", None)),
]


def frames(spark):
    stats = [("kind", "etag1", (2, 2), [("video", "x", vid, sn, st) for vid, sn, st in ITEMS], None)]
    return {
        "talk_list": spark.createDataFrame(TALK_LIST, schemas.TALK_LIST),
        "talk_details": spark.createDataFrame(TALK_DETAILS, schemas.TALK_DETAILS),
        "talk_tags": spark.createDataFrame(TALK_TAGS, schemas.TALK_TAGS),
        "related_videos": spark.createDataFrame(RELATED, schemas.RELATED_VIDEOS),
        "speaker_credits": spark.createDataFrame(SPEAKERS, schemas.SPEAKER_CREDITS),
        "video_matches": spark.createDataFrame(MATCHES, schemas.VIDEO_MATCHES),
        "stats_responses": spark.createDataFrame(stats, schemas.STATS_RESPONSES),
    }
