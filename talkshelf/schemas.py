"""Declared schemas of the raw inputs and of the documents the jobs build.

Inputs are read with these schemas instead of inference: inference drops a
field no record carries, and a later reference to it then fails. Flat inputs
are all strings, exactly as they arrive from CSV files.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S, True) for n in names])


TALK_LIST = _strings("id", "slug", "speakers", "title", "url")
TALK_DETAILS = _strings("id", "description", "duration", "publishedAt")
TALK_TAGS = _strings("id", "tag")
RELATED_VIDEOS = _strings("id", "related_id", "slug", "viewedCount")
SPEAKER_CREDITS = _strings("speakers")

VIDEO_MATCHES = T.StructType(
    [
        T.StructField("slug", S, True),
        T.StructField("yt_id", S, True),
        T.StructField("yt_title", S, True),
        T.StructField("score", T.DoubleType(), True),
    ]
)

PAGE_INFO = T.StructType(
    [
        T.StructField("totalResults", T.IntegerType(), True),
        T.StructField("resultsPerPage", T.IntegerType(), True),
    ]
)

VIDEO_SNIPPET = _strings("publishedAt", "channelId", "title", "channelTitle")
VIDEO_STATISTICS = _strings("viewCount", "likeCount", "favoriteCount", "commentCount")

VIDEO_ITEM = T.StructType(
    [
        T.StructField("kind", S, True),
        T.StructField("etag", S, True),
        T.StructField("id", S, True),
        T.StructField("snippet", VIDEO_SNIPPET, True),
        T.StructField("statistics", VIDEO_STATISTICS, True),
    ]
)

STATS_RESPONSES = T.StructType(
    [
        T.StructField("kind", S, True),
        T.StructField("etag", S, True),
        T.StructField("pageInfo", PAGE_INFO, True),
        T.StructField("items", T.ArrayType(VIDEO_ITEM, True), True),
        T.StructField(
            "error",
            T.StructType(
                [
                    T.StructField("code", T.IntegerType(), True),
                    T.StructField("message", S, True),
                ]
            ),
            True,
        ),
    ]
)

PLAYLIST_SNIPPET = T.StructType(
    [
        T.StructField("publishedAt", S, True),
        T.StructField("channelId", S, True),
        T.StructField("title", S, True),
        T.StructField("description", S, True),
        T.StructField("position", T.LongType(), True),
        T.StructField("resourceId", _strings("kind", "videoId"), True),
    ]
)

PLAYLIST_ITEM = T.StructType(
    [
        T.StructField("kind", S, True),
        T.StructField("etag", S, True),
        T.StructField("id", S, True),
        T.StructField("snippet", PLAYLIST_SNIPPET, True),
    ]
)

PLAYLIST_PAGES = T.StructType(
    [
        T.StructField("kind", S, True),
        T.StructField("etag", S, True),
        T.StructField("nextPageToken", S, True),
        T.StructField("prevPageToken", S, True),
        T.StructField("pageInfo", PAGE_INFO, True),
        T.StructField("items", T.ArrayType(PLAYLIST_ITEM, True), True),
    ]
)

CHANNEL_INFO = T.StructType(
    [
        T.StructField("kind", S, True),
        T.StructField("etag", S, True),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("kind", S, True),
                        T.StructField("etag", S, True),
                        T.StructField("id", S, True),
                        T.StructField(
                            "contentDetails",
                            T.StructType(
                                [
                                    T.StructField(
                                        "relatedPlaylists",
                                        _strings("likes", "uploads"),
                                        True,
                                    )
                                ]
                            ),
                            True,
                        ),
                    ]
                ),
                True,
            ),
            True,
        ),
    ]
)

# Raw inputs by table name.
RAW = {
    "talk_list": TALK_LIST,
    "talk_details": TALK_DETAILS,
    "talk_tags": TALK_TAGS,
    "related_videos": RELATED_VIDEOS,
    "speaker_credits": SPEAKER_CREDITS,
    "video_matches": VIDEO_MATCHES,
    "stats_responses": STATS_RESPONSES,
    "playlist_pages": PLAYLIST_PAGES,
    "channel_info": CHANNEL_INFO,
}

# Documents.
TALK_FIELDS = ["_id", "slug", "speakers", "title", "url", "description", "duration", "publishedAt"]
BRIEF_FIELDS = ["slug", "title", "url", "duration", "publishedAt"]
STATS_FIELDS = ["viewCount_ted", "viewCount_yt", "commentCount_yt", "likeCount_yt", "favoriteCount_yt"]
VIDEO_STATS_CURRENT = ["video_id", "title", "view_count", "like_count", "comment_count", "favorite_count"]
