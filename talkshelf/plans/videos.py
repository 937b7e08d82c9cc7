"""Video-platform data: saved responses, current statistics, matches and views.

Saved service responses are kept as they arrived (nested, all strings). The
jobs here flatten them into item rows, reduce the items to one current row
per video, and relate videos to talks through the match table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.functions import first_uploads_playlist, leading_year, parse_count
from talkshelf.operators.joins import left_join_keyed
from talkshelf.operators.pairs import top_k


def flatten_stats_responses(stats_responses: DataFrame) -> DataFrame:
    """One row per returned video item: (id, snippet, statistics), unchanged.

    Failed responses carry an error and no items, so they give no rows. A
    video returned twice gives two rows; nothing is parsed or de-duplicated.
    """
    return stats_responses.select(F.explode("items").alias("item")).select(
        F.col("item.id").alias("id"),
        F.col("item.snippet").alias("snippet"),
        F.col("item.statistics").alias("statistics"),
    )


def video_stats_current(items: DataFrame) -> DataFrame:
    """One row per video id with each counter's numeric maximum and the largest title.

    Every value is a maximum, so the result is the same whatever the order in
    which responses arrived and however often one was saved. The aggregate
    combines map-side, so a video returned by many responses costs one row
    per task before the shuffle.
    """
    s = F.col("statistics")
    return (
        items.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("video_id"))
        .agg(
            F.max(F.col("snippet.title")).alias("title"),
            F.max(parse_count(s.getField("viewCount"))).alias("view_count"),
            F.max(parse_count(s.getField("likeCount"))).alias("like_count"),
            F.max(parse_count(s.getField("commentCount"))).alias("comment_count"),
            F.max(parse_count(s.getField("favoriteCount"))).alias("favorite_count"),
        )
    )


def engagement_rates(current: DataFrame) -> DataFrame:
    """Likes and comments per view, for videos with a positive view count."""
    v = F.col("view_count")
    return current.filter(v > 0).select(
        "video_id",
        "view_count",
        (F.col("like_count").cast("double") / v).alias("like_rate"),
        (F.col("comment_count").cast("double") / v).alias("comment_rate"),
    )


def flatten_playlist_pages(playlist_pages: DataFrame) -> DataFrame:
    """One row per listed upload: video id, title, publication time, position and page etag."""
    return playlist_pages.select("etag", F.explode("items").alias("item")).select(
        F.col("item.snippet.resourceId.videoId").alias("video_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.publishedAt").alias("published_at"),
        F.col("item.snippet.position").alias("position"),
        F.col("etag").alias("page_etag"),
    )


def uploads_playlist_id(channel_info: DataFrame) -> DataFrame:
    """(etag, uploads): the uploads playlist id of each saved channel lookup."""
    return channel_info.select("etag", first_uploads_playlist("items").alias("uploads"))


def slug_video_views(video_matches: DataFrame, current: DataFrame) -> DataFrame:
    """(slug, video_views): the largest view count over all videos matched to a slug.

    Every match row counts, whatever its score. Slugs whose videos have no
    view count get no row.
    """
    views = current.select(F.col("video_id").alias("yt_id"), "view_count").filter(
        F.col("view_count").isNotNull()
    )
    return (
        video_matches.filter(F.col("slug").isNotNull() & F.col("yt_id").isNotNull())
        .select("slug", "yt_id")
        .join(views, "yt_id")
        .groupBy("slug")
        .agg(F.max("view_count").alias("video_views"))
    )


def listed_slugs(talk_list: DataFrame) -> DataFrame:
    """Distinct non-null slugs of the talk list."""
    return talk_list.select("slug").filter(F.col("slug").isNotNull()).distinct()


def platform_view_gap(talk_list: DataFrame, view_counts: DataFrame, video_views: DataFrame) -> DataFrame:
    """Video-platform views against talk-site views, for listed talks that have both."""
    site = view_counts.filter(F.col("viewCount_ted") > 0).select(
        "slug", F.col("viewCount_ted").alias("site_views")
    )
    return (
        listed_slugs(talk_list)
        .join(site, "slug")
        .join(video_views, "slug")
        .select(
            "slug",
            "site_views",
            "video_views",
            (F.col("video_views").cast("double") / F.col("site_views")).alias("ratio"),
        )
    )


def talks_by_year(talk_rows: DataFrame, video_views: DataFrame) -> DataFrame:
    """Per year of publication (null year included): distinct talks and their summed video views."""
    slug_years = (
        talk_rows.filter(F.col("slug").isNotNull())
        .select("slug", leading_year("publishedAt").alias("year"))
        .distinct()
    )
    return (
        left_join_keyed(slug_years, video_views, "slug")
        .groupBy("year")
        .agg(F.count("slug").alias("talks"), F.sum("video_views").alias("video_views"))
    )


def top_videos(talk_list: DataFrame, video_views: DataFrame, k: int = 100) -> DataFrame:
    """The k listed talks with the most video views, ties by slug, ranked from 1."""
    cands = listed_slugs(talk_list).join(video_views, "slug")
    ranked = top_k(cands, k, [F.col("video_views").desc(), F.col("slug").asc()])
    return ranked.select(F.col("rank").cast("int"), "slug", "video_views")


def match_coverage(video_matches: DataFrame) -> DataFrame:
    """Total match rows, rows without a video, and their fraction (null for no rows)."""
    return video_matches.agg(
        F.count("*").alias("total"),
        F.count(F.when(F.col("yt_id").isNull(), 1)).alias("unmatched"),
    ).select(
        "total",
        "unmatched",
        F.try_divide(F.col("unmatched").cast("double"), F.col("total")).alias("ratio"),
    )


def unmatched_talks(talk_list: DataFrame, video_matches: DataFrame) -> DataFrame:
    """Listed slugs that no match row gives a video."""
    matched = video_matches.filter(F.col("yt_id").isNotNull() & F.col("slug").isNotNull()).select("slug")
    return listed_slugs(talk_list).join(matched, "slug", "left_anti")


def missing_video_stats(video_matches: DataFrame, items: DataFrame) -> DataFrame:
    """Matched video ids that no saved response returned."""
    returned = items.filter(F.col("id").isNotNull()).select(F.col("id").alias("yt_id"))
    return (
        video_matches.select("yt_id")
        .filter(F.col("yt_id").isNotNull())
        .distinct()
        .join(returned, "yt_id", "left_anti")
    )


def channel_videos_unmatched(uploads: DataFrame, video_matches: DataFrame) -> DataFrame:
    """Channel uploads that no talk is matched to."""
    matched = video_matches.filter(F.col("yt_id").isNotNull()).select(F.col("yt_id").alias("video_id"))
    return (
        uploads.select("video_id")
        .filter(F.col("video_id").isNotNull())
        .distinct()
        .join(matched, "video_id", "left_anti")
    )


def match_conflicts(video_matches: DataFrame) -> DataFrame:
    """Videos that the match table gives to two or more distinct talks."""
    return (
        video_matches.filter(F.col("yt_id").isNotNull() & F.col("slug").isNotNull())
        .select("yt_id", "slug")
        .distinct()
        .groupBy("yt_id")
        .agg(F.sort_array(F.collect_list("slug")).alias("slugs"), F.count("*").alias("n_slugs"))
        .filter(F.col("n_slugs") >= 2)
    )


# DuckDB SQL stating the same results over tables registered under their names.
def _parsed(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


_ITEMS = "(SELECT unnest(items) AS i FROM stats_responses)"
_CURRENT = f"""
SELECT struct_extract(i, 'id') AS video_id,
  max(struct_extract(struct_extract(i, 'snippet'), 'title')) AS title,
  max({_parsed("struct_extract(struct_extract(i, 'statistics'), 'viewCount')")}) AS view_count,
  max({_parsed("struct_extract(struct_extract(i, 'statistics'), 'likeCount')")}) AS like_count,
  max({_parsed("struct_extract(struct_extract(i, 'statistics'), 'commentCount')")}) AS comment_count,
  max({_parsed("struct_extract(struct_extract(i, 'statistics'), 'favoriteCount')")}) AS favorite_count
FROM {_ITEMS} WHERE struct_extract(i, 'id') IS NOT NULL GROUP BY 1
"""
_VIDEO_VIEWS = f"""
SELECT m.slug, max(c.view_count) AS video_views
FROM video_matches m JOIN ({_CURRENT}) c ON m.yt_id = c.video_id
WHERE m.slug IS NOT NULL AND c.view_count IS NOT NULL GROUP BY m.slug
"""
_SITE_VIEWS = f"""
SELECT slug, max({_parsed('viewedCount')}) AS viewCount_ted
FROM related_videos WHERE slug IS NOT NULL GROUP BY slug
"""

VIDEO_STATS_CURRENT_SQL = _CURRENT

ENGAGEMENT_RATES_SQL = f"""
SELECT video_id, view_count, like_count::DOUBLE / view_count AS like_rate,
       comment_count::DOUBLE / view_count AS comment_rate
FROM ({_CURRENT}) WHERE view_count > 0
"""

FLATTEN_PLAYLIST_PAGES_SQL = """
SELECT i.snippet.resourceId.videoId AS video_id, i.snippet.title AS title,
       i.snippet.publishedAt AS published_at, i.snippet.position AS position, etag AS page_etag
FROM (SELECT etag, unnest(items) AS i FROM playlist_pages)
"""

UPLOADS_PLAYLIST_ID_SQL = """
SELECT etag, items[1].contentDetails.relatedPlaylists.uploads AS uploads FROM channel_info
"""

PLATFORM_VIEW_GAP_SQL = f"""
SELECT s.slug, t.viewCount_ted AS site_views, v.video_views, v.video_views::DOUBLE / t.viewCount_ted AS ratio
FROM (SELECT DISTINCT slug FROM talk_list WHERE slug IS NOT NULL) s
JOIN ({_SITE_VIEWS}) t ON s.slug = t.slug
JOIN ({_VIDEO_VIEWS}) v ON s.slug = v.slug
WHERE t.viewCount_ted > 0
"""

TALKS_BY_YEAR_SQL = f"""
WITH y AS (
  SELECT DISTINCT l.slug,
    CASE WHEN regexp_full_match(substr(d.publishedAt, 1, 4), '[0-9]{{4}}') THEN CAST(substr(d.publishedAt, 1, 4) AS INTEGER) END AS year
  FROM talk_list l LEFT JOIN talk_details d ON l.id = d.id WHERE l.slug IS NOT NULL)
SELECT y.year, count(*) AS talks, CAST(sum(v.video_views) AS BIGINT) AS video_views
FROM y LEFT JOIN ({_VIDEO_VIEWS}) v ON y.slug = v.slug GROUP BY y.year
"""

TOP_VIDEOS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY v.video_views DESC, s.slug) AS INTEGER) AS rank, s.slug, v.video_views
FROM (SELECT DISTINCT slug FROM talk_list WHERE slug IS NOT NULL) s
JOIN ({_VIDEO_VIEWS}) v ON s.slug = v.slug
ORDER BY v.video_views DESC, s.slug LIMIT 100
"""

MATCH_COVERAGE_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE yt_id IS NULL) AS unmatched,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE yt_id IS NULL))::DOUBLE / count(*) END AS ratio
FROM video_matches
"""

UNMATCHED_TALKS_SQL = """
SELECT DISTINCT slug FROM talk_list WHERE slug IS NOT NULL
  AND slug NOT IN (SELECT slug FROM video_matches WHERE yt_id IS NOT NULL AND slug IS NOT NULL)
"""

MISSING_VIDEO_STATS_SQL = f"""
SELECT DISTINCT yt_id FROM video_matches WHERE yt_id IS NOT NULL
  AND yt_id NOT IN (SELECT struct_extract(i, 'id') FROM {_ITEMS} WHERE struct_extract(i, 'id') IS NOT NULL)
"""

CHANNEL_VIDEOS_UNMATCHED_SQL = """
SELECT DISTINCT i.snippet.resourceId.videoId AS video_id
FROM (SELECT unnest(items) AS i FROM playlist_pages)
WHERE i.snippet.resourceId.videoId IS NOT NULL
  AND i.snippet.resourceId.videoId NOT IN (SELECT yt_id FROM video_matches WHERE yt_id IS NOT NULL)
"""

MATCH_CONFLICTS_SQL = """
SELECT yt_id, list_sort(list(slug)) AS slugs, count(*) AS n_slugs
FROM (SELECT DISTINCT yt_id, slug FROM video_matches WHERE yt_id IS NOT NULL AND slug IS NOT NULL)
GROUP BY yt_id HAVING count(*) >= 2
"""
