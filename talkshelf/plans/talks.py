"""Talk documents: assembly, video enrichment and the watch-next pick.

A talk document is one talk_list row with its details, its sorted tag list
and its sorted related-talk ids. Later jobs extend it with the matched video
and its statistics, and with the talk that shares the most tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf import schemas
from talkshelf.functions import parse_count
from talkshelf.operators.joins import left_join_all, left_join_keyed
from talkshelf.operators.nesting import collect_sorted, embed_referenced_row
from talkshelf.operators.pairs import top_k_shared

DOC_COLUMNS = schemas.TALK_FIELDS + ["tags", "related"]


def build_talks(
    talk_list: DataFrame,
    talk_details: DataFrame,
    talk_tags: DataFrame,
    related_videos: DataFrame | None,
) -> DataFrame:
    """One document per talk_list row and matching talk_details row.

    A talk without details appears once with null details; one with two
    details rows appears twice. ``tags`` and ``related`` are sorted lists
    (repeats kept), null when the id has no such rows; a tag list is empty
    when all its tags are null. Rows of the other inputs whose id is in no
    talk_list row are ignored, and null ids match nothing. Passing
    ``related_videos=None`` builds the documents without ``related``.
    The tags and related rows are aggregated per id before joining, and the
    talk rows are shuffled once for all three joins.
    """
    details = talk_details.select("id", "description", "duration", "publishedAt")
    children = [(details, "id"), (collect_sorted(talk_tags, "id", "tag", "tags"), "id")]
    cols = [F.col("id").alias("_id")] + [F.col(c) for c in schemas.TALK_FIELDS[1:]] + [F.col("tags")]
    if related_videos is not None:
        children.append((collect_sorted(related_videos, "id", "related_id", "related"), "id"))
        cols.append(F.col("related"))
    return left_join_all(talk_list.select("id", "slug", "speakers", "title", "url"), children, "id").select(*cols)


def talk_rows(talk_list: DataFrame, talk_details: DataFrame) -> DataFrame:
    """talk_list rows joined with their talk_details rows on id (left join).

    Only the detail columns present in ``talk_details`` are carried, so a
    caller that needs just the row multiplicity passes ``select("id")``.
    """
    wanted = [c for c in ("id", "description", "duration", "publishedAt") if c in talk_details.columns]
    return left_join_keyed(talk_list, talk_details.select(*wanted), "id")


def count_talks(talk_list: DataFrame, talk_details: DataFrame) -> DataFrame:
    """Number of talk documents, without building their arrays.

    The tag and related aggregates hold one row per id, so they never change
    the number of documents; only the details join can.
    """
    return talk_rows(talk_list.select("id"), talk_details.select("id")).agg(F.count("*").alias("talks"))


def tag_occurrences(docs: DataFrame, key: str = "slug") -> DataFrame:
    """(key, tag, w): how often each tag occurs over all documents of a key."""
    return (
        docs.filter(F.col(key).isNotNull())
        .select(key, F.explode("tags").alias("tag"))
        .filter(F.col("tag").isNotNull())
        .groupBy(key, "tag")
        .agg(F.count("*").alias("w"))
    )


def slug_tag_weights(
    talk_list: DataFrame, talk_tags: DataFrame, talk_details: DataFrame | None = None
) -> DataFrame:
    """(slug, tag, w): occurrences of each stored tag over a slug's talk rows.

    Without ``talk_details`` every talk_list row counts once; with it, a row
    counts once per talk document it yields (once per details row, or once
    when it has none), which equals exploding the documents' tag lists but
    never builds them.
    """
    per_id = (
        talk_tags.filter(F.col("id").isNotNull() & F.col("tag").isNotNull())
        .groupBy("id", "tag")
        .agg(F.count("*").alias("__n"))
    )
    rows = talk_list.filter(F.col("slug").isNotNull() & F.col("id").isNotNull()).select("id", "slug")
    if talk_details is not None:
        rows = talk_rows(rows, talk_details.select("id"))
    per_row = rows.groupBy("id", "slug").agg(F.count("*").alias("__docs"))
    return (
        per_id.join(per_row, "id")
        .groupBy("slug", "tag")
        .agg(F.sum(F.col("__n") * F.col("__docs")).alias("w"))
    )


def watch_next_picks(occurrences: DataFrame) -> DataFrame:
    """(slug, watch_next): the other slug sharing the most tags, ties to the smaller slug.

    ``occurrences`` holds (slug, tag, w). Shared tags count with
    multiplicity: a pair scores the sum over common tags of the product of
    how often each side carries the tag. Slugs sharing no tag get no row.
    """
    best = top_k_shared(occurrences, "slug", "tag", "w", k=1, other="watch_next")
    return best.select("slug", "watch_next")


def watch_next(docs: DataFrame, picks: DataFrame | None = None) -> DataFrame:
    """Embed in every document the whole document of its watch-next pick.

    ``docs`` are talk documents without ``related``; ``picks`` defaults to
    the picks computed from the documents' own tag lists. A slug whose pick
    has several documents yields one row per such document; no pick gives a
    null ``watch_next``. Only slugs travel through the pair computation; the
    picked document is joined in at the end.
    """
    docs = docs.drop("related") if "related" in docs.columns else docs
    if picks is None:
        picks = watch_next_picks(tag_occurrences(docs))
    picked = left_join_keyed(docs, picks.withColumnRenamed("watch_next", "__pick"), "slug")
    embedded = embed_referenced_row(picked, "__pick", docs, "slug", "watch_next")
    return embedded.select(*docs.columns, "watch_next")


def talk_view_counts(related_videos: DataFrame) -> DataFrame:
    """(slug, viewCount_ted): one site view count per related slug, the numeric maximum.

    Rows whose count is not plain digits within 64 bits are skipped; a slug
    with no parseable count gets null.
    """
    return (
        related_videos.filter(F.col("slug").isNotNull())
        .groupBy("slug")
        .agg(F.max(parse_count("viewedCount")).alias("viewCount_ted"))
    )


def attach_video_stats(docs: DataFrame, video_matches: DataFrame, video_items: DataFrame) -> DataFrame:
    """Extend documents with the matched video id, its title and its raw snippet and statistics.

    Goes document -> match rows (on slug) -> video items (on yt_id). A
    document with no match keeps one row with the new columns null; a match
    with no item keeps one row with null snippet and statistics. Repeated
    matches and items returned twice multiply rows. The match score is not
    used, and no threshold applies.
    """
    matches = video_matches.select("slug", "yt_id", "yt_title")
    items = video_items.select(
        F.col("id").alias("__vid"),
        F.col("snippet").alias("yt_snippet"),
        F.col("statistics").alias("yt_statistics"),
    )
    out = left_join_keyed(docs, matches, "slug")
    out = left_join_keyed(out, items, "yt_id", right_key="__vid")
    return out.select(*docs.columns, "yt_id", "yt_title", "yt_snippet", "yt_statistics")


def statistics_struct(view_ted: str = "viewCount_ted", yt_stats: str = "yt_statistics"):
    """The two-platform statistics record; never null, even when all fields are."""
    s = F.col(yt_stats)
    return F.struct(
        F.col(view_ted).cast("bigint").alias("viewCount_ted"),
        parse_count(s.getField("viewCount")).alias("viewCount_yt"),
        parse_count(s.getField("commentCount")).alias("commentCount_yt"),
        parse_count(s.getField("likeCount")).alias("likeCount_yt"),
        parse_count(s.getField("favoriteCount")).alias("favoriteCount_yt"),
    )


def talks_full(with_video: DataFrame, picks: DataFrame, view_counts: DataFrame) -> DataFrame:
    """Final talk documents: talk fields, video id, the picked slug and one statistics record.

    ``with_video`` is the output of :func:`attach_video_stats`, ``picks`` of
    :func:`watch_next_picks` and ``view_counts`` of :func:`talk_view_counts`.
    Drops related, yt_title, yt_snippet and yt_statistics.
    """
    out = left_join_all(with_video, [(picks, "slug"), (view_counts, "slug")], "slug")
    base = [c for c in schemas.TALK_FIELDS] + ["tags", "yt_id", "watch_next"]
    return out.select(*base, statistics_struct().alias("statistics"))


# DuckDB SQL stating the same results over tables registered under their names.
_PARSED = "CASE WHEN regexp_full_match({0}, '[0-9]+') THEN TRY_CAST({0} AS BIGINT) END"

BUILD_TALKS_SQL = """
WITH tg AS (
  SELECT id, list_sort(coalesce(list(tag) FILTER (WHERE tag IS NOT NULL), []::VARCHAR[])) AS tags
  FROM talk_tags WHERE id IS NOT NULL GROUP BY id),
rl AS (
  SELECT id, list_sort(coalesce(list(related_id) FILTER (WHERE related_id IS NOT NULL), []::VARCHAR[])) AS related
  FROM related_videos WHERE id IS NOT NULL GROUP BY id)
SELECT l.id AS _id, l.slug, l.speakers, l.title, l.url, d.description, d.duration, d.publishedAt, tg.tags, rl.related
FROM talk_list l
LEFT JOIN talk_details d ON l.id = d.id
LEFT JOIN tg ON l.id = tg.id
LEFT JOIN rl ON l.id = rl.id
"""

TALK_COUNT_SQL = """
SELECT count(*) AS talks FROM talk_list l LEFT JOIN talk_details d ON l.id = d.id
"""

TALK_VIEW_COUNTS_SQL = f"""
SELECT slug, max({_PARSED.format('viewedCount')}) AS viewCount_ted
FROM related_videos WHERE slug IS NOT NULL GROUP BY slug
"""

WATCH_NEXT_SLUGS_SQL = """
WITH docs AS (
  SELECT l.slug, t.tag FROM talk_list l
  LEFT JOIN talk_details d ON l.id = d.id
  JOIN talk_tags t ON l.id = t.id
  WHERE l.slug IS NOT NULL AND t.tag IS NOT NULL),
occ AS (SELECT slug, tag, count(*) AS w FROM docs GROUP BY slug, tag),
sc AS (
  SELECT a.slug, b.slug AS other, sum(a.w * b.w) AS score
  FROM occ a JOIN occ b ON a.tag = b.tag AND a.slug <> b.slug GROUP BY a.slug, b.slug)
SELECT slug, other AS watch_next FROM (
  SELECT *, row_number() OVER (PARTITION BY slug ORDER BY score DESC, other) AS r FROM sc) WHERE r = 1
"""

_DOCS_NO_RELATED = """
SELECT l.id AS _id, l.slug, l.speakers, l.title, l.url, d.description, d.duration, d.publishedAt, tg.tags
FROM talk_list l LEFT JOIN talk_details d ON l.id = d.id
LEFT JOIN (SELECT id, list_sort(coalesce(list(tag) FILTER (WHERE tag IS NOT NULL), []::VARCHAR[])) AS tags
           FROM talk_tags WHERE id IS NOT NULL GROUP BY id) tg ON l.id = tg.id
"""

ATTACH_VIDEO_STATS_SQL = f"""
WITH docs AS ({BUILD_TALKS_SQL}),
items AS (SELECT unnest(items) AS i FROM stats_responses)
SELECT d.*, m.yt_id, m.yt_title, struct_extract(items.i, 'snippet') AS yt_snippet,
       struct_extract(items.i, 'statistics') AS yt_statistics
FROM docs d LEFT JOIN video_matches m ON d.slug = m.slug
LEFT JOIN items ON m.yt_id = struct_extract(items.i, 'id')
"""

WATCH_NEXT_SQL = f"""
WITH docs AS ({_DOCS_NO_RELATED}),
picks AS ({WATCH_NEXT_SLUGS_SQL}),
packed AS (SELECT slug AS pslug, struct_pack(_id := _id, slug := slug, speakers := speakers, title := title, url := url,
             description := description, duration := duration, publishedAt := publishedAt, tags := tags) AS watch_next FROM docs)
SELECT d.*, packed.watch_next
FROM docs d LEFT JOIN picks p ON d.slug = p.slug LEFT JOIN packed ON p.watch_next = packed.pslug
"""

TALKS_FULL_SQL = f"""
WITH av AS ({ATTACH_VIDEO_STATS_SQL}),
picks AS ({WATCH_NEXT_SLUGS_SQL}),
vc AS ({TALK_VIEW_COUNTS_SQL})
SELECT av._id, av.slug, av.speakers, av.title, av.url, av.description, av.duration, av.publishedAt, av.tags, av.yt_id,
       p.watch_next,
       struct_pack(
         viewCount_ted := vc.viewCount_ted,
         viewCount_yt := {_PARSED.format("struct_extract(av.yt_statistics, 'viewCount')")},
         commentCount_yt := {_PARSED.format("struct_extract(av.yt_statistics, 'commentCount')")},
         likeCount_yt := {_PARSED.format("struct_extract(av.yt_statistics, 'likeCount')")},
         favoriteCount_yt := {_PARSED.format("struct_extract(av.yt_statistics, 'favoriteCount')")}) AS statistics
FROM av LEFT JOIN picks p ON av.slug = p.slug LEFT JOIN vc ON av.slug = vc.slug
"""
