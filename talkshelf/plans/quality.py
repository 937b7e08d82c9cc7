"""Data-quality reports: key audits, completeness, orphans, duplicates, validation.

Each report is one pass of aggregates over the inputs; none collects rows
to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.operators.expand import repeat_rows
from talkshelf.operators.joins import left_join_keyed
from talkshelf.plans.talks import DOC_COLUMNS, talk_rows


def key_audit(talk_list: DataFrame, key: str = "id") -> DataFrame:
    """Total rows and rows with a non-null key, in one pass (an empty string is a key)."""
    return talk_list.agg(F.count("*").alias("total_rows"), F.count(key).alias("rows_with_key"))


def completeness_report(
    talk_list: DataFrame, talk_details: DataFrame, talk_tags: DataFrame, related_videos: DataFrame
) -> DataFrame:
    """Per talk-document field: documents, null values and their fraction.

    Whether a document's tag or related list is null depends only on whether
    its id has such rows, so the report joins distinct ids instead of
    building the lists. Of the texts only whether they are null is joined.
    """

    def emptied(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.select(*keys, *[F.when(F.col(c).isNotNull(), "").alias(c) for c in rows.columns if c not in keys])

    rows = talk_rows(emptied(talk_list, "id", "slug"), emptied(talk_details, "id"))
    has_tags = talk_tags.filter(F.col("id").isNotNull()).select("id").distinct().withColumn("__t", F.lit(1))
    has_rel = related_videos.filter(F.col("id").isNotNull()).select("id").distinct().withColumn("__r", F.lit(1))
    rows = left_join_keyed(left_join_keyed(rows, has_tags, "id"), has_rel, "id")
    present = {
        "_id": F.col("id"),
        "tags": F.col("__t"),
        "related": F.col("__r"),
    }
    aggs = [F.count("*").alias("__rows")] + [
        (F.count("*") - F.count(present.get(c, F.col(c)))).alias(c) for c in DOC_COLUMNS
    ]
    counts = rows.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in DOC_COLUMNS)
    long = counts.select(
        F.col("__rows").alias("rows"),
        F.expr(f"stack({len(DOC_COLUMNS)}, {stack}) as (column_name, nulls)"),
    )
    return long.select(
        "column_name",
        "rows",
        "nulls",
        F.try_divide(F.col("nulls").cast("double"), F.col("rows")).alias("null_fraction"),
    )


def orphan_rows(
    talk_list: DataFrame, talk_details: DataFrame, talk_tags: DataFrame, related_videos: DataFrame
) -> DataFrame:
    """References to talk ids that the talk list does not hold, counted per source and id."""
    known = talk_list.filter(F.col("id").isNotNull()).select("id").distinct()
    refs = (
        talk_details.select(F.lit("talk_details").alias("source"), "id")
        .unionByName(talk_tags.select(F.lit("talk_tags").alias("source"), "id"))
        .unionByName(related_videos.select(F.lit("related_videos.id").alias("source"), "id"))
        .unionByName(
            related_videos.select(
                F.lit("related_videos.related_id").alias("source"), F.col("related_id").alias("id")
            )
        )
        .filter(F.col("id").isNotNull())
    )
    counted = refs.groupBy("source", "id").agg(F.count("*").alias("rows"))
    return counted.join(known, "id", "left_anti").select("source", "id", "rows")


def duplicate_keys(talk_list: DataFrame, video_matches: DataFrame, items: DataFrame) -> DataFrame:
    """Key values that occur on more than one row where one row per key is expected."""
    keys = (
        talk_list.select(F.lit("talk_list.id").alias("key_name"), F.col("id").alias("value"))
        .unionByName(talk_list.select(F.lit("talk_list.slug").alias("key_name"), F.col("slug").alias("value")))
        .unionByName(
            video_matches.select(F.lit("video_matches.slug").alias("key_name"), F.col("slug").alias("value"))
        )
        .unionByName(
            video_matches.select(F.lit("video_matches.yt_id").alias("key_name"), F.col("yt_id").alias("value"))
        )
        .unionByName(items.select(F.lit("stats_item.id").alias("key_name"), F.col("id").alias("value")))
        .filter(F.col("value").isNotNull())
    )
    return keys.groupBy("key_name", "value").agg(F.count("*").alias("rows")).filter(F.col("rows") > 1)


REJECT_REASONS = ("null_id", "bad_id", "null_slug", "repeat")


def validate_talk_list(talk_list: DataFrame) -> DataFrame:
    """Every talk_list row with ``reason``: null when clean, else the first failed check.

    Checks in order: null_id, bad_id (not all ASCII digits), null_slug (null
    or empty), repeat (of n equal rows passing the earlier checks, one is
    clean and n-1 are repeats). Equal rows are counted with an aggregate and
    re-expanded, so a value repeated on a third of the table never becomes
    one sorted window.
    """
    cols = talk_list.columns
    first = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(~F.col("id").rlike(r"\A[0-9]+\z"), F.lit("bad_id"))
        .when(F.col("slug").isNull() | (F.col("slug") == ""), F.lit("null_slug"))
    )
    tagged = talk_list.withColumn("reason", first)
    failed = tagged.filter(F.col("reason").isNotNull())
    counted = tagged.filter(F.col("reason").isNull()).groupBy(*cols).agg(F.count("*").alias("__n"))
    passed = (
        repeat_rows(counted, "__n", index="__i")
        .withColumn("reason", F.when(F.col("__i") > 1, F.lit("repeat")))
        .drop("__i")
    )
    return failed.unionByName(passed)


def split_valid_rows(talk_list: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, rejected rows with reason) of the talk list; together they hold every row."""
    tagged = validate_talk_list(talk_list)
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejected = tagged.filter(F.col("reason").isNotNull())
    return clean, rejected


# DuckDB SQL stating the same results over tables registered under their names.
KEY_AUDIT_SQL = "SELECT count(*) AS total_rows, count(id) AS rows_with_key FROM talk_list"

COMPLETENESS_REPORT_SQL = """
WITH r AS (
  SELECT l.id, l.slug, l.speakers, l.title, l.url, d.description, d.duration, d.publishedAt,
         l.id IN (SELECT id FROM talk_tags WHERE id IS NOT NULL) AS has_tags,
         l.id IN (SELECT id FROM related_videos WHERE id IS NOT NULL) AS has_rel
  FROM talk_list l LEFT JOIN talk_details d ON l.id = d.id),
c AS (
  SELECT count(*) AS n,
    count(*) - count(id) AS "_id", count(*) - count(slug) AS slug, count(*) - count(speakers) AS speakers,
    count(*) - count(title) AS title, count(*) - count(url) AS url,
    count(*) - count(description) AS description, count(*) - count(duration) AS duration,
    count(*) - count(publishedAt) AS publishedAt,
    count(*) FILTER (WHERE id IS NULL OR NOT has_tags) AS tags,
    count(*) FILTER (WHERE id IS NULL OR NOT has_rel) AS related
  FROM r)
SELECT column_name, n AS rows, nulls, CASE WHEN n > 0 THEN nulls::DOUBLE / n END AS null_fraction
FROM (UNPIVOT c ON "_id", slug, speakers, title, url, description, duration, publishedAt, tags, related
      INTO NAME column_name VALUE nulls)
"""

ORPHAN_ROWS_SQL = """
WITH refs AS (
  SELECT 'talk_details' AS source, id FROM talk_details
  UNION ALL SELECT 'talk_tags', id FROM talk_tags
  UNION ALL SELECT 'related_videos.id', id FROM related_videos
  UNION ALL SELECT 'related_videos.related_id', related_id FROM related_videos)
SELECT source, id, count(*) AS rows FROM refs
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM talk_list WHERE id IS NOT NULL)
GROUP BY source, id
"""

DUPLICATE_KEYS_SQL = """
WITH k AS (
  SELECT 'talk_list.id' AS key_name, id AS value FROM talk_list
  UNION ALL SELECT 'talk_list.slug', slug FROM talk_list
  UNION ALL SELECT 'video_matches.slug', slug FROM video_matches
  UNION ALL SELECT 'video_matches.yt_id', yt_id FROM video_matches
  UNION ALL SELECT 'stats_item.id', struct_extract(i, 'id') FROM (SELECT unnest(items) AS i FROM stats_responses))
SELECT key_name, value, count(*) AS rows FROM k WHERE value IS NOT NULL
GROUP BY key_name, value HAVING count(*) > 1
"""

TALK_LIST_VALIDATION_SQL = """
WITH t AS (
  SELECT *, CASE WHEN id IS NULL THEN 'null_id'
                 WHEN NOT regexp_full_match(id, '[0-9]+') THEN 'bad_id'
                 WHEN slug IS NULL OR slug = '' THEN 'null_slug' END AS r0
  FROM talk_list)
SELECT id, slug, speakers, title, url, r0 AS reason FROM t WHERE r0 IS NOT NULL
UNION ALL
SELECT id, slug, speakers, title, url, 'repeat' FROM (
  SELECT *, row_number() OVER (PARTITION BY id, slug, speakers, title, url) AS n FROM t WHERE r0 IS NULL)
WHERE n > 1
"""
