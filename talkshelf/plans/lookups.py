"""Many lookups and searches answered at once from a stored catalogue.

The catalogue holds one row per talk row, numbered in the order in which searches
return talks. A search then only has to find the smallest numbers, and every task can
leave out what others of its own rows precede.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.functions import case_folded
from talkshelf.operators.joins import left_join_keyed
from talkshelf.operators.substring import first_texts_with
from talkshelf.plans.talks import talk_rows

ANSWER_FIELDS = ("slug", "title", "speakers", "url")


def lookup_catalogue(talk_list: DataFrame, talk_details: DataFrame, talk_tags: DataFrame) -> DataFrame:
    """(place, id, slug, title, speakers, url, description, tags) for every talk row; ``tags`` are distinct.

    ``place`` rises with slug, title, speakers and url, nulls first.
    """
    tags = talk_tags.filter("id is not null and tag is not null").groupBy("id").agg(F.collect_set("tag").alias("tags"))
    rows = left_join_keyed(talk_rows(talk_list, talk_details), tags, "id")
    ordered = rows.select("id", *ANSWER_FIELDS, "description", "tags").orderBy(*ANSWER_FIELDS, "id", "description")
    return ordered.select(F.monotonically_increasing_id().alias("place"), "*")


def answer_lookups(catalogue: DataFrame, requests: DataFrame, limit: int = 5) -> DataFrame:
    """(kind, argument, rank, slug, title, speakers, url): the talks that answer each request, ranked from 1.

    ``requests`` holds (kind, argument). ``talk`` asks for the talk with that slug and
    gets one row, the smallest id first. The other kinds get the first ``limit`` talks by slug, title,
    speakers and url: ``tag`` those with the lower-cased tag, ``speaker`` and ``keyword`` those
    whose credit line, or title or description, contains the argument in any case. Every
    character stands for itself. Repeated requests are answered once; those without a
    match, of another kind or with a null or empty argument get no row.
    """
    requests = requests.select("kind", "argument").filter("argument != ''").distinct()

    def asked(kind: str, argument) -> DataFrame:
        return requests.filter(F.col("kind") == kind).select(argument.alias("name"))

    slugs = asked("talk", F.col("argument"))
    talks = (
        catalogue.join(slugs, F.col("slug") == F.col("name"), "left_semi")
        .groupBy("slug").agg(F.min(F.struct("id", "title", "speakers", "url")).alias("t"))
        .select(F.lit("talk").alias("kind"), F.col("slug").alias("argument"), F.lit(1).alias("rank"), "slug", "t.title", "t.speakers", "t.url")
    )

    tagged = (
        catalogue.select(F.explode("tags").alias("name"), "place")
        .withColumn("rank", F.row_number().over(Window.partitionBy("name").orderBy("place"))).filter(F.col("rank") <= limit)
    )
    credits = catalogue.select("place", case_folded("speakers").alias("text"))
    texts = catalogue.select("place", F.explode(F.array("title", "description")).alias("text")).withColumn("text", case_folded("text"))
    folded = case_folded("argument")
    found = (
        tagged.select(F.lit("tag").alias("kind"), "name", "place", "rank")
        .unionByName(first_texts_with(asked("speaker", folded), credits, limit).withColumn("kind", F.lit("speaker")))
        .unionByName(first_texts_with(asked("keyword", folded), texts, limit).withColumn("kind", F.lit("keyword")))
    )
    searched = (
        requests.withColumn("name", F.when(F.col("kind") == "tag", F.lower("argument")).otherwise(folded))
        .join(found, ["kind", "name"]).join(catalogue.select("place", *ANSWER_FIELDS), "place")
        .select("kind", "argument", "rank", *ANSWER_FIELDS)
    )
    return talks.unionByName(searched)
