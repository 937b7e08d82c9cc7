"""Fetching video statistics from the statistics service and saving the responses."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf import schemas
from talkshelf.operators.lookup import batched_lookup, parse_responses
from talkshelf.operators.upsert import table_exists
from talkshelf.session import scratch_path

Fetch = Callable[[list[str]], dict]


def _failure(error: Exception) -> dict:
    """The response saved for a request that kept failing: an error and no items."""
    return {"kind": "error", "etag": type(error).__name__, "error": {"code": 0, "message": str(error)}}


def _saved_responses(spark, path: str) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], schemas.STATS_RESPONSES)
    return spark.read.schema(schemas.STATS_RESPONSES).parquet(path)


def refresh_video_stats(
    video_matches: DataFrame, fetch: Fetch, out: str, batch_size: int = 50, partitions: int = 8
) -> DataFrame:
    """Fetch snippet and statistics for every distinct matched video id, 50 per request.

    The responses are written to ``out``, replacing earlier output, and read
    back from there, so using the result never calls the service again. They
    are shaped like the saved statistics responses (kind, etag, pageInfo,
    items, error).
    """
    answers = batched_lookup(video_matches, "yt_id", fetch, batch_size=batch_size, partitions=partitions)
    parse_responses(answers, schemas.STATS_RESPONSES).write.mode("overwrite").parquet(out)
    return _saved_responses(video_matches.sparkSession, out)


def _slices(ids: DataFrame, batch_size: int, partitions: int, slice_requests: int, most_requests: int | None) -> Iterator[DataFrame]:
    """The ids in slices that need at most ``slice_requests`` requests or few more, as far as ``most_requests`` allows."""
    if most_requests is not None:
        slice_requests = min(slice_requests, most_requests)
    total = ids.count()
    # Each task's last request may be smaller than the others, and slices differ a little in size.
    filled = max(1, int(0.9 * (slice_requests - partitions))) * batch_size
    count = max(1, -(-total // filled))
    path = scratch_path(ids.sparkSession, "open-ids")
    # At random, so that ids the service never knows don't fill the first slice of every run.
    ids.withColumn("slice", F.floor(F.rand() * count)).write.partitionBy("slice").parquet(path)
    stored = ids.sparkSession.read.schema("yt_id string, slice long").parquet(path)
    sizes = {r.slice: r["count"] for r in stored.groupBy("slice").count().collect()}
    spent = 0
    for number, size in sorted(sizes.items()):
        spent += min(size, -(-size // batch_size) + partitions - 1)
        if most_requests is not None and spent > most_requests:
            return
        yield stored.filter(F.col("slice") == number).select("yt_id")


def resume_video_fetch(
    video_matches: DataFrame,
    fetch: Fetch,
    saved: str,
    batch_size: int = 50,
    partitions: int = 8,
    backoff_s: float = 0.5,
    slice_requests: int = 2000,
    most_requests: int | None = None,
) -> DataFrame:
    """(yt_id, answered): continue a fetch whose responses so far lie in ``saved``.

    Only matched ids that no item of a saved response has are asked for. They
    are asked for in slices of about ``slice_requests`` requests, spread over all tasks. The
    responses of a slice are added to the saved ones together, before anything reads
    them, so a run that is stopped loses one slice at most and the next run goes
    on from there. A request that keeps failing is saved as an error without
    items, so it loses no other response and its ids are asked for again next
    time. ``most_requests`` is what one run may spend over all tasks, as services
    have daily quotas; no slice begins that could exceed it, and what is left waits for the next run. Retries don't count.
    """
    spark = video_matches.sparkSession
    wanted = video_matches.select("yt_id").filter(F.col("yt_id").isNotNull()).distinct()

    def answered() -> DataFrame:
        return _saved_responses(spark, saved).select(F.explode("items.id").alias("yt_id")).filter("yt_id is not null").distinct()

    open_ids = wanted.join(answered(), "yt_id", "left_anti")
    for ids in _slices(open_ids, batch_size, partitions, slice_requests, most_requests):
        answers = batched_lookup(ids, "yt_id", fetch, batch_size, partitions, backoff_s=backoff_s, failed=_failure)
        parse_responses(answers, schemas.STATS_RESPONSES).write.mode("append").parquet(saved)
    found = answered().withColumn("__found", F.lit(True))
    return wanted.join(found, "yt_id", "left").select("yt_id", F.coalesce("__found", F.lit(False)).alias("answered"))
