"""Streaming versions of the catalogue's counts, statistics and documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf import schemas
from talkshelf.operators.upsert import read_stored, replace_combine, upsert
from talkshelf.plans.stored import VIDEO_STATS_SCHEMA, merge_video_stats
from talkshelf.plans.talks import build_talks


def stream_source(spark: SparkSession, path: str, schema, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """A file stream over a folder (or a glob); a single file becomes a one-file glob."""
    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def _run(query, once: bool) -> None:
    if once:
        query.awaitTermination()


def _start(df: DataFrame, name: str, state_dir: str, handler, mode: str, once: bool):
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", os.path.join(state_dir, name))
        .foreachBatch(handler)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    _run(q, once)
    return q


def _overwrite(path: str):
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return handler


def stream_tag_counts(spark: SparkSession, source: str, out: str, state_dir: str, once: bool = True, max_files=None):
    """Running row counts per stored tag; each batch rewrites the (small) count table.

    Counts live in the stream's aggregation state, so each row is counted
    exactly once across restarts.
    """
    tags = stream_source(spark, source, schemas.TALK_TAGS, max_files=max_files)
    counts = tags.filter(F.col("tag").isNotNull()).groupBy("tag").agg(F.count("*").alias("rows"))
    return _start(counts, "tag_counts", state_dir, _overwrite(out), "complete", once)


def stream_match_coverage(spark: SparkSession, source: str, out: str, state_dir: str, once: bool = True, max_files=None):
    """Running match coverage: total rows, rows without a video, and their fraction."""
    m = stream_source(spark, source, schemas.VIDEO_MATCHES, max_files=max_files)
    agg = m.agg(F.count("*").alias("total"), F.count(F.when(F.col("yt_id").isNull(), 1)).alias("unmatched"))

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "total", "unmatched", F.try_divide(F.col("unmatched").cast("double"), F.col("total")).alias("ratio")
        ).write.mode("overwrite").parquet(out)

    return _start(agg, "match_coverage", state_dir, handler, "complete", once)


def stream_video_stats(spark: SparkSession, source: str, out: str, state_dir: str, once: bool = True, max_files=None):
    """Per-video current statistics, merged batch by batch into the table at ``out``.

    Every value is a maximum, so a response that arrives twice, or a batch
    replayed after a failure, leaves the table unchanged; the stream keeps
    no state of its own.
    """
    responses = stream_source(spark, source, schemas.STATS_RESPONSES, max_files=max_files)

    def handler(batch: DataFrame, batch_id: int) -> None:
        merge_video_stats(batch.sparkSession, out, batch)

    return _start(responses, "video_stats", state_dir, handler, "append", once)


_RAW = ["talk_list", "talk_details", "talk_tags", "related_videos"]


def _tagged(spark: SparkSession, name: str, source: str, max_files):
    s = stream_source(spark, source, schemas.RAW[name], max_files=max_files)
    cols = schemas.RAW[name].fieldNames()
    packed = F.to_json(F.struct(*[F.col(c) for c in cols]))
    return s.select(F.lit(name).alias("source"), F.col("id").alias("id"), packed.alias("row"))


def stream_build_talks(
    spark: SparkSession,
    sources: dict[str, str],
    out: str,
    state_dir: str,
    once: bool = True,
    max_files=None,
    buckets: int = 64,
):
    """Talk documents kept current while rows of the four talk inputs arrive.

    Every arriving row is appended to a raw table partitioned by input and
    batch (a replayed batch overwrites its own partition, so nothing is
    stored twice). The documents of every id touched by the batch are then
    rebuilt from all raw rows seen so far and replace that id's stored
    documents, so a tag or detail row that arrives before its talk is held
    in the raw table until the talk arrives. Talk rows without an id are
    stored under a reserved key, as they match nothing. Ids whose talk has
    not arrived have no documents yet, so nothing is replaced for them.
    """
    raw_dir = os.path.join(out + ".raw")
    union = None
    for name in _RAW:
        s = _tagged(spark, name, sources[name], max_files)
        union = s if union is None else union.unionByName(s)

    def handler(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        (
            batch.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source", "batch")
            .parquet(raw_dir)
        )
        raw = sp.read.parquet(raw_dir)

        def table(name):
            sch = schemas.RAW[name]
            return raw.filter(F.col("source") == name).select(F.from_json("row", sch).alias("r")).select("r.*")

        touched = batch.select("id").distinct()
        tl = table("talk_list")
        keyed = tl.filter(F.col("id").isNotNull()).join(touched.filter(F.col("id").isNotNull()), "id", "left_semi")
        docs = build_talks(keyed, table("talk_details"), table("talk_tags"), table("related_videos"))
        docs = docs.withColumn("__key", F.col("_id"))
        # Documents of talk rows without an id share one reserved key and
        # are rebuilt together whenever such a row arrives.
        if batch.filter(F.col("id").isNull() & (F.col("source") == "talk_list")).limit(1).count() > 0:
            nulls = build_talks(tl.filter(F.col("id").isNull()), table("talk_details"), table("talk_tags"), None)
            nulls = nulls.withColumn("related", F.lit(None).cast("array<string>")).withColumn("__key", F.lit("\u0000"))
            docs = docs.unionByName(nulls)
        upsert(sp, out, docs, "__key", replace_combine("__key"), buckets)

    return _start(union, "build_talks", state_dir, handler, "append", once)


def read_talk_documents(spark: SparkSession, out: str) -> DataFrame:
    """The talk documents kept by :func:`stream_build_talks`."""
    cols = schemas.TALK_FIELDS + ["tags", "related"]
    return spark.read.parquet(out).select(*cols)


def read_video_stats(spark: SparkSession, out: str) -> DataFrame:
    return read_stored(spark, out, VIDEO_STATS_SCHEMA).select(*schemas.VIDEO_STATS_CURRENT)
