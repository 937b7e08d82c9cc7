"""Keyed upserts into a Parquet table without a table format.

The stored table is partitioned by ``bucket = pmod(xxhash64(key), buckets)``.
An upsert reads only the buckets its new rows touch (Spark prunes the other
partitions), combines stored and new rows, saves the combined buckets to the
shared checkpoint folder, and then overwrites just those buckets with
dynamic partition overwrite. Untouched buckets are never rewritten, and a
task lost mid-way is re-run from the saved rows rather than from a table
that is being replaced. The number of buckets is stored with the table when it
is first written, and later calls use that number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.session import checkpoint_dir

DEFAULT_BUCKETS = 64


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path.suffix("/_SUCCESS")) or fs.exists(hadoop_path)


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored rows without the bucket column (empty if nothing is stored yet)."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("bucket")


def _stored_buckets(spark: SparkSession, path: str, buckets: int) -> int:
    """The bucket count of the table at ``path``; a new table takes and stores ``buckets``."""
    note = f"{path}/_buckets"
    if not table_exists(spark, note):
        spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.json(note)
    return spark.read.schema("buckets int").json(f"{note}/*.json").first().buckets


def upsert(
    spark: SparkSession,
    path: str,
    new_rows: DataFrame,
    key: str,
    combine: Callable[[DataFrame], DataFrame],
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge ``new_rows`` into the table at ``path``, keyed by ``key``.

    ``combine`` receives stored and new rows of the touched buckets (with a
    ``bucket`` column and an ``__new`` flag) and returns the rows to keep,
    with the stored columns and ``bucket``. ``buckets`` counts for a new table only.
    """
    checkpoint_dir(spark)
    existing = table_exists(spark, path)
    buckets = _stored_buckets(spark, path, buckets)
    new = new_rows.withColumn("bucket", bucket_of(key, buckets)).withColumn("__new", F.lit(True))
    if existing:
        # The schema is declared because a table whose first rows were none has no file to infer it from.
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        stored = spark.read.schema(new.drop("__new").schema).parquet(path)
        stored = stored.filter(F.col("bucket").isin(touched)).withColumn("__new", F.lit(False))
        rows = stored.unionByName(new.select(*stored.columns))
    else:
        rows = new
    merged = combine(rows).checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def max_combine(key: str, columns: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Keep one row per key with the maximum of each column (nulls lose)."""

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key, "bucket").agg(*[F.max(c).alias(c) for c in columns])

    return combine


def replace_combine(key: str) -> Callable[[DataFrame], DataFrame]:
    """New rows of a key replace all its stored rows; other stored rows stay."""

    def combine(rows: DataFrame) -> DataFrame:
        new_keys = rows.filter("__new").select(key, "bucket").distinct().withColumn("__replaced", F.lit(True))
        kept = rows.join(new_keys, [key, "bucket"], "left").filter(
            F.col("__new") | F.col("__replaced").isNull()
        )
        return kept.drop("__new", "__replaced")

    return combine
