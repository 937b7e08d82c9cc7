"""Readers for the catalogue's raw inputs.

Every reader takes a declared schema. Columnar formats (Parquet, ORC) get
column pruning and filter pushdown from Catalyst; CSV and JSON are split
across tasks unless a record may span lines.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkshelf import schemas


# Stands for an empty field without quotes while a file is parsed, so that it
# can be told from a quoted empty string. No text field holds it.
_NO_VALUE = "\x00no value\x00"


def read_csv_strings(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    *,
    escape: str = '"',
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header row into the string columns of ``schema``.

    Fields are found by their header name in each file, so files may order
    their columns differently and hold further ones; a missing column is an
    error. A doubled quote inside a quoted value is a literal quote
    (``escape='"'``); pass ``escape='\\\\'`` for files written with backslash
    escapes. Quoted values with line breaks need ``multiline=True``; such
    files are read whole by one task each, so keep it off for files that do
    not need it. An empty field is null without quotes and the empty string
    with them.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", escape)
        .option("multiLine", multiline)
        .option("nullValue", _NO_VALUE)
        .option("mode", "PERMISSIVE")
    )
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda f: tuple(spark.read.option("quote", '"').option("header", True).csv(f).columns), files))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        if header:
            layouts.setdefault(header, []).append(file)
    parts = []
    for header, same in layouts.items():
        if missing := [c for c in schema.names if c not in header]:
            raise ValueError(f"{same[0]} has no column {', '.join(missing)}")
        strings = T.StructType([T.StructField(c, T.StringType()) for c in header])
        parts.append(reader.schema(strings).csv(same).select(*[F.col(f"`{c}`") for c in schema.names]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def read_json_records(
    spark: SparkSession, path: str | list[str], schema: T.StructType, *, multiline: bool = True
) -> DataFrame:
    """Read JSON files holding one array of records, or one object, per file.

    With ``multiline=False`` the files are JSON Lines and split across tasks.
    """
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def read_table(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table in any format Spark knows, with a declared schema."""
    if fmt == "csv":
        return read_csv_strings(spark, path, schema, **options)
    if fmt == "json":
        return read_json_records(spark, path, schema, **options)
    return spark.read.schema(schema).options(**options).format(fmt).load(path)


class Tables:
    """The raw inputs of one catalogue, stored as ``<base>/<name>.<fmt>``.

    Each attribute is a lazy DataFrame read with the declared schema, so a
    job that uses two columns of a table scans only those two.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet", **options: str):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self.options = options

    def path(self, name: str) -> str:
        return os.path.join(self.base, f"{name}.{self.fmt}")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.RAW[name], self.fmt, **self.options)

    @cached_property
    def talk_list(self) -> DataFrame:
        return self.read("talk_list")

    @cached_property
    def talk_details(self) -> DataFrame:
        return self.read("talk_details")

    @cached_property
    def talk_tags(self) -> DataFrame:
        return self.read("talk_tags")

    @cached_property
    def related_videos(self) -> DataFrame:
        return self.read("related_videos")

    @cached_property
    def speaker_credits(self) -> DataFrame:
        return self.read("speaker_credits")

    @cached_property
    def video_matches(self) -> DataFrame:
        return self.read("video_matches")

    @cached_property
    def stats_responses(self) -> DataFrame:
        return self.read("stats_responses")

    @cached_property
    def playlist_pages(self) -> DataFrame:
        return self.read("playlist_pages")

    @cached_property
    def channel_info(self) -> DataFrame:
        return self.read("channel_info")
