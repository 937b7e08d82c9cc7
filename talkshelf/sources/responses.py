"""Saved responses of a service, as JSON files that may hold unknown fields or be cut off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_saved_responses(spark: SparkSession, path: str | list[str], schema: StructType, *, multiline: bool = True) -> tuple[DataFrame, DataFrame]:
    """The responses saved under ``path``, and what cannot be read as JSON.

    A file holds one response or an array of them; with ``multiline=False`` every
    line does, and large files are split across tasks. Responses have the columns of ``schema``, null
    where a value is missing or doesn't fit, then ``record``, the whole response as
    VARIANT with all fields that the schema doesn't know, and ``file``. The broken parts are rows
    (file, text): whole files, or single lines with ``multiline=False``.
    """
    reader = spark.read.schema("record variant, _corrupt_record string").option("singleVariantColumn", "record")
    read = reader.option("multiLine", multiline).json(path).select("record", "_corrupt_record", F.col("_metadata.file_path").alias("file"))
    broken = read.filter("record is null and _corrupt_record is not null").select("file", F.col("_corrupt_record").alias("text"))
    records = F.coalesce(F.try_variant_get("record", "$", "array<variant>"), F.array("record"))
    single = read.filter("record is not null").select(F.explode(records).alias("record"), "file")
    known = [F.try_variant_get("record", f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in schema]
    return single.select(*known, "record", "file"), broken
