"""Writing document collections.

Writes replace earlier output (``overwrite``), so a job re-run after a stop
gives the same result. Parquet and JSON Lines keep nested structs and arrays;
any other format Spark knows, with its options, is passed straight through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_documents(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    **options: str,
) -> None:
    """Write a collection of nested documents to ``path``."""
    writer = df.write.mode(mode).format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write records as JSON Lines part files; null fields are left out."""
    df.write.mode(mode).json(path)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet to ``path``, replacing earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
