"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkshelf.session import in_few_tasks, scratch_path


#: Where :func:`saved` has written each table.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str, most: int | None = None) -> DataFrame:
    """Write a table that is used more than once and read it back.

    The files are in storage that every executor sees, so a lost executor
    costs no recomputation, and later reads load only the columns they need.
    ``most`` is the most rows that the table can have, if known: few rows are written in few files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    in_few_tasks(df, most).write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`saved` returned, once nothing that is still to be computed reads them."""
    for table in tables:
        jvm, context = table.sparkSession._jvm, table.sparkSession.sparkContext
        path = jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose doc_id is not in ``dropped`` (doc_id, any others); rows without doc_id stay.

    The ids are written first. Spark then knows their size, and unless they are
    very many it needs no shuffle of the texts to leave them out.
    """
    ids = saved(dropped.select(F.col("doc_id").alias("__dropped")).filter("__dropped is not null"), "dropped")
    return documents.join(ids, F.col("doc_id") == F.col("__dropped"), "left_anti")
