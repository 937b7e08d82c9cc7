"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_all(left: DataFrame, rights: list[tuple[DataFrame, str]], key: str) -> DataFrame:
    """Left equi-joins of ``left`` with every (table, its key column) on one key.

    Rows whose key is null can match nothing, but in a hash-partitioned join
    they would all land in one task, however many there are. Their join key
    is replaced by a hash of the whole row, together with a flag that no
    right-hand row carries, so they spread over tasks and still match
    nothing. The stand-in key is built once and kept through all joins, so
    the left rows are shuffled once, however many tables are joined.
    """
    spread = F.coalesce(F.col(key), F.xxhash64(*[F.col(c) for c in left.columns]).cast("string"))
    out, columns = left.withColumn("__lk", spread).withColumn("__ln", F.col(key).isNull()), list(left.columns)
    for right, right_key in rights:
        added = [c for c in right.columns if c != right_key]
        rhs = right.select(F.col(right_key).alias("__rk"), *added)
        out = out.join(rhs, (F.col("__lk") == F.col("__rk")) & ~F.col("__ln"), "left").drop("__rk")
        columns += added
    return out.select(*columns)


def left_join_keyed(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Left equi-join that keeps the left key column once and spreads null keys over tasks."""
    return left_join_all(left, [(right, right_key or key)], key)
