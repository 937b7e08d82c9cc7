"""One-pass summaries: distinct counts, quantiles and frequent items.

Distinct counts use HyperLogLog sketches (Apache DataSketches, held as one
binary value per task) and quantiles Spark's approximate percentile, both
merged from per-task partial states. So are the sketches that count frequent
items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, metric: str, lg_k: int = 16) -> DataFrame:
    """(metric, estimate): estimated distinct non-null values of ``column``.

    With 2**lg_k buckets the relative standard error is about
    1.04 / sqrt(2**lg_k): 0.4% for the default.
    """
    sketch = F.hll_sketch_agg(F.col(column).cast("string"), lg_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimate")).select(
        F.lit(metric).alias("metric"), F.coalesce("estimate", F.lit(0.0)).alias("estimate")
    )


def approx_quantiles(df: DataFrame, column: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """(q, value): an input value near each quantile; no rows for no input.

    The rank error is at most n / ``accuracy``.
    """
    vals = df.filter(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, F.array(*[F.lit(q) for q in qs]), accuracy).alias("__v")
    )
    return vals.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("__v").alias("value")))
        .alias("__z")
    ).select(F.col("__z.q").alias("q"), F.col("__z.value").alias("value")).filter(F.col("value").isNotNull())


def frequent_items(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """(value, estimate): values whose count may reach ``support`` * n.

    Every value with count >= support * n is returned, none with count below
    (support - error) * n, and each estimate is within error * n above the
    true count. One pass over the rows; the state per task is bounded by
    a few counters per 1 / error.
    """
    # The sketch errs by 3.5 / (counters) of all rows at most, and no more than 1 / (support - error) values can qualify.
    tracked, most = math.ceil(3.5 / error), min(math.ceil(1 / (support - error)), math.ceil(3.5 / error))
    top = df.select(F.col(column).cast("string").alias("value")).filter("value is not null").agg(
        F.expr(f"approx_top_k(value, {most}, {tracked})").alias("top"), F.count("*").alias("n")
    )
    return top.select(F.explode("top").alias("t"), "n").filter(F.col("t.count") >= F.lit(support) * F.col("n")).select(
        F.col("t.item").alias("value"), F.col("t.count").alias("estimate")
    )
