"""Batched lookups against an external service, spread over tasks.

Distinct keys are hash-partitioned over ``partitions`` tasks (which also
caps how many requests run at once), and each task calls ``fetch`` with
batches of at most ``batch_size`` keys. ``fetch`` must be safe to repeat,
since Spark re-runs a lost task; write the result out before reusing it.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("batch_keys", T.ArrayType(T.StringType())),
        T.StructField("response", T.StringType()),
    ]
)


def batched_lookup(
    keys: DataFrame,
    key: str,
    fetch: Callable[[list[str]], dict],
    batch_size: int = 50,
    partitions: int = 8,
    retries: int = 3,
    backoff_s: float = 0.5,
    failed: Callable[[Exception], dict] | None = None,
) -> DataFrame:
    """(batch_keys, response): one saved JSON response per batch of distinct non-null keys.

    ``fetch(keys)`` returns the service's response for one batch as a dict.
    A failing call is retried ``retries`` times with growing pauses. Then
    ``failed(error)`` gives the response to save instead; without it the task
    fails, so errors never vanish silently.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    ids = keys.select(F.col(key).cast("string").alias("__key")).filter(F.col("__key").isNotNull()).distinct()

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[str] = []

        def request(chunk: list[str]) -> pd.DataFrame:
            for attempt in range(retries + 1):
                try:
                    body = fetch(chunk)
                    return pd.DataFrame({"batch_keys": [chunk], "response": [json.dumps(body)]})
                except Exception as error:
                    if attempt == retries:
                        if failed is None:
                            raise
                        return pd.DataFrame({"batch_keys": [chunk], "response": [json.dumps(failed(error))]})
                    time.sleep(backoff_s * (2**attempt))
            raise RuntimeError("unreachable")

        for batch in batches:
            pending.extend(batch["__key"].tolist())
            while len(pending) >= batch_size:
                chunk, pending = pending[:batch_size], pending[batch_size:]
                yield request(chunk)
        if pending:
            yield request(pending)

    return ids.repartition(partitions, "__key").mapInPandas(call, RESPONSE_SCHEMA)


def parse_responses(saved: DataFrame, schema: T.StructType) -> DataFrame:
    """Saved JSON response texts as rows of ``schema`` (e.g. the statistics response schema)."""
    return saved.select(F.from_json("response", schema).alias("r")).select("r.*")
