"""Near-duplicate sets by MinHash and banding (locality-sensitive hashing).

Each set gets ``bands * rows`` MinHash values; sets whose values agree on
all rows of some band become candidate pairs, and every candidate's exact
Jaccard similarity is computed from the sets themselves. A pair with
similarity J becomes a candidate with probability 1 - (1 - J**rows)**bands,
which for the defaults (25 bands of 4 rows) exceeds 1 - 1e-11 at J = 0.9
and is 0.98 at J = 0.5, so pairs above the threshold are found while
dissimilar pairs rarely reach the exact check.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _signature_udf(n: int, seed: int):
    """A pandas UDF mapping an array of 64-bit element hashes to ``n`` MinHash values.

    Hash function i is splitmix64(h XOR seed_i); everything the UDF needs is
    defined inside it, so Python workers need not import this package.
    """
    seeds = np.random.default_rng(seed).integers(0, 2**63 - 1, size=n, dtype=np.int64).view(np.uint64)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(hashes: pd.Series) -> pd.Series:
        import numpy as np

        def mix(z):
            z = z + np.uint64(0x9E3779B97F4A7C15)
            z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            return z ^ (z >> np.uint64(31))

        out = []
        with np.errstate(over="ignore"):
            for hs in hashes:
                h = np.asarray(hs, dtype=np.int64).view(np.uint64)
                mins = mix(h[:, None] ^ seeds[None, :]).min(axis=0)
                out.append(mins.view(np.int64).tolist())
        return pd.Series(out)

    return signature


def similar_pairs(
    sets: DataFrame,
    key: str,
    elements: str,
    threshold: float,
    bands: int = 25,
    rows: int = 4,
    seed: int = 7,
) -> DataFrame:
    """(key_a, key_b, jaccard): pairs with exact Jaccard >= ``threshold``, key_a < key_b.

    ``sets`` holds one row per key with an array of distinct elements.
    Keys with an empty set never pair.
    """
    sig = _signature_udf(bands * rows, seed)
    signed = sets.filter(F.size(elements) > 0).select(
        key, sig(F.transform(elements, lambda e: F.xxhash64(e))).alias("__sig")
    )
    banded = signed.select(
        key,
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.xxhash64(F.slice("__sig", i * rows + 1, rows)))
        ).alias("__band", "__bucket"),
    )
    a = banded.select(F.col(key).alias("__a"), "__band", "__bucket")
    b = banded.select(F.col(key).alias("__b"), "__band", "__bucket")
    cands = a.join(b, ["__band", "__bucket"]).filter(F.col("__a") < F.col("__b")).select("__a", "__b").distinct()
    sa = sets.select(F.col(key).alias("__a"), F.col(elements).alias("__sa"))
    sb = sets.select(F.col(key).alias("__b"), F.col(elements).alias("__sb"))
    inter = F.size(F.array_intersect("__sa", "__sb"))
    scored = cands.join(sa, "__a").join(sb, "__b").select(
        F.col("__a").alias(f"{key}_a"),
        F.col("__b").alias(f"{key}_b"),
        (inter / (F.size("__sa") + F.size("__sb") - inter)).alias("jaccard"),
    )
    return scored.filter(F.col("jaccard") >= threshold)
