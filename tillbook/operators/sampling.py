"""Sample by key, keeping all rows of each selected group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, pmod, xxhash64

_HASH_BUCKETS = 2**40


def sample_groups(df: DataFrame, key: str, rate: float, seed: int = 0) -> DataFrame:
    """Return all rows for a pseudorandom sample of the non-null keys.

    Selection depends only on a hash of the key and seed, so it needs no shuffle and is unaffected by reruns,
    row order or added rows.
    """
    if not 0 <= rate <= 1:
        raise ValueError("The sampling rate must lie between 0 and 1.")
    hash_bucket = pmod(xxhash64(lit(seed).cast("bigint"), key), lit(_HASH_BUCKETS))
    return df.filter(isnotnull(key) & (hash_bucket < round(rate * _HASH_BUCKETS)))
