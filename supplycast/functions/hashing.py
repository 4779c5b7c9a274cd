"""Deterministic pseudo-random values and hash buckets for categories.

``rand`` depends on how rows are partitioned. Hashing a row's key instead gives the same value
across runs, clusters and retries.
"""

from __future__ import annotations

HASH_BUCKETS = 10_000


def random_key(seed: int, salt: str, *keys: str) -> str:
    """Hash a row's keys to a uniformly distributed long. Different salts give independent values."""
    return f"xxhash64({int(seed)}L, '{salt}', {', '.join(keys)})"


def random_below(upper_bound: str | int, seed: int, salt: str, *keys: str) -> str:
    """Hash a row's keys to a uniformly distributed integer in ``[0, upper_bound)``."""
    return f"pmod({random_key(seed, salt, *keys)}, {upper_bound})"


def hash_code(text: str, n_buckets: int = HASH_BUCKETS) -> str:
    """Map a string to a hash bucket that depends only on its value. Null maps to 0."""
    digest = f"CAST(conv(substr(md5({text}), 1, 8), 16, 10) AS BIGINT)"
    return f"coalesce(CAST(pmod({digest}, {n_buckets}) AS INT), 0)"
