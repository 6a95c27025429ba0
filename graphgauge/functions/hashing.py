"""Deterministic, hash-based randomness.

Every random choice is a hash of ``<salt>:<seed>:<key>``. Unlike ``rand()``, the result does
not depend on partitioning, row order or task retries, and any engine with MD5 can reproduce it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, pmod, substring, xxhash64

DEFAULT_SEED = 42


def seeded_digest(salt: str, seed: int | Column, key: str | Column) -> Column:
    """Return a seeded MD5 hex digest; sorting by it puts the keys in uniformly random order."""
    return md5(concat_ws(":", lit(salt), lit(seed), key))


def seeded_hash(salt: str, seed: int | Column, key: str | Column) -> Column:
    """Return the first 15 hex digits of the digest as a non-negative 60-bit integer."""
    return conv(substring(seeded_digest(salt, seed, key), 1, 15), 16, 10).cast("bigint")


def local_seeded_digest(salt: str, seed: int, key: int) -> str:
    """Compute ``seeded_digest`` on the driver, to select files before any data is read."""
    return hashlib.md5(
        f"{salt}:{seed}:{key}".encode(), usedforsecurity=False
    ).hexdigest()


def seeded_random_int(
    bound: int | Column, salt: str, seed: int, *keys: str | Column
) -> Column:
    """Return a uniform integer in ``[0, bound)``; cheap, but only meant to reproduce in Spark."""
    return pmod(xxhash64(lit(f"{salt}:{seed}"), *keys), lit(bound))


def is_sampled(
    probability: float | Column, salt: str, seed: int, *keys: str | Column
) -> Column:
    """Return a Bernoulli sampling predicate that is true for each key with ``probability``."""
    resolution = 1 << 53
    return (
        seeded_random_int(resolution, salt, seed, *keys) < lit(probability) * resolution
    )
