"""Stable hash buckets and deterministic random values, derived from keys rather than row order.

A task retried after executor loss therefore produces exactly the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, when, xxhash64

# Spark seeds XXH64 with 42 and feeds each argument's hash to the next as its seed. This long
# hashes to 0, so placing it first gives the standard seed-0 hash that other systems compute.
_ZERO_HASH_PREIMAGE = -365884300664092260


def hash_bucket(key: Column, num_buckets: int) -> Column:
    """Return the unsigned seed-0 XXH64 of ``key``'s little-endian bytes, modulo ``num_buckets``.

    The key's width matters: an ``int`` hashes as four bytes and a ``bigint`` as eight.
    """
    signed_hash = xxhash64(lit(_ZERO_HASH_PREIMAGE), key)
    unsigned_offset = when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return ((pmod(signed_hash, num_buckets) + unsigned_offset) % num_buckets).cast(
        "int"
    )


def derive_seed(seed: int, *keys: Column | str) -> Column:
    """Derive a 63-bit seed for each combination of ``keys``."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("long"), *keys), 1)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform random value between 0 and 1 that depends only on ``seed`` and ``keys``."""
    return derive_seed(seed, *keys) / float(2**63)
