"""Distinct users counted through a Bloom filter per key, as a membership-filter counter does.

The counter walks a key's records in arrival order; a user is counted when the filter does not yet
appear to contain it, and is then added.  A false positive skips the count, so the result can only
undercount.  Walking in order looks sequential, but it is not: the filter after any prefix is the
OR of the bits of the users seen so far, so a user is counted exactly when it is the *first* to set
at least one of its bits.  That turns the walk into an aggregate: per ``(key, bit)``, the record that
set the bit first.  Such a record is always its user's first, so the records that own a bit are as
many as the users counted.

This is a hash aggregate with map-side combining; a hot key is spread over its bits, and the state
per key is bounded by the filter size, never by the number of users.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Filter sizing of the counter: 100,000 expected users per key at a 3% false-positive rate.
EXPECTED_USERS = 100_000
FALSE_POSITIVE_RATE = 0.03


def filter_shape(expected: int = EXPECTED_USERS, fpp: float = FALSE_POSITIVE_RATE) -> tuple[int, int]:
    """``(bits, hashes)`` of an optimally sized Bloom filter, bits rounded up to whole 64-bit words."""
    bits = int(-expected * math.log(fpp) / (math.log(2) ** 2))
    bits = ((bits + 63) // 64) * 64
    hashes = max(1, round(bits / expected * math.log(2)))
    return bits, hashes


def user_hashes(user: Column, bits: int) -> tuple[Column, Column]:
    """Two hashes of a user; its bits are ``(first + i * second) mod bits`` for each ``i`` below the number of hashes.

    Both are reduced modulo the filter size first, so the arithmetic never overflows 64 bits.
    """
    return F.pmod(F.xxhash64(user), F.lit(bits)), F.pmod(F.xxhash64(user, F.lit("bloom-second-hash")), F.lit(bits))


def bloom_distinct_users(events: DataFrame, keys: tuple[str, ...] = ("aid", "type"),
                         user: str = "uid", order: tuple[str, ...] = ("arrival_ts",
                         "kafka_partition", "kafka_offset"),
                         expected: int = EXPECTED_USERS,
                         fpp: float = FALSE_POSITIVE_RATE) -> DataFrame:
    """Users counted per key by a Bloom filter of ``expected`` capacity: ``keys..., users``.

    Bit positions use double hashing over two 64-bit hashes of the user (``h1 + i * h2``).
    """
    bits, hashes = filter_shape(expected, fpp)
    h1, h2 = user_hashes(F.col(user), bits)
    positions = F.transform(
        F.sequence(F.lit(0), F.lit(hashes - 1)),
        lambda i: F.pmod(h1 + i.cast("bigint") * h2, F.lit(bits)))
    bit_rows = events.select(*keys, F.struct(*order).alias("_record"),
                             F.explode(F.array_distinct(positions)).alias("_bit"))
    owners = bit_rows.groupBy(*keys, "_bit").agg(F.min("_record").alias("_owner"))
    counted = owners.select(*keys, "_owner").distinct()
    users = counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("users"))
    # Keys whose every user was a false positive cannot exist (the first user always owns its
    # bits), so every key of the input appears here.
    return users
