"""Deterministic hash bucketing that matches standard implementations outside Spark."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark seeds xxHash64 with 42, then uses each argument's hash as the seed for the next. This value
# hashes to 0, so the next argument is hashed with the standard seed 0.
_ZERO_HASH_INPUT = -365884300664092260

_INT_RANGE = 2**31


def md5_group(unit_id: Column | str, salt: Column, groups: int) -> Column:
    """Return the MD5 of `<unit_id>-<salt>` as an unsigned 128-bit integer, modulo `groups`.

    The digest is reduced in 32-bit words. Words whose place value is a multiple of `groups` are
    skipped, so a power of two up to 2**32 needs only the last word.
    """
    if not 0 < groups < 2**63:
        raise ValueError(
            f"the number of groups must be a positive 64-bit integer, not {groups}"
        )
    fits_int = groups <= _INT_RANGE
    digest = F.md5(F.concat(unit_id, F.lit("-"), salt))
    place_values = {1 + 8 * word: pow(2, 96 - 32 * word, groups) for word in range(4)}
    remainders = [
        F.conv(F.substring(digest, start, 8), 16, 10).cast(
            "long" if fits_int else "decimal(10,0)"
        )
        * place_value
        % groups
        for start, place_value in place_values.items()
        if place_value
    ]
    return (reduce(add, remainders, F.lit(0)) % groups).cast(
        "int" if fits_int else "long"
    )


def xxhash_bucket(unit_id: Column | str, buckets: int) -> Column:
    """Return the unsigned xxHash64 (seed 0) of the id's little-endian bytes, modulo `buckets`."""
    if not 0 < buckets <= _INT_RANGE:
        raise ValueError(
            f"the number of buckets must be a positive integer, not {buckets}"
        )
    signed_hash = F.xxhash64(F.lit(_ZERO_HASH_INPUT), unit_id)
    unsigned_offset = F.when(signed_hash < 0, 2**64 % buckets).otherwise(0)
    return ((F.pmod(signed_hash, F.lit(buckets)) + unsigned_offset) % buckets).cast(
        "int"
    )
