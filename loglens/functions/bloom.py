"""Bloom filter bit positions from built-in hash expressions.

Position ``i`` of a key is the first 15 hexadecimal digits of ``md5("<i>:<key>")``
read as an unsigned integer, modulo the number of bits.  The hashes are unrolled
into plain expressions so they stay inside generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The classic fixed sizing: 100 expected keys at a 0.0001 false
# positive rate, giving 1920 bits and 13 hash functions.
FIXED_NUM_BITS = 1920
FIXED_NUM_HASHES = 13


def bloom_position(key: Column, i: int, num_bits: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{i}:"), key))
    value = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return F.pmod(value, F.lit(num_bits).cast("bigint"))


def bloom_positions(key: Column | str, num_bits: int, num_hashes: int) -> Column:
    """Array of the ``num_hashes`` bit positions of ``key``."""
    c = F.col(key) if isinstance(key, str) else key
    return F.array(*[bloom_position(c, i, num_bits) for i in range(num_hashes)])


def bloom_size_for(expected_keys: int, fpp: float) -> tuple[int, int]:
    """Standard sizing: bits ``m = -n ln p / (ln 2)^2`` and hashes ``k = m/n ln 2``."""
    n = max(1, int(expected_keys))
    m = max(64, int(math.ceil(-n * math.log(fpp) / (math.log(2) ** 2))))
    k = max(1, int(round(m / n * math.log(2))))
    return m, k


# A filter in blocks: bits of one block (8 KB), and room for blocks that get more keys than most.
BLOCK_BITS = 1 << 16
SPARE = 1.1


def blocks_for(expected_keys: int, fpp: float) -> tuple[int, int]:
    """Number of blocks and of hashes for a filter split into blocks."""
    bits, hashes = bloom_size_for(expected_keys, fpp)
    return max(1, math.ceil(bits * SPARE / BLOCK_BITS)), hashes


def block_positions(key: Column | str, num_hashes: int) -> list[Column]:
    """Positions of ``key`` inside its block, steps of one hash from the place of another."""
    start = F.pmod(F.xxhash64(key, F.lit("start")), F.lit(BLOCK_BITS))
    step = F.pmod(F.xxhash64(key, F.lit("step")), F.lit(BLOCK_BITS)).bitwiseOR(F.lit(1))
    return [F.pmod(start + step * i, F.lit(BLOCK_BITS)) for i in range(num_hashes)]
