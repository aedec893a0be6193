"""Bit sets packed into 64-bit words: built by an aggregate, tested in one expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64


def packed_words(positions: DataFrame) -> DataFrame:
    """Pack the set bits of ``positions`` (one long column) into (``word``, ``bits``)."""
    at = F.col(positions.columns[0])
    bit = F.expr("shiftleft(1L, cast(pos % 64 as int))")
    return (positions.select(at.cast("long").alias("pos"))
            .groupBy(F.floor(F.col("pos") / WORD_BITS).alias("word")).agg(F.bit_or(bit).alias("bits")))


def words_literal(packed: DataFrame, size: int, largest: int = 1 << 27) -> Column:
    """A constant array<long> holding the packed words of a set of ``size`` bits.

    The words reach the driver, so the set may have at most ``largest`` bits (16 MB).
    """
    if size > largest:
        raise ValueError(f"a set of {size} bits is over the limit of {largest} for a constant")
    words = [0] * -(-size // WORD_BITS)
    for row in packed.collect():
        words[row["word"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")


def bit_is_set(words: Column, position: Column) -> Column:
    """Whether the bit at ``position`` (a long within the set) is 1."""
    word = F.get(words, F.floor(position / WORD_BITS).cast("int"))
    shift = F.pmod(position, F.lit(WORD_BITS)).cast("int")
    return F.call_function("shiftrightunsigned", word, shift).bitwiseAND(F.lit(1)) == 1
