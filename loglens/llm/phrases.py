"""Document fingerprints from Lempel-Ziv phrases.

A text is cut into phrases, each the shortest piece not seen before in that text, as a
compressor would.  Texts that compress well together share many phrases, so the overlap of
their phrase sets tells how alike they are.  The set is hashed and reduced to the minimum
hash of each of ``BINS`` bins, of which one byte is kept; two fingerprints are compared
bin by bin without the texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BINS = 128
CHANCE = 1 / 255          # that two different minima keep the same byte
BASE = 0x9E3779B97F4A7C15 | 1


def phrases_of(text: str) -> dict[str, None]:
    """The different phrases of a text in order; a last piece that is no new phrase is left out."""
    phrases: dict[str, None] = {}
    begun = ""
    for letter in text:
        begun += letter
        if begun not in phrases:
            phrases[begun] = None
            begun = ""
    return phrases


def sketch(phrases: dict[str, None]) -> np.ndarray:
    """One byte per bin of the hashed phrases; 0 for an empty bin."""
    kept = np.zeros(BINS, dtype=np.uint8)
    if not phrases:
        return kept
    sizes = np.fromiter(map(len, phrases), dtype=np.int64, count=len(phrases))
    starts = sizes.cumsum() - sizes
    letters = np.frombuffer("".join(phrases).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    powers = np.full(int(sizes.max()), BASE, dtype=np.uint64).cumprod(dtype=np.uint64)
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    hashed = np.add.reduceat((letters + np.uint64(1)) * powers[place], starts)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashed = (hashed ^ (hashed >> np.uint64(shift))) * np.uint64(factor)
    hashed ^= hashed >> np.uint64(31)
    least = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(least, (hashed % np.uint64(BINS)).astype(np.int64), hashed)
    full = least != np.iinfo(np.uint64).max
    kept[full] = 1 + (least[full] // np.uint64(BINS)) % np.uint64(255)
    return kept


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as ``2 * BINS`` hex digits.

    Equal texts have equal fingerprints.  A null text counts as empty; the fingerprint of an
    empty text is all zeros.  Texts of any length are read to their end.
    """
    return _fingerprint(F.coalesce(text, F.lit("")))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common phrases of two texts, from their fingerprints: 0 to 1, and 1
    for equal fingerprints.  Null if a fingerprint is null."""
    return F.when(one.isNotNull() & other.isNotNull(), _likeness(one, other))


@F.pandas_udf(StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([sketch(phrases_of(text)).tobytes().hex() for text in texts], dtype=object)


@F.pandas_udf(DoubleType())
def _likeness(ones: pd.Series, others: pd.Series) -> pd.Series:
    one, other = (np.frombuffer(bytes.fromhex("".join(prints.fillna("00" * BINS))), dtype=np.uint8).reshape(-1, BINS)
                  for prints in (ones, others))
    either = np.count_nonzero(one | other, axis=1)
    same = np.count_nonzero((one == other) & (one > 0), axis=1) / np.maximum(either, 1)
    return pd.Series(np.where(either > 0, np.maximum(0.0, (same - CHANCE) / (1 - CHANCE)), 1.0))
