"""64-bit digests and bounded sets of them."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

U64 = np.uint64
#: Bits of a bitmap for each digest in it, and at most.
BITS_EACH, MOST_BITS = 16, 1 << 27


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values, differently for each seed."""
    values = values + U64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    values = (values ^ (values >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U64(27))) * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


class Bitmap:
    """A set of digests that may also seem to hold others."""

    def __init__(self, words: np.ndarray, bits: int):
        self.words, self.last = words, U64(bits - 1)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = keys & self.last
        return (self.words[(at >> U64(6)).astype(np.int64)] >> (at & U64(63))) & U64(1) == 1


def bitmap(spark: SparkSession, keys: DataFrame) -> Bitmap:
    """The ``key`` column of ``keys`` as a bitmap. At most ``MOST_BITS`` bits pass the driver."""
    bits = 1 << min(max(int(keys.count()) * BITS_EACH, 1 << 16).bit_length(), MOST_BITS.bit_length() - 1)
    at = F.col("key").bitwiseAND(F.lit(bits - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))
    filled = keys.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(bits // 64, U64)
    words[filled["word"].to_numpy()] = filled["bits"].to_numpy().view(U64)
    return Bitmap(words, bits)
