"""A Bloom filter built from Spark functions, used to prune non-matching texts before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Each key sets a few bits of one 64-bit word. Four keys per word give about 0.5% false positives.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 22


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys`` and rows whose key is definitely not.

    The filter is broadcast and capped at `_MAX_WORDS` rows. Exceeding its capacity only increases
    the false positive rate.
    """
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = pmod(xxhash64("key"), lit(num_words))
    positions = (
        shiftright(F.hash("key"), 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, pos) for pos in positions)
    )
    bloom = keys.groupBy(word_index.alias("bloom_word")).agg(
        bit_or(mask).alias("bloom_bits")
    )
    may_match = (col("bloom_word") == word_index) & (
        col("bloom_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        df.join(broadcast(bloom), may_match, how) for how in ("left_semi", "left_anti")
    )
