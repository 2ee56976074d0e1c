"""Bitmap prefiltering to shrink a wide table before it is shuffled for a selective join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildbook.functions.expressions import named_columns

BITMAP_WORDS = 1 << 21
# For jobs that hold several bitmaps at a time.
SMALL_BITMAP_WORDS = 1 << 19


def prefilter_by_bitmap(
    df: DataFrame, keys_df: DataFrame, join_key: str, n_words: int = BITMAP_WORDS
) -> DataFrame:
    """Keep rows whose ``join_key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The keys are hashed into a bitmap of at most ``n_words`` 64-bit words, which bounds the broadcast
    size regardless of the key count. The false positive rate grows as the bitmap fills: by default
    about 7% with ten million keys, and 50% with a hundred million. The join key must have the same
    type in both DataFrames.
    """
    word_index = f"pmod(shiftright(xxhash64({join_key}), 6), {int(n_words)})"
    bit_index = f"int(xxhash64({join_key}) & 63)"
    bitmap = keys_df.groupBy(*named_columns(_word=word_index)).agg(
        *named_columns(_bits=f"bit_or(shiftleft(1L, {bit_index}))")
    )
    is_set = F.expr(f"_word = {word_index} AND getbit(_bits, {bit_index}) = 1")
    return df.join(F.broadcast(bitmap), is_set, "left_semi")
