"""Bloom filters built with DataFrame functions, used to prune most rows of a large table before a shuffle.

All bits for a key are in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007). A filter is stored as a table with one page of words per row and is probed with a single broadcast join.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from rxgap.sources.scratch import materialize, materialize_counting

# Maximum number of words to broadcast: 32 MiB, enough for about 30 million keys. Additional keys only
# raise the false positive rate, which sends more rows to the exact comparison downstream.
MAX_WORDS = 1 << 22

_BITS_PER_KEY = 4
_KEYS_PER_WORD = 2
_WORDS_PER_PAGE = 16
_WORDS_PER_FILE = 1 << 16


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of ``size`` words, stored as its non-empty ``pages``."""

    pages: DataFrame
    size: int

    @classmethod
    def of_keys(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every key in a materialized DataFrame."""
        size = min(_compute_filter_size(df.count()), max_words)
        return cls._folded(
            df.select(
                _word_index(key, size).alias("word"), _bit_mask(key).alias("bits")
            ),
            size,
        )

    @classmethod
    def of_repeated_keys(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every duplicate key, with few false positives.

        Each key is inserted into a ``seen`` filter, and into a ``repeated`` filter if it was already seen. The ``seen``
        filter scales with the table and stays distributed. Equal keys are pre-aggregated before the shuffle, so
        each word receives only a few distinct masks, even for hot keys. The ``repeated`` filter is then folded down
        to the size its keys require, which works because all sizes are powers of two.
        """
        size = _compute_filter_size(df.count())
        mask_counts = df.groupBy(
            _word_index(key, size).alias("word"), _bit_mask(key).alias("mask")
        ).count()
        initial_state = struct(
            lit(0).cast("bigint").alias("seen"), lit(0).cast("bigint").alias("repeated")
        )
        final_state = aggregate(
            collect_list(struct("mask", "count")), initial_state, _insert
        )
        repeated_df = mask_counts.groupBy("word").agg(
            final_state["repeated"].alias("bits")
        )
        repeated_df, num_words = materialize_counting(
            repeated_df.filter(col("bits") != 0)
        )
        return cls._folded(
            repeated_df,
            min(
                size, _compute_filter_size(num_words), 1 << (max_words.bit_length() - 1)
            ),
        )

    @classmethod
    def _folded(cls, words_df: DataFrame, size: int) -> "BloomFilter":
        index = col("word") % size
        indexed_df = words_df.select(
            _page(index).alias("_page"), _page_offset(index).alias("place"), "bits"
        )
        page = array(
            *(
                bit_or(when(col("place") == slot, col("bits")))
                for slot in range(_WORDS_PER_PAGE)
            )
        )
        pages_df = indexed_df.groupBy("_page").agg(page.alias("_words"))
        return cls(materialize(pages_df.coalesce(size // _WORDS_PER_FILE + 1)), size)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        index = _word_index(key, self.size)
        joined_df = df.join(broadcast(self.pages), _page(index) == col("_page"), "left")
        is_hit = coalesce(
            _contains_mask(get("_words", _page_offset(index)), _bit_mask(key)),
            lit(False),
        )
        return joined_df.filter(is_hit).drop(*self.pages.columns), joined_df.filter(
            ~is_hit
        ).drop(*self.pages.columns)


def _compute_filter_size(num_keys: int) -> int:
    return 1 << (num_keys // _KEYS_PER_WORD).bit_length()


def _page(word_index: Column) -> Column:
    return floor(word_index / _WORDS_PER_PAGE)


def _page_offset(word_index: Column) -> Column:
    return (word_index % _WORDS_PER_PAGE).cast("int")


def _word_index(key: Column, size: int) -> Column:
    return pmod(shiftrightunsigned(xxhash64(key), 6 * _BITS_PER_KEY), lit(size))


def _bit_mask(key: Column) -> Column:
    shifts = (
        shiftright(xxhash64(key), 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("bigint"), shift) for shift in shifts),
    )


def _contains_mask(bits: Column, mask: Column) -> Column:
    return mask.bitwiseAND(bitwise_not(bits)) == 0


def _insert(state: Column, entry: Column) -> Column:
    is_repeated = (entry["count"] > 1) | _contains_mask(state["seen"], entry["mask"])
    return struct(
        state["seen"].bitwiseOR(entry["mask"]).alias("seen"),
        state["repeated"]
        .bitwiseOR(when(is_repeated, entry["mask"]).otherwise(0))
        .alias("repeated"),
    )
