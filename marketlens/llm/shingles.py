"""Hashed word shingle sets and a rare-first shingle ordering for prefix filtering."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2
from xxhash import xxh3_64_intdigest

from marketlens.llm.batches import (
    Batches,
    get_dictionary_values,
    map_batches,
    sizes_to_offsets,
    find_run_starts,
    split_batches,
)
from marketlens.sources.workspace import temporary_copy

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NUM_SLOTS = 1 << 24
_MAX_COMMON_SHINGLES = _NUM_SLOTS // 32
_COUNT_BATCH_BYTES = 4 << 20


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each non-null text's ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle, and a
    text with no words produces none.
    """
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokenized.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    text_ids = pc.list_parent_indices(tokenized).to_numpy()[is_word]
    encoded = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, get_dictionary_values(encoded)), np.uint64
    )

    # Zero-pad each text so that a short text still forms one complete shingle.
    padding = width - 1
    word_counts = np.bincount(text_ids, minlength=len(texts))
    starts = sizes_to_offsets(word_counts + padding)
    padded = np.zeros(starts[-1] + padding, np.uint64)
    padded[np.arange(len(text_ids)) + padding * text_ids] = word_hashes[
        encoded.indices.to_numpy()[is_word]
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes ^= padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29

    stops = starts[:-1] + np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    sorted_shingles = (
        np.sort(hashes[start:stop].view(np.int64)) for start, stop in zip(starts, stops)
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap, sized at one to two bits per shingle, in which each shingle flips a bit.

    Based on Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins" (2017).
    """
    num_bits = max(64, 1 << len(shingles).bit_length())
    return np.packbits(
        np.bincount(shingles & (num_bits - 1), minlength=num_bits) & 1
    ).tobytes()


def fewest_differences(one: bytes, other: bytes) -> int:
    """Return a lower bound on the size of two sets' symmetric difference, given their bitmaps."""
    size = min(len(one), len(other))
    combined = one + other
    folded = 0
    for start in range(0, len(combined), size):
        folded ^= int.from_bytes(combined[start : start + size])
    return folded.bit_count()


class RareFirstOrder:
    """A total order of shingles, by approximate frequency and then by hash.

    Prefix filtering is exact under any total order. This one reduces work by keeping boilerplate
    out of prefixes. Its memory footprint is fixed regardless of corpus size.
    """

    def __init__(
        self, spark: SparkSession, common_shingles: np.ndarray, levels: np.ndarray
    ) -> None:
        table = np.zeros(_NUM_SLOTS, np.uint8)
        np.maximum.at(
            table, common_shingles & (_NUM_SLOTS - 1), levels.astype(np.uint8)
        )
        # Only the array is broadcast: an instance would need this package on the executors.
        self._levels = spark.sparkContext.broadcast(table)

    def first(self, shingles: np.ndarray, count: int) -> np.ndarray:
        """Return the first ``count`` shingles in this order. The input must be sorted by hash."""
        levels = self._levels.value[shingles & (_NUM_SLOTS - 1)]
        return shingles[np.argsort(levels, kind="stable")[:count]]


def build_rare_first_order(texts_df: DataFrame, width: int) -> RareFirstOrder:
    """Scan the full ``text`` column and rank shingles by how often they repeat within batches.

    Nearly all shingles are rare and seldom repeat within a batch, so they are not shuffled.
    """

    def count_repeated_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _COUNT_BATCH_BYTES):
            shingles = np.sort(
                np.concatenate(compute_shingle_sets(batch["text"], width))
            )
            starts = find_run_starts(shingles)
            counts = np.diff(starts, append=len(shingles))
            is_repeated = counts > 1
            yield pa.record_batch(
                {"shingle": shingles[starts[is_repeated]], "n": counts[is_repeated]}
            )

    counts_df = map_batches(
        texts_df.select("text"), count_repeated_shingles, "shingle long, n long"
    )
    levels_df = counts_df.groupBy("shingle").agg(floor(log2(F.sum("n"))).alias("level"))
    with temporary_copy(
        texts_df.sparkSession, levels_df, "common-shingles"
    ) as materialized_df:
        columns = _get_most_common_shingles(materialized_df).toArrow().columns
    return RareFirstOrder(
        texts_df.sparkSession, *(column.to_numpy() for column in columns)
    )


def _get_most_common_shingles(levels_df: DataFrame) -> DataFrame:
    """Return up to roughly ``_MAX_COMMON_SHINGLES`` shingles from the highest frequency levels."""
    remaining = _MAX_COMMON_SHINGLES
    for level, num_shingles in sorted(
        levels_df.groupBy("level").count().collect(), reverse=True
    ):
        if num_shingles > remaining:
            # Keep the lowest hashes, since those would otherwise end up in prefixes.
            is_below_cutoff = col("shingle") < (remaining << 64) // num_shingles - (
                1 << 63
            )
            return levels_df.filter(
                (col("level") > level) | ((col("level") == level) & is_below_cutoff)
            )
        remaining -= num_shingles
    return levels_df
