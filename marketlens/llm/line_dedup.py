"""Exact and near-duplicate line removal across a corpus.

Based on Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011). With an edit
distance threshold of k, a line is split into k + 1 segments, so any near duplicate contains one of
them unchanged, close to its original position. Segments are indexed by line length and segment
number. Each distinct line probes the lengths and positions that can match, and only the resulting
candidates are compared.

Long lines have a higher threshold and would need too many probes, so those that share a segment
are first grouped by hash. Only these candidates are re-read and shuffled to their groups, where
their segments are indexed in memory. Both searches are exact.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    lit,
    log,
    ltrim,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketlens.functions.numbers import zero_if_null
from marketlens.llm.batches import to_bool_array, compute_task_count
from marketlens.llm.columns import (
    HASH128_COLUMNS,
    wrap_with_join_key,
    lines,
    unwrap_with_results,
    text_or_empty,
    hash128,
    remove_lines,
)
from marketlens.llm.edit_distance import code_points, within_distance
from marketlens.llm.segment_groups import (
    MEMBER_COLUMNS,
    SegmentationConfig,
    build_segment_groups,
)
from marketlens.llm.segment_search import SegmentSearch, character_counts
from marketlens.llm.tiles import map_tiles
from marketlens.operators.joins import LookupTable, skew_join
from marketlens.sources.workspace import (
    freeing_shuffles,
    materialize,
    materialize_step,
    temporary_copy,
)

# Ratio of a band's maximum to minimum length. Narrower bands assign more lines to two bands.
_LENGTH_BAND_RATIO = 1.125
# Long lines are grouped in up to _RANGES length ranges, so that only one range's hashes are on disk
# at a time. Range boundaries fall on powers of _STEP_RATIO.
_RANGES, _STEP_RATIO = 3, 1.02
_CHARS_PER_TASK, _BITMAP_WORDS = 8 << 20, 1 << 20
_HASHED_CHARS_PER_TASK = 32 << 20
_SHORT_LINES_PER_TASK = 1 << 15


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds and memory limits for line matching.

    Lines match if they are equal, or both have at least ``min_chars`` characters and are within the
    edit distance threshold: the greater of ``max_distance`` and ``max_edit_percent`` of the longer
    line. Below ``min_chars``, a few edits produce different words rather than a near duplicate.

    ``block_size`` limits the number of short lines that one comparison holds in memory, and
    ``block_chars`` limits the total characters of long lines. Neither affects the result.
    """

    max_distance: int = 2
    min_chars: int = 20
    block_size: int = 512
    max_edit_percent: int = 5
    block_chars: int = 64 << 20

    def __post_init__(self) -> None:
        if not 0 <= 2 * self.max_distance < self.min_chars:
            raise ValueError(
                f"Lines must be over twice as long as the distance allowed: {self}"
            )
        if not 0 <= self.max_edit_percent < 50:
            raise ValueError(
                f"The edits allowed must be less than half of a line: {self}"
            )

    @property
    def long_chars(self) -> float:
        """The minimum length at which a line is allowed more than ``max_distance`` edits."""
        percent = self.max_edit_percent
        return (
            math.ceil(100 * (self.max_distance + 1) / percent) if percent else math.inf
        )

    def limit(self, longer_length: np.ndarray) -> np.ndarray:
        """Return the edit distance threshold for two lines, given the length of the longer one."""
        return np.maximum(
            self.max_distance, longer_length * self.max_edit_percent // 100
        )

    def reach(self, length: np.ndarray) -> np.ndarray:
        """Return the edit distance threshold between a line and its longest possible match."""
        percent = self.max_edit_percent
        return np.maximum(self.max_distance, length * percent // (100 - percent))

    def width(self, length: np.ndarray) -> np.ndarray:
        """Return a width at which ``reach + 1`` segments fit in any line at least this long."""
        unchanged_percent = 100 - self.max_edit_percent
        scaled_edits = np.maximum(
            self.max_distance * unchanged_percent, length * self.max_edit_percent
        )
        return np.maximum(
            1, length * unchanged_percent // (scaled_edits + unchanged_percent)
        )

    @property
    def segmenting(self) -> SegmentationConfig:
        """The segmentation config for long lines."""
        return SegmentationConfig(self.limit, self.reach, self.width)


def _segment_keys(line: Column, length: Column, limit: int) -> Column:
    """Return the index keys that a line probes. The first ``limit + 1`` are its own segment keys.

    Every match has an unchanged segment i with at most i edits before it and ``limit - i`` after
    it. This bounds the segment's shift relative to both ends of the line.
    """

    def probe_key(length_diff: int, segment: int, shift: int) -> Column:
        indexed_length = length - length_diff
        start, stop = (
            (indexed_length * i / (limit + 1)).cast("int")
            for i in (segment, segment + 1)
        )
        return xxhash64(
            indexed_length, lit(segment), line.substr(start + shift + 1, stop - start)
        )

    probes = [
        (length_diff, segment, shift)
        for length_diff in range(limit + 1)
        for shift in sorted(range(-limit, limit + 1), key=abs)
        for segment in range(limit + 1)
        if abs(shift) <= segment and abs(shift - length_diff) <= limit - segment
    ]
    return array(*(probe_key(*probe) for probe in probes))


def _has_word(line: Column) -> Column:
    """Check for content other than ASCII whitespace. A regex would decode the entire line."""
    return ltrim(line, lit(string.whitespace)) != ""


def _extract_line_occurrences(
    documents: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return each non-blank line's location (``place``), hash, length and, if short, text."""
    exploded_lines = posexplode(lines(text_or_empty("document.text"))).alias(
        "position", "line"
    )
    non_blank = documents.select("key", exploded_lines).filter(_has_word(col("line")))
    location = struct("key", "position").alias("place")
    length = col("length")
    is_short = (length >= matching.min_chars) & (length < matching.long_chars)
    return non_blank.withColumn("length", F.length("line")).select(
        location, *hash128("line"), "length", when(is_short, col("line")).alias("line")
    )


def _get_distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Return each distinct line's id (``number``), ``first`` location and, if short, text."""
    distinct = occurrences.groupBy(*HASH128_COLUMNS).agg(
        F.min("place").alias("first"),
        (count("*") > 1).alias("is_repeated"),
        F.min("length").cast("long").alias("length"),
        F.sum("length").alias("all_chars"),
        first("line").alias("line"),
    )
    return materialize(
        distinct.withColumn("number", monotonically_increasing_id()), "lines"
    )


def _get_short_lines(distinct: DataFrame, limit: int) -> DataFrame:
    """Return the distinct short lines with the ``buckets`` that they probe."""
    line = col("line")
    probe_keys = _segment_keys(line, col("length"), limit).alias("buckets")
    short_lines = distinct.filter(line.isNotNull()).select(
        "number", "first", line, probe_keys
    )
    return materialize(short_lines, "short-lines")


def _build_bucket_entries(short_lines: DataFrame, limit: int) -> DataFrame:
    """Return bucket entries for both sides of each probe that hits another line's segment."""
    probes = short_lines.select(
        "number", posexplode("buckets").alias("probe", "bucket")
    )
    probes = probes.select(
        "bucket", "number", (col("probe") <= limit).alias("is_resident")
    )
    singleton_id = when(count("*") == 1, F.min("number")).alias("sole_resident")
    index = probes.filter("is_resident").groupBy("bucket").agg(singleton_id)
    hits = skew_join(probes, index, ["bucket"])
    hits = hits.filter(~col("sole_resident").eqNullSafe(col("number")))
    # Lines indexed in the same bucket hit each other, but a bucket's only indexed line must be
    # added back when another line probes it.
    indexed_entry = struct(
        col("sole_resident").alias("number"), lit(True).alias("is_resident")
    )
    entries = hits.select(
        "bucket", inline(array(struct("number", "is_resident"), indexed_entry))
    )
    grouped = entries.dropna().groupBy("bucket", "number")
    return materialize(
        grouped.agg(F.max("is_resident").alias("is_resident")), "line-candidates"
    )


def _fetch_line_texts(documents: DataFrame, requested: DataFrame) -> DataFrame:
    """Re-read the requested lines from each row of the document in which they first occur.

    A broadcast bitmap filters out most other documents before splitting, and a second bitmap
    filters out most other lines before the shuffle.
    """

    def bit_mask(hash_col: str) -> Column:
        return expr(f"shiftleft(1L, int({hash_col} & 63))")

    requested = materialize(
        requested.withColumn("place_hash", xxhash64("first")), "wanted-lines"
    )
    word_index = pmod(
        shiftright("key_hash", 6), lit(min(requested.count() // 2 + 1, _BITMAP_WORDS))
    )
    by_word = requested.withColumn("key_hash", xxhash64("first.key")).groupBy(
        word_index.alias("word")
    )
    key_mask = bit_mask("key_hash")
    location_mask = bit_mask("place_hash")
    bitmaps = by_word.agg(
        bit_or(key_mask).alias("keys"), bit_or(location_mask).alias("places")
    )

    candidate_docs = documents.withColumn("key_hash", xxhash64("key")).withColumn(
        "word", word_index
    )
    candidate_docs = candidate_docs.join(broadcast(bitmaps), "word").filter(
        key_mask.bitwiseAND(col("keys")) != 0
    )
    exploded_lines = posexplode(lines(col("document.text"))).alias("position", "line")
    location = struct("key", "position")
    doc_lines = candidate_docs.select("key", "places", exploded_lines).select(
        location.alias("first"),
        xxhash64(location).alias("place_hash"),
        "line",
        "places",
    )
    candidate_lines = doc_lines.filter(
        location_mask.bitwiseAND(col("places")) != 0
    ).drop("places")
    return materialize(
        candidate_lines.join(requested, ["place_hash", "first"]), "line-texts"
    )


def _find_duplicates_in_tile(tile: pa.RecordBatch, limit: int) -> pa.RecordBatch | None:
    """Verify the candidates in a tile sorted in corpus order, stopping at each line's first match."""
    texts = [code_points(line) for line in tile["line"].to_pylist()]
    char_counts = np.array([character_counts(text) for text in texts], np.int32)
    is_indexed = to_bool_array(tile["is_indexed"])
    is_probing = to_bool_array(tile["is_probing"])
    duplicate_rows = []
    for i in range(1, len(texts)):
        # The longer line of a pair is the probe side, and either line can come later in the corpus.
        is_candidate = is_probing[i] & is_indexed[:i] | is_indexed[i] & is_probing[:i]
        # One edit changes the character counts by at most two.
        is_close = np.abs(char_counts[:i] - char_counts[i]).sum(axis=1) <= 2 * limit
        earlier_texts = (texts[j] for j in np.flatnonzero(is_candidate & is_close))
        if any(within_distance(texts[i], other, limit) for other in earlier_texts):
            duplicate_rows.append(i)
    return tile.select(["number"]).take(duplicate_rows) if duplicate_rows else None


def _find_short_near_duplicates(
    short_lines: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return the ids of distinct short lines that are near duplicates of an earlier short line."""
    entries = _build_bucket_entries(short_lines, matching.max_distance)
    candidates = materialize(
        entries.join(short_lines.drop("buckets"), "number"), "line-candidates"
    )
    verify = partial(_find_duplicates_in_tile, limit=matching.max_distance)
    num_tasks = compute_task_count(
        short_lines.sparkSession, candidates.count(), _SHORT_LINES_PER_TASK
    )
    duplicates = map_tiles(
        candidates, "first", matching.block_size, verify, "number long", None, num_tasks
    )
    return materialize(duplicates, "short-line-copies")


def _search_band(
    tile: pa.RecordBatch, matching: LineMatchConfig
) -> pa.RecordBatch | None:
    """Return the ids of lines that match an earlier line in a tile sorted in corpus order."""
    texts = tile["line"]
    # Duplicate documents yield the same line at the same location, which must not match itself.
    is_first = np.append(True, to_bool_array(pc.not_equal(texts[1:], texts[:-1])))
    indexed_rows = np.flatnonzero(is_first & to_bool_array(tile["is_indexed"]))
    if not len(indexed_rows):
        return None
    search = SegmentSearch(texts, indexed_rows, matching.limit, matching.reach)
    duplicate_rows = list(
        search.with_an_earlier_match(
            np.flatnonzero(is_first & to_bool_array(tile["is_probing"]))
        )
    )
    return tile.select(["number"]).take(duplicate_rows) if duplicate_rows else None


def _split_length_ranges(
    distinct: DataFrame, matching: LineMatchConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield (min length, max length, total characters) for ranges with similar hash counts."""
    long_lines = distinct.filter(
        col("length") >= max(matching.long_chars, matching.min_chars)
    )
    by_length_bin = long_lines.groupBy(floor(log(_STEP_RATIO, "length")))
    bins = sorted(
        by_length_bin.agg(
            F.min("length"), F.max("length"), F.sum("all_chars")
        ).collect()
    )
    if not bins:
        return
    _, min_lengths, max_lengths, char_counts = np.array(bins).T
    num_ranges = min(_RANGES, math.ceil(char_counts.sum() / matching.block_chars))
    hash_counts = char_counts * list(map(matching.segmenting.density, max_lengths))
    range_ids = (
        (np.cumsum(hash_counts) - hash_counts / 2) * num_ranges // hash_counts.sum()
    )
    for range_id in np.unique(range_ids):
        indices = np.flatnonzero(range_ids == range_id)
        yield int(min_lengths[indices[0]]), int(max_lengths[indices[-1]]), int(
            char_counts[indices].sum()
        )


def _merge_groups(members: DataFrame) -> DataFrame:
    """Merge each group into the lowest-id group of its representative line.

    The groups in a near-duplicate cluster mostly overlap, so merging them avoids shuffling the same
    lines repeatedly.
    """
    min_groups = members.groupBy("line_hash").agg(
        F.min("group"), min_by("group_length", "group")
    )
    group_mapping = min_groups.toDF("group", "target", "group_length")
    remapped = skew_join(members.drop("group_length"), group_mapping, ["group"])
    return remapped.select(
        col("target").alias("group"), "group_length", "line_hash"
    ).distinct()


def _build_group_entries(
    documents: DataFrame, distinct: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Group distinct lines so that every long line shares a group with each line it matches."""
    spark = documents.sparkSession
    segmentation = matching.segmenting
    doc_lines = documents.select(explode(lines(col("document.text"))).alias("line"))
    hashed_lines = doc_lines.select("line", hash128("line")[0].alias("line_hash"))
    empty_members = spark.range(0).select(*map(col("id").alias, MEMBER_COLUMNS))
    member_dfs = [empty_members]
    for min_length, max_length, total_chars in _split_length_ranges(distinct, matching):
        min_match_length = max(
            min_length - int(matching.limit(min_length)), matching.min_chars
        )
        # Prefilter on byte length: Spark gets it in O(1), but counts characters much more slowly
        # than Arrow.
        candidates = hashed_lines.filter(
            octet_length("line").between(min_match_length, 4 * max_length)
        )
        candidates = candidates.coalesce(
            compute_task_count(spark, total_chars, _HASHED_CHARS_PER_TASK)
        )
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_chars / _CHARS_PER_TASK),
        )
        groups = build_segment_groups(
            candidates,
            segmentation,
            num_partitions,
            range(min_match_length, max_length + 1),
        )
        member_dfs.append(materialize(groups, "line-groups"))
    line_ids = distinct.select(
        col(HASH128_COLUMNS[0]).alias("line_hash"), "number", "length"
    )
    entries = _merge_groups(reduce(DataFrame.union, member_dfs)).join(
        line_ids, "line_hash"
    )
    return materialize(entries.drop("line_hash"), "line-candidates")


def _assign_pools(entries: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Assign each grouped line to its search ``pools``.

    Most groups are tiny, so many groups in the same length band are searched together. If a group
    has no fixed length, a line is assigned to every band that could hold the longer line of a pair.
    """

    def length_band(length: Column) -> Column:
        return floor(
            log(_LENGTH_BAND_RATIO, greatest(length, lit(matching.long_chars)))
        )

    length = col("length")
    group_length = col("group_length")
    pools_per_band = (
        entries.select(F.sum(length)).first()[0] or 0
    ) // matching.block_chars + 1
    max_match_length = floor(length * 100 / (100 - matching.max_edit_percent))
    line_bands = sequence(length_band(length), length_band(max_match_length))
    bands = when(group_length > 0, array(length_band(group_length))).otherwise(
        line_bands
    )
    pool_id = xxhash64("band", pmod(xxhash64("group"), lit(pools_per_band)))
    by_line = entries.withColumn("band", explode(bands)).groupBy("number")
    return by_line.agg(collect_set(pool_id).alias("pools"))


def _find_long_near_duplicates(
    texts: DataFrame, distinct: DataFrame, matching: LineMatchConfig
) -> list[DataFrame]:
    """Return the ids of distinct near duplicates of an earlier line, where either line is long.

    A line can be in many pools. If the pools together hold more text than the corpus, they are
    processed in multiple passes.
    """
    pooled = texts.select(
        "number", "first", "line", "length", explode("pools").alias("bucket")
    )
    pooled = pooled.withColumn("is_resident", lit(True))
    length = col("length")
    search = partial(_search_band, matching=matching)
    chars_per_pass = max(
        distinct.select(F.sum("all_chars")).first()[0] or 0, matching.block_chars
    )
    total_chars = pooled.select(F.sum(length)).first()[0] or 0
    block_chars = matching.block_chars
    num_passes = math.ceil(total_chars / chars_per_pass)
    duplicate_dfs = []
    for pass_index in range(num_passes):
        entries = pooled.filter(pmod("bucket", lit(num_passes)) == pass_index)
        num_tasks = compute_task_count(
            texts.sparkSession, total_chars // num_passes, _CHARS_PER_TASK
        )
        duplicates = map_tiles(
            entries, "first", block_chars, search, "number long", length, num_tasks
        )
        duplicate_dfs.append(materialize(duplicates, "long-line-copies"))
    return duplicate_dfs


def _find_near_duplicates(
    documents: DataFrame, distinct: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return the first location (``place``) of each near duplicate of an earlier line."""
    line_pools = _assign_pools(
        _build_group_entries(documents, distinct, matching), matching
    )
    candidates = distinct.select("number", "first", "length").join(line_pools, "number")
    texts = _fetch_line_texts(documents, candidates)
    short_lines = _get_short_lines(distinct, matching.max_distance)
    duplicate_dfs = [
        _find_short_near_duplicates(short_lines, matching),
        *_find_long_near_duplicates(texts, distinct, matching),
    ]
    location = col("first").alias("place")
    locations = texts.select("number", location).union(
        short_lines.select("number", location)
    )
    return locations.join(
        reduce(DataFrame.union, duplicate_dfs), "number", "left_semi"
    ).drop("number")


def _find_lines_to_remove(documents: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return ``positions`` to remove and the exact duplicate count (``repeats``) per affected key."""
    spark = documents.sparkSession
    with temporary_copy(
        spark, _extract_line_occurrences(documents, matching), "line-places"
    ) as occurrences:
        distinct = _get_distinct_lines(occurrences)
        repeated = distinct.filter("is_repeated").select(*HASH128_COLUMNS, "first")
        locations = LookupTable(repeated).join_to(
            occurrences.select("place", *HASH128_COLUMNS), HASH128_COLUMNS
        )
        later_occurrences = locations.filter(col("place") != col("first"))
        exact_duplicates = materialize(
            later_occurrences.select("place"), "line-repeats"
        )
    near_duplicates = materialize_step(
        partial(_find_near_duplicates, documents, distinct, matching), "near-lines"
    )

    is_exact_duplicate = col("is_repeat")
    removals = exact_duplicates.select("place", lit(True).alias("is_repeat"))
    removals = removals.union(near_duplicates.select("place", lit(False)))
    return removals.groupBy(col("place.key").alias("key")).agg(
        sort_array(collect_set("place.position")).alias("positions"),
        size(collect_set(when(is_exact_duplicate, col("place.position")))).alias(
            "repeats"
        ),
    )


def deduplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove lines of ``text`` that match any earlier line of the input, keeping every row.

    Lines are ordered by ``doc_id``, then by position in the document. Edit distance is measured in
    code points. Blank lines are always kept. Adds the columns ``n_lines`` (non-blank lines in the
    original text), ``n_exact_lines`` (exact duplicates removed) and ``n_near_lines`` (near
    duplicates removed).

    Null text stays null, and text with all lines removed becomes empty. Null ids sort first. Rows
    with the same id and text are treated as one document and get the same result; different texts
    with the same id are ordered by hash. Empty input returns no rows. Other columns pass through
    unless their names collide with an output column.
    """
    documents = wrap_with_join_key(docs)
    with freeing_shuffles(docs.sparkSession):
        removals = materialize_step(
            partial(_find_lines_to_remove, documents, matching), "line-removals"
        )
    with_removals = LookupTable(removals).join_to(documents, ["key"], "left")
    text = col("document.text")
    line_array = col("lines")
    return unwrap_with_results(
        with_removals.withColumn("lines", lines(text_or_empty("document.text"))),
        {
            "text": remove_lines(text, col("positions"), line_array),
            "n_lines": size(F.filter(line_array, _has_word)).cast("long"),
            "n_exact_lines": zero_if_null("repeats").cast("long"),
            "n_near_lines": zero_if_null(array_size("positions") - col("repeats")).cast(
                "long"
            ),
        },
    )
