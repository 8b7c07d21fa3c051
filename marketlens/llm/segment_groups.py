"""Group lines that share a segment, without shuffling their text.

A line's segment can occur at almost any position in a near-duplicate, and emitting a key for every
window would produce many times more data than the text. Instead, each window selects a shorter
substring, its *core*, based only on its content, and adjacent windows usually select the same one
(Groot Koerkamp and Pibiri, "The mod-minimizer", 2024). Only cores are shuffled, along with a
*context fingerprint* (one bit per surrounding character) that distinguishes their windows.
Identical windows select identical cores, so there are no false negatives.

Unrelated lines share boilerplate phrases, and the number of such pairs is quadratic in the corpus
size. However, if a matching line is treated as circular, it has an unchanged segment whose next n
segments contain at most n edits, for every n (Qin and Xiao, "Pigeonring", 2018). The edit distance
between fingerprints never exceeds that between their characters, so a hit whose fingerprint fails
this test is pruned before it is emitted as a row.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from marketlens.llm.batches import (
    Batches,
    build_binary_array,
    flatten_binary_array,
    map_batches,
    sizes_to_offsets,
    find_run_starts,
    group_batches_by_key,
    split_batches,
    compute_task_count,
)
from marketlens.llm.edit_distance import code_points
from marketlens.llm.segment_search import HASH_MULTIPLIER, window_hashes

MEMBER_COLUMNS = ["group", "group_length", "line_hash"]

# ``key`` stores the core's hash in its high bits and the core's offset within a segment of its line
# in its low bits. ``marks`` is the context fingerprint: from the lowest bit up, ``_FLANK``
# characters before the core and ``_AHEAD`` after it. ``length`` and ``place`` (the position in the
# line) saturate at ``_MAX_STORED_LENGTH``, which therefore also represents any larger value.
_ENTRY_DTYPE = np.dtype(
    [
        ("marks", "<u8"),
        ("line", "<i8"),
        ("key", "<u4"),
        ("length", "<u2"),
        ("place", "<u2"),
    ]
)
_FLANK, _AHEAD, _OFFSET_BITS = 6, 57, 3
_NO_SEGMENT = (1 << _OFFSET_BITS) - 1
_MAX_STORED_LENGTH = (1 << 16) - 1
_Fields = dict[str, np.ndarray]

_LOOKAHEAD_SEGMENTS = 3
# Hits with more candidates than this are kept unchecked, so the work stays linear in the hit count.
_MOST_PARTNERS, _PAIRS_AT_ONCE = 1 << 10, 1 << 16
_BYTES_AT_ONCE = 1 << 17
_CHARS_PER_DEAL = 4 << 20
_PARTS_PER_TASK = 8
_ANY_LENGTH = range(1 << 32)
_CROWD_GROUP = 0
_CROWD_SIZE = 64
_CROWD_SHARE = 1 / 512


@dataclass(frozen=True)
class SegmentationConfig:
    """Segmentation parameters, each a non-decreasing function of line length.

    ``limit`` is the maximum edit distance to a shorter line, ``reach`` is the maximum to any line,
    and ``width`` is a segment width at which ``reach + 1`` segments fit in the line.
    """

    limit: Callable[[np.ndarray], np.ndarray]
    reach: Callable[[np.ndarray], np.ndarray]
    width: Callable[[np.ndarray], np.ndarray]

    def density(self, length: int) -> float:
        """Estimate the number of cores per character for a line of the given length."""
        widths = range(self.width(length - self.limit(length)), self.width(length) + 1)
        return sum(
            3 / (2 * _slack(width) + 3) * (1 - (width - 1) / length) for width in widths
        )


def _slack(width: int) -> int:
    """Return the difference between the window width and the core width."""
    return min(max(width // 2 - 3, 0), _FLANK)


def _piece_width(width: int) -> int:
    """Return the width of the n-grams whose hashes determine a window's core."""
    return max(width - 2 * _slack(width) - 1, 1)


def _core_offsets(chars: np.ndarray, width: int) -> np.ndarray:
    """Return the core's offset in each window, determined by the n-gram with the minimum hash.

    A window has two n-grams per offset, so a later window never selects an earlier core.
    """
    num_offsets = _slack(width) + 1
    num_ngrams = width - _piece_width(width) + 1
    # Pack each n-gram's hash and offset into 16 bits, since narrow integers vectorize better.
    min_hashes = window_hashes(chars, _piece_width(width), np.uint16) & 0xFFF0
    covered = 1
    while covered < num_ngrams:
        step = min(covered, num_ngrams - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:] + step)
        covered = covered + step
    offsets = min_hashes.astype(np.uint8) & 0xF
    return np.minimum(offsets, offsets - num_offsets)


def _words(data: np.ndarray) -> np.ndarray:
    """Return the 64-bit word starting at each byte offset, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=1).copy()


def _core_hashes(chars: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` characters at each start position."""
    words = _words(chars)
    last_offset = max(width - 8, 0)
    hashes = words[last_offset:].take(starts) & (1 << 8 * min(width, 8)) - 1
    for offset in range(0, last_offset, 8):
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
        hashes += words[offset:].take(starts)
    hashes ^= hashes >> 32
    hashes *= HASH_MULTIPLIER
    return hashes


def _compute_context_fingerprints(
    chars: np.ndarray,
    starts: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    width: int,
) -> np.ndarray:
    """Fingerprint the context of cores at ``positions`` in their lines, wrapping at line ends."""
    bits = np.concatenate([np.zeros(_FLANK, bool), chars >= 128])
    words = _words(np.packbits(bits, bitorder="little"))

    def read_bits(bit_offsets: np.ndarray) -> np.ndarray:
        return words.take(bit_offsets >> 3) >> (bit_offsets & 7).view(np.uint64)

    lookahead = read_bits(starts + (_FLANK + width))
    remaining = lengths - positions - width
    wrapped = np.flatnonzero(remaining < _AHEAD)
    remaining = remaining[wrapped].view(np.uint64)
    prefix_lengths = np.minimum(lengths[wrapped], _AHEAD).view(np.uint64)
    prefixes = (
        read_bits(starts[wrapped] - positions[wrapped] + _FLANK)
        & (1 << prefix_lengths) - 1
    )
    lookahead[wrapped] = (
        lookahead[wrapped] & (1 << remaining) - 1 | prefixes << remaining
    )
    return lookahead << _FLANK | read_bits(starts) & (1 << _FLANK) - 1


def _build_entry_batch(
    partition_ids: np.ndarray, **fields: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of target partitions and ``_ENTRY_DTYPE`` fields, which default to zero."""
    zeros = np.zeros(len(partition_ids), np.uint8)
    columns = (
        fields.get(name, zeros).astype(_ENTRY_DTYPE[name], copy=False)
        for name in _ENTRY_DTYPE.names
    )
    return pa.record_batch([partition_ids, *columns], ["part", *_ENTRY_DTYPE.names])


def _hash_to_partition(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Map each hash to a partition ID, using bits that are not stored in the key."""
    return ((hashes << 32 - _OFFSET_BITS >> 32) * parts >> 32).astype(
        np.min_scalar_type(parts)
    )


def _extract_core_entries(
    lines: pa.RecordBatch, width: int, cut: SegmentationConfig, parts: int
) -> pa.RecordBatch:
    """Return a batch with one entry for each core selected by the windows of ``lines``."""
    text = code_points(flatten_binary_array(lines["line"])[0].tobytes().decode())
    # Hash each character to one byte. Collisions can only add candidates.
    chars = (text * np.uint32(0x9E3779B1) >> 24).astype(np.uint8)
    lengths = lines["length"].to_numpy()
    core_width = width - _slack(width)
    line_offsets = sizes_to_offsets(lengths)
    core_offsets = _core_offsets(chars, width)
    segment_offsets = np.full(len(chars), _NO_SEGMENT, np.uint8)

    segment_counts = np.where(cut.width(lengths) == width, cut.reach(lengths) + 1, 0)
    row = np.repeat(np.arange(len(lines)), segment_counts)
    segment_idx = np.arange(len(row)) - sizes_to_offsets(segment_counts)[row]
    starts = line_offsets[row] + segment_idx * lengths[row] // segment_counts[row]
    segment_offsets[starts + core_offsets[starts]] = core_offsets[starts]

    is_core = np.zeros(len(chars), bool)
    for offset in range(_slack(width) + 1):
        is_core[offset : offset + len(core_offsets)] |= core_offsets == offset
    # Cores that cross a line boundary do not belong to any window.
    is_core[line_offsets[1:, None] - np.arange(1, core_width)] = False
    core_starts = np.flatnonzero(is_core)
    counts = np.diff(np.searchsorted(core_starts, line_offsets))
    positions = core_starts - np.repeat(line_offsets[:-1], counts)
    hashes = _core_hashes(chars, core_starts, core_width)
    return _build_entry_batch(
        _hash_to_partition(hashes, parts),
        marks=_compute_context_fingerprints(
            chars, core_starts, positions, np.repeat(lengths, counts), core_width
        ),
        line=np.repeat(lines["line_hash"].to_numpy(), counts),
        key=(hashes >> 32).astype(np.uint32) & ~np.uint32(_NO_SEGMENT)
        | segment_offsets.take(core_starts),
        length=np.repeat(
            np.minimum(lengths, _MAX_STORED_LENGTH).astype(np.uint16), counts
        ),
        place=np.minimum(positions, _MAX_STORED_LENGTH),
    )


def _replace_hot_cores(entries: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """Replace the entries of hot cores with zero-length markers to avoid partition skew.

    A marker assigns its own line, and every line shuffled with its core, to ``_CROWD_GROUP``. One
    marker is emitted per hot core, plus one per affected line, keyed by that line's hash.
    """
    cores = entries["key"].to_numpy() | _NO_SEGMENT
    threshold = max(_CROWD_SIZE, _CROWD_SHARE * len(cores))
    buckets = cores >> 20
    is_hot_bucket = np.bincount(buckets) > threshold
    if not is_hot_bucket.any():
        return entries
    values, counts = np.unique(cores[is_hot_bucket.take(buckets)], return_counts=True)
    is_hot = np.isin(cores, values[counts > threshold])
    hot_entries = entries.filter(is_hot)
    hot_keys = np.unique(
        hot_entries["part"].to_numpy().astype(np.uint64) << 32 | cores[is_hot]
    )
    line_hashes = np.unique(hot_entries["line"].to_numpy()).view(np.uint64)
    partition_ids = _hash_to_partition(line_hashes, parts)
    markers = _build_entry_batch(
        np.append((hot_keys >> 32).astype(partition_ids.dtype), partition_ids),
        key=np.append(hot_keys, line_hashes >> 32) | _NO_SEGMENT,
        line=np.append(np.full(len(hot_keys), _CROWD_GROUP, np.uint64), line_hashes),
    )
    return pa.concat_batches([entries.filter(~is_hot), markers])


def _filter_by_length(batches: Batches, span: range) -> Iterator[pa.RecordBatch]:
    """Add a ``length`` column, keep lines whose length is in ``span``, and merge small batches."""
    buffer, buffered_chars = [], 0
    for batch in batches:
        lengths = pc.utf8_length(batch["line"]).to_numpy().astype(np.int64)
        in_range = (span.start <= lengths) & (lengths < span.stop)
        if (
            buffered_chars
            and buffered_chars + lengths[in_range].sum() > _CHARS_PER_DEAL
        ):
            yield pa.concat_batches(buffer)
            buffer, buffered_chars = [], 0
        buffer.append(batch.append_column("length", pa.array(lengths)).filter(in_range))
        buffered_chars += lengths[in_range].sum()
    if buffered_chars:
        yield pa.concat_batches(buffer)


def _partition_entries(
    batches: Batches, cut: SegmentationConfig, parts: int, span: range
) -> Iterator[pa.RecordBatch]:
    """Pack the entries of each batch into one row per width and hash partition.

    Each field is packed separately so that shuffle compression can quickly skip high-entropy ones.
    """
    for batch in _filter_by_length(batches, span):
        batch = batch.take(
            np.unique(batch["line_hash"].to_numpy(), return_index=True)[1]
        )
        lengths = batch["length"].to_numpy()
        # The shorter line of a pair sets the width, so each line also probes at smaller widths.
        min_widths = cut.width(lengths - cut.limit(lengths))
        max_widths = cut.width(lengths)
        for width in range(min_widths.min(), max_widths.max() + 1):
            selected = batch.filter((min_widths <= width) & (width <= max_widths))
            if not len(selected):
                continue
            chunks = split_batches([selected], "line", _BYTES_AT_ONCE)
            entries = pa.concat_batches(
                [_extract_core_entries(chunk, width, cut, parts) for chunk in chunks]
            )
            entries = _replace_hot_cores(entries, parts)
            partition_ids = entries["part"].to_numpy()
            order = np.argsort(partition_ids, kind="stable")
            bounds = np.append(find_run_starts(partition_ids.take(order)), len(order))
            nonempty_partitions = partition_ids[order[bounds[:-1]]].astype(np.int32)
            fields = (
                entries[name].to_numpy().take(order) for name in _ENTRY_DTYPE.names
            )
            packed = (build_binary_array(field, bounds) for field in fields)
            columns = [
                nonempty_partitions,
                np.full_like(nonempty_partitions, width),
                *packed,
            ]
            yield pa.record_batch(columns, ["part", "width", *_ENTRY_DTYPE.names])


def _match_continuations(
    left: np.ndarray, right: np.ndarray, suffix_length: int, width: int
) -> np.ndarray:
    """Return the indices of fingerprint pairs with at most n edits in the next n segment widths.

    Comparison starts at the end of the window, ``suffix_length`` characters after the core.
    """
    left = left >> _FLANK + suffix_length
    right = right >> _FLANK + suffix_length
    is_match = (left ^ right) & (1 << _AHEAD - suffix_length) - 1 == 0
    active = np.flatnonzero(~is_match)
    # Furthest position reachable on each diagonal (shift of ``right``) with the edits used so far.
    furthest = np.zeros((1, len(active)), np.uint8)
    for edits in range(_LOOKAHEAD_SEGMENTS + 1):
        shifted = furthest + np.arange(2 * edits + 1, dtype=np.uint8)[:, None] - edits
        mismatches = left.take(active) >> furthest ^ right.take(active) >> shifted
        furthest = np.minimum(
            furthest + np.bitwise_count(~mismatches & mismatches - 1), 64
        )
        keep_idx = np.flatnonzero(
            furthest.max(axis=0) >= min(edits * width, _AHEAD - suffix_length - edits)
        )
        active = active[keep_idx]
        previous = np.zeros((len(furthest) + 4, len(keep_idx)), np.uint8)
        previous[2:-2] = furthest.take(keep_idx, axis=1)
        furthest = np.maximum(
            np.maximum(previous[1:-1], previous[2:]) + 1, previous[:-2]
        )
    is_match[active] = True
    return np.flatnonzero(is_match)


def _has_candidate_in_range(
    hits: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    filter_pairs: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return a mask of hits whose range may contain a candidate accepted by ``filter_pairs``.

    Each hit is searched until its first match. Ranges larger than ``_MOST_PARTNERS`` pass unchecked.
    """
    has_match = np.zeros(hits.max(initial=0) + 1, bool)
    sizes = ends - starts
    active = np.flatnonzero((0 < sizes) & (sizes <= _MOST_PARTNERS))
    num_checked = 0
    step = 4
    while len(active):
        chunk_starts = starts.take(active) + num_checked
        active_hits = hits.take(active)
        remaining = ends.take(active) - chunk_starts
        counts = np.minimum(remaining, step)
        hit_idx = np.repeat(active_hits, counts)
        candidate_idx = np.repeat(
            chunk_starts - sizes_to_offsets(counts)[:-1], counts
        ) + np.arange(len(hit_idx))
        has_match[hit_idx.take(filter_pairs(hit_idx, candidate_idx))] = True
        active = active.compress(~has_match.take(active_hits) & (remaining > step))
        num_checked = num_checked + step
        step = min(8 * step, _PAIRS_AT_ONCE // (len(active) + 1) + 4)
    return has_match.take(hits) | (sizes > _MOST_PARTNERS)


def _filter_hits_with_candidates(
    hits: _Fields,
    sort_keys: np.ndarray,
    suffix_length: int,
    width: int,
    cut: SegmentationConfig,
) -> np.ndarray:
    """Keep the segments that have a candidate match, along with those candidates.

    A candidate is the same window in another line that is at least as long, at a similar position
    and with a similar continuation. ``sort_keys`` must be ascending, with each hit's window hash in
    the high bits and its line length in the low bits.
    """
    lengths = (sort_keys & _MAX_STORED_LENGTH).astype(np.int32)
    limits = cut.limit(lengths)
    line_hashes = hits["line"]
    fingerprints = hits["marks"]
    tolerances = np.where(
        lengths < _MAX_STORED_LENGTH, limits, 4 * _MAX_STORED_LENGTH
    ).astype(np.int32)
    # Characters before the core minus those from the core onward. An edit changes this by at most 1.
    centered_positions = 2 * hits["place"].astype(np.int32) - lengths

    def filter_pairs(segment: np.ndarray, probe: np.ndarray) -> np.ndarray:
        idx = np.flatnonzero(
            np.abs(centered_positions.take(segment) - centered_positions.take(probe))
            <= tolerances.take(probe)
        )
        idx = idx.compress(
            line_hashes.take(segment.take(idx)) != line_hashes.take(probe.take(idx))
        )
        pair_fingerprints = (
            fingerprints.take(side.take(idx)) for side in (segment, probe)
        )
        return idx.take(_match_continuations(*pair_fingerprints, suffix_length, width))

    segments = np.flatnonzero(hits["key"] & 1 == 1)
    starts = np.searchsorted(sort_keys, sort_keys[segments])
    ends = np.searchsorted(
        sort_keys, sort_keys[segments] + cut.reach(lengths[segments]), "right"
    )
    has_candidate = _has_candidate_in_range(segments, starts, ends, filter_pairs)
    matched = segments[has_candidate]
    start_counts, end_counts = (
        np.bincount(idx[has_candidate], minlength=len(sort_keys) + 1)
        for idx in (starts, ends)
    )
    keep_mask = np.zeros(len(sort_keys), bool)
    keep_mask[matched] = True
    probes = np.flatnonzero(
        (np.cumsum(start_counts - end_counts)[:-1] > 0) & ~keep_mask
    )
    starts = np.searchsorted(sort_keys[matched], sort_keys[probes] - limits[probes])
    ends = np.searchsorted(sort_keys[matched], sort_keys[probes], "right")
    keep_mask[probes] = _has_candidate_in_range(
        probes,
        starts,
        ends,
        lambda hit, segment: filter_pairs(matched.take(segment), hit),
    )
    idx = np.flatnonzero(keep_mask)
    filtered_hits = np.empty(len(idx), _ENTRY_DTYPE)
    for name, field in hits.items():
        filtered_hits[name] = field.take(idx)
    return filtered_hits


def _find_multi_line_runs(
    sort_keys: np.ndarray, line_hashes: np.ndarray, cut: SegmentationConfig
) -> np.ndarray:
    """Return the indices within runs of nearby ``sort_keys`` that contain multiple distinct lines."""
    is_boundary = np.diff(sort_keys) > cut.limit(
        sort_keys[1:].astype(np.int32) & _MAX_STORED_LENGTH
    )
    run_ids = sizes_to_offsets(is_boundary)[: len(sort_keys)]
    is_multi_line = np.zeros(len(sort_keys), bool)
    is_multi_line[
        run_ids.take(
            np.flatnonzero(~is_boundary & (line_hashes[1:] != line_hashes[:-1]))
        )
    ] = True
    return np.flatnonzero(is_multi_line.take(run_ids))


def _find_segment_hits(
    entries: _Fields, width: int, cut: SegmentationConfig
) -> Iterator[np.ndarray]:
    """For each core offset, yield the entries whose window may be a segment of a matching pair.

    Each key is replaced by the window hash, with the low bit set if the window is one of its own
    line's segments.
    """
    slack = _slack(width)
    line_hashes = entries["line"]
    lengths = entries["length"]
    fingerprints = entries["marks"].astype(np.uint32)
    cores = entries["key"] | _NO_SEGMENT
    offsets = entries["key"].astype(np.uint8) & _NO_SEGMENT
    segments = np.flatnonzero(offsets != _NO_SEGMENT)
    segment_offsets = offsets.take(segments)
    idx_bits = max(len(cores).bit_length(), 17)
    slot_bits = min((len(segments) // (slack + 1)).bit_length() + 5, 32)
    window_keys = np.empty_like(cores)
    slots = np.empty(len(cores), np.int64)
    is_indexed = np.empty(1 << slot_bits, bool)
    for offset in range(slack + 1):
        np.bitwise_and(
            fingerprints, (1 << slack) - 1 << _FLANK - offset, out=window_keys
        )
        window_keys *= np.uint32(0x9E3779B1)
        window_keys += cores
        np.right_shift(window_keys, 32 - slot_bits, out=slots)
        is_indexed[:] = False
        is_indexed[slots.take(segments.compress(segment_offsets == offset))] = True
        idx = np.flatnonzero(is_indexed.take(slots))
        # Most segments are unique among lines of similar length. A plain integer sort finds the rest.
        sort_keys = (window_keys.take(idx) >> idx_bits - 15).astype(
            np.int64
        ) << 16 | lengths.take(idx)
        packed = np.sort(sort_keys << idx_bits | idx)
        sort_keys, idx = packed >> idx_bits, packed & (1 << idx_bits) - 1
        keep_idx = _find_multi_line_runs(sort_keys, line_hashes.take(idx), cut)
        sort_keys, idx = sort_keys.take(keep_idx), idx.take(keep_idx)
        hits = {name: field.take(idx) for name, field in entries.items()}
        hits["key"] = sort_keys >> 16 << 1 | (hits["key"] & _NO_SEGMENT == offset)
        yield _filter_hits_with_candidates(hits, sort_keys, slack - offset, width, cut)


def _group_hits_by_gap(
    hits: np.ndarray, values: np.ndarray, max_gaps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort hits by value and start a new group wherever the gap before a hit exceeds its maximum.

    Return the hits and sizes of the groups that contain a segment and multiple distinct lines.
    """
    order = np.argsort(values)
    hits, is_group_start = hits.take(order), np.ones(len(hits), bool)
    is_group_start[1:] = np.diff(values[order]) > max_gaps[order[1:]]
    starts = np.flatnonzero(is_group_start)
    line_hashes = hits["line"]
    sizes = np.diff(starts, append=len(hits))
    keep_mask = np.logical_or.reduceat(
        line_hashes != np.repeat(line_hashes[starts], sizes), starts
    )
    keep_mask &= np.logical_or.reduceat(hits["key"] & 1 == 1, starts)
    return hits.take(np.flatnonzero(np.repeat(keep_mask, sizes))), sizes[keep_mask]


def _group_nearby_hits(hits: np.ndarray, cut: SegmentationConfig) -> np.ndarray:
    """Return ``MEMBER_COLUMNS`` rows for hits sharing a window at similar lengths and positions."""
    hits, sizes = _group_hits_by_gap(
        hits, hits["key"] >> 1, np.zeros(len(hits), np.uint64)
    )
    for field in ("length", "place", "length", "place"):
        lengths = hits["length"].astype(np.int64)
        if field == "place":
            lengths = np.repeat(
                np.maximum.reduceat(lengths, sizes_to_offsets(sizes)[:-1]), sizes
            )
        max_gaps = np.where(
            lengths < _MAX_STORED_LENGTH, cut.limit(lengths), _MAX_STORED_LENGTH
        )
        group_offsets = np.repeat(np.arange(len(sizes)) * 4 * _MAX_STORED_LENGTH, sizes)
        hits, sizes = _group_hits_by_gap(hits, group_offsets + hits[field], max_gaps)
    line_hashes = hits["line"]
    starts = sizes_to_offsets(sizes)[:-1]
    group_ids = np.repeat(np.minimum.reduceat(line_hashes, starts), sizes)
    lengths = np.maximum.reduceat(hits["length"] * (line_hashes == group_ids), starts)
    return np.column_stack([group_ids, np.repeat(lengths, sizes), line_hashes])


def _unpack_entries(batches: Batches) -> Iterator[tuple[int, _Fields]]:
    """Yield each width and its unpacked entries, one partition at a time."""
    for partition in group_batches_by_key(batches, "part"):
        widths = partition["width"].unique().to_pylist()
        for width in widths:
            rows = (
                partition.filter(pc.equal(partition["width"], width))
                if len(widths) > 1
                else partition
            )
            yield width, {
                name: flatten_binary_array(rows[name])[0].view(_ENTRY_DTYPE[name])
                for name in _ENTRY_DTYPE.names
            }


def _build_partition_groups(
    batches: Batches, cut: SegmentationConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct group members in these partitions, omitting each group's representative."""
    member_chunks = []
    for width, entries in _unpack_entries(batches):
        is_marker = entries["length"] == 0
        if is_marker.any():
            cores = entries["key"] >> _OFFSET_BITS
            slots = cores.astype(np.uint16)
            has_marker = np.zeros(1 << 16, bool)
            has_marker[slots[is_marker]] = True
            idx = np.flatnonzero(has_marker[slots])
            line_hashes = entries["line"][idx[np.isin(cores[idx], cores[is_marker])]]
            member_chunks.append(
                np.column_stack(np.broadcast_arrays(_CROWD_GROUP, 0, line_hashes))
            )
        member_chunks.extend(
            _group_nearby_hits(hits, cut)
            for hits in _find_segment_hits(entries, width, cut)
        )
    if member_chunks:
        members = np.concatenate(member_chunks)
        non_representatives = pa.table(
            list(members[members[:, 0] != members[:, 2]].T), MEMBER_COLUMNS
        )
        yield from non_representatives.group_by(
            MEMBER_COLUMNS, use_threads=False
        ).aggregate([]).to_batches()


def build_segment_groups(
    lines_df: DataFrame, cut: SegmentationConfig, parts: int, span: range = _ANY_LENGTH
) -> DataFrame:
    """Return ``group`` and ``line_hash`` rows such that any two matching lines share a group.

    ``lines_df`` has ``line`` and ``line_hash`` columns and may contain duplicates. Only lines whose
    length is in ``span`` are considered. A line that shares no segment with another is rarely
    grouped, and the output may contain duplicate rows. ``group_length`` is the length of the group's
    representative line, or 0 for the single group of lines, of any length, that contain a hot core.

    The cores, about five bytes per input character, are shuffled into ``parts`` partitions. Each
    task holds one partition in memory at a time.
    """
    pack_entries = partial(_partition_entries, cut=cut, parts=parts, span=span)
    build_groups = partial(_build_partition_groups, cut=cut)
    fields = ", ".join(f"{name} binary" for name in _ENTRY_DTYPE.names)
    packed_df = map_batches(lines_df, pack_entries, f"part int, width int, {fields}")
    # Near-duplicates match in every partition with one of their segments, but a task emits them once.
    num_tasks = compute_task_count(lines_df.sparkSession, parts, _PARTS_PER_TASK)
    partitioned_df = packed_df.repartitionById(parts, "part").coalesce(num_tasks)
    members_df = map_batches(
        partitioned_df,
        build_groups,
        ", ".join(f"{name} long" for name in MEMBER_COLUMNS),
    ).distinct()
    return members_df.withColumn("line_hash", explode(array("group", "line_hash")))
