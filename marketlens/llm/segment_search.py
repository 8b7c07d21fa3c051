"""In-memory search for near-duplicate lines, with an edit threshold that grows with line length.

Enumerating a key per length, segment and shift would be cubic in the edit threshold. Instead, all
segments have the same width, and each line looks up every window of that width once. Length and
position filters are applied after the lookup. A line has more segments than it needs and only its
rarest are indexed, which avoids comparing all lines that quote the same passage. Pairs whose
character counts or character n-grams differ too much are also pruned. None of the filters produce
false negatives.
"""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.batches import (
    flatten_binary_array,
    sizes_to_offsets,
    find_run_starts,
)
from marketlens.llm.edit_distance import code_points, pairs_within_distance

NUM_CHARACTER_CLASSES = 64

_CHARS_AT_ONCE, _HITS_AT_ONCE = 1 << 16, 1 << 17
_SEGMENTS_AT_ONCE = 1 << 18
_WORDS_AT_ONCE = 1 << 16
# Segments are narrowed to give more to choose from, but not so far that chance matches are common.
_NARROW_WIDTH = 12
_GRAM_WIDTH, _BITS_PER_GRAM = 6, 4
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def character_counts(text: np.ndarray) -> np.ndarray:
    """Count the characters in each class. One edit changes the counts by at most two in total."""
    return np.bincount(text % NUM_CHARACTER_CLASSES, minlength=NUM_CHARACTER_CLASSES)


def window_hashes(text: np.ndarray, width: int, kind: type = np.uint64) -> np.ndarray:
    """Hash each sliding window to the unsigned dtype ``kind`` by repeatedly doubling the width."""
    hashes = text.astype(kind)
    covered = 1
    modulus = 1 << 8 * np.dtype(kind).itemsize
    while covered < width:
        step = min(covered, width - covered)
        combined = hashes[:-step] * kind(pow(int(HASH_MULTIPLIER), covered, modulus))
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    hashes *= kind(int(HASH_MULTIPLIER) % modulus)
    return hashes


def _ngram_bitmaps(text: np.ndarray, lengths: np.ndarray, num_words: int) -> np.ndarray:
    """Build a bitmap of each line's n-grams. One edit clears at most ``_GRAM_WIDTH`` bits."""
    hashes = window_hashes(np.pad(text, (0, _GRAM_WIDTH - 1)), _GRAM_WIDTH, np.uint32)
    bit_idx = (hashes * np.uint64(64 * num_words) >> 32).view(np.int64)
    bit_idx += np.repeat(np.arange(len(lengths)) * 64 * num_words, lengths)
    # N-grams that cross a line boundary set an extra bit, which is discarded.
    bit_idx[np.maximum(np.cumsum(lengths)[:, None] - np.arange(1, _GRAM_WIDTH), 0)] = -1
    is_set = np.zeros(len(lengths) * 64 * num_words + 1, bool)
    is_set[bit_idx] = True
    return np.packbits(is_set[:-1]).view(np.uint64).reshape(-1, num_words)


def _encode_characters(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Concatenate the lines and dictionary-encode their characters in the smallest dtype that fits."""
    dictionary = np.zeros(sys.maxunicode + 1, np.uint32)
    alphabet_size = 0
    encoded = np.empty(offsets[-1], np.uint8)
    for start, stop in pairwise(
        [*find_run_starts(offsets[:-1] // _CHARS_AT_ONCE), len(lines)]
    ):
        text = code_points(
            flatten_binary_array(lines[start:stop])[0].tobytes().decode()
        )
        if not (codes := dictionary.take(text)).all():
            new_chars = np.unique(text[codes == 0])
            dictionary[new_chars] = (
                np.arange(alphabet_size, alphabet_size + len(new_chars)) + 1
            )
            codes = dictionary.take(text)
            alphabet_size = alphabet_size + len(new_chars)
            encoded = encoded.astype(np.min_scalar_type(alphabet_size), copy=False)
        encoded[offsets[start] : offsets[stop]] = codes
    return encoded


class SegmentSearch:
    """An inverted index of line segments for near-duplicate search.

    ``indexed_ids`` lists the lines to index as ascending indices into ``lines`` and must not be
    empty. ``limit`` maps the longer length of a pair to its maximum edit distance, and ``reach``
    maps a line's length to the maximum edit distance allowed with any other line.
    """

    def __init__(
        self,
        lines: pa.Array,
        indexed_ids: np.ndarray,
        limit: Callable[[np.ndarray], np.ndarray],
        reach: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        self._lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
        self._offsets, self._limits = sizes_to_offsets(self._lengths), limit(
            self._lengths
        )
        self._text = _encode_characters(lines, self._offsets)
        self._counts = np.zeros((len(lines), NUM_CHARACTER_CLASSES), np.int32)
        num_words = _BITS_PER_GRAM * int(self._lengths.mean()) // 64 + 1
        self._grams = np.zeros((len(lines), num_words), np.uint64)
        for line_ids, text in self._parts(np.arange(len(lines))):
            bins = np.repeat(
                np.arange(len(line_ids)) * NUM_CHARACTER_CLASSES,
                self._lengths[line_ids],
            )
            bins += text % NUM_CHARACTER_CLASSES
            counts = np.bincount(bins, minlength=len(line_ids) * NUM_CHARACTER_CLASSES)
            self._counts[line_ids] = counts.reshape(len(line_ids), -1)
            self._grams[line_ids] = _ngram_bitmaps(
                text, self._lengths[line_ids], num_words
            )

        required_counts = reach(self._lengths) + 1
        max_width = int((self._lengths // required_counts).min())
        self._width = min(max_width, max(2 * max_width // 3, _NARROW_WIDTH))
        segment_chunks = (self._cut(*chunk) for chunk in self._windows(indexed_ids))
        hashes, segment_line_ids, starts = map(np.concatenate, zip(*segment_chunks))
        order = self._rarest(hashes, indexed_ids, required_counts)
        order = order[np.argsort(hashes[order], kind="stable")]
        hashes = self._hashes = hashes[order]
        self._owners = segment_line_ids[order]
        self._starts = starts[order]
        # A sorted composite key per segment, for binary search by line ID among equal hashes.
        self._keys = np.searchsorted(hashes, hashes) * len(lines) + self._owners

        # A lookup table of hash prefixes lets most windows skip the binary search.
        prefix_bits = len(hashes).bit_length() + 4
        self._dropped_bits = np.uint64(64 - prefix_bits)
        self._is_filed = np.zeros(1 << prefix_bits, bool)
        self._is_filed[self._slots(self._hashes)] = True

    def with_an_earlier_match(self, probe_ids: np.ndarray) -> Iterator[int]:
        """Yield the IDs in ``probe_ids`` whose line matches an indexed line with a smaller ID."""
        buffer, count = [], 0
        for hits in self._hits(probe_ids):
            buffer.append(hits)
            if (count := count + len(hits)) >= _HITS_AT_ONCE:
                yield from self._verified(np.concatenate(buffer))
                buffer, count = [], 0
        if buffer:
            yield from self._verified(np.concatenate(buffer))

    def _hits(self, probe_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield chunks of ``_merged`` hits for windows that match an earlier line's indexed segment."""
        for line_ids, offsets, hashes in self._windows(probe_ids):
            idx = np.flatnonzero(self._is_filed.take(self._slots(hashes)))
            idx = idx[np.argsort(hashes[idx])]
            segments = np.searchsorted(self._hashes, hashes[idx]).clip(
                max=len(self._hashes) - 1
            )
            row = np.repeat(
                np.arange(len(line_ids), dtype=np.int32), self._lengths[line_ids]
            )[idx]
            is_hit = (self._hashes[segments] == hashes[idx]) & (
                self._owners[segments] < line_ids[row]
            )
            hits = np.flatnonzero(is_hit & (idx + self._width <= offsets[row + 1]))
            row, segments, positions = (
                row[hits],
                segments[hits],
                idx[hits] - offsets[row[hits]],
            )
            # The binary search is fastest while the hits are still sorted by hash.
            ends = self._seek(segments, line_ids[row])
            idx = np.argsort(
                row.astype(np.min_scalar_type(len(line_ids))), kind="stable"
            )
            yield self._merged(
                line_ids[row[idx]], segments[idx], ends[idx], positions[idx]
            )

    def _merged(
        self,
        line_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Aggregate hits into one row per line and hash.

        Each row holds the line ID, the range of earlier segments, and the first and last position.
        """
        runs = find_run_starts(line_ids * len(self._hashes) + starts)
        first_pos = np.minimum.reduceat(positions, runs)
        last_pos = np.maximum.reduceat(positions, runs)
        return np.column_stack(
            [line_ids[runs], starts[runs], ends[runs], first_pos, last_pos]
        )

    def _seek(self, segments: np.ndarray, line_ids: np.ndarray) -> np.ndarray:
        """For each segment, find the end of the same-hash entries from lines before the given ID."""
        return np.searchsorted(
            self._keys, self._keys[segments] - self._owners[segments] + line_ids
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._dropped_bits).view(np.int64)

    def _parts(
        self, selected_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the line IDs and concatenated characters of the selected lines in chunks."""
        chunk_ids = sizes_to_offsets(self._lengths[selected_ids])[:-1] // _CHARS_AT_ONCE
        for start, stop in pairwise([*find_run_starts(chunk_ids), len(selected_ids)]):
            line_ids = selected_ids[start:stop]
            contiguous_runs = np.split(
                line_ids, np.flatnonzero(np.diff(line_ids) > 1) + 1
            )
            spans = (
                slice(self._offsets[run[0]], self._offsets[run[-1] + 1])
                for run in contiguous_runs
            )
            yield line_ids, np.concatenate([self._text[span] for span in spans])

    def _windows(self, selected_ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the line IDs, offsets and window hashes of each chunk from ``_parts``."""
        for line_ids, text in self._parts(selected_ids):
            yield line_ids, sizes_to_offsets(self._lengths[line_ids]), window_hashes(
                text, self._width
            )

    def _cut(
        self, line_ids: np.ndarray, offsets: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split lines into segments and return each segment's hash, line ID and start position."""
        segment_counts = self._lengths[line_ids] // self._width
        row = np.repeat(np.arange(len(line_ids)), segment_counts)
        starts = (
            np.arange(len(row)) - sizes_to_offsets(segment_counts)[row]
        ) * self._width
        return (
            hashes[offsets[row] + starts],
            line_ids[row].astype(np.int32),
            starts.astype(np.int32),
        )

    def _rarest(
        self, hashes: np.ndarray, indexed_ids: np.ndarray, required_counts: np.ndarray
    ) -> np.ndarray:
        """Return the indices of each line's ``required_counts`` least frequent segments, by line."""
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        segment_counts = self._lengths[indexed_ids] // self._width
        line_starts = np.repeat(sizes_to_offsets(segment_counts)[:-1], segment_counts)
        order = np.argsort(
            line_starts * (len(hashes) + 1) + counts[inverse], kind="stable"
        )
        return order[
            np.arange(len(order)) - line_starts
            < np.repeat(required_counts[indexed_ids], segment_counts)
        ]

    def _verified(self, hits: np.ndarray) -> Iterator[int]:
        """Yield the IDs of lines with a verified match among their hits.

        Each line's candidates are checked in growing batches until its first match.
        """
        step = 4
        while len(hits):
            line_ids, starts, ends = hits.T[:3]
            # All of a line's hits stop at the same candidate line, so no pair is checked twice.
            runs = find_run_starts(line_ids)
            last_ids = self._owners[np.minimum(starts + step, ends) - 1]
            bounds = np.minimum.reduceat(
                np.where(starts + step < ends, last_ids + 1, line_ids), runs
            )
            bounds = np.repeat(bounds, np.diff(runs, append=len(hits)))
            stops = ends.copy()
            truncated = np.flatnonzero(bounds < line_ids)
            stops[truncated] = self._seek(starts[truncated], bounds[truncated])
            matched_ids = self._matched(*self._candidates(hits, stops - starts))
            yield from matched_ids.tolist()
            starts[:] = stops
            hits = hits[(stops < ends) & ~np.isin(line_ids, matched_ids)]
            step = min(4 * step, _SEGMENTS_AT_ONCE // (len(hits) + 1) + 1)

    def _matched(
        self, line_ids: np.ndarray, candidate_ids: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the IDs of lines with a match, skipping a line's other pairs if its first matches."""

        def verify_pairs(mask: np.ndarray) -> np.ndarray:
            pairs = line_ids[mask], candidate_ids[mask], limits[mask]
            return line_ids[mask][
                pairs_within_distance(self._text, self._offsets, *pairs)
            ]

        is_first = np.diff(line_ids, prepend=-1) > 0
        matched_ids = verify_pairs(is_first)
        return np.union1d(
            matched_ids, verify_pairs(~is_first & ~np.isin(line_ids, matched_ids))
        )

    def _candidates(
        self, hits: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return candidate pairs and their edit limits from the next ``sizes`` segments of each hit.

        Pairs are sorted by line, with each line's most likely match first.
        """
        line_ids, first_pos, last_pos = (
            np.repeat(hits[:, column], sizes) for column in (0, 3, 4)
        )
        segments = np.repeat(
            hits[:, 1] - sizes_to_offsets(sizes)[:-1], sizes
        ) + np.arange(len(line_ids))
        candidate_ids = self._owners[segments].astype(np.int64)
        starts = self._starts[segments]
        # A shift of n costs n edits before the segment, plus the remaining length difference after it.
        shift = np.clip(0, first_pos - starts, last_pos - starts)
        min_edits = np.abs(shift) + np.abs(
            self._lengths[line_ids] - self._lengths[candidate_ids] - shift
        )
        is_within_limit = min_edits <= np.maximum(
            self._limits[line_ids], self._limits[candidate_ids]
        )
        pairs = np.sort((line_ids << 32 | candidate_ids)[is_within_limit])
        line_ids, candidate_ids = np.divmod(pairs[find_run_starts(pairs)], 1 << 32)

        limits = np.maximum(self._limits[line_ids], self._limits[candidate_ids])
        is_candidate = np.zeros(len(line_ids), bool)
        missing_counts = np.empty(len(line_ids), np.int64)
        chunk_size = (
            _WORDS_AT_ONCE // max(self._grams.shape[1], NUM_CHARACTER_CLASSES // 2) + 1
        )
        for start in range(0, len(line_ids), chunk_size):
            chunk = slice(start, start + chunk_size)
            missing_ngrams = self._grams.take(line_ids[chunk], 0) & ~self._grams.take(
                candidate_ids[chunk], 0
            )
            missing_counts[chunk] = np.bitwise_count(missing_ngrams).sum(
                axis=1, dtype=np.int64
            )
            idx = start + np.flatnonzero(
                missing_counts[chunk] <= _GRAM_WIDTH * limits[chunk]
            )
            differences = self._counts.take(line_ids[idx], 0) - self._counts.take(
                candidate_ids[idx], 0
            )
            is_candidate[idx] = np.abs(differences).sum(axis=1) <= 2 * limits[idx]
        idx = np.flatnonzero(is_candidate)
        idx = idx[np.argsort(line_ids[idx] << 32 | missing_counts[idx])]
        return line_ids[idx], candidate_ids[idx], limits[idx]
