"""Check whether the Levenshtein distance between strings is within a threshold.

Single pairs use the banded bit-parallel algorithm from Hyyrö, "A Bit-Vector Algorithm
for Computing Levenshtein and Damerau Edit Distances" (2003). Bit vectors encode the deltas between
adjacent cells of a column within the band, and the band shifts down one row per column.

Batches of pairs use the diagonal transition algorithm from Ukkonen, "Algorithms for Approximate
String Matching" (1985), which tracks the furthest position on each diagonal for each edit count.
This takes one iteration per edit instead of one per character.
"""

import numpy as np

_DIAGONALS_AT_ONCE = 1 << 17
_LETTERS_AT_ONCE = 1 << 16


def code_points(text: str) -> np.ndarray:
    """Convert a string to the array of code points that ``within_distance`` expects."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_len] != right[:min_len])
    return mismatches[0] if len(mismatches) else min_len


def within_distance(left: np.ndarray, right: np.ndarray, limit: int) -> bool:
    """Check whether the Levenshtein distance between two code point arrays is at most ``limit``."""
    distance = abs(len(left) - len(right))
    if distance > limit:
        return False
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    rows = left[prefix_len : len(left) - suffix_len].tolist()
    columns = right[prefix_len : len(right) - suffix_len].tolist()

    band_mask = (1 << 2 * limit + 1) - 1
    final_diagonal = 1 << limit + len(rows) - len(columns)
    # The band starts above the first row, where vertical deltas are negative towards the origin.
    vert_neg = (1 << limit) - 1
    vert_pos = band_mask ^ vert_neg
    # Maps each character to the last row where it entered the band and its match mask at that row.
    match_masks: dict[int, tuple[int, int]] = {}

    def get_match_mask(character: int, bottom_row: int) -> int:
        row, mask = match_masks.get(character, (bottom_row, 0))
        return mask >> bottom_row - row

    for row in range(len(columns) + limit):
        if row < len(rows):
            match_masks[rows[row]] = (
                row,
                get_match_mask(rows[row], row) | 1 << 2 * limit,
            )
        if row < limit:
            continue
        matches = get_match_mask(columns[row - limit], row)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & final_diagonal
        if distance > limit:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _compute_match_lengths(
    text: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, capped at ``max_lengths``.

    Assumes that the first characters of each pair match.
    """
    next_matches = text.take(left_starts + 1, mode="clip") == text.take(
        right_starts + 1, mode="clip"
    )
    lengths = (max_lengths > 0).astype(np.int64)
    active = np.flatnonzero(next_matches & (max_lengths > 1))
    offset = 1
    while len(active):
        left = left_starts[active] + offset
        right = right_starts[active] + offset
        width = min(
            _LETTERS_AT_ONCE // len(active) + 64,
            len(text) - max(left.max(), right.max()),
        )
        windows = np.ndarray(
            (len(text) - width + 1, width), text.dtype, text, 0, text.strides * 2
        )
        mismatches = windows[left] != windows[right]
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] = np.minimum(
            offset + np.where(is_full_match, width, first_mismatch), max_lengths[active]
        )
        offset += width
        active = active[is_full_match & (max_lengths[active] > offset)]
    return lengths


def _verify_pairs_vectorized(text: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Check whether each pair of lines is within its edit distance limit.

    Each row of ``pairs`` is ``(left_start, left_end, right_start, right_end, limit)``.
    """
    left_starts, left_ends, right_starts, right_ends, limits = pairs.T
    start_deltas = right_starts - left_starts
    final_diagonals = (right_ends - right_starts) - (left_ends - left_starts)
    is_within = np.zeros(len(pairs), bool)
    active = np.arange(len(pairs))
    # Furthest text position reachable on each diagonal with the current number of edits.
    furthest, edits = left_starts[:, None].copy(), 0
    while len(active):
        left_pos = furthest.ravel()
        right_pos = (
            furthest + start_deltas[active, None] + np.arange(-edits, edits + 1)
        ).ravel()
        cells = np.flatnonzero(
            text.take(left_pos, mode="clip") == text.take(right_pos, mode="clip")
        )
        pair_ids = active[cells // (2 * edits + 1)]
        left = left_pos[cells]
        right = right_pos[cells]
        max_lengths = np.minimum(
            left_ends[pair_ids] - left, right_ends[pair_ids] - right
        )
        np.put(
            furthest,
            cells,
            left + _compute_match_lengths(text, left, right, max_lengths),
        )

        rows = np.flatnonzero(np.abs(final_diagonals[active]) <= edits)
        is_within[active[rows]] = (
            furthest[rows, final_diagonals[active[rows]] + edits]
            >= left_ends[active[rows]]
        )
        unresolved = np.flatnonzero(~is_within[active] & (limits[active] > edits))
        active = active[unresolved]
        edits = edits + 1
        previous = furthest.take(unresolved, axis=0)
        padded = np.full(len(active) * (2 * edits + 1) + 2, -1)
        padded[2:].reshape(len(active), 2 * edits + 1)[:, :-2] = previous
        furthest = np.maximum(np.maximum(padded[1:-1], padded[2:]) + 1, padded[:-2])
        furthest = furthest.reshape(len(active), 2 * edits + 1)
    return is_within


def pairs_within_distance(
    text: np.ndarray,
    offsets: np.ndarray,
    left_ids: np.ndarray,
    right_ids: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Run a vectorized ``within_distance`` on pairs of ``text`` lines delimited by ``offsets``."""
    bounds = offsets[[left_ids, left_ids + 1, right_ids, right_ids + 1]]
    pairs = np.column_stack([*bounds, limits])
    is_within = np.abs((bounds[1] - bounds[0]) - (bounds[3] - bounds[2])) <= limits
    candidates = np.flatnonzero(is_within)
    batch_ids = np.cumsum(2 * limits[candidates] + 1) // _DIAGONALS_AT_ONCE
    for batch in np.split(candidates, np.flatnonzero(np.diff(batch_ids)) + 1):
        is_within[batch] = _verify_pairs_vectorized(text, pairs[batch])
    return is_within
