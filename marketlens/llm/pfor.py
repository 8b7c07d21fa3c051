"""Vectorized patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). Each block stores 256
values as deltas from the block minimum, in little-endian 32-bit words:

    minimum      one word
    layout       one word, whose low bytes are the bit width, exception count and exception size
    low bits     8 * width words; value i is in lane i % 8, and each lane is packed independently
    exceptions   for each delta that exceeds the bit width, its position (one byte) and high bits,
                 with the list zero-padded to a word boundary
"""

import math
from collections.abc import Iterator

import numpy as np

from marketlens.llm.batches import sizes_to_offsets

BLOCK_SIZE = 256

_WORD_DTYPE = np.dtype("<u4")
_WORD_BITS = 32
_LANES = BLOCK_SIZE // _WORD_BITS
_HEADER_WORDS = 2


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(_WORD_DTYPE)


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    rows = blocks.reshape(-1, _WORD_BITS, _LANES).transpose(1, 0, 2).copy() & (
        (1 << width) - 1
    )
    words = np.zeros((width, len(blocks), _LANES), _WORD_DTYPE)
    for row_idx, row in enumerate(rows):
        word_idx, shift = divmod(row_idx * width, _WORD_BITS)
        words[word_idx] |= row << shift
        if shift + width > _WORD_BITS:
            words[word_idx + 1] |= row >> (_WORD_BITS - shift)
    return words.transpose(1, 0, 2).reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.reshape(-1, width, _LANES).transpose(1, 0, 2).copy()
    rows = np.empty((_WORD_BITS, len(packed), _LANES), _WORD_DTYPE)
    for row_idx in range(_WORD_BITS):
        word_idx, shift = divmod(row_idx * width, _WORD_BITS)
        rows[row_idx] = words[word_idx] >> shift
        if shift + width > _WORD_BITS:
            rows[row_idx] |= words[word_idx + 1] << (_WORD_BITS - shift)
    return (rows & ((1 << width) - 1)).transpose(1, 0, 2).reshape(-1, BLOCK_SIZE)


def _group_blocks_by_width(
    starts: np.ndarray, widths: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each nonzero bit width with its block indices and the word offsets of their low bits."""
    for width in np.unique(widths[widths > 0]).tolist():
        block_ids = np.flatnonzero(widths == width)
        yield width, block_ids, starts[block_ids, None] + _HEADER_WORDS + np.arange(
            _LANES * width
        )


def _locate_exceptions(
    starts: np.ndarray,
    widths: np.ndarray,
    exception_counts: np.ndarray,
    high_bytes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception."""
    exception_blocks = np.repeat(np.arange(len(starts)), exception_counts)
    rank = (
        np.arange(len(exception_blocks))
        - sizes_to_offsets(exception_counts)[exception_blocks]
    )
    list_offsets = _WORD_DTYPE.itemsize * (starts + _HEADER_WORDS + _LANES * widths)
    return exception_blocks, list_offsets[exception_blocks] + rank * (
        1 + high_bytes[exception_blocks]
    )


def encode_blocks(values: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array and return the encoded bytes and each block's size in bytes.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas. The last
    block is padded with its last value.
    """
    blocks = np.pad(
        values.astype(_WORD_DTYPE), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    rank = math.ceil(BLOCK_SIZE * percentile / 100) - 1
    widths = _bit_length(np.sort(deltas, axis=1)[:, rank])

    high_bits = deltas >> widths[:, None]
    exception_indices = np.flatnonzero(high_bits > 0)
    exception_counts = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(blocks)
    )
    high_bytes = (_bit_length(high_bits.max(axis=1)) + 7) // 8
    sizes = (
        _HEADER_WORDS + _LANES * widths + (exception_counts * (1 + high_bytes) + 3) // 4
    )
    starts = sizes_to_offsets(sizes)[:-1]

    words = np.zeros(sizes.sum(), _WORD_DTYPE)
    words[starts] = minimums
    words[starts + 1] = widths | exception_counts << 8 | high_bytes << 16
    for width, block_ids, offsets in _group_blocks_by_width(starts, widths):
        words[offsets] = _pack(deltas[block_ids], width)

    byte_view = words.view(np.uint8)
    exception_bits = high_bits.ravel()[exception_indices]
    exception_blocks, offsets = _locate_exceptions(
        starts, widths, exception_counts, high_bytes
    )
    byte_view[offsets] = exception_indices % BLOCK_SIZE
    for byte_idx in range(high_bytes.max()):
        mask = high_bytes[exception_blocks] > byte_idx
        byte_view[offsets[mask] + 1 + byte_idx] = (
            exception_bits[mask] >> 8 * byte_idx & 0xFF
        )
    return words.tobytes(), sizes * _WORD_DTYPE.itemsize


def decode_blocks(encoded: bytes, block_starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets into a flat array."""
    words = np.frombuffer(encoded, _WORD_DTYPE)
    byte_view = np.frombuffer(encoded, np.uint8)
    starts = block_starts // _WORD_DTYPE.itemsize
    layouts = words[starts + 1].astype(np.int64)
    widths = layouts & 0xFF
    exception_counts = layouts >> 8 & 0xFF
    high_bytes = layouts >> 16

    deltas = np.zeros((len(starts), BLOCK_SIZE), _WORD_DTYPE)
    for width, block_ids, offsets in _group_blocks_by_width(starts, widths):
        deltas[block_ids] = _unpack(words[offsets], width)

    exception_blocks, offsets = _locate_exceptions(
        starts, widths, exception_counts, high_bytes
    )
    exception_bits = np.zeros(len(exception_blocks), _WORD_DTYPE)
    for byte_idx in range(high_bytes.max(initial=0)):
        mask = high_bytes[exception_blocks] > byte_idx
        exception_bits[mask] |= (
            byte_view[offsets[mask] + 1 + byte_idx].astype(_WORD_DTYPE) << 8 * byte_idx
        )
    deltas[exception_blocks, byte_view[offsets]] |= exception_bits << widths[
        exception_blocks
    ].astype(_WORD_DTYPE)
    return (deltas + words[starts, None]).ravel()
