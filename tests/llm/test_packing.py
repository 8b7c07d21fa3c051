"""Tests that packing emits each token exactly once, limits padding, and bounds open windows."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from marketlens.llm import jobs
from marketlens.llm.packing import (
    PackingConfig,
    Piece,
    assemble_sequences,
    merge_partial_windows,
    pack_documents,
    pack_online,
)
from marketlens.llm.recipe import PACKING_VOCABULARY
from marketlens.llm.tokenizing import TOKEN_DTYPE, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    random_text,
    sample_rows,
)
from tests.support import assert_rows, make_df


def make_pieces(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, n, 0, memoryview(bytes(4 * n)))
        for doc_id, n in enumerate(lengths)
    ]


def piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window.pieces] for window in windows]


def sequence_lengths(pieces: list) -> list[int]:
    """Return sorted sequence lengths, asserting pieces start at offset 0 with no gaps or overlaps."""
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == length_by_sequence[piece.sequence_id] and piece.length > 0
        )
        length_by_sequence[piece.sequence_id] += piece.length
    return sorted(length_by_sequence.values())


def test_packing_uses_best_fit_and_evicts_fullest_window():
    config = PackingConfig(length=10, open_windows=2, max_padding=10)
    assert piece_lengths(pack_online(make_pieces([5, 7, 2, 6, 5]), config)) == [
        [7, 2],
        [5, 5],
        [6],
    ]


def test_packing_splits_pieces_to_stay_within_max_padding():
    config = PackingConfig(length=10, open_windows=1, max_padding=1)
    assert piece_lengths(pack_online(make_pieces([7, 8, 25]), config)) == [
        [7, 3],
        [10],
        [10],
        [5, 5],
    ]


def test_packing_respects_open_window_limit():
    lengths = [Random(seed).randint(1, 150) for seed in range(2_000)]
    tokens_read = tokens_emitted = 0

    def iter_tracked_pieces():
        nonlocal tokens_read
        for piece in make_pieces(lengths):
            assert tokens_read - tokens_emitted <= 5 * 100
            tokens_read += piece.length
            yield piece

    for window in pack_online(
        iter_tracked_pieces(), PackingConfig(length=100, open_windows=5)
    ):
        tokens_emitted += 100 - window.room
    assert tokens_emitted == sum(lengths)


def test_merging_partial_windows_fills_fullest_first():
    partial_windows = pack_online(make_pieces([8, 7, 6]), PackingConfig(length=10))
    assert piece_lengths(merge_partial_windows(partial_windows, max_padding=0)) == [
        [8, 2],
        [7, 3],
        [1],
    ]


def test_job_packs_each_sample_token_exactly_once(spark, small_sample_dir):
    pieces = jobs.packed_pieces(spark, small_sample_dir).collect()
    rows = sample_rows(small_sample_dir)
    tokens_by_doc = {
        doc_id: [*reference_token_ids(text, PACKING_VOCABULARY), 1]
        for doc_id, text, _ in rows
    }
    doc_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        expected_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length], TOKEN_DTYPE
        )
        assert (piece.start, piece.ids_crc32) == (
            doc_offsets[piece.doc_id],
            zlib.crc32(expected_ids),
        )
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert all(2040 <= length <= 2048 for length in sequence_lengths(pieces)[1:])


def test_packing_handles_edge_case_rows_across_partitions(spark):
    rows = [
        *((doc_id, random_text(doc_id, doc_id), "a") for doc_id in range(50)),
        *EDGE_CASE_ROWS,
    ]
    config = PackingConfig(
        length=128, open_windows=3, max_padding=0, partitions_per_merge=2
    )
    docs_df = documents(spark, rows).repartition(4)
    pieces = pack_documents(
        docs_df, resolve_vocabulary_path(PACKING_VOCABULARY), 1, config
    ).collect()
    packed_tokens = Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece.ids, TOKEN_DTYPE).tolist(), piece.start
        )
    )
    assert packed_tokens == Counter(
        (doc_id, *token)
        for doc_id, text, _ in rows
        for token in enumerate([*reference_token_ids(text, PACKING_VOCABULARY), 1])
    )
    assert set(sequence_lengths(pieces)[2:]) == {128}


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_vocabulary_path(PACKING_VOCABULARY), 1
        ).count()
        == 0
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def encode_ids(*token_ids: int) -> bytes:
        return np.array(token_ids, TOKEN_DTYPE).tobytes()

    rows = [
        (1, 2, 1, encode_ids(7)),
        (1, 0, 2, encode_ids(5, 6)),
        (2, 0, 2, encode_ids(8, 8)),
    ]
    pieces_df = make_df(
        spark, "sequence_id long, offset long, length long, ids binary", rows
    )
    expected = [(1, 3, encode_ids(5, 6, 7, 9, 9)), (2, 2, encode_ids(8, 8))]
    assert_rows(assemble_sequences(pieces_df, length=5, pad_id=9), expected)


def test_config_rejects_zero_open_windows():
    with pytest.raises(ValueError):
        PackingConfig(open_windows=0)
