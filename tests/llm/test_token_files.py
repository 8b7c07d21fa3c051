"""Tests for tokenization, the PFOR block codec, and token file round trips."""

import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from marketlens.llm import jobs, tokenizing
from marketlens.llm.batches import sizes_to_offsets
from marketlens.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from marketlens.llm.recipe import PACKING_VOCABULARY, STORAGE_VOCABULARY
from marketlens.llm.token_files import (
    ShardReader,
    read_manifest,
    read_token_files,
    write_shard,
    write_token_files,
)
from marketlens.llm.tokenizing import (
    TOKEN_DTYPE,
    CachingEncoder,
    resolve_vocabulary_path,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    random_text,
    sample_rows,
    tokenizer,
)
from tests.support import assert_rows

# Fragments that could tokenize differently depending on where the text is split.
EDGE_CASE_FRAGMENTS = [
    *"aZé1'.,! \n\t\r\x1c\x85\xa0 　́Σİ×中😀",
    "'s",
    "'re",
    "<|endoftext|>",
]


@cache
def encoder(name: str) -> CachingEncoder:
    return CachingEncoder(tokenizer(name).to_str())


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_DTYPE).tobytes()


@pytest.mark.parametrize("name", [STORAGE_VOCABULARY, PACKING_VOCABULARY])
@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert encoder(name).splits_words
    encoded = encoder(name).encode(pa.array(texts, pa.string()), end_id=7).to_pylist()
    assert encoded == [
        as_bytes([*reference_token_ids(text, name), 7]) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 500)
    for text in [random_text(40, seed % 4) for seed in range(12)]:
        encoded = encoder(STORAGE_VOCABULARY).encode(pa.array([text]))
        assert encoded.to_pylist() == [
            as_bytes(reference_token_ids(text, STORAGE_VOCABULARY))
        ]


def test_encodes_whole_text_when_tokens_span_words():
    cross_word_tokenizer = Tokenizer(
        models.BPE({"y": 0, " ": 1, "y ": 2}, [("y", " ")])
    )
    encoded = CachingEncoder(cross_word_tokenizer.to_str()).encode(pa.array(["y y"]))
    assert encoded.to_pylist() == [as_bytes([2, 0])]


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
@pytest.mark.parametrize("count", [1, BLOCK_SIZE - 1, BLOCK_SIZE, 33 * BLOCK_SIZE + 1])
def test_blocks_round_trip_at_every_bit_width(count, percentile):
    rng = np.random.default_rng(count)
    bit_widths = np.arange(count) // BLOCK_SIZE % 33
    values = rng.integers(0, 1 << bit_widths)
    values[rng.random(count) < 0.03] = 2**32 - 1
    encoded, sizes = encode_blocks(values, percentile)
    assert len(encoded) == sizes.sum()
    assert (
        decode_blocks(encoded, sizes_to_offsets(sizes)[:-1])[:count] == values
    ).all()


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 1_000_000 + np.arange(BLOCK_SIZE) % 16
    values[[3, 200]] += 4_000
    header_bytes = 8
    packed_bytes = BLOCK_SIZE * 4 // 8
    exception_bytes = 2 * 2
    assert (
        len(encode_blocks(values, 90)[0])
        == header_bytes + packed_bytes + exception_bytes
    )
    assert len(encode_blocks(values, 100)[0]) == header_bytes + BLOCK_SIZE * 12 // 8


def test_shard_reader_reads_arbitrary_ranges_via_block_index():
    ids = np.random.default_rng(0).integers(0, 50_000, 3_000).tolist()
    parts = [ids[:100], [], ids[100:]]
    sink = pa.BufferOutputStream()
    write_shard(
        [pa.record_batch({"doc_id": [5], "ids": [as_bytes(p)]}) for p in parts],
        sink,
        90,
    )
    buffer = sink.getvalue()
    reader = ShardReader(pa.BufferReader(buffer))
    assert reader.offsets.tolist() == [0, 100, 100, 3_000]
    for start, stop in [(0, 3_000), (255, 257), (512, 512), (700, 700), (2_999, 3_000)]:
        assert reader.read(start, stop).tolist() == ids[start:stop]
    with pytest.raises(ValueError, match="Not a complete"):
        ShardReader(pa.BufferReader(buffer[:-1]))


def reference_token_stream(rows: list[tuple]) -> list[tuple]:
    encoded = [
        (row[0], as_bytes([*reference_token_ids(row[1], STORAGE_VOCABULARY), 0]))
        for row in rows
    ]
    encoded.sort(key=lambda row: (row[0] is not None, row))
    offsets = accumulate((len(ids) // 4 for _, ids in encoded), initial=0)
    return [(doc_id, start, ids) for (doc_id, ids), start in zip(encoded, offsets)]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [
        *((doc_id, random_text(40, doc_id), "a") for doc_id in range(60, 0, -1)),
        *EDGE_CASE_ROWS,
    ]
    output_dir = str(tmp_path)
    vocabulary_path = resolve_vocabulary_path(STORAGE_VOCABULARY)
    write_token_files(
        documents(spark, rows), output_dir, vocabulary_path, end_id=0, shards=4
    )
    # Simulate a partial file left behind by a task whose executor was lost.
    Path(output_dir, "shards", "0000001-lost.pfor").write_bytes(b"half a file")
    assert read_manifest(spark, output_dir).count() == 4
    assert_rows(read_token_files(spark, output_dir), reference_token_stream(rows))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, rows), output_dir, vocabulary_path, end_id=0)


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, None, None)], [(1, 0, b"")])]
)
def test_corpus_without_tokens_round_trips(spark, tmp_path, rows, expected):
    vocabulary_path = resolve_vocabulary_path(STORAGE_VOCABULARY)
    write_token_files(
        documents(spark, rows), str(tmp_path), vocabulary_path, end_id=None
    )
    assert_rows(read_token_files(spark, str(tmp_path)), expected)


def test_job_returns_offsets_token_counts_and_checksums(spark, small_sample_dir):
    stream = reference_token_stream(sample_rows(small_sample_dir))
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids)) for doc_id, start, ids in stream
    ]
    assert_rows(jobs.token_files(spark, small_sample_dir), expected)
