"""Tokenize documents using a vocabulary file from the ``tokenizers`` library.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. This is much
cheaper in Spark than arrays, and ``numpy.frombuffer(ids, TOKEN_DTYPE)`` reads them without copying.
"""

import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from marketlens.llm.batches import (
    Batches,
    build_binary_array,
    flatten_binary_array,
    map_batches,
    split_batches,
)
from marketlens.llm.columns import text_or_empty

TOKEN_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 24 << 20
_ENCODE_BATCH_BYTES = 1 << 20
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")
_PROBE_TEXT = f"It's 1,250.5 km,  they said.\nÉté, déjà vu...\n\n Next\tline, (end) {_LETTERS}. \n"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (length(ids) / TOKEN_DTYPE.itemsize).cast("long")


def _mark_pretoken_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes before which a word-level pre-tokenizer always splits.

    These are a space or line feed after a visible character, a full stop or comma after an ASCII
    letter, and a visible ASCII character after such a line feed.
    """
    is_graphic = (data > 0x20) & (data < 0x7F)
    ends_visible_char = is_graphic.copy()
    # Two-byte characters from U+00C0 onward are never whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_line_feed = data == ord("\n")

    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = ends_visible_char[:-1] & ((data[1:] == ord(" ")) | is_line_feed[1:])
    starts[1:-1] |= starts[:-2] & is_line_feed[:-1] & is_graphic[1:]
    starts[1:-1] |= is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return starts


class CachingEncoder:
    """Tokenizer wrapper that produces identical ids but caches them for each distinct word.

    Words of Latin letters are passed directly to the model, since normalization and
    pre-tokenization would take twice as long as the merges. If either optimization changes the ids
    of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        # Store the cache as two flat arrays, which use far less memory than a dict.
        self._pieces = self._ids = pa.array([], pa.binary())
        self._spellings = {
            ord(letter): self._as_model_sees(letter) for letter in _LETTERS
        }
        self._spellings[ord(" ")] = self._as_model_sees(" a").removesuffix(
            self._as_model_sees("a")
        )

        probe = _PROBE_TEXT.encode()
        offsets = [
            0,
            *np.flatnonzero(_mark_pretoken_boundaries(np.frombuffer(probe, np.uint8))),
            len(probe),
        ]
        self.splits_words = True
        piecewise_ids = b"".join(
            self._ask(probe[start:stop]) for start, stop in pairwise(offsets)
        )
        self.splits_words = piecewise_ids == self._ask(probe)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Return the token ids of each non-null text, followed by ``end_id`` if given."""
        data, text_offsets = flatten_binary_array(texts)
        starts = (
            _mark_pretoken_boundaries(data)
            if self.splits_words
            else np.zeros(len(data) + 1, bool)
        )
        starts[text_offsets] = True
        piece_offsets = np.flatnonzero(starts)
        first_pieces = np.searchsorted(piece_offsets, text_offsets)
        pieces = build_binary_array(data, piece_offsets).dictionary_encode()

        end_bytes = np.array([] if end_id is None else [end_id], TOKEN_DTYPE).tobytes()
        piece_ids = pa.concat_arrays(
            [self._look_up(pieces.dictionary), pa.array([end_bytes])]
        )
        indices = np.insert(
            pieces.indices.to_numpy(), first_pieces[1:], len(piece_ids) - 1
        )
        ids, id_offsets = flatten_binary_array(piece_ids.take(indices))
        return build_binary_array(
            ids, id_offsets[first_pieces + np.arange(len(first_pieces))]
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces, encoding and caching any misses.

        A full cache evicts its newer half, since the older half holds the more frequent words.
        """
        if self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        matches = pc.index_in(self._pieces, value_set=pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        misses = pieces.filter(is_miss)
        cache_indices[is_miss] = len(self._pieces) + np.arange(len(misses))
        new_ids = pa.array(
            map(self._ask, misses.to_numpy(zero_copy_only=False)), pa.binary()
        )
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _ask(self, piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if self.splits_words and _PLAIN_WORD_PATTERN.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spellings))
            ]
        else:
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        return array("I", ids).tobytes()

    def _as_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        return text


def map_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int | None,
    transform: Callable[[Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Tokenize each row's full ``text`` and apply ``transform`` to each partition's batches.

    The batches contain ``doc_id`` and ``ids`` and stay in the Python worker that produced them.
    Null texts are treated as empty, null ids are preserved, and other columns are ignored. The only
    special token added is ``end_id``. Only the driver needs access to ``vocabulary_path``.
    """
    tokenizer_json = Path(vocabulary_path).read_text(encoding="utf-8")

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in split_batches(batches, "text", _ENCODE_BATCH_BYTES):
            encoder = encoder or CachingEncoder(tokenizer_json)
            ids = encoder.encode(batch["text"], end_id)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(texts, lambda batches: transform(encode(batches)), schema)


def tokenize(
    docs: DataFrame, vocabulary_path: str, end_id: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``; see ``map_tokens`` for encoding details."""
    return map_tokens(docs, vocabulary_path, end_id, iter, "doc_id long, ids binary")
