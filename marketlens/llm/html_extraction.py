"""Extract the main text of web pages with a recurrent block labeller.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model"
(2020). A page is modelled as a sequence of leaf blocks. Each block is encoded as a feature vector
of its tag path and hashed words, and a bidirectional LSTM labels it with the whole page as context.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress, pairwise
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, pmod, xxhash64

from marketlens.llm import bilstm
from marketlens.llm.batches import (
    Batches,
    get_dictionary_values,
    map_batches,
    sizes_to_offsets,
    split_batches,
)
from marketlens.llm.columns import text_or_empty
from marketlens.llm.html_blocks import NUM_MEASURES, PATH_BITS, Block, parse_blocks
from marketlens.llm.page_labels import LabelledPage, RandomLayout, self_labelled

_WORD_BUCKETS = 128
_BLOCKS_PER_MATMUL = 8_192
_BLOCKS_PER_EXAMPLE = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits: the number of sampled pages, synthetic layouts and optimizer steps."""

    sample_pages: int = 300
    layouts: int = 2_000
    steps: int = 500
    seed: int = 0


def vectorize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Return one feature row per block: tag path bits, measures and hashed term frequencies."""
    packed = b"".join(
        block.path.to_bytes((PATH_BITS + 7) // 8, "little") for block in blocks
    )
    paths = np.frombuffer(packed, np.uint8).reshape(len(blocks), -1)
    paths = np.unpackbits(paths, axis=1, count=PATH_BITS, bitorder="little")
    measures = np.array([block.measures for block in blocks], np.float32).reshape(
        -1, NUM_MEASURES
    )

    words = pc.split_pattern(
        pc.ascii_lower(pa.array([block.text for block in blocks])), " "
    )
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    buckets = (
        np.fromiter(map(crc32, get_dictionary_values(encoded)), np.int64)
        % _WORD_BUCKETS
    )
    row_indices = pc.list_parent_indices(words).to_numpy()
    flat_indices = row_indices * _WORD_BUCKETS + buckets[encoded.indices.to_numpy()]
    counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        len(blocks), -1
    )
    # Smooth the denominator so a single word in a short block doesn't outweigh the path features.
    term_frequencies = counts / (counts.sum(axis=1, keepdims=True) + 4)
    return np.concatenate([paths, measures, term_frequencies], axis=1, dtype=np.float32)


@dataclass(frozen=True)
class BlockLabeller:
    """A trained model that labels blocks as main text or boilerplate (tens of kilobytes in size)."""

    weights: bilstm.Weights

    @classmethod
    def from_labels(
        cls, pages: Sequence[LabelledPage], config: TrainingConfig = TrainingConfig()
    ) -> "BlockLabeller":
        """Train on pages with labelled blocks. Long pages are split into multiple examples."""
        examples = []
        for blocks, labels in pages:
            split_indices = range(_BLOCKS_PER_EXAMPLE, len(blocks), _BLOCKS_PER_EXAMPLE)
            chunks = np.split(vectorize_blocks(blocks), split_indices), np.split(
                np.float32(labels), split_indices
            )
            examples += zip(*chunks)
        return cls(bilstm.train(examples, config.steps, config.seed))

    @classmethod
    def from_pages(
        cls, pages: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "BlockLabeller":
        """Train on unlabelled pages, using a sample of ``html`` determined only by the row values."""
        sample = [
            parse_blocks(html) for html in _sample_pages(pages, config.sample_pages)
        ]
        words = [
            word for blocks in sample for block in blocks for word in block.text.split()
        ]
        rng = Random(config.seed)
        layouts = [RandomLayout(words, rng).labelled() for _ in range(config.layouts)]
        return cls.from_labels(
            [*filter(None, map(self_labelled, sample)), *layouts], config
        )

    def label(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """Return a boolean mask of the main-text blocks for each page."""
        blocks = list(chain.from_iterable(pages))
        lengths = np.array([len(page) for page in pages], np.int64)
        is_main = np.zeros(0, bool)
        if blocks:
            starts = range(0, len(blocks), _BLOCKS_PER_MATMUL)
            features = (
                vectorize_blocks(blocks[start : start + _BLOCKS_PER_MATMUL])
                for start in starts
            )
            embeddings = np.concatenate(
                [bilstm.embed(self.weights, chunk) for chunk in features]
            )
            is_main = bilstm.compute_logits(self.weights, embeddings, lengths) > 0
        return [
            is_main[start:stop] for start, stop in pairwise(sizes_to_offsets(lengths))
        ]

    def main_texts(self, html_pages: Sequence[str]) -> list[str]:
        """Return each page's main-text blocks in order, separated by blank lines."""
        pages = [parse_blocks(html) for html in html_pages]
        main_blocks = map(compress, pages, self.label(pages))
        return ["\n\n".join(block.text for block in blocks) for blocks in main_blocks]


def _sample_pages(pages: DataFrame, sample_size: int) -> list[str]:
    """Sample the pages with the lowest hashes, prefiltering the scan to about twice the sample size."""
    hash_range = 1 << 62
    hashed = pages.select(
        pmod(xxhash64("page_id", "url"), hash_range).alias("draw"), "html"
    )
    candidates = hashed.filter(
        col("draw") < hash_range * min(1.0, 2 * sample_size / max(1, pages.count()))
    )
    return [
        row.html
        for row in candidates.dropna()
        .orderBy("draw", "html")
        .limit(sample_size)
        .collect()
    ]


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for each row.

    ``html`` is parsed in full, however long or malformed. A null page, or one with no main text,
    yields an empty string. Rows are processed independently, so null and duplicate ids and URLs
    pass through. Empty input returns no rows. Other columns are ignored.
    """

    def extract_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            texts = pa.array(
                labeller.main_texts(batch["text"].to_pylist()), pa.string()
            )
            yield batch.drop_columns("text").append_column("text", texts)

    html_pages = pages.select("page_id", "url", text_or_empty("html").alias("text"))
    extracted = map_batches(html_pages, extract_batches, html_pages.schema)
    return extracted.withColumn("n_chars", length("text").cast("long"))
