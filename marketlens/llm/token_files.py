"""Store a corpus in compressed shard files as a single token id stream ordered by ``doc_id``.

The output folder contains the files under ``shards`` and a Parquet ``manifest`` that lists them.
Each task attempt writes a uniquely named file, which becomes part of the corpus only when Spark
commits the manifest. A lost executor therefore leaves at worst an orphaned file.

Shard file layout, with all numbers stored as little-endian 64-bit integers:

    blocks             token ids, encoded with ``pfor``
    block index        byte offset of each block, plus the end offset of the last
    document offsets   token offset of each document, plus the end offset of the last
    document ids       followed by a null mask with one byte per id (1 means null)
    footer             block count, document count and an eight-byte magic number
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx
from tokenizers import Tokenizer

from marketlens.llm.batches import (
    Batches,
    build_binary_array,
    flatten_binary_array,
    map_batches,
    sizes_to_offsets,
    find_run_starts,
    split_batches,
)
from marketlens.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from marketlens.llm.tokenizing import TOKEN_DTYPE, map_tokens
from marketlens.operators.joins import get_shuffle_partitions

_MAGIC = b"PFORIDS1"
_FOOTER_FORMAT = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_INT64_DTYPE = np.dtype("<i8")
_MANIFEST_SCHEMA = (
    "shard long, file string, n_documents long, n_tokens long, n_bytes long"
)
_TOKENS_PER_READ = 1 << 19


def write_shard(
    batches: Batches, file: pa.NativeFile, percentile: float
) -> tuple[int, int]:
    """Stream ``doc_id`` and ``ids`` rows to a file and return the document and token counts."""
    block_sizes, lengths, doc_ids = [np.zeros(0, _INT64_DTYPE)], [], []

    def write_blocks(ids: np.ndarray) -> None:
        if len(ids):
            encoded, sizes = encode_blocks(ids, percentile)
            file.write(encoded)
            block_sizes.append(sizes)

    pending_ids = np.zeros(0, TOKEN_DTYPE)
    for batch in split_batches(batches, "ids"):
        data, offsets = flatten_binary_array(batch["ids"])
        lengths += (np.diff(offsets) // TOKEN_DTYPE.itemsize).tolist()
        doc_ids += batch["doc_id"].to_pylist()
        ids = np.concatenate([pending_ids, data.view(TOKEN_DTYPE)])
        full_blocks, pending_ids = np.split(ids, [len(ids) // BLOCK_SIZE * BLOCK_SIZE])
        write_blocks(full_blocks)
    write_blocks(pending_ids)

    block_index = sizes_to_offsets(np.concatenate(block_sizes))
    for section in (
        block_index,
        sizes_to_offsets(lengths),
        [doc_id or 0 for doc_id in doc_ids],
    ):
        file.write(np.asarray(section, _INT64_DTYPE).tobytes())
    file.write(bytes(doc_id is None for doc_id in doc_ids))
    file.write(struct.pack(_FOOTER_FORMAT, len(block_index) - 1, len(doc_ids), _MAGIC))
    return len(doc_ids), sum(lengths)


class ShardReader:
    """Random-access reader for the token ids in an open shard file."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_start = max(0, file.size() - _FOOTER_BYTES)
        footer = file.read_at(_FOOTER_BYTES, footer_start)
        if not footer.endswith(_MAGIC):
            raise ValueError("Not a complete token shard")
        n_blocks, n_docs, _ = struct.unpack(_FOOTER_FORMAT, footer)
        n_values = n_blocks + 2 * n_docs + 2
        metadata_size = n_values * _INT64_DTYPE.itemsize + n_docs
        metadata = file.read_at(metadata_size, footer_start - metadata_size)
        values = np.frombuffer(metadata, _INT64_DTYPE, n_values)
        self._file = file
        self._block_index, self.offsets, ids = np.split(
            values, [n_blocks + 1, n_values - n_docs]
        )
        self.doc_ids = pa.array(
            ids, mask=np.frombuffer(metadata, bool, n_docs, values.nbytes)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        first_block = start // BLOCK_SIZE
        index = self._block_index[
            first_block : (stop + BLOCK_SIZE - 1) // BLOCK_SIZE + 1
        ]
        encoded = self._file.read_at(index[-1] - index[0], index[0])
        ids = decode_blocks(encoded, index[:-1] - index[0])
        return ids[start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE]


def _compute_shard_bounds(docs: DataFrame, shards: int) -> np.ndarray:
    """Return the lower bound of every shard except the first, scanning only ``doc_id``."""
    probabilities = [i / shards for i in range(shards)]
    quantiles = percentile_approx(
        col("doc_id").cast("long"), probabilities, 10 * shards
    )
    return np.array(docs.select(quantiles).first()[0] or [], np.int64)[1:]


def _cast_token_ids(
    batch: pa.RecordBatch, from_dtype: np.dtype, to_dtype: np.dtype
) -> pa.RecordBatch:
    data, offsets = flatten_binary_array(batch["ids"])
    ids = build_binary_array(
        data.view(from_dtype).astype(to_dtype), offsets // from_dtype.itemsize
    )
    return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary_path: str,
    end_id: int | None,
    shards: int | None = None,
    percentile: float = 90,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``folder`` must not already contain a corpus and must be accessible to executors through
    ``pyarrow.fs``. Up to ``shards`` files are written, by default one per shuffle partition.
    ``percentile`` is the percentage of each block's ids that are packed without a PFOR exception.

    Null texts are treated as empty. Null ids sort first, and rows with duplicate ids are all kept,
    ordered by their encoded bytes. Empty input writes an empty manifest. Other columns are ignored.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100")
    shards = shards or get_shuffle_partitions(docs)
    bounds = _compute_shard_bounds(docs, shards)
    # Downcast token ids to the smallest dtype that fits them to reduce shuffle size.
    max_token_id = max(
        *Tokenizer.from_file(vocabulary_path).get_vocab().values(), end_id or 0
    )
    shuffle_dtype = np.min_scalar_type(max_token_id)

    def assign_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            shard_ids = pa.array(np.searchsorted(bounds, doc_ids, "right"), pa.int32())
            yield _cast_token_ids(batch, TOKEN_DTYPE, shuffle_dtype).append_column(
                "shard", shard_ids
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"shards/{shard_id:07d}-{uuid.uuid4().hex}.pfor"
        filesystem, root = FileSystem.from_uri(folder)
        filesystem.create_dir(f"{root}/shards")
        upcast = (
            _cast_token_ids(batch, shuffle_dtype, TOKEN_DTYPE)
            for batch in chain([first], batches)
        )
        with filesystem.open_output_stream(f"{root}/{file_name}") as file:
            n_documents, n_tokens = write_shard(upcast, file, percentile)
            stats = {
                "n_documents": n_documents,
                "n_tokens": n_tokens,
                "n_bytes": file.tell(),
            }
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard_id, "file": file_name, **stats}]
        )

    # Avoid Spark's range partitioning: it samples its input, which would tokenize every text twice.
    tokens = map_tokens(
        docs,
        vocabulary_path,
        end_id,
        assign_shards,
        "doc_id long, ids binary, shard int",
    )
    sorted_tokens = tokens.repartitionById(shards, "shard").sortWithinPartitions(
        "doc_id", "ids"
    )
    map_batches(sorted_tokens, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard file, with its sizes and global token offset (``start``)."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    end_offset = F.sum("n_tokens").over(Window.orderBy("shard"))
    return manifest.withColumn("start", end_offset - col("n_tokens"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset (``start``) and ``ids``."""

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(folder)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{shard['file']}") as file:
                yield from _read_document_batches(ShardReader(file), shard["start"])

    manifest = read_manifest(spark, folder)
    repartitioned = manifest.repartition(get_shuffle_partitions(manifest))
    return map_batches(
        repartitioned, read_partition, "doc_id long, start long, ids binary"
    )


def _read_document_batches(
    reader: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    batch_starts = find_run_starts(reader.offsets[:-1] // _TOKENS_PER_READ)
    for first, stop in pairwise([*batch_starts, len(reader.doc_ids)]):
        offsets = reader.offsets[first : stop + 1]
        ids = build_binary_array(
            reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
        )
        starts = shard_start + offsets[:-1]
        yield pa.record_batch(
            {"doc_id": reader.doc_ids[first:stop], "start": starts, "ids": ids}
        )
