"""Packing documents into training sequences using bounded-space best-fit bin packing.

Based on Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
Each partition is packed as it is read, so only tokens in windows that are still open at the end of
the partition are shuffled.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.batches import Batches
from marketlens.llm.tokenizing import TOKEN_DTYPE, map_tokens, token_count
from marketlens.sources.workspace import materialize

_INT64_COLUMNS = ("doc_id", "doc_tokens", "start", "sequence_id", "offset")
_PLACEMENT_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _INT64_COLUMNS),
        ("ids", pa.binary()),
        ("is_open", pa.bool_()),
    ]
)
_PARTITION_SHIFT = 32
_WINDOWS_PER_BATCH = 256
_get_remaining_capacity = attrgetter("room")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, and limits on the memory and padding used to avoid splitting documents."""

    length: int = 2048
    open_windows: int = 64
    max_padding: int = 8
    partitions_per_merge: int = 8

    def __post_init__(self) -> None:
        if (
            min(
                self.length,
                self.open_windows,
                self.partitions_per_merge,
                self.max_padding + 1,
            )
            < 1
        ):
            raise ValueError(
                f"Sizes must be positive and the padding not negative: {self}"
            )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview

    @property
    def length(self) -> int:
        """The number of tokens in the piece."""
        return len(self.ids) // TOKEN_DTYPE.itemsize


@dataclass
class Window:
    """A training sequence being packed, with ``room`` tokens of remaining capacity."""

    sequence_id: int
    room: int
    pieces: list[Piece] = field(default_factory=list)
    is_open: bool = False

    def take(self, piece: Piece) -> Piece | None:
        """Append as much of a piece as fits and return the remainder, if any."""
        num_tokens = min(self.room, piece.length)
        num_bytes = num_tokens * TOKEN_DTYPE.itemsize
        self.pieces.append(piece._replace(ids=piece.ids[:num_bytes]))
        self.room -= num_tokens
        remainder = piece._replace(
            start=piece.start + num_tokens, ids=piece.ids[num_bytes:]
        )
        return remainder if remainder.length else None


def pack_online(
    pieces: Iterable[Piece], config: PackingConfig, first_sequence_id: int = 0
) -> Iterator[Window]:
    """Pack pieces by best fit, yielding windows as they close, followed by those still open.

    Each piece goes to the open window with the smallest remaining capacity that fits it. If none
    fits and the open window limit is reached, the fullest window is closed. If that window would
    exceed ``max_padding``, it is first filled with a prefix of the piece.
    """
    sequence_ids = count(first_sequence_id)
    open_windows: list[Window] = []
    for piece in pieces:
        while piece is not None:
            best_fit_index = bisect_left(
                open_windows, piece.length, key=_get_remaining_capacity
            )
            if best_fit_index < len(open_windows):
                window = open_windows.pop(best_fit_index)
            elif (
                piece.length >= config.length or len(open_windows) < config.open_windows
            ):
                window = Window(next(sequence_ids), config.length)
            elif (window := open_windows.pop(0)).room <= config.max_padding:
                yield window
                continue
            piece = window.take(piece)
            if window.room:
                insort(open_windows, window, key=_get_remaining_capacity)
            else:
                yield window
    for window in open_windows:
        window.is_open = True
        yield window


def merge_partial_windows(
    windows: Iterable[Window], max_padding: int
) -> Iterator[Window]:
    """Fill the fullest windows from the emptiest, so only the last can exceed ``max_padding``."""
    sorted_windows = deque(sorted(windows, key=_get_remaining_capacity))
    while sorted_windows:
        fullest = sorted_windows.popleft()
        while sorted_windows and fullest.room > max_padding:
            emptiest = sorted_windows[-1]
            capacity_before = fullest.room
            if remainder := fullest.take(emptiest.pieces.pop()):
                emptiest.pieces.append(remainder)
            emptiest.room += capacity_before - fullest.room
            if not emptiest.pieces:
                sorted_windows.pop()
        yield fullest


def _windows_to_batches(windows: Iterator[Window]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(windows, _WINDOWS_PER_BATCH)):
        rows = []
        for window in chunk:
            offset = 0
            for piece in window.pieces:
                placement = (
                    piece.doc_id,
                    piece.doc_tokens,
                    piece.start,
                    window.sequence_id,
                    offset,
                )
                rows.append((*placement, bytes(piece.ids), window.is_open))
                offset += piece.length
        yield pa.record_batch(list(zip(*rows)), _PLACEMENT_SCHEMA)


def _batches_to_pieces(batches: Batches) -> Iterator[Piece]:
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
            yield Piece(doc_id, len(ids) // TOKEN_DTYPE.itemsize, 0, memoryview(ids))


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and return one row per packed piece.

    Each row holds the piece's ``doc_id``, ``start`` and ``length`` in the document, the document's
    token count (``doc_tokens``), the ``sequence_id`` and ``offset`` in that sequence, and the token
    ``ids``. Every token belongs to exactly one piece. A sequence needs at most ``max_padding``
    padding tokens, except the last of each merge group. Sequence ids are unique but not
    consecutive, and depend on the input partitioning.

    Null or empty text produces only the EOS token, and long text fills whole sequences first. Every
    row is packed, including duplicates and rows with a null id; ties go to the least recently
    updated window. Empty input returns no rows. Other columns are ignored.
    """

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        first_sequence_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
        return _windows_to_batches(
            pack_online(_batches_to_pieces(batches), config, first_sequence_id)
        )

    def merge_open_windows(open_pieces: pa.Table) -> pa.Table:
        windows: dict[int, Window] = {}
        sorted_pieces = open_pieces.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        for row in sorted_pieces.to_pylist():
            piece = Piece(
                row["doc_id"], row["doc_tokens"], row["start"], memoryview(row["ids"])
            )
            sequence_id = row["sequence_id"]
            windows.setdefault(sequence_id, Window(sequence_id, config.length)).take(
                piece
            )
        merged = merge_partial_windows(windows.values(), config.max_padding)
        return pa.Table.from_batches(_windows_to_batches(merged), _PLACEMENT_SCHEMA)

    # Materialize so that closed and open windows come from the same task attempt.
    schema = from_arrow_schema(_PLACEMENT_SCHEMA)
    placements = materialize(
        map_tokens(docs, vocabulary, eos_id, pack_partition, schema), "windows"
    )
    partition_id = shiftright("sequence_id", _PARTITION_SHIFT)
    merge_groups = placements.where("is_open").groupBy(
        floor(partition_id / config.partitions_per_merge)
    )
    pieces = placements.where(~col("is_open")).unionByName(
        merge_groups.applyInArrow(merge_open_windows, schema)
    )
    length = token_count("ids").alias("length")
    return pieces.select(
        "doc_id", "start", length, "doc_tokens", "sequence_id", "offset", "ids"
    )


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``length`` unless their token count is a power of two, which is already
    a valid batch shape.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )
    padding = lit(pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little"))
    padded_ids = rpad("ids", length * TOKEN_DTYPE.itemsize, padding)
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded_ids)
    )
