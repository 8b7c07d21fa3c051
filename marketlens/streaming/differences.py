"""Incremental aggregation over per-key state, at a cost that depends only on the batch size.

A streaming aggregation emits a key's new value but not its old one, so it can't retract the key's
previous contribution to a downstream aggregate. This module keeps each key's value in Spark's state
store, and each batch emits the delta between its keys' new and previous contributions.
"""

import pickle
import sys
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from itertools import repeat

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to 64 consecutive keys share one state store entry, which amortizes the Python call overhead.
_BLOCK_BITS = 6


class KeyState(ABC):
    """Per-key state logic. The key is the first column and must be a non-null long."""

    @abstractmethod
    def condense(self, table: pa.Table) -> pa.Table:
        """Pre-aggregate rows to reduce shuffle volume for hot keys without changing the result."""

    @abstractmethod
    def advance(self, value: tuple | None, row: tuple) -> tuple:
        """Return a key's state value after applying ``row``, which excludes the key column."""

    @abstractmethod
    def contributions(self, value: tuple) -> Iterable[tuple[tuple, tuple]]:
        """Yield ``(group, measures)`` for each output group that a key contributes to."""


class JobFeeds(KeyState):
    """Per-job state: the latest epoch, its minimum feed ID, and whether any row in it is hidden."""

    def condense(self, table: pa.Table) -> pa.Table:
        join_keys = ["job_id", "epoch"]
        max_epochs = (
            table.group_by("job_id")
            .aggregate([("epoch", "max")])
            .rename_columns(join_keys)
        )
        latest = table.join(max_epochs, join_keys, join_type="left semi").group_by(
            join_keys
        )
        return latest.aggregate([("feed_id", "min"), ("is_hidden", "any")])

    def advance(self, value: tuple | None, row: tuple) -> tuple:
        if value is None or value[0] != row[0]:
            return max(value or row, row)
        return row[0], min(value[1], row[1]), value[2] or row[2]

    def contributions(self, value: tuple) -> Iterable[tuple[tuple, tuple]]:
        _, feed_id, is_hidden = value
        yield (feed_id,), (1, int(is_hidden))


class OrderLines(KeyState):
    """Per-order state: header counts by date and status, and total lines, units and amount."""

    def condense(self, table: pa.Table) -> pa.Table:
        group_cols = table.column_names[:3]
        measure_cols = table.column_names[3:]
        return table.group_by(group_cols).aggregate(
            [(column, "sum") for column in measure_cols]
        )

    def advance(self, value: tuple | None, row: tuple) -> tuple:
        header_counts, totals = value or ({}, (0, 0, 0))
        order_date, status, count, *measures = row
        if count:
            header_counts[order_date, status] = (
                header_counts.get((order_date, status), 0) + count
            )
        return header_counts, tuple(
            total + measure for total, measure in zip(totals, measures)
        )

    def contributions(self, value: tuple) -> Iterable[tuple[tuple, tuple]]:
        header_counts, (lines, units, amount) = value
        for header, count in header_counts.items() if lines else ():
            yield header, (count * lines, count * units, count * amount)


def stream_deltas(
    df: DataFrame, key_state: KeyState, output_schema: StructType
) -> DataFrame:
    """Stream per-batch deltas. ``output_schema`` must list grouping columns before measures."""
    # Widen ints to longs, since sums of 32-bit values need 64 bits.
    df = df.withColumns(
        {c: col(c).cast("long") for c, dtype in df.dtypes if dtype == "int"}
    )

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = key_state.condense(pa.Table.from_batches([batch]))
            yield from aggregated.rename_columns(batch.column_names).to_batches()

    def update_state(
        block_key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        values = pickle.loads(state.get[0]) if state.exists else {}
        updated_keys, deltas = set(), {}

        def accumulate_deltas(value: tuple, sign: int) -> None:
            for group, measures in key_state.contributions(value):
                totals = deltas.get(group, repeat(0))
                deltas[group] = [
                    total + sign * measure for total, measure in zip(totals, measures)
                ]

        for pdf in pdf_iter:
            for key, *row in pdf.to_numpy(object).tolist():
                if key in values and key not in updated_keys:
                    accumulate_deltas(values[key], -1)
                updated_keys.add(key)
                values[key] = key_state.advance(values.get(key), tuple(row[:-1]))
        for key in updated_keys:
            accumulate_deltas(values[key], +1)
        state.update((pickle.dumps(values),))
        if delta_rows := [
            (*group, *delta) for group, delta in deltas.items() if any(delta)
        ]:
            yield pd.DataFrame(delta_rows, columns=output_schema.names, dtype=object)

    return (
        df.mapInArrow(pre_aggregate, df.schema)
        .withColumn("block", shiftright(df.columns[0], _BLOCK_BITS))
        .groupBy("block")
        .applyInPandasWithState(
            update_state,
            output_schema,
            "keys binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
