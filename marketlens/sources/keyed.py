"""A merge-on-read table with one row per key. Upsert cost scales with the load, not the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.joins import estimate_input_bytes
from marketlens.sources.stored import Reduction, StoredTable

_COMPACTION_SHARE = 0.25
_MOST_CHANGE_FILES = 64
_SMALL_FILE_BYTES = 8 << 20


class KeyedTable:
    """A base table at ``path``, plus a change log of recent loads at ``<path>_changes``.

    ``combine`` reduces rows to one per key, and must be idempotent and order-independent. Loads
    are appended to the change log, which is compacted into the base table once it reaches a quarter
    of the base table's size. This keeps write amplification at about 5x.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Reduction,
    ) -> None:
        self._settled = StoredTable(spark, path, schema)
        self._changes = StoredTable(spark, f"{path}_changes", schema)
        self._key, self._combine = list(key), combine

    def upsert(self, df: DataFrame, load_name: str | None = None) -> None:
        """Insert new keys and update existing ones."""
        self._changes.append(self._combine(df), load_name)
        changes = self._changes.read()
        size_bytes = estimate_input_bytes(changes)
        file_count = len(changes.inputFiles())
        if size_bytes >= _COMPACTION_SHARE * estimate_input_bytes(self._settled.read()):
            self.compact()
        elif file_count > _MOST_CHANGE_FILES + size_bytes // _SMALL_FILE_BYTES:
            self._changes.replace(self._combine(changes).hint("rebalance"))

    def compact(self) -> None:
        """Merge the change log into the base table, so that ``path`` is up to date on its own."""
        self._settled.replace(self.read())
        self._changes.replace(self._changes.read().limit(0))

    def read(self, filter_keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally limited to those matching ``filter_keys``."""
        base = self._settled.read()
        changes = self._changes.read()
        if filter_keys is not None:
            return self._combine(
                base.union(changes).join(filter_keys, filter_keys.columns, "left_semi")
            )
        changed_keys = changes.select(self._key)
        return base.join(changed_keys, self._key, "left_anti").unionByName(
            self.read(changed_keys)
        )
