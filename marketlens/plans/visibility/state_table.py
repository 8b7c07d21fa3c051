"""An incrementally maintained table of each job's current visibility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode_outer, sort_array

from marketlens.functions.typed_text import parse_ids
from marketlens.operators.history import get_latest_records
from marketlens.sources.keyed import KeyedTable


class VisibilityState:
    """One row per job with its latest epoch, and the minimum state and all rule ids at that epoch.

    The merge is associative, commutative and idempotent, so loads can be late, replayed or out of
    order. A load writes one row for each job it contains, regardless of the table's size.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._jobs = KeyedTable(
            spark,
            f"{folder}/job_visibility",
            "job_id bigint, last_epoch bigint, state int, rule_ids array<bigint>",
            ["job_id"],
            _merge_job_states,
        )

    def apply(self, updates: DataFrame, load_name: str | None = None) -> None:
        """Upsert one load of the change log. A repeated ``load_name`` is skipped without a scan."""
        job_states = updates.select(
            "job_id",
            col("epoch").alias("last_epoch"),
            "state",
            parse_ids("rule_ids").alias("rule_ids"),
        )
        self._jobs.upsert(job_states, load_name)

    def result(self) -> DataFrame:
        """Return the current state of every job."""
        return self._jobs.read()


def _merge_job_states(rows: DataFrame) -> DataFrame:
    return (
        get_latest_records(rows, ["job_id"], "last_epoch")
        .withColumn("rule_id", explode_outer("rule_ids"))
        .groupBy("job_id", "last_epoch")
        .agg(
            F.min("state").alias("state"),
            sort_array(collect_set("rule_id")).alias("rule_ids"),
        )
    )
