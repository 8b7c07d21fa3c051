"""Landing table for validated job snapshots, partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, pmod, when
from pyspark.sql.types import StructType

from marketlens.functions.dates import SECONDS_PER_HOUR, Period, utc_day, to_utc_epoch
from marketlens.functions.typed_text import parse_timestamp
from marketlens.sources.schemas import SCHEMAS, require_schema
from marketlens.sources.stored import StoredTable

_TABLE = "job_snapshots"
_GOOD, _QUARANTINED = "good", "quarantined"


class SnapshotLanding:
    """A snapshot table partitioned by UTC day and validation outcome (good or quarantined).

    A load overwrites both outcome partitions of every day in its input and leaves other days
    unchanged. Callers must therefore pass complete days, including late-arriving rows.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        metadata_fields = StructType.fromDDL(
            "reason string, snapshot_day date, outcome string"
        )
        schema = StructType([*SCHEMAS[_TABLE], *metadata_fields])
        self._days = StoredTable(
            spark, f"{base_dir}/{_TABLE}", schema, ["snapshot_day", "outcome"]
        )

    def land(self, snapshots: DataFrame) -> None:
        """Write rows unchanged, quarantining any whose ``snapshot_hour`` isn't their epoch's hour."""
        require_schema(snapshots, _TABLE)
        epoch, hour = col("epoch"), col("_hour")
        reason = (
            when(col("snapshot_hour").isNull(), "missing_hour")
            .when(hour.isNull(), "invalid_hour")
            .when(
                ~to_utc_epoch(hour).eqNullSafe(epoch - pmod(epoch, SECONDS_PER_HOUR)),
                "hour_differs_from_epoch",
            )
        )
        validated = snapshots.withColumn(
            "_hour", parse_timestamp("snapshot_hour")
        ).withColumns({"reason": reason, "snapshot_day": utc_day(epoch)})
        outcome = when(col("reason").isNull(), _GOOD).otherwise(_QUARANTINED)
        self._days.replace_partitions(validated.withColumn("outcome", outcome))

    def good_rows(self, period: Period | None = None) -> DataFrame:
        """Return the valid snapshots, pruning partitions to the days in ``period`` if given."""
        valid_df = self._days.read().filter(col("outcome") == _GOOD)
        if period:
            valid_df = valid_df.filter(period.holds_day(col("snapshot_day")))
        return valid_df.select(*SCHEMAS[_TABLE].names)

    def quarantined_rows(self) -> DataFrame:
        """Return the quarantined snapshots with their ``reason`` and ``snapshot_day``."""
        return self._days.read().filter(col("outcome") == _QUARANTINED).drop("outcome")

    def daily_counts(self) -> DataFrame:
        """Count valid rows, quarantined rows and distinct jobs with a valid row, per day."""
        is_valid = col("outcome") == _GOOD
        return (
            self._days.read()
            .groupBy("snapshot_day")
            .agg(
                count_if(is_valid).alias("stored_rows"),
                count_if(~is_valid).alias("quarantined_rows"),
                count_distinct(when(is_valid, col("job_id"))).alias("job_count"),
            )
        )
