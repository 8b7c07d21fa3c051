"""UTC dates, Monday-based weeks and reporting periods, independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    hour,
    lit,
    minute,
    month,
    second,
    trunc,
    unix_date,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
_UNIX_EPOCH = datetime(1970, 1, 1)


def to_epoch_day(epoch: Column) -> Column:
    """Convert epoch seconds to whole days since 1970-01-01."""
    return floor(epoch / SECONDS_PER_DAY)


def utc_day(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(to_epoch_day(epoch).try_cast("int"))


def to_utc_epoch(ts: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to epoch seconds."""
    midnight = unix_date(ts.cast("date")).cast("bigint") * SECONDS_PER_DAY
    return midnight + hour(ts) * SECONDS_PER_HOUR + minute(ts) * 60 + second(ts)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def _to_epoch_seconds(ts: datetime) -> int:
    return (ts - _UNIX_EPOCH) // timedelta(seconds=1)


@dataclass(frozen=True)
class Period:
    """An inclusive UTC time range whose bounds are naive datetimes."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends at {self.end}, before it starts at {self.start}"
            )

    @classmethod
    def of_days(cls, start: date, end: date | None = None) -> "Period":
        """Create a period of full days from ``start`` through ``end`` (default: ``start``)."""
        return cls(
            datetime.combine(start, time.min),
            datetime.combine(end or start, time(23, 59, 59)),
        )

    def holds_day(self, day: Column) -> Column:
        """Check whether a date falls within the period's date range."""
        return day.between(self.start.date().isoformat(), self.end.date().isoformat())

    def holds_epoch(self, epoch: Column) -> Column:
        """Check whether a Unix timestamp falls within the period."""
        return epoch.between(_to_epoch_seconds(self.start), _to_epoch_seconds(self.end))

    def reaches_epoch(self, epoch: Column) -> Column:
        """Check whether a Unix timestamp is at or before the end of the period."""
        return epoch <= _to_epoch_seconds(self.end)

    def holds_moment(self, ts: Column) -> Column:
        """Check whether a ``timestamp_ntz`` falls within the period."""
        start, end = (
            lit(str(bound)).cast("timestamp_ntz") for bound in (self.start, self.end)
        )
        return ts.between(start, end)

    def may_hold_text(self, raw: Column) -> Column:
        """Build a cheap pre-filter on raw date or hour strings, with no false negatives.

        Unlike a filter on the parsed value, this predicate is pushed down to the Parquet reader,
        enabling row group skipping and partition pruning. Strings with leading spaces sort outside
        the range, so they are always accepted.
        """
        start = self.start.date().isoformat()
        end = self.end.date().isoformat()
        return raw.between(start, end) | raw.startswith(end) | raw.startswith(" ")
