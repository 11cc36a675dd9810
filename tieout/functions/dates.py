"""Date, date range and timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def of(cls, start: date | str, end: date | str) -> DateRange:
        """Create a range from two dates or ``yyyy-MM-dd`` strings, rejecting any other input."""
        return cls(as_day(start), as_day(end))

    @classmethod
    def before(cls, day: date, num_days: int) -> DateRange:
        """Return the range of ``num_days`` days ending the day before ``day``."""
        return cls(day - timedelta(num_days), day - timedelta(1))

    @classmethod
    def spanning(cls, df: DataFrame) -> DateRange | None:
        """Return the range from the minimum to the maximum ``date``, or None if ``df`` is empty."""
        min_date, max_date = df.agg(F.min("date"), F.max("date")).first()
        return cls(min_date, max_date) if min_date else None

    def split(self, num_days: int) -> list[DateRange]:
        """Split into consecutive windows of ``num_days`` days; the last may be shorter."""
        if num_days < 1:
            raise ValueError("a window spans at least one day")
        max_offset = (self.end - self.start).days
        return [
            DateRange(
                self.start + timedelta(offset),
                self.start + timedelta(min(offset + num_days - 1, max_offset)),
            )
            for offset in range(0, max_offset + 1, num_days)
        ]

    def holds(self, day: Column) -> Column:
        """Check whether a date column is within the range."""
        return day.between(
            *(F.lit(bound.isoformat()).cast("date") for bound in (self.start, self.end))
        )

    def holds_text(self, text: Column) -> Column:
        """Check whether a string is a valid date in range; the bounds are pushed down to the scan."""
        return text.between(self.start.isoformat(), self.end.isoformat()) & is_day(text)


def as_day(value: date | str) -> date:
    """Parse a ``yyyy-MM-dd`` string, or return a date unchanged."""
    if isinstance(value, str) and re.fullmatch(_DATE_PATTERN, value):
        return date.fromisoformat(value)
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    raise ValueError(f"expected a date or yyyy-MM-dd text, got {value!r}")


def is_day(text: Column) -> Column:
    """Check whether a string is a valid date in strict ``yyyy-MM-dd`` format; never null."""
    return text.try_cast("date").isNotNull() & text.rlike(rf"\A{_DATE_PATTERN}\z")


def format_date_columns(df: DataFrame) -> DataFrame:
    """Format date columns as ``yyyy-MM-dd`` strings. Dates stay typed until the final output."""
    date_columns = [name for name, dtype in df.dtypes if dtype == "date"]
    return df.withColumns({name: F.col(name).cast("string") for name in date_columns})


def to_naive_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. A naive ``value`` is assumed to be in UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC."""
    return F.lit(to_naive_utc(value).isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return F.make_dt_interval(secs=F.lit(duration.total_seconds()))


def format_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_path_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd_HH-mm-ss`` for use in directory names."""
    return F.translate(format_timestamp(timestamp), " :", "_-")


def at_hour(day: Column, hour: int) -> Column:
    """Combine a date and an hour into a ``timestamp_ntz``."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour))


def next_at_hour(timestamp: Column, hour: int) -> Column:
    """Return the next occurrence of ``hour``:00 at or after ``timestamp``."""
    day = timestamp.cast("date")
    return at_hour(F.date_add(day, (timestamp > at_hour(day, hour)).cast("int")), hour)
