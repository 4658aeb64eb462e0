"""Date and time arithmetic on timezone-naive (`timestamp_ntz`) timestamps."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)
ONE_WEEK = timedelta(days=7)
SLOT_DURATION = timedelta(minutes=15)

# Match exactly `yyyy-MM-dd HH:mm:ss`. Unlike `$`, `\z` rejects a trailing newline.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`, with no lower bound if `first` is None."""

    first: date | None
    last: date

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last}"

    def __iter__(self) -> Iterator[date]:
        return (self.first + offset * ONE_DAY for offset in range(self.length))

    @classmethod
    def before(cls, run_date: date, days: int | None = None) -> "DateRange":
        """Return the `days` complete days before `run_date`, or all prior days if `days` is None."""
        return cls(
            None if days is None else run_date - days * ONE_DAY, run_date - ONE_DAY
        )

    @property
    def length(self) -> int:
        if self.first is None or self.first > self.last:
            raise ValueError(
                f"expected a first day that is not after the last one, got {self}"
            )
        return (self.last - self.first).days + 1

    def has_date(self, day: Column | str) -> Column:
        day = F.col(day) if isinstance(day, str) else day
        return (
            day <= self.last
            if self.first is None
            else day.between(self.first, self.last)
        )

    def has_time(self, time_col: str) -> Column:
        """Build a range filter comparing the raw column with literals, for predicate pushdown."""
        before_end = F.col(time_col) < timestamp_ntz_literal(self.last + ONE_DAY)
        if self.first is None:
            return before_end
        return before_end & (F.col(time_col) >= timestamp_ntz_literal(self.first))

    def dates(self) -> Column:
        """Return an array column of all dates in the range, in ascending order."""
        return F.sequence(
            F.lit(self.first), F.date_add(F.lit(self.first), self.length - 1)
        )


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def ordinal_seconds(time_col: str) -> Column:
    """Convert a timezone-naive timestamp to whole seconds since 0001-01-01."""
    return (F.col(time_col) - timestamp_ntz_literal(date.min)).cast("long")


def truncate_to_week(day: date) -> date:
    return day - day.weekday() * ONE_DAY


def truncate_to_slot(timestamp: datetime) -> datetime:
    """Truncate `timestamp` to the start of its 15-minute slot."""
    return timestamp - (timestamp - datetime.min) % SLOT_DURATION


def week_start(time_col: Column | str) -> Column:
    """Return the Monday of the week as a date."""
    return F.trunc(F.to_date(time_col), "week")


def month_start(time_col: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(F.to_date(time_col), "month")


def slot_start(time_col: Column | str) -> Column:
    """Return the start of the 15-minute tumbling window."""
    return F.window(time_col, f"{SLOT_DURATION.seconds} seconds").start


def format_hour_minute(time_col: Column | str) -> Column:
    """Format as `HH:mm`. `date_format` would shift times in the session time zone's DST gap."""
    return F.format_string("%02d:%02d", F.hour(time_col), F.minute(time_col))


def parse_time(column: str) -> Column:
    """Parse strict `yyyy-MM-dd HH:mm:ss` timestamps; malformed or invalid values become null."""
    return F.when(
        F.col(column).rlike(_TIMESTAMP_PATTERN), F.col(column).try_cast("timestamp_ntz")
    )


def elapsed_days(end: str, start: str) -> Column:
    """Count 24-hour periods from `start` to `end`, floored: 23 hours is 0 and -1 hour is -1."""
    interval = F.col(end) - F.col(start)
    truncated_days = F.extract(F.lit("DAY"), interval)
    return truncated_days - (interval < F.make_dt_interval(truncated_days)).cast("int")
