"""The date range covered by the data.

Every time window in the library is relative to the data, never to wall-clock time.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.calendar import week_start

WEEK = timedelta(weeks=1)


@dataclass(frozen=True)
class DateSpan:
    """The first and last date with incidents, and the Monday of every week that has any."""

    first_date: date | None = None
    last_date: date | None = None
    mondays: tuple[date, ...] = ()

    @classmethod
    def of(cls, table: DataFrame, date_col: str = "event_date") -> "DateSpan":
        """Compute a table's date span, collecting one row per calendar week regardless of table size."""
        weekly_bounds = table.groupBy(week_start(date_col)).agg(
            F.expr(f"min({date_col})"), F.expr(f"max({date_col})")
        )
        rows = sorted(weekly_bounds.collect())
        return (
            cls(rows[0][1], rows[-1][2], tuple(row[0] for row in rows))
            if rows
            else cls()
        )

    @classmethod
    def from_text(cls, iso_dates: list[str]) -> "DateSpan":
        """Deserialize a span from the output of ``to_text``."""
        first_date, last_date, *mondays = [
            date.fromisoformat(iso_date) for iso_date in iso_dates
        ] or [None, None]
        return cls(first_date, last_date, tuple(mondays))

    def to_text(self) -> list[str]:
        """Serialize the span as ISO date strings for JSON storage."""
        return [
            day.isoformat()
            for day in (self.first_date, self.last_date, *self.mondays)
            if day
        ]

    def union(self, other: "DateSpan") -> "DateSpan":
        """Return the span covering both this span and ``other``."""
        if not self.mondays or not other.mondays:
            return self if self.mondays else other
        return DateSpan(
            min(self.first_date, other.first_date),
            max(self.last_date, other.last_date),
            tuple(sorted({*self.mondays, *other.mondays})),
        )

    def first_of_last(self, days: int) -> date | None:
        """Return the start date of the span's last ``days`` days."""
        return (
            self.last_date - timedelta(min(days, self.days) - 1)
            if self.mondays
            else None
        )

    @property
    def days(self) -> int:
        """The number of days in the span, including days without incidents."""
        return (self.last_date - self.first_date).days + 1 if self.mondays else 0

    @property
    def last_complete_week(self) -> date | None:
        """The Monday of the latest week that ends on or before ``last_date``."""
        if not self.mondays:
            return None
        return (
            self.mondays[-1]
            if self.last_date.isoweekday() == 7
            else self.mondays[-1] - WEEK
        )

    @property
    def observed_weeks(self) -> tuple[date, ...]:
        """The complete weeks that have incidents, oldest first."""
        return tuple(
            monday for monday in self.mondays if monday <= self.last_complete_week
        )

    @property
    def first_week(self) -> date | None:
        """The first observed week, included even if the data starts after its Monday."""
        return min(self.observed_weeks, default=None)

    @property
    def forecast_week(self) -> date | None:
        """The week after the last observed one."""
        return self.observed_weeks[-1] + WEEK if self.observed_weeks else None

    @property
    def weeks(self) -> int:
        """The number of weeks from the first through the last observed week, including gaps."""
        return (
            (self.forecast_week - self.first_week) // WEEK if self.observed_weeks else 0
        )
