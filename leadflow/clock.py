"""A report's as-of timestamp and the time zone that defines its day boundaries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

DEFAULT_ZONE = "America/Cancun"

# Display names that differ from the spelling in the time zone database.
_PLACE_NAMES = {"America/Cancun": "Cancún"}


@dataclass(frozen=True)
class ReportClock:
    """A fixed as-of timestamp shared by every metric in a report.

    Nothing else in the library reads the system clock, so reports are reproducible.
    `at` is stored as naive UTC, like the table timestamps; timezone-aware values are converted.
    """

    at: datetime
    zone: str = DEFAULT_ZONE

    def __post_init__(self) -> None:
        if self.at.tzinfo is not None:
            object.__setattr__(self, "at", _to_naive_utc(self.at))

    @classmethod
    def now(cls, zone: str = DEFAULT_ZONE) -> ReportClock:
        """Create a clock fixed at the current time."""
        return cls(datetime.now(UTC), zone)

    @property
    def local(self) -> datetime:
        """The report timestamp in the local time zone."""
        return self.at.replace(tzinfo=UTC).astimezone(ZoneInfo(self.zone))

    @property
    def today(self) -> date:
        """The report's local date."""
        return self.local.date()

    @property
    def month_start(self) -> date:
        """The first day of the report's month."""
        return self.today.replace(day=1)

    @property
    def previous_month_start(self) -> date:
        """The first day of the previous month, the earliest date any headline metric covers."""
        return (self.month_start - timedelta(days=1)).replace(day=1)

    @property
    def month_ago(self) -> date:
        """The same day of the previous month, clamped to that month's last day."""
        previous_month_end = self.month_start - timedelta(days=1)
        return previous_month_end.replace(
            day=min(previous_month_end.day, self.today.day)
        )

    @property
    def stamp(self) -> str:
        """The report timestamp formatted for display, such as `22/03/2024 10:00 (Cancún)`."""
        place = _PLACE_NAMES.get(
            self.zone, self.zone.rpartition("/")[2].replace("_", " ")
        )
        return f"{self.local:%d/%m/%Y %H:%M} ({place})"

    def days_ago(self, days: int) -> date:
        """Return the local date `days` days before the report date."""
        return self.today - timedelta(days=days)


def start_of_day(day: date, zone: str) -> datetime:
    """Return the start of a local day as a naive UTC timestamp."""
    return _to_naive_utc(datetime.combine(day, time.min, ZoneInfo(zone)))


def _to_naive_utc(timestamp: datetime) -> datetime:
    return timestamp.astimezone(UTC).replace(tzinfo=None)
