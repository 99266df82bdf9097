"""The reporting calendar used by the packaged queries.

The jobs themselves never read the system clock or these constants. Each takes its dates as
arguments, so any past run is reproducible.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone


@dataclass(frozen=True)
class Span:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"span ends on {self.last}, before it starts on {self.first}"
            )

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def extended_back(self, days: int) -> "Span":
        """Return a copy of the span that starts ``days`` days earlier."""
        return Span(self.first - timedelta(days), self.last)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


RUN_TIME = datetime(2025, 1, 1, 6)
RUN_DATE = RUN_TIME.date()
NEXT_RUN_TIME = datetime(2025, 1, 8, 6)

# The order date ranges covered by the current extract and restated by the next one.
REPORTING_SPAN = Span(date(2023, 10, 1), date(2024, 12, 31))
RESTATED_SPAN = Span(date(2024, 12, 1), date(2025, 1, 7))

# Models are trained on data before this date and evaluated on data from this date onward.
MODEL_CUTOFF_DATE = date(2024, 12, 1)
