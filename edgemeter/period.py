"""Billing periods."""

import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgemeter.errors import InvalidArgumentError
from edgemeter.functions.times import timestamp_literal

_BOUND_RE = re.compile(r"(\d{4})-(\d\d?)-(\d\d?)T(\d\d?):(\d\d?):(\d\d?)Z", re.ASCII)


def parse_bound(text: str) -> datetime:
    """Read a bound such as `2024-03-01T00:00:00Z`. Like log times, it has no time zone."""
    match = _BOUND_RE.fullmatch(text or "")
    if match is None:
        raise InvalidArgumentError(
            f"{text!r} is not a time written as YYYY-MM-DDTHH:MM:SSZ"
        )
    try:
        return datetime(*map(int, match.groups()))
    except ValueError as error:
        raise InvalidArgumentError(f"{text!r} is not a real time: {error}") from error


@dataclass(frozen=True)
class Period:
    """An inclusive time range from `start_date` to `end_date`, with second precision.

    The bounds are stored as their original strings because billing events include them verbatim.
    Periods that share a bound overlap by that second. A period that ends before it starts is empty.
    """

    start_date: str
    end_date: str

    def __post_init__(self) -> None:
        parse_bound(self.start_date)
        parse_bound(self.end_date)

    def __str__(self) -> str:
        return f"{self.start_date}/{self.end_date}"

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a period in `<start>/<end>` format."""
        start_date, _, end_date = text.partition("/")
        return cls(start_date, end_date)

    @classmethod
    def between(cls, start: datetime, end: datetime) -> "Period":
        return cls(
            *(f"{bound.isoformat(timespec='seconds')}Z" for bound in (start, end))
        )

    @property
    def start(self) -> datetime:
        return parse_bound(self.start_date)

    @property
    def end(self) -> datetime:
        return parse_bound(self.end_date)

    @property
    def seconds(self) -> int:
        return max(0, (self.end - self.start) // timedelta(seconds=1) + 1)

    @property
    def label(self) -> str:
        """A path-safe name for the period."""
        return f"{self.start:%Y%m%dT%H%M%S}-{self.end:%Y%m%dT%H%M%S}"

    def padded(self) -> "Period":
        """Return the period with normalized, zero-padded bounds for comparison and hashing."""
        return Period.between(self.start, self.end)

    def closes_at(self, grace_period: timedelta) -> datetime:
        """Return the earliest time at which a delivery is too late for the period's regular run."""
        return self.end + timedelta(seconds=1) + grace_period

    def dates(self) -> Column:
        """Return the calendar dates that overlap the period, as a constant array."""
        days = F.sequence(F.lit(self.start.date()), F.lit(self.end.date()))
        return days if self.seconds else F.array().cast("array<date>")

    def contains(self, ts: Column) -> Column:
        """Return whether `ts` is within the period, including fractions of its last second."""
        inclusive_end = self.end.replace(microsecond=999_999)
        return ts.between(
            timestamp_literal(self.start), timestamp_literal(inclusive_end)
        )
