"""Business rules for ticket validation and fees."""

from dataclasses import dataclass
from datetime import date

from citeflow.functions.time_formats import TimeFormat


@dataclass(frozen=True)
class FeeSchedule:
    """Ticket fees by how many of the two zone flags (school and work) are set."""

    no_zone: int = 30
    one_zone: int = 60
    both_zones: int = 120
    unknown_zone: int = 0


@dataclass(frozen=True)
class Policy:
    """Settings shared by the jobs.

    Attributes:
        first_year: Tickets issued before this year, in UTC, are invalid.
        as_of: The reporting date. Tickets issued in a later year are invalid. It is configured
            rather than read from the system clock, so that reruns are deterministic.
        min_reading: The lowest plausible radar reading, in mph above the limit.
        max_reading: The highest plausible radar reading.
        officer_profession: The profession value that identifies an officer, matched exactly.
        fees: The fee schedule.
        time_formats: Fallback formats to try, in order, on times that are not strict ISO. A time that
            parses is normalized to ISO, so it is assigned a month and validated against the year range.
    """

    first_year: int = 2020
    as_of: date = date(2024, 6, 30)
    min_reading: int = 1
    max_reading: int = 100
    officer_profession: str = "Police Officer"
    fees: FeeSchedule = FeeSchedule()
    time_formats: tuple[TimeFormat, ...] = ()

    def __post_init__(self) -> None:
        if self.as_of.year < self.first_year:
            raise ValueError(
                f"as_of {self.as_of} lies before first_year {self.first_year}"
            )
        if self.max_reading < self.min_reading:
            raise ValueError("max_reading lies below min_reading")

    @property
    def last_full_year(self) -> int:
        """The last complete calendar year before the reporting date."""
        return self.as_of.year - 1


DEFAULT_POLICY = Policy()
