"""Business settings: the ordering horizon, order text templates and matching rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Orders are placed this many days before the flight date.
LEAD_DAYS = 4
# Interval between order sync cycles.
CYCLE_MINUTES = 15

# Jobs never read the system clock, so runs are reproducible. These dates apply when none is given.
DEFAULT_AS_OF = date(2024, 10, 20)
DEFAULT_FORECAST_START = date(2025, 1, 1)


@dataclass(frozen=True)
class Horizon:
    """A range of `days` service dates, starting `lead_days` after `as_of`."""

    as_of: date = DEFAULT_AS_OF
    lead_days: int = LEAD_DAYS
    days: int = 1

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"a horizon needs at least one day, not {self.days}")

    @property
    def first(self) -> date:
        return self.as_of + timedelta(self.lead_days)

    @property
    def last(self) -> date:
        return self.first + timedelta(self.days - 1)

    @property
    def dates(self) -> list[date]:
        return [self.first + timedelta(offset) for offset in range(self.days)]

    def following(self, previous: Horizon) -> Horizon:
        """Return this horizon extended backwards to cover any gap after `previous`."""
        gap_days = max((self.first - previous.last).days - 1, 0)
        return Horizon(self.as_of, self.lead_days - gap_days, self.days + gap_days)


@dataclass(frozen=True)
class MatchRules:
    """Three optional fixes to how desired orders are matched against existing ones.

    prefer_active: prefer an active order over a deleted one that is listed before it.
    whole_flight_no: match the full flight number, so `XX 1` does not match the line for `XX 10`.
    include_new_lines: include lines that have no id yet in patches.
    """

    prefer_active: bool = False
    whole_flight_no: bool = False
    include_new_lines: bool = False


@dataclass(frozen=True)
class OrderSettings:
    """The codes, text templates and calendar values that the caterer's order system expects."""

    crew_code: str = "207058"
    ref_prefix: str = "MealOrder_"
    language: str = "fo"
    currency_code: str = "DKK"

    # A line's text starts with the flight number and this separator; matching relies on that.
    flight_separator: str = " - "
    line_label: str = "{product_name} (flogmatur)"
    calendar_label: str = "Product - {product_name}, Quantity - {quantity}"

    create_title: str = "Meal Order for {date}"
    create_resource_title: str = "Flight Meals for {date}"
    create_guests: int = 5
    patch_title: str = "Flight Meals for {date}"
    patch_resource_title: str = "Flight Meals for {date} - Flights: {flights}"
    patch_guests: int = 1

    resource_hours: tuple[str, str] = ("07:00:00", "21:00:00")
    item_hours: tuple[str, str] = ("08:00:00", "20:00:00")
    calendar_id: int = 5
    calendar_resource_id: int = 55
    calendar_category_id: int = 21


DEFAULT_HORIZON = Horizon()
DEFAULT_SETTINGS = OrderSettings()
DEFAULT_RULES = MatchRules()
STRICT_RULES = MatchRules(
    prefer_active=True, whole_flight_no=True, include_new_lines=True
)
