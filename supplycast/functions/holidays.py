"""Rule-based public holiday and working day features, computed per row for any year without a lookup table or join."""

from __future__ import annotations

from dataclasses import dataclass

from supplycast.functions.columns import array_of

# Dates within this many days before or after a holiday are flagged as near a holiday.
NEAR_HOLIDAY_DAYS = 3


def easter_sunday(year: str) -> str:
    """Compute Gregorian Easter Sunday using Lichtenberg's (1997) form of Gauss's algorithm."""
    century = f"({year} div 100)"
    metonic_year = f"({year} % 19)"
    full_moon_offset = f"((19 * {metonic_year} + 15 + (3 * {century} + 3) div 4 - (8 * {century} + 13) div 25) % 30)"
    return f"next_day(date_add(make_date({year}, 3, 21), int({full_moon_offset} - ({full_moon_offset} + {metonic_year} div 11) div 29)), 'SU')"


def _count_weekdays_before(day: str) -> str:
    """Count weekdays (Monday to Friday) from a fixed reference Monday up to but excluding ``day``."""
    return f"(datediff({day}, DATE '0001-01-01') div 7 * 5 + least(weekday({day}), 5))"


@dataclass(frozen=True)
class HolidayCalendar:
    """Holidays defined by a fixed (month, day) or an offset from Easter Sunday. Every year must have at least one."""

    fixed: tuple[tuple[int, int], ...]
    from_easter: tuple[int, ...] = ()

    def _of_years(self, first_year: str, last_year: str) -> str:
        """Build an array of holiday dates for an inclusive year range, deduplicating holidays that coincide."""
        fixed_dates = array_of(
            f"make_date(y, {month}, {day})" for month, day in self.fixed
        )
        movable_dates = array_of(
            f"date_add(easter, {offset})" for offset in self.from_easter
        )
        yearly_dates = f"concat({fixed_dates}, flatten(transform(array({easter_sunday('y')}), easter -> {movable_dates})))"
        return f"array_distinct(flatten(transform(sequence({first_year}, {last_year}), y -> {yearly_dates})))"

    def around(self, day: str) -> dict[str, str]:
        """Compute days since the last holiday and until the next (both 0 on a holiday), plus a near-holiday flag."""
        holidays = self._of_years(f"year({day}) - 1", f"year({day}) + 1")
        return {
            "days_since_holiday": f"datediff({day}, array_max(filter({holidays}, d -> d <= {day})))",
            "days_until_holiday": f"datediff(array_min(filter({holidays}, d -> d >= {day})), {day})",
            "is_near_holiday": f"int(least(days_since_holiday, days_until_holiday) <= {NEAR_HOLIDAY_DAYS})",
        }

    def within(self, start: str, end: str) -> dict[str, str]:
        """Count holidays and non-holiday weekdays in an inclusive date range. Both are 0 if the range is reversed."""
        holidays = f"filter({self._of_years(f'year({start})', f'year({end})')}, d -> d >= {start} AND d <= {end})"
        n_weekdays = f"greatest({_count_weekdays_before(f'date_add({end}, 1)')} - {_count_weekdays_before(start)}, 0)"
        return {
            "n_holidays": f"array_size({holidays})",
            "n_working_days": f"int({n_weekdays} - array_size(filter({holidays}, d -> weekday(d) < 5)))",
        }


# Fixed: New Year's Day, 1 May, 17 May, Christmas Day and Boxing Day. Relative to Easter: Maundy Thursday,
# Good Friday, Easter Sunday and Monday, Ascension Day, and Whit Sunday and Monday.
NORWAY_HOLIDAYS = HolidayCalendar(
    ((1, 1), (5, 1), (5, 17), (12, 25), (12, 26)), (-3, -2, 0, 1, 39, 49, 50)
)
