"""Column expressions for exchange-rate and parity calculations."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from ratehouse.functions.binding import let

# currency_type values: parity is quoted either in units per dollar or in dollars per unit.
UNITS_PER_DOLLAR = "A"
DOLLARS_PER_UNIT = "B"

# A rate that more than doubles or halves within a few days is treated as a feed error.
MAX_PLAUSIBLE_RATIO = 2


def all_positive(*rate_cols: str) -> Column:
    """Check that all ``rate_cols`` are positive. Unknown rates arrive as null, zero or negative."""
    return reduce(and_, (F.col(name) > 0 for name in rate_cols))


def currency_date_window() -> WindowSpec:
    """Return a window partitioned by currency and ordered by date.

    With one quote per day, partition size is bounded by the number of days.
    """
    return Window.partitionBy("currency_code").orderBy("close_date")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, since decimal division loses precision. Return null for a zero divisor."""
    dividend, divisor = (
        F.col(x) if isinstance(x, str) else x for x in (dividend, divisor)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def home_cost(amount: Column, rate: Column) -> Column:
    """Convert a foreign amount to home currency, rounded to the cent (half away from zero)."""
    return F.round(amount * rate, 2)


def by_parity_type(per_dollar: Column, in_dollars: Column) -> Column:
    """Select the expression for the row's ``currency_type``, or null if the type is unknown."""
    parity_type = F.col("currency_type")
    return F.when(parity_type == UNITS_PER_DOLLAR, per_dollar).when(
        parity_type == DOLLARS_PER_UNIT, in_dollars
    )


def to_dollars(amount: Column, parity: Column) -> Column:
    """Convert a foreign amount to dollars using its parity and the row's ``currency_type``."""
    return by_parity_type(safe_divide(amount, parity), (amount * parity).cast("double"))


def is_plausible_rate(rate: Column, reference: Column) -> Column:
    """Check that ``rate`` is within a factor of ``MAX_PLAUSIBLE_RATIO`` of a nearby day's rate."""
    return (rate <= MAX_PLAUSIBLE_RATIO * reference) & (
        reference <= MAX_PLAUSIBLE_RATIO * rate
    )


def median_of(*values: Column) -> Column:
    """Return the row-wise median, ignoring nulls. Use the lower median for an even count."""
    sorted_values = F.sort_array(F.array_compact(F.array(*values)))
    return let(sorted_values, lambda arr: F.get(arr, F.shiftright(F.size(arr) - 1, 1)))


def centered_rolling_median(value: Column, radius: int = 3) -> Column:
    """Return the per-currency median of ``value`` over the row and ``radius`` rows on each side.

    The median tracks level shifts, such as a redenomination, but ignores brief spikes. At the end
    of a series, additional preceding rows replace the missing following rows.
    """

    def lag_value(offset: int) -> Column:
        return F.lag(value, offset).over(currency_date_window())

    offsets = range(1, radius + 1)
    following = (
        F.coalesce(lag_value(-i), lag_value(2 * radius + 1 - i)) for i in offsets
    )
    return median_of(value, *map(lag_value, offsets), *following)
