"""Exact sums and means of monetary amounts.

Summing doubles such as 0.1 gives totals that depend on partitioning, as does summing integer cents
beyond 2^53. Each amount is therefore split into two integer-valued *limbs*: a high limb counting
multiples of 16 currency units, and a low limb holding the remainder in cents. The limbs are summed
separately and combined at the end, so a total is rounded only once, to the output double.

Sums are exact in any order for up to ten trillion rows and 10^17 currency units. Limbs are stored
as doubles, which stay primitive in aggregation buffers and, unlike bigint or decimal, cannot fail
the nightly run by overflowing on one outlier. Beyond those limits a total only loses precision.
"""

import math
from typing import NamedTuple, Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    named_struct,
    rint,
    try_divide,
    when,
)

ColumnOrName = Column | str

_MAX_UNITS_PER_STEP = 1600


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount with two decimal places to whole cents."""
    return to_minor_units(amount, 2)


def to_minor_units(amount: ColumnOrName, places: int) -> Column:
    """Convert an amount with ``places`` decimal places to minor units of ``10^-places``."""
    return rint(_to_column(amount) * 10**places)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert whole cents to an amount."""
    return _to_column(cents) / 100


class Limbs(NamedTuple):
    """An amount held as two separate columns, which keeps query plans far smaller than a struct."""

    high: Column
    low: Column
    places: int = 2

    @classmethod
    def of(
        cls, amount: ColumnOrName, places: int = 2, weight: Column | None = None
    ) -> Self:
        """Split an amount with ``places`` decimal places into limbs, multiplied by ``weight``."""
        amount = _to_column(amount)
        high = rint(amount / _limb_step(places))
        low = to_minor_units(amount - high * _limb_step(places), places)
        return cls(_apply_weight(high, weight), _apply_weight(low, weight), places)

    @classmethod
    def unpacked(cls, limbs: ColumnOrName, places: int = 2) -> Self:
        return cls(_to_column(limbs)["high"], _to_column(limbs)["low"], places)

    def packed(self) -> Column:
        """Pack the limbs into a struct for storage or further aggregation."""
        return named_struct(lit("high"), self.high, lit("low"), self.low)

    def summed(self, window: WindowSpec | None = None) -> Self:
        """Sum each limb, per group or over ``window``."""
        sums = (F.sum(self.high), F.sum(self.low))
        return Limbs(
            *(limb.over(window) if window else limb for limb in sums), self.places
        )

    def units(self) -> Column:
        """Return the amount in minor units of ``10^-places``."""
        return self.high * (_limb_step(self.places) * 10**self.places) + self.low

    def amount(self) -> Column:
        """Return the amount, rounded to cents."""
        minor_units = self.units()
        if self.places != 2:
            return from_cents(F.round(minor_units * 100 / 10**self.places))
        remainder_cents = self.low % 100
        major_units = self.high * _limb_step(2) + (self.low - remainder_cents) / 100
        return when(F.abs(minor_units) < 2**53, minor_units / 100).otherwise(
            major_units + remainder_cents / 100
        )

    def mean(self, row_count: Column, round_to: int = 2) -> Column:
        """Divide the sum by ``row_count``, rounding half away from zero; null if there are no rows.

        A tie is a quotient of integers that ends in .5. A double represents that exactly, so the
        single division neither introduces nor misses a tie.
        """
        scaled_mean = try_divide(
            self.units(), row_count * 10 ** (self.places - round_to)
        )
        return F.round(scaled_mean) / 10**round_to


def to_limbs(
    amount: ColumnOrName, places: int = 2, weight: Column | None = None
) -> Column:
    """Convert an amount with ``places`` decimal places, times ``weight``, to a limb struct."""
    return Limbs.of(amount, places, weight).packed()


def sum_limbs(limbs: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum ``to_limbs`` structs, per group or over ``window``, and return a limb struct."""
    return Limbs.unpacked(limbs).summed(window).packed()


def from_limbs(limbs: ColumnOrName, places: int = 2) -> Column:
    """Convert a ``to_limbs`` struct back to an amount, rounded to cents."""
    return Limbs.unpacked(limbs, places).amount()


def mean_of_limbs(
    limbs: ColumnOrName, row_count: Column, places: int = 2, round_to: int = 2
) -> Column:
    """Compute the rounded mean from summed ``limbs`` and ``row_count``; null for zero rows."""
    return Limbs.unpacked(limbs, places).mean(row_count, round_to)


def total(counts: ColumnOrName) -> Column:
    """Sum ``counts``, returning 0 if there are no values."""
    return coalesce(F.sum(counts), lit(0))


def total_cents(amount: ColumnOrName) -> Column:
    """Compute the exact sum of ``amount`` in whole cents, or 0 if there are no values."""
    return coalesce(Limbs.of(amount).summed().units(), lit(0))


def sum_of_cents(cents: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum subtotals in cents exactly, per group or over ``window``.

    Returns an amount in currency units, or 0 if there are no values.
    """
    high = rint(_to_column(cents) / (100 * _limb_step(2)))
    limbs = Limbs(high, _to_column(cents) - high * (100 * _limb_step(2)))
    return coalesce(limbs.summed(window).amount(), lit(0))


def exact_total(amount: ColumnOrName) -> Column:
    """Compute the exact sum of ``amount``, or 0 if there are no values."""
    return coalesce(exact_sum(amount), lit(0))


def exact_sum(
    amount: ColumnOrName, *, places: int = 2, weight: Column | None = None
) -> Column:
    """Compute the exact sum rounded to cents, or null if there are no values.

    ``amount`` has ``places`` decimal places, and each row counts ``weight`` times.
    """
    return Limbs.of(amount, places, weight).summed().amount()


def exact_mean(
    amount: ColumnOrName,
    *,
    places: int = 2,
    round_to: int = 2,
    weight: Column | None = None
) -> Column:
    """Compute the exact mean rounded half away from zero, or null if there are no values."""
    places = max(places, round_to)
    row_count = F.sum(_apply_weight(when(_to_column(amount).isNotNull(), 1), weight))
    return Limbs.of(amount, places, weight).summed().mean(row_count, round_to)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as an unrounded percentage, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def _limb_step(places: int) -> float:
    """Return the high limb's step size, a power of two so that dividing by it is exact."""
    return 2.0 ** math.floor(math.log2(_MAX_UNITS_PER_STEP / 10**places))


def _apply_weight(value: Column, weight: Column | None) -> Column:
    return value if weight is None else value * weight


def _to_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column
