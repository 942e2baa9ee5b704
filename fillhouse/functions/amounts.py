"""Exact arithmetic on base units. Sums are computed as decimals and cast to double only on output."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

BASE_UNITS = 1e6

# Pairwise coprime moduli whose product exceeds the product of any two amounts.
_MODULI = (10**18 - 1, 10**18 - 2, 10**18 - 3, 10**18 - 5, 10**18 - 9)


def from_base_units(units: Column | str) -> Column:
    """Convert base units to USD or shares."""
    return _as_double(units) / BASE_UNITS


def sum_from_base_units(units: Column | str) -> Column:
    """Sum base units exactly, then convert the total to USD or shares."""
    return from_base_units(F.sum(units))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def ratios_equal(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Check whether a/b equals c/d exactly.

    The cross products can reach 76 digits and overflow a decimal, so they are compared modulo each of `_MODULI`.
    """
    return reduce(
        and_, [(a % m) * (d % m) % m == (c % m) * (b % m) % m for m in _MODULI]
    )


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
