"""Exact decimal arithmetic and safe ratios.

Readings carry a few decimals as written by the meter.  Sums and means that
are reported rounded are computed on decimals, so the result is exact and does
not depend on row order or partitioning.  Numbers too large for that have no
decimals that a double could hold, and are rounded as doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for exact sums: 22 integer digits, 16 decimals.
EXACT = "decimal(38,16)"


def exact(c) -> Column:
    """The value as an exact decimal; NULL beyond the type's range."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(EXACT)


def _rounded(decimal: Column, plain: Column) -> Column:
    return F.coalesce(round2(decimal), round2(plain.cast("double")))


def rounded_sum(c) -> Column:
    """The sum, rounded half-up to two decimals."""
    return _rounded(F.when(F.count(c) == F.count(exact(c)), F.try_sum(exact(c))), F.sum(c))


def rounded_avg(c) -> Column:
    """The mean, rounded half-up to two decimals."""
    return _rounded(F.when(F.count(c) == F.count(exact(c)), F.try_avg(exact(c))), F.avg(c))


def rounded(c: Column) -> Column:
    """One value, such as a minimum, rounded half-up to two decimals."""
    return _rounded(exact(c), c)


def round2(c) -> Column:
    """Round half-up to two decimals and return a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2).cast("double")


def ratio(num, den) -> Column:
    """num / den as a double; NULL when den is NULL or zero."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den != 0, F.try_divide(num.cast("double"), den.cast("double")))


def pct_gap(value, reference) -> Column:
    """(value - reference) / reference * 100, NULL for a NULL or zero reference."""
    value = F.col(value) if isinstance(value, str) else value
    reference = F.col(reference) if isinstance(reference, str) else reference
    return ratio(value - reference, reference) * 100.0
