"""Aggregate expressions for statistics that must never raise.

Spark's ``corr`` divides by zero on a constant column under ANSI mode; these
forms return NULL instead.  All are single-pass, mergeable aggregates, so they
get a partial aggregation before any shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlens.functions.numeric import exact, round2


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def varies(x, *paired) -> Column:
    """Whether ``x`` takes more than one value in the rows where it and all
    ``paired`` columns are set.  Sums of squares cannot tell: merging partial
    sums leaves rounding noise above zero for a constant."""
    value = _c(x)
    for c in paired:
        value = F.when(_c(c).isNotNull(), value)
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def line_fit(x, y) -> dict:
    """Least-squares line y = ordonnee + pente * x, and r2.

    r2 is the squared Pearson correlation, 1 when y is constant; all three are
    NULL when fewer than two points exist or x is constant.
    """
    x, y = _c(x).cast("double"), _c(y).cast("double")
    n = F.regr_count(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    ok = (n >= 2) & varies(x, y) & (sxx > 0)
    slope = F.when(ok, sxy / sxx)
    intercept = F.when(ok, F.regr_avgy(y, x) - sxy / sxx * F.regr_avgx(y, x))
    r2 = F.when(ok, F.when(varies(y, x) & (syy > 0), sxy * sxy / (sxx * syy)).otherwise(F.lit(1.0)))
    return {"pente": slope, "ordonnee": intercept, "r2": r2, "n": n}


def exact_median(name: str) -> Column:
    """Exact median of a numeric column, rounded half-up to two decimals: the
    mean of the two middle values when the count is even.

    ``percentile_disc`` over ascending order picks the lower middle value and
    over descending order the upper one.  Both are values of the group, so the
    text of each double converts back to the exact decimal written.
    """

    def middle(order):
        return F.expr(f"percentile_disc(0.5) within group (order by cast(`{name}` as double) {order})")

    low, high = middle("asc"), middle("desc")
    return F.coalesce(round2((exact(low.cast("string")) + exact(high.cast("string"))) / 2), round2(low / 2 + high / 2))
