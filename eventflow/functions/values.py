"""Arithmetic and list helpers that never overflow or raise on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_add(a: Column | str, b: Column | str) -> Column:
    """``a + b`` as BIGINT; null when either is null or the sum overflows."""
    return F.try_add(_col(a).cast("long"), _col(b).cast("long"))


def remainder(a: Column | str, n: int) -> Column:
    """Remainder with the sign of the dividend (``-7 % 10 = -7``)."""
    return _col(a) % F.lit(n)


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as DOUBLE; null when ``b`` is null or 0."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def between_exclusive(c: Column | str, lo, hi) -> Column:
    c = _col(c)
    return (c > F.lit(lo)) & (c < F.lit(hi))


def is_multiple(c: Column | str, n: int) -> Column:
    return (_col(c) % F.lit(n)) == 0


def wrap(c: Column | str) -> Column:
    """A one-element list holding the value (which may be null)."""
    return F.array(_col(c))


def append_value(lst: Column | str, value: Column | str) -> Column:
    """``lst`` followed by ``value``; a null list counts as empty, null elements stay."""
    lst = _col(lst)
    v = _col(value)
    return F.concat(F.coalesce(lst, F.array()), F.array(v))


def element(lst: Column | str, i: int) -> Column:
    """The ``i``-th (0-based) element, null when the list is null or too short."""
    return F.get(_col(lst), i)


def ratio_of_sums(numer: Column | str, denom: Column | str) -> Column:
    """Aggregate: sum(numer) / sum(denom), null on a zero or missing denominator.

    A ratio of sums, not a mean of ratios; nulls on either side are skipped.
    """
    return F.try_divide(F.sum(_col(numer)).cast("double"), F.sum(_col(denom)).cast("double"))
