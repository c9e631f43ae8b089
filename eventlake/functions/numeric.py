"""Numeric helpers built from native expressions (whole-stage codegen, no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even_2(x: Column | str) -> Column:
    """Round a double to two places, half to even, by scaling: 1 of 32 gives 3.12."""
    return F.rint(_c(x) * F.lit(100.0)) / F.lit(100.0)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """part / whole * 100 in double; NULL when either is NULL or whole is 0."""
    return F.try_divide(_c(part).cast("double"), _c(whole).cast("double")) * F.lit(100.0)


def money_sum(col: Column | str, precision: int = 22) -> Column:
    """Sum of non-NULL decimal amounts, 0.00 when there are none."""
    return F.coalesce(F.sum(_c(col)), F.lit(0).cast(f"decimal({precision},2)")).cast(f"decimal({precision},2)")


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equal-length numeric arrays, in double."""
    return F.aggregate(
        F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0), lambda acc, v: acc + v,
    )


def l2_norm(a: Column | str) -> Column:
    """Euclidean length of a numeric array in double; NULL for a NULL array."""
    return F.sqrt(F.aggregate(_c(a), F.lit(0.0), lambda acc, v: acc + v.cast("double") * v.cast("double")))


def unit_vector(a: Column | str) -> Column:
    """The array scaled to unit length, as doubles."""
    n = l2_norm(a)
    return F.transform(_c(a), lambda v: v.cast("double") / n)
