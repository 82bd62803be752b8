"""Column expressions over vector columns (``array<double>``), all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_doubles(v: Column) -> Column:
    return v.cast("array<double>")


def sum_squares(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x)


def norm(v: Column) -> Column:
    """Euclidean norm in double precision (null if an element is null, NaN if one is NaN)."""
    return F.sqrt(sum_squares(as_doubles(v)))


def has_nan(v: Column) -> Column:
    """True if an element is NaN."""
    return F.coalesce(F.exists(v, lambda x: F.isnan(x)), F.lit(False))


def has_non_finite(v: Column) -> Column:
    """True if an element is NaN or infinite."""
    return F.coalesce(
        F.exists(v, lambda x: F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))),
        F.lit(False))


def has_null(v: Column) -> Column:
    return F.coalesce(F.exists(v, lambda x: x.isNull()), F.lit(False))


def is_zero(v: Column) -> Column:
    """All elements are 0 (a null or empty vector is not a zero vector)."""
    return F.coalesce((F.size(v) > 0) & F.forall(v, lambda x: x == 0.0), F.lit(False))


def array_len(v) -> Column:
    """Number of elements, 0 for a null array whatever the session's legacy ``size(null)`` setting."""
    v = F.col(v) if isinstance(v, str) else v
    return F.when(v.isNull(), F.lit(0)).otherwise(F.size(v))


def length(v: Column) -> Column:
    """Number of elements; a null vector counts as length 0."""
    return array_len(v)


def vectors_equal(a: Column, b: Column) -> Column:
    """Element-wise equality with equal lengths, where a NaN never equals anything."""
    return F.coalesce(
        (F.size(a) == F.size(b)) & ~has_nan(a) & ~has_nan(b)
        & F.forall(F.zip_with(a, b, lambda x, y: x == y), lambda e: e),
        F.lit(False))


def unit(v: Column) -> Column:
    """The vector scaled to unit length; null for a zero vector or one with a non-finite or null element."""
    v = as_doubles(v)
    n = F.sqrt(sum_squares(v))
    ok = ~has_null(v) & ~has_non_finite(v) & (n > 0.0)
    return F.when(ok, F.transform(v, lambda x: x / n))


def float_key(v: Column) -> Column:
    """A grouping key for exact vector comparison in which 0.0 and -0.0 are the same value."""
    return F.transform(as_doubles(v), lambda x: x + F.lit(0.0))
