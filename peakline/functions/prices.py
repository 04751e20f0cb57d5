"""Column expressions for prices, class labels and safe arithmetic.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen. ANSI mode may be on in the caller's session; nothing here can
throw on bad input (``try_divide``, ``try_cast`` and explicit guards).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# The three allocation classes, in the order weights are given.
CLASSES = ("stock", "bond", "other")


def is_finite(c: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def clean_price(c: Column) -> Column:
    """A bad price (null, NaN or infinite) reads as 0.0, a total loss."""
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))


def pct_change(now: Column, base: Column) -> Column:
    """``(now - base) / base * 100``; null when ``base`` is zero or null."""
    return F.try_divide(now - base, base) * F.lit(100.0)


def zero_if_undefined(c: Column) -> Column:
    """Null, NaN and infinite results become 0.0."""
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))


def classify_label(label: Column) -> Column:
    """Map a vendor class label to stock, bond or other.

    The comparison ignores case but not white space, so ``' bond'`` is other.
    """
    low = F.lower(label)
    return (
        F.when(low == F.lit("stock"), F.lit("stock"))
        .when(low == F.lit("bond"), F.lit("bond"))
        .otherwise(F.lit("other"))
    )


def unsigned_zero(c: Column) -> Column:
    """Turn -0.0 into 0.0 so that results print and compare as plain zero."""
    return c + F.lit(0.0)
