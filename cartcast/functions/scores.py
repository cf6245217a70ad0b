"""Scalar expressions for labels, fixed model-free scores and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_label(purchases: str | Column = "type_4") -> Column:
    """1.0 when the purchase count is above zero, else 0.0 (null counts as 0)."""
    c = F.col(purchases) if isinstance(purchases, str) else purchases
    return F.when(F.coalesce(c, F.lit(0)) > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def fixed_signal() -> Column:
    """A fixed, model-free signal used to exercise the metric and output code.

    x = two-day carts + half the two-day collects + a tenth of yesterday's
    browses.  Downstream metrics are then checkable against plain SQL.
    """
    return (F.col("continuity_2_days_type3")
            + F.lit(0.5) * F.col("continuity_2_days_type2")
            + F.lit(0.1) * F.col("type_1_before1"))


def fixed_score() -> Column:
    """s = x / (1 + x), a score in [0, 1) that increases with ``fixed_signal``."""
    x = fixed_signal()
    return x / (F.lit(1.0) + x)


def fixed_prediction(threshold: float = 0.5) -> Column:
    """1 when the fixed score is above ``threshold``, else 0 (as INT)."""
    return F.when(fixed_score() > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")),
                      F.lit(0.0))


def null_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sigmoid(margin: Column) -> Column:
    """Logistic function 1 / (1 + e^-m)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
