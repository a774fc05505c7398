"""Approximate percentiles in which NaN ranks as the largest value.

Merging percentile sketches misplaces NaN.  So the sketch takes it as infinity, and
the number of NaNs tells which infinite answers stand for one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def percentile_parts(value: Column, shares: list[float], accuracy: int) -> list[Column]:
    """Aggregates that :func:`percentile_at` reads: a sketch, and the counts of values and NaNs."""
    ranked = F.when(F.isnan(value), F.lit(INFINITY)).otherwise(value)
    return [
        F.percentile_approx(ranked, shares, accuracy).alias("q"),
        F.count(value).alias("q_values"),
        F.count(F.when(F.isnan(value), F.lit(1))).alias("q_nans"),
    ]


def percentile_at(index: int, share: float) -> Column:
    """The percentile at ``index`` of the sketch, which was asked for this share."""
    answer = F.get("q", index)
    among_nans = F.ceil(F.lit(share) * F.col("q_values")) > F.col("q_values") - F.col("q_nans")
    return F.when((answer == INFINITY) & among_nans, F.lit(float("nan"))).otherwise(answer)
