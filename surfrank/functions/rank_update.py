"""Scores derived from ranks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def score(rank: Column, n: int, digits: int = 6) -> Column:
    """``round(rank * N, digits)``, half away from zero, as a comparable score."""
    return F.round(rank * F.lit(float(n)), digits)
