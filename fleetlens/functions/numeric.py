"""Exact decimal arithmetic helpers (no doubles in the money path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_half_up(c: Column, precision: int, scale: int) -> Column:
    """Cast to ``decimal(precision, scale)``; decimal casts round half up."""
    return c.cast(f"decimal({precision},{scale})")


def scaled(c: Column, divisor: int, precision: int = 18, scale: int = 2) -> Column:
    """``c / divisor`` computed in decimal and rounded half up."""
    return decimal_half_up(c.cast("decimal(20,0)") / F.lit(divisor).cast("decimal(20,0)"),
                           precision, scale)
