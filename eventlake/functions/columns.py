"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses ``value`` in many places but computes it once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
