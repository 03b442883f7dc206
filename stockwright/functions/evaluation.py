"""Helpers to prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that Spark does not inline it into downstream filters."""
    return F.explode(F.array(expr))
