"""Reuse an expensive expression without recomputing it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding the value to a lambda variable so Spark doesn't recompute it per reference."""
    return F.transform(F.array(value), func)[0]
