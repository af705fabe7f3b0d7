"""Compares two versions of a report key by key, to see what changes before a switch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(key, old_value, new_value)`` where two reports ``(key, value)`` differ; a side without the key has null.

    Keys are compared exactly, and each report has a key once.
    """
    sides = old.select("key", F.col("value").alias("old_value")), new.select("key", F.col("value").alias("new_value"))
    return sides[0].join(sides[1], "key", "full").where(~F.col("old_value").eqNullSafe(F.col("new_value")))
