"""Computing parsed columns once when a filter tests them.

Catalyst pushes a filter below the projection that defines the columns it
tests, replacing each column by its defining expression. For a cheap column
that is a win; for the parsed fields of a log line it means the line is
split and parsed again inside the filter, once per test. Rows coming out of
a generator cannot be filtered before it, so passing each row through
``inline`` of a one-element array keeps the parse in a single projection:
the filter then reads the already computed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df.select(*columns)``, with later filters kept above the projection."""
    return df.select(F.inline(F.array(F.struct(*columns))))
