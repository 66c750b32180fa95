"""A projection that later filters cannot be pushed through.

Catalyst pushes a filter below the projection that computes its columns and inlines
their definitions into the condition. For cheap columns that is a win; for decoded
JSON fields it repeats the decoding once per reference. ``fence`` re-emits the rows
through a one-element generator: the columns are computed once, and a filter on them
stays above it. The outer form keeps Catalyst from inferring a non-empty-array filter
that would copy the expressions again.

A fence also ends the code that Spark generates for the steps below it. The JVM never compiles a
method of more than 8000 bytes, and wide projections in one method soon pass that: they then
run several times slower. The higher-order function, which changes nothing, is what parts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed once, with filters kept above this point."""
    row = F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    return df.select(F.inline_outer(F.transform(row, lambda r: r)))
