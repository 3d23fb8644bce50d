"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    Each frame becomes a struct column of a union; one global aggregate then
    takes each struct's only non-NULL value.
    """
    parts = [f.select(F.struct(*f.columns).alias(f"_s{i}")) for i, f in enumerate(frames)]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p, allowMissingColumns=True)
    agg = u.agg(*[F.first(f"_s{i}", ignorenulls=True).alias(f"_s{i}") for i in range(len(frames))])
    return agg.select(*[F.col(f"_s{i}.{c}").alias(c) for i, f in enumerate(frames)
                        for c in f.columns])
