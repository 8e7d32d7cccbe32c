"""Small shared DataFrame helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(df: DataFrame, small: DataFrame, by: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """Broadcast-join a small per-group table (one row per group of ``by``).

    Callers pass only tables whose size is bounded by the number of groups.
    Without ``by`` the small table has one row and is attached through a
    constant key.
    """
    if by:
        return df.join(F.broadcast(small), list(by), how)
    return df.withColumn("_one", F.lit(0)).join(F.broadcast(small.withColumn("_one", F.lit(0))), "_one", how).drop("_one")
