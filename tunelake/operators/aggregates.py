"""Grouped summaries, counts and top-k.

All are hash or sort aggregates with a partial (map-side) stage; ``top_k`` plans as
``TakeOrderedAndProject``, which keeps only k rows per task before the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_facts(df: DataFrame, group_by: str, fact: str) -> DataFrame:
    """``max_<fact>``, ``min_<fact>`` and ``average_<fact>`` per group; the mean is a double.

    Null facts are ignored; a group without any has null summaries.  Nulls in the group
    column form their own group.
    """
    v = F.col(fact)
    return df.groupBy(group_by).agg(
        F.max(v).cast("double").alias(f"max_{fact}"),
        F.min(v).cast("double").alias(f"min_{fact}"),
        F.avg(v.cast("double")).alias(f"average_{fact}"),
    )


def top_k(df: DataFrame, measure: str, k: int, tie_breakers: Sequence[str]) -> DataFrame:
    """The k rows with the largest measure; ties broken by ``tie_breakers`` ascending."""
    return df.orderBy(F.col(measure).desc(), *[F.col(t).asc() for t in tie_breakers]).limit(k)
