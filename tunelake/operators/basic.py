"""Small relational helpers: unions, key lookups, previews and named views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.dedupe import deal_out


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name; columns missing from a frame are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, then drop identical rows."""
    return deal_out(union_all(*frames)).distinct()


def key_lookup(df: DataFrame, **equalities) -> DataFrame:
    """Rows equal to every given ``column=value``; the conjunction is pushed into the scan."""
    cond = F.lit(True)
    for column, value in equalities.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order, so the preview is the same on every run."""
    return df.orderBy(*order_by).limit(n)


def register_views(frames: Mapping[str, DataFrame]) -> None:
    """Name intermediate results as temporary views so SQL can query them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
