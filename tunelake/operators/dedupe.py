"""De-duplication and key-conflict operators.

Choosing one row per key is written as a grouped ``max``/``min`` over a struct whose
leading fields are the ordering.  That is an aggregate, so Spark combines map-side
before the shuffle: a key holding a third of all rows reaches the reducer as one
partial row per map task instead of being sorted in a single window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], greatest: bool, columns: Sequence[str] | None) -> DataFrame:
    keys, columns = list(keys), list(columns or df.columns)
    fields, found = [], {}
    for i, o in enumerate(order):
        fields.append((F.col(o) if isinstance(o, str) else o).alias(f"_o{i}"))
        if isinstance(o, str):
            found.setdefault(o, f"_o{i}")
    rest = [c for c in df.columns if c not in keys and c not in found]
    # Columns after the last one asked for can break no tie that shows.
    needed = max((i + 1 for i, c in enumerate(rest) if c in columns), default=0)
    fields += [F.col(c) for c in rest[:needed]]
    agg = F.max if greatest else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_pick"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_pick.{found.get(c, c)}").alias(c) for c in columns])


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest by ``order`` (nulls lowest), then by the other columns.

    Ties on every column are identical rows, so the result is deterministic.  ``columns`` names
    those to return, all by default; fewer need less data moved.
    """
    return _pick(df, keys, order, True, columns)


def keep_least(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the least by ``order`` (nulls first), then by the other columns."""
    return _pick(df, keys, order, False, columns)


def deal_out(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Bring rows that are equal on ``columns`` (default: all) into the same task.

    For grouping wide rows that hardly repeat: grouped where they are read, a task would hold its
    whole part of the input to find next to nothing.  Decimal fractions are left out, as grouping
    equates some that differ.
    """
    kinds = dict(df.dtypes)
    exact = [c for c in columns or df.columns if not any(k in kinds[c] for k in ("double", "float", "map<", "variant"))]
    return df.repartition(*exact) if exact else df


def remove_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a non-null key become their distinct set; rows with a null key stay as they are.

    Differing rows for one key all stay: only exact repeats go.
    """
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    return df.where(keyed).distinct().unionByName(df.where(~keyed))


def removal_report(before: DataFrame, after: DataFrame, table_name: str) -> DataFrame:
    """One row: rows before, after and removed by a de-duplication."""
    tagged = before.select(F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("rows_after"),
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
    )
