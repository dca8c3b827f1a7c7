"""Surrogate keys for fact rows.

``sequential_id`` numbers rows 1..n in a total order without a single-partition
window: rows are range-partitioned on the order, sorted within each partition and
written once as Parquet, one file per partition, so every later pass sees the same rows in
the same places and reads only the columns it needs.  A row's number is its place in its
file, after the rows of the files before it (one count per file).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.session import scratch_dir


def _order_exprs(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]


def sequential_id(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str = "songplay_id",
    start: int = 1,
    partitions: int | None = None,
    choose: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering all rows ``start``.. in ``order`` (strings: ascending, nulls first).

    Rows equal on the whole order take consecutive ids in an unspecified order.  ``choose`` picks the
    rows to number once they are partitioned by ``order``, so that choosing one of equal rows moves none.
    """
    spark = df.sparkSession
    exprs = _order_exprs(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = scratch_dir(spark, "numbered")
    df = df.repartitionByRange(n, *exprs)
    df = choose(df) if choose else df
    ranged = df.sortWithinPartitions(*exprs)
    ranged.write.option("maxRecordsPerFile", 0).parquet(folder)
    stored = spark.read.schema(df.schema).parquet(folder)
    # Spark names files by partition number, so their names are in the rows' order.
    counts = stored.groupBy(F.col("_metadata.file_name").alias("_file")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_file", F.coalesce(before, F.lit(0)).alias("_off"))
    placed = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_pos"))
    # One row per file: a bounded broadcast.
    numbered = placed.join(F.broadcast(offsets), "_file")
    return numbered.select(
        (F.col("_off") + F.col("_pos") + F.lit(start)).cast("bigint").alias(id_col),
        *[F.col(c) for c in df.columns],
    )


def surrogate_id(df: DataFrame, id_col: str = "songplay_id") -> DataFrame:
    """A unique, non-null bigint per row with no ordering imposed and no shuffle.

    The id packs the partition index and the row position within it, so it is unique
    across the whole DataFrame.
    """
    return df.select(F.monotonically_increasing_id().alias(id_col), *df.columns)


def month_scoped_id(month_index: Column, seq: Column) -> Column:
    """An id unique across months: the month index in the high bits, a 1.. sequence below."""
    return F.shiftleft(month_index.cast("long"), 40) + seq.cast("long")
