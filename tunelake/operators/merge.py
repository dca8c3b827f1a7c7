"""Loading a batch into a keyed table with conflict handling.

These are pure functions from (target, batch) to the new target.  Batches are reduced
to one row per key before they meet the target, so a key holding a third of the batch
costs one partial row per map task, and the join to the target is between key-unique
sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.operators.dedupe import keep_greatest, keep_least


def unseen_rows(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """The first batch row (the least by ``order``) of each key that is not yet in the target."""
    keys = list(keys)
    first = keep_least(batch.select(*target.columns, *[c for c in batch.columns if c not in target.columns]),
                       keys, order).select(*target.columns)
    return first.join(target.select(*keys), keys, "left_anti")


def insert_ignore(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Insert batch rows whose key is not yet in the target; the first row per key wins.

    Target rows never change, and applying the same batch again changes nothing.
    ``order`` ranks the batch rows of one key; the least row is inserted.
    """
    return target.unionByName(unseen_rows(target, batch, keys, order))


def upsert_columns(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    insert_order: Sequence[Column | str],
    update_order: Sequence[Column | str],
) -> DataFrame:
    """Insert unseen keys from their first batch row; for known keys update only ``update``.

    ``insert_order`` ranks batch rows for the inserted identity (least wins) and
    ``update_order`` ranks them for the updated columns (greatest wins).  Target keys
    absent from the batch keep their whole row.  The merge is idempotent, and batches
    applied in time order equal one batch holding both.
    """
    keys = list(keys)
    update = list(update)
    cols = target.columns
    rest = [c for c in cols if c not in keys]
    ins = [e if not isinstance(e, str) else F.col(e) for e in insert_order]
    upd = [e if not isinstance(e, str) else F.col(e) for e in update_order]
    summary = batch.groupBy(*keys).agg(
        F.min(F.struct(*[e.alias(f"_o{i}") for i, e in enumerate(ins)], *[F.col(c) for c in rest])).alias("_first"),
        F.max(F.struct(*[e.alias(f"_o{i}") for i, e in enumerate(upd)], *[F.col(c) for c in update])).alias("_last"),
    )
    t = target.withColumn("_in_target", F.lit(True))
    joined = t.join(summary, keys, "full_outer")
    out = []
    for c in rest:
        if c in update:
            value = F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c))
        else:
            value = F.when(F.col("_in_target").isNull(), F.col(f"_first.{c}")).otherwise(F.col(c))
        out.append(value.alias(c))
    return joined.select(*keys, *out).select(*cols)


def upsert_rows(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """A later row replaces an earlier one with the same key; the greatest by ``order`` wins.

    Order is given by columns of the rows themselves, so the result is the same
    whatever split into batches the rows arrive in.
    """
    return keep_greatest(target.unionByName(batch), keys, order)
