"""Tables replaced in one step, at a place that outlives the session's catalog."""

import pytest
from pyspark.sql import functions as F

from tunelake.plans.store import TableStore
from tunelake.session import path_exists, scratch_dir, subfolders


def values(store, table="t"):
    return sorted(r[0] for r in store.read(table).collect())


def test_a_stop_leaves_the_old_content(spark):
    """A failed rewrite changes nothing, and running it again completes it."""
    place = scratch_dir(spark, "store-stop")
    store = TableStore(spark, "store_stop", place)
    store.write(spark.range(5), "t")
    fails = F.when(F.col("id") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("id") + 10).cast("bigint")
    with pytest.raises(Exception, match="stopped"):
        store.replace_from_self("t", lambda t: t.select(fails.alias("id")))
    assert values(store) == [0, 1, 2, 3, 4]
    # The same where only the new content's folder was left: written in part, then completely.
    assert values(TableStore(spark, "store_stop_again", place)) == [0, 1, 2, 3, 4]
    assert store.replace_from_self("t", lambda t: t.select((F.col("id") + 10).alias("id"))) == 5
    assert values(store) == values(TableStore(spark, "store_stop_later", place)) == [10, 11, 12, 13, 14]


def test_appends_and_new_columns(spark):
    place = scratch_dir(spark, "store-columns")
    store = TableStore(spark, "store_columns", place)
    assert store.write(spark.range(2), "t", "append") == 2 and store.write(spark.range(3), "t", "append") == 3
    assert values(store) == [0, 0, 1, 1, 2] == values(TableStore(spark, "store_columns_again", place))
    store.write(spark.range(2).select(F.col("id").cast("string").alias("name")), "t")
    assert store.read("t").columns == ["name"] and values(store) == ["0", "1"]


def test_only_own_old_contents_go(spark):
    """One replaced content stays for running reads; those of earlier runs are never touched."""
    place = scratch_dir(spark, "store-old")
    TableStore(spark, "store_old", place).write(spark.range(1), "t")
    store = TableStore(spark, "store_old_again", place)
    for n in range(2, 6):
        store.write(spark.range(n), "t")
    assert sorted(subfolders(spark, f"{place}/t")) == ["00000001", "00000004", "00000005"]
    assert values(store) == [0, 1, 2, 3, 4] and path_exists(spark, f"{place}/t/00000001/_SUCCESS")
