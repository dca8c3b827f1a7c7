"""Users merged from log files in any order.

A user's row depends on their first and latest play of all.  The state keeps both plays with their
place in time, beside the row that an earlier dimension had, so merging is a minimum and a maximum:
files can come late, be split anywhere or come twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.plans import star
from tunelake.plans.store import TableStore

#: Where a play stands in time; nulls come first.
PLAY_ORDER = ["ts", "sessionId", "itemInSession"]

STATE = (
    "user_id bigint, stored struct<first_name: string, last_name: string, gender: string, level: string>, "
    "first struct<ts: bigint, session_id: int, item_in_session: int, file: string, free: boolean, first_name: string, "
    "last_name: string, gender: string, level: string>, "
    "latest struct<ts: bigint, session_id: int, item_in_session: int, file: string, paid: boolean, level: string>"
)


def user_batch(events: DataFrame) -> DataFrame:
    """The plays of a log that name a user, with the columns that decide on the user's row."""
    return star.user_rows(events).select(
        F.col("user_id").cast("bigint").alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", *PLAY_ORDER, "src_file",
    )


def _as_state(rows: DataFrame, **columns: Column) -> DataFrame:
    schema = {f.name: f.dataType for f in rows.sparkSession.createDataFrame([], STATE).schema.fields}
    return rows.select(*[columns.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in schema.items()])


def state_of_dimension(users: DataFrame) -> DataFrame:
    """The state of users known from an earlier load: they keep their identity, whatever they play."""
    return _as_state(users, user_id=F.col("user_id"), stored=F.struct("first_name", "last_name", "gender", "level"))


def state_of_plays(batch: DataFrame) -> DataFrame:
    """One state row per user of a batch (user_id, names, gender, level, play order and src_file)."""
    level = F.col("level")
    found = batch.groupBy("user_id").agg(
        F.min(F.struct(*PLAY_ORDER, "src_file", (level != "paid").alias("free"), "first_name", "last_name", "gender", "level")).alias("first"),
        F.max(F.struct(*PLAY_ORDER, "src_file", (level == "paid").alias("paid"), "level")).alias("latest"),
    )
    return _as_state(found, user_id=F.col("user_id"), first=F.col("first"), latest=F.col("latest"))


def merge_states(*states: DataFrame) -> DataFrame:
    """One row per user from any number of states, in any order, the same one twice included."""
    rows = reduce(DataFrame.unionByName, states)
    return rows.groupBy("user_id").agg(F.max("stored").alias("stored"), F.min("first").alias("first"), F.max("latest").alias("latest"))


def users_of(state: DataFrame) -> DataFrame:
    """The users dimension: identity as stored, else of the first play; level of the latest play, else as stored."""
    known = F.col("stored").isNotNull()
    identity = [F.when(known, F.col(f"stored.{c}")).otherwise(F.col(f"first.{c}")).alias(c) for c in ("first_name", "last_name", "gender")]
    level = F.when(F.col("latest").isNotNull(), F.col("latest.level")).otherwise(F.col("stored.level"))
    return state.select("user_id", *identity, level.alias("level"))


def store_users(store: TableStore, users: DataFrame) -> None:
    """Replace the stored users by a dimension from elsewhere."""
    store.write(state_of_dimension(users), "user_state")
    store.write(users_of(store.read("user_state")), "users")


def merge_into_users(store: TableStore, changes: DataFrame) -> None:
    """Merge the state of a batch into the stored users; the same batch again changes nothing.

    The state is switched first.  A stop before the users follow is made good by the next merge.
    """
    known = store.read("user_state") if store.exists("user_state") else state_of_dimension(store.read("users"))
    store.write(merge_states(known, changes), "user_state")
    store.write(users_of(store.read("user_state")), "users")
