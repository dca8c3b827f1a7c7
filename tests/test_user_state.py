"""Users merged from a log that arrives in any order and any pieces."""

import random

from pyspark.sql import functions as F

from tests.compare import normalized_rows
from tunelake.plans import jobs
from tunelake.plans.store import TableStore
from tunelake.plans.user_state import merge_into_users, merge_states, state_of_dimension, state_of_plays, store_users, user_batch, users_of
from tunelake.session import scratch_dir
from tunelake.streaming import log_stream


def test_any_split_in_any_order_equals_one_merge(spark, sf0001):
    """Rows are dealt to pieces at random; one piece comes twice."""
    events, prior = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("listen_events", "user_dim_prior"))
    whole = normalized_rows(jobs.users_level_upsert(spark, sf0001).collect())
    pieces = [state_of_plays(user_batch(events.where(F.pmod(F.xxhash64("ts", "userId", F.lit(3)), F.lit(5)) == i))) for i in range(5)]
    order = pieces + [pieces[2], state_of_dimension(prior)]
    random.Random(1).shuffle(order)
    merged = merge_states(merge_states(*order[:3]), merge_states(*order[3:]))
    assert normalized_rows(users_of(merged).collect()) == whole


def test_an_older_file_that_comes_later_changes_no_level(spark):
    """The made-up user was free, then paid; the later file holds the older play."""
    store = TableStore(spark, "user_state_order", scratch_dir(spark, "user-order"))
    fields = "user_id bigint, first_name string, last_name string, gender string, level string"
    play = lambda ts, name, level, f: spark.createDataFrame(
        [(1, name, "B", "F", level, ts, 1, 0, f)], f"{fields}, ts bigint, sessionId int, itemInSession int, src_file string")
    store_users(store, spark.createDataFrame([(2, "C", None, None, "free")], fields))
    for batch in (play(20, "New", "paid", "a"), play(10, "Old", "free", "b"), play(20, "New", "paid", "a")):
        merge_into_users(store, state_of_plays(batch))
    assert sorted(map(tuple, store.read("users").collect())) == [(1, "Old", "B", "F", "paid"), (2, "C", None, None, "free")]


def test_stream_restarts_read_only_new_files(spark):
    """Two runs over a growing folder, one line broken; the staged log has each whole line once."""
    place = scratch_dir(spark, "ingest-test")
    store = TableStore(spark, "ingest_test", f"{place}/tables")
    store_users(store, spark.createDataFrame([], "user_id bigint, first_name string, last_name string, gender string, level string"))
    line = '{{"page":"NextSong","userId":"{0}","firstName":"A","lastName":"B","level":"{1}","ts":{2},"sessionId":1,"itemInSession":0}}'
    for run in ([line.format(1, "paid", 9), "{broken"], [line.format(1, "free", 5), line.format(2, "free", 5)]):
        spark.createDataFrame([(r,) for r in run], "value string").coalesce(1).write.mode("append").text(f"{place}/in")
        for _ in range(2):
            stream = log_stream.read_landing_stream(spark, f"{place}/in", 1, "*.txt")
            log_stream.start_landing_ingest(stream, place, f"{place}/checkpoint").awaitTermination()
            log_stream.publish_users(store, place)
    assert sorted((r.user_id, r.level) for r in store.read("users").collect()) == [(1, "paid"), (2, "free")]
    assert sorted(r.ts for r in spark.read.parquet(f"{place}/log").collect()) == [5, 5, 9]
