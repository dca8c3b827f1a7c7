import zlib
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tunelake.llm.jobs import levelled_shards
from tunelake.llm.resharding import cheapest_flow, level_shards, number_slots, plan_transfers, read_shards, write_shards
from tunelake.session import scratch_dir

amounts = st.lists(st.integers(0, 4), min_size=2, max_size=2)


@settings(max_examples=60, deadline=None)
@given(amounts, amounts, st.lists(st.integers(0, 3), min_size=4, max_size=4))
def test_flow_is_the_cheapest(supply, spare, costs):
    capacity = [sum(supply) // 2 + spare[0], sum(supply) - sum(supply) // 2 + spare[1]]
    cost = [costs[:2], costs[2:]]
    flow = cheapest_flow(supply, capacity, cost)
    assert [sum(v for (i, _), v in flow.items() if i == k) for k in (0, 1)] == supply
    assert all(sum(v for (_, j), v in flow.items() if j == k) <= capacity[k] for k in (0, 1))
    choices = [
        cost[0][0] * a + cost[0][1] * (supply[0] - a) + cost[1][0] * b + cost[1][1] * (supply[1] - b)
        for a, b in product(range(supply[0] + 1), range(supply[1] + 1))
        if a + b <= capacity[0] and sum(supply) - a - b <= capacity[1]
    ]
    assert sum(cost[i][j] * v for (i, j), v in flow.items()) == min(choices)


def test_only_surplus_moves():
    blocks = [(0, b, 10) for b in range(8)] + [(1, b, 10) for b in range(4)] + [(3, 0, 12)]
    moves = plan_transfers(blocks, 3)
    assert {k[0] for k in moves} == {0, 3} and (3, 0) in moves
    assert sum(s for old, b, s in blocks if (old, b) in moves) <= 52


def test_only_affected_files_are_written_anew(spark, documents):
    """Shards of 40, 20, 20 and 20 %: the large one gives rows away, and every other file stays."""
    path, new_path = scratch_dir(spark, "test-shards"), scratch_dir(spark, "test-shards")
    rows, size = documents.select("doc_id", "text"), F.octet_length("text") + 1
    write_shards(rows, F.greatest(F.pmod("doc_id", F.lit(5)) - 1, F.lit(0)), size, path, file_bytes=30_000)
    before = {r["_file"]: r.shard for r in read_shards(spark, path, rows.schema).select("_file", "shard").distinct().collect()}
    found = level_shards(spark, path, rows.schema, 4, F.octet_length("_row.text") + 1, new_path)
    after = {r["_file"] for r in found.select("_file").distinct().collect()}
    assert {f for f, shard in before.items() if shard} <= after
    assert 0 < sum(f in after for f, shard in before.items() if not shard) < sum(not shard for shard in before.values())
    numbered = number_slots(found).select("_row.*", "shard", "slot")
    assert numbered.select("doc_id", "text").exceptAll(rows).isEmpty() and numbered.count() == rows.count()
    shards = numbered.groupBy("shard").agg(F.sum(size).alias("bytes"), F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    sizes = [r.bytes for r in shards]
    assert len(sizes) == 4 and max(sizes) < 1.02 * min(sizes)
    assert all(r.slots == list(range(len(r.slots))) for r in shards)


def test_levelled_documents(spark, documents, sf001):
    rows = levelled_shards(spark, sf001).collect()
    texts = {d.doc_id: (d.text or "").encode() for d in documents.collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    assert len(rows) == len(texts) and {r.law for r in rows} == {"bytes"} and {r.grown_shard for r in rows} == {None}
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(16)]
    assert max(sizes) < 1.01 * min(sizes)
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(16) for i in range(sum(r.shard == s for r in rows))]


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    """Also with a column named shard, with fewer shards than before, and with more."""
    for docs in (odd_docs, no_docs):
        for shards in (1, 3):
            path, new_path = scratch_dir(spark, "test-shards"), scratch_dir(spark, "test-shards")
            write_shards(docs, F.col("size") % 2, F.octet_length("text"), path)
            found = level_shards(spark, path, docs.schema, shards, F.coalesce(F.octet_length("_row.text"), F.lit(0)), new_path)
            back = number_slots(found).select("_row.*")
            assert back.columns == docs.columns and back.exceptAll(docs).isEmpty() and back.count() == docs.count()
            assert {r.shard for r in found.select("shard").distinct().collect()} <= set(range(shards))
