"""The trie of shared conversation openings, to see what a prefix cache would save.

A node is a distinct sequence of first turns.  Conversations are grouped by the digests of
successive blocks of eight turns first, so copies become one weighted block before anything else
happens.  Where all conversations that reach a block's start go on with the same block, its turns
are a plain chain.  Only blocks that differ from a sibling are compared turn by turn.

Sums over subtrees double their reach with every pass, so a trie of depth d takes log2(d) passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.session import checkpoint_root

#: Turns in a block.
BLOCK = 8
#: Conversation ids that are joined to one text before a node's ids meet, as a power of two.
ID_RANGE = 12

ROOT = ""
_TURNS = "array<struct<digest: string, bytes: bigint>>"


def conversation_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation cut into blocks: their start, the keys before and after, and the turn digests.

    A key stands for all turns up to a block's end.  The conversation's last block has ``ends``.
    One row holds a conversation's digests, about 50 bytes a turn, but never its texts.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, path in zip(batch.column("conv_id").to_pylist(), batch.column("path")):
                path, above = path.as_py() or [], ROOT
                for start in range(0, max(len(path), 1), BLOCK):
                    block = path[start : start + BLOCK]
                    key = hashlib.md5((above + "".join(t["digest"] for t in block)).encode()).hexdigest() if block else above
                    rows.append((conv_id, start, above, key, block, start + BLOCK >= len(path)))
                    above = key
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("start", pa.int64()), ("above", pa.string()), ("key", pa.string()),
                        ("block", pa.list_(pa.struct([("digest", pa.string()), ("bytes", pa.int64())]))), ("ends", pa.bool_())])
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("bigint").alias("bytes")).alias("told"),
    )
    silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(None).cast(told.schema["told"].dataType).alias("told"))
    paths = told.union(silent).groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("told"))
    path = F.transform("told", lambda t: F.struct(t["digest"].alias("digest"), t["bytes"].alias("bytes"))).cast(_TURNS)
    return paths.select("conv_id", path.alias("path")).mapInArrow(
        cut, f"conv_id bigint, start bigint, above string, key string, block {_TURNS}, ends boolean"
    )


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """One row per node below the root: node, above, depth, bytes, n_convs and conv_id (the smallest)."""
    distinct = blocks.where(F.size("block") > 0).groupBy("start", "above", "key", "block").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")
    ).checkpoint()
    # The first blocks all follow the root, so they are compared without looking for siblings.
    later = distinct.where("start > 0")
    branches = later.groupBy("above").agg((F.count(F.lit(1)) > 1).alias("differs"))
    later = later.join(branches, "above").select(*distinct.columns, "differs")

    def turn_by_turn(found: DataFrame) -> DataFrame:
        key = lambda n: F.when(n == 0, F.col("above")).otherwise(
            F.md5(F.concat("above", F.array_join(F.transform(F.slice("block", 1, n), lambda t: t["digest"]), "")).cast("binary")))
        nodes = F.transform(F.sequence(F.lit(1), F.size("block")), lambda n: F.struct(
            key(n).alias("node"), key(n - 1).alias("above"), (F.col("start") + n).alias("depth"), F.get("block", n - 1)["bytes"].alias("bytes")))
        return found.select(F.explode(nodes).alias("n"), "n_convs", "conv_id").select("n.*", "n_convs", "conv_id")

    split = turn_by_turn(distinct.where("start = 0").union(later.where("differs").drop("differs")))
    split = split.groupBy("node", "above", "depth", "bytes").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return split.union(turn_by_turn(later.where("not differs")))


def subtree_sums(nodes: DataFrame, values: list[str], deepest: int) -> DataFrame:
    """``values`` summed over each node's subtree; ``nodes`` has node, above (root: null) and depth.

    After k passes a node has the sum of the 2^k levels from itself down, and points 2^k levels up.
    """
    state = nodes.select("node", F.col("above").alias("up"), "depth", *values).checkpoint()
    reach = 1
    while reach <= deepest:
        gained = state.where("up is not null").groupBy(F.col("up").alias("node")).agg(*[F.sum(v).alias(f"more_{v}") for v in values])
        sums = state.join(gained, "node", "left").select(
            "node", "up", "depth", *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]
        )
        # Only nodes at least twice as deep have an ancestor that far up; the others stop here.
        far = state.select(F.col("node").alias("up"), F.col("up").alias("next"))
        deep = sums.where(F.col("depth") >= 2 * reach).join(far, "up").select("node", F.col("next").alias("up"), "depth", *values)
        done = sums.where(F.col("depth") < 2 * reach).withColumn("up", F.lit(None).cast("string"))
        state = deep.union(done.select(deep.columns)).checkpoint()
        reach *= 2
    return state.select("node", *values)


def id_digests(members: DataFrame) -> DataFrame:
    """Per ``node``: SHA-256 of its conversation ids, ascending and joined by commas.

    Ids are joined in ranges of 4,096 first, so a node with very many sends few rows to the task
    that hashes them, and that task reads them as a stream.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if name != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    ranges = members.groupBy("node", F.shiftright("conv_id", ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    return ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(digest, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists conv_ids, so that those
    without a turn count too.  A node is named by its smallest conversation (conv_id) and its depth.
    ``saved_tokens`` is the text, in UTF-8 bytes, that later conversations of the subtree repeat.

    Turns ascend by turn (null first), then role, then digest; repeated rows are turns of their own.
    Null roles and texts are empty ones.  Turns without a conv_id belong to no conversation and are
    left out.  No conversations give no rows.  Other columns are ignored.
    """
    checkpoint_root(turns.sparkSession)
    blocks = conversation_blocks(turns, conversations).checkpoint()
    below = trie_nodes(blocks)
    root = blocks.where("start = 0").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    top = root.select(F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("above"), F.lit(0).cast("bigint").alias("depth"),
                      F.lit(0).cast("bigint").alias("bytes"), "n_convs", "conv_id")
    nodes = below.union(top).checkpoint()
    children = nodes.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()
    sums = subtree_sums(
        counted.withColumns({"n_leaves": (F.col("n_children") == 0).cast("bigint"), "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}),
        ["n_leaves", "saved_tokens"], nodes.agg(F.max("depth")).first()[0] or 0,
    )
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    ends = id_digests(blocks.where("ends").select(F.col("key").alias("node"), "conv_id"))
    return counted.join(sums, "node").join(ends, "node", "left").join(parents, "above", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
