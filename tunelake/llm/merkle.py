"""A Merkle manifest of a document table, kept as logs in postorder.

Every document is a leaf; every 16 consecutive nodes become the hash of their digests, first
within each source and then over the sources.  Builders take aligned blocks of 4,096 leaves and
append each node when its last child is complete.  So a node's place in its block's log follows
from the sizes of the subtrees before it, and a document's siblings are read from places worked
out, not searched for.

Blocks of one tree feed the next storey of logs until one node is left.  No task holds more than
one block, however large a source is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators.ids import sequential_id

FAN = 16
#: Levels above the leaves that one block's log holds.
LEVELS = 3
BLOCK = FAN**LEVELS

STEPS = "array<struct<left: string, right: string>>"
LEAVES = "array<struct<index: bigint, digest: string, doc_id: bigint, found: string>>"
#: The tree over the sources; a source's own tree is named by its place among them.
SOURCES = -1


def leaf_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in front, ``-`` standing for null."""
    fields = [c.cast("string") for c in (doc_id, source, lang, n_chars, text)]
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in fields]
    return F.sha2(F.concat(*parts), 256)


def levels_above(leaves: int) -> int:
    """Levels until ``leaves`` nodes have become one."""
    level = 0
    while FAN**level < leaves:
        level += 1
    return level


def append_nodes(leaves: list[str], levels: int) -> list[str]:
    """All nodes over ``leaves`` up to ``levels``, in the order in which they are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves):
        log.append(node)
        waiting[0].append(node)
        for level in range(levels):
            if len(waiting[level]) < FAN and i + 1 < len(leaves):
                break
            node = hashlib.sha256("".join(waiting[level]).encode()).hexdigest()
            waiting[level] = []
            log.append(node)
            waiting[level + 1].append(node)
    return log


def place(level: int, index: int, leaves: int, levels: int) -> int:
    """Where the log over ``leaves`` has the node ``index`` of a level.

    Before it stand its own subtree, the subtrees left of it, and the higher nodes already complete.
    """
    below = sum(min((index + 1) * FAN ** (level - k), -(-leaves // FAN**k)) for k in range(level + 1))
    return below + sum(index // FAN ** (k - level) for k in range(level + 1, levels + 1)) - 1


def sibling_steps(log: list[str], leaves: int, levels: int) -> Iterator[list[dict[str, str]]]:
    """For each leaf of a log: the siblings left and right of its path, from the leaf up."""
    runs: dict[tuple[int, int], list[str]] = {}
    for level in range(levels):
        count = -(-leaves // FAN**level)
        for start in range(0, count, FAN):
            runs[level, start // FAN] = [log[place(level, i, leaves, levels)] for i in range(start, min(start + FAN, count))]
    shared: list[dict[str, str]] = []
    for leaf in range(leaves):
        if leaf % FAN == 0:  # the steps above the lowest run are the same for all its leaves
            shared = [_step(runs, level, leaf // FAN**level) for level in range(1, levels)]
        yield [_step(runs, 0, leaf), *shared] if levels else []


def _step(runs: dict[tuple[int, int], list[str]], level: int, index: int) -> dict[str, str]:
    run, at = runs[level, index // FAN], index % FAN
    return {"left": "".join(run[:at]), "right": "".join(run[at + 1 :])}


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _write_logs(nodes: DataFrame, path: str) -> tuple[list[str], DataFrame]:
    """Write the logs over ``nodes`` (tree, size, index, digest, doc_id, found), storey by storey.

    Returns the storeys' folders and each tree's root.
    """
    spark = nodes.sparkSession

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                digests = row.column("leaves").flatten().field("digest").to_pylist()
                levels = min(LEVELS, levels_above(row.column("size")[0].as_py()))
                log = pa.array([append_nodes(digests, levels)], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([*row.columns, log], [*row.schema.names, "log"])

    storeys: list[str] = []
    roots: list[DataFrame] = []
    while True:
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("index") / BLOCK).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("index", "digest", "doc_id", "found"))).cast(LEAVES).alias("leaves")
        )
        storeys.append(f"{path}/{len(storeys)}")
        blocks.mapInArrow(build, f"tree bigint, size bigint, block bigint, leaves {LEAVES}, log array<string>").write.parquet(storeys[-1])
        tops = spark.read.parquet(storeys[-1]).select("tree", "size", F.col("block").alias("index"), F.element_at("log", -1).alias("digest"))
        roots.append(tops.where(f"size <= {BLOCK}").select("tree", "digest"))
        nodes = tops.where(f"size > {BLOCK}").withColumn("size", F.ceil(F.col("size") / BLOCK))
        if nodes.isEmpty():
            break
        nodes = nodes.select("*", F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("string").alias("found"))
    every = roots[0]
    for more in roots[1:]:
        every = every.union(more)
    return storeys, every


def _read_steps(spark: SparkSession, storeys: list[str], above: DataFrame) -> DataFrame:
    """Every leaf of the lowest storey with the steps to the root.

    ``above`` has the steps from each tree's own root on, and that root's digest as ``subroot``.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                leaves, levels = row["leaves"], min(LEVELS, levels_above(row["size"]))
                steps = sibling_steps(row["log"], len(leaves), levels)
                for start in range(0, len(leaves), BLOCK // 8):
                    part = leaves[start : start + BLOCK // 8]
                    yield pa.RecordBatch.from_pylist(
                        [leaf | {"tree": row["tree"], "subroot": row["subroot"], "steps": next(steps) + row["steps"]} for leaf in part], schema
                    )

    text, number = pa.string(), pa.int64()
    schema = pa.schema([("tree", number), ("index", number), ("digest", text), ("doc_id", number), ("found", text), ("subroot", text),
                        ("steps", pa.list_(pa.struct([("left", text), ("right", text)])))])
    whole = above.select("tree", F.lit(0).cast("bigint").alias("block"), F.lit(True).alias("top"), "steps", "subroot")
    waiting, leaves = whole, None
    for storey in reversed(storeys):
        logs = spark.read.parquet(storey).withColumn("top", F.col("size") <= BLOCK)
        leaves = logs.join(waiting, ["tree", "block", "top"]).mapInArrow(
            extract, f"tree bigint, index bigint, digest string, doc_id bigint, found string, subroot string, steps {STEPS}"
        )
        waiting = whole.union(leaves.select("tree", "index", F.lit(False), "steps", "subroot"))
    return leaves


def prove_documents(docs: DataFrame, path: str, found: str = "text") -> DataFrame:
    """Write the manifest's logs to the new folder ``path`` and check every row against them.

    ``docs`` has doc_id, source, lang, n_chars, text, and in the column ``found`` the text as it
    was met later.  Returns doc_id, leaf, subroot (of its source), root, steps (the siblings) and
    folded_root, which differs from the root where the text met later is another one.

    Leaves are ordered by source (null first) and doc_id (null last); rows that repeat both are
    leaves of their own, ordered by digest.  Null and empty texts differ.  An empty table has no
    root and gives no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = leaf_digest(*fields, F.col("text"))
    later = F.lit(None).cast("string") if found == "text" else F.when(~F.col(found).eqNullSafe(F.col("text")), leaf_digest(*fields, F.col(found)))
    rows = docs.select(F.col("source"), F.col("doc_id").cast("bigint").alias("doc_id"), leaf.alias("digest"), later.alias("found"))
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_last(), F.col("digest"), F.col("found")]
    numbered = sequential_id(rows, order, "number", 0)
    sizes = numbered.groupBy("source").agg(F.count(F.lit(1)).alias("size"), F.min("number").alias("first"))
    sources = sequential_id(sizes, ["source"], "tree", 0).withColumnRenamed("source", "name")
    leaves = numbered.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", "size", (F.col("number") - F.col("first")).alias("index"), "digest", "doc_id", "found"
    )
    storeys, subroots = _write_logs(leaves, f"{path}/documents")
    empty = [F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("string").alias("found")]
    tops = subroots.select(F.lit(SOURCES).cast("bigint").alias("tree"), F.lit(sources.count()).cast("bigint").alias("size"),
                           F.col("tree").alias("index"), "digest", *empty)
    upper, root = _write_logs(tops, f"{path}/sources")
    root = root.first()
    start = spark.createDataFrame([(SOURCES, [], None)], f"tree bigint, steps {STEPS}, subroot string")
    sources_steps = _read_steps(spark, upper, start).select(F.col("index").alias("tree"), "steps", F.col("digest").alias("subroot"))
    proofs = _read_steps(spark, storeys, sources_steps)
    return proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root and root.digest).alias("root"), "steps",
                         folded(F.coalesce("found", "digest"), F.col("steps")).alias("folded_root"))


def siblings(steps: Column) -> Column:
    """The digests of all siblings, from the leaf up, left to right."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")
