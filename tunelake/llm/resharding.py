"""Level shards by moving as few bytes as possible.

Shards are folders.  Their rows are ordered by a hash, of which each block and each file takes a
range, so a file holds whole blocks or a block whole files.  Only the blocks' sizes reach the driver, whose number is a parameter.  A minimum-cost flow from old
shard sizes to new capacities says how many bytes go from where to where, blocks are picked file
by file to fill those transfers, and only files that lose a block are written anew.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

#: Blocks per shard; a shard's size can be set to about one part in so many.
BLOCKS = 1024
#: Bytes of rows in one file, about.
FILE_BYTES = 256_000_000
#: Values of the hash that orders a shard's rows; no shard has more files.
STEPS = 1 << 20


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> dict[tuple[int, int], int]:
    """Units to send from each source to each sink so that all supply arrives at the least cost.

    Augments along shortest paths of the residual graph.  Capacities must hold the supply.
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    left, room = list(supply), list(capacity)
    while any(left):
        # Sources and sinks alternate on a path: forward at cost, back along flow at minus cost.
        distance = {("from", i): 0 for i, units in enumerate(left) if units}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        queue = [(0, node) for node in distance]
        while queue:
            d, node = heapq.heappop(queue)
            if d > distance[node]:
                continue
            side, i = node
            steps = (
                [(("to", j), c) for j, c in enumerate(cost[i])]
                if side == "from"
                else [(("from", k), -cost[k][i]) for k in range(len(supply)) if flow[k, i]]
            )
            for other, c in steps:
                if d + c < distance.get(other, 1 << 62):
                    distance[other], came[other] = d + c, node
                    heapq.heappush(queue, (d + c, other))
        sink = min((n for n in distance if n[0] == "to" and room[n[1]]), key=lambda n: (distance[n], n))
        path = [sink]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        hops = list(zip(path, path[1:]))
        back = [flow[b[1], a[1]] for a, b in hops if a[0] == "to"]
        units = min(left[path[0][1]], room[sink[1]], *back)
        for a, b in hops:
            if a[0] == "from":
                flow[a[1], b[1]] += units
            else:
                flow[b[1], a[1]] -= units
        left[path[0][1]] -= units
        room[sink[1]] -= units
    return {k: v for k, v in flow.items() if v}


def level_capacities(sizes: list[int], shards: int) -> list[int]:
    """Equal capacities that hold all bytes; the remainder goes to the fullest shards."""
    total = sum(sizes)
    full = sorted(range(shards), key=lambda j: (-(sizes[j] if j < len(sizes) else 0), j))
    return [total // shards + (full.index(j) < total % shards) for j in range(shards)]


def plan_transfers(blocks: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """New shard of each (old shard, block) that moves, given (old shard, block, bytes).

    Follows the minimum-cost flow.  Blocks go out in their order, each to the first receiver with
    room for it, so neighbours in a file move together and small blocks fill what is left.
    """
    old = max((s for s, _, _ in blocks), default=0) + 1
    sizes = [0] * max(old, shards)
    for shard, _, size in blocks:
        sizes[shard] += size
    capacity = level_capacities(sizes, shards)
    cost = [[int(i != j) for j in range(shards)] for i in range(len(sizes))]
    due: dict[int, dict[int, int]] = defaultdict(dict)
    for (i, j), units in cheapest_flow(sizes, capacity, cost).items():
        if i != j:
            due[i][j] = units
    moves: dict[tuple[int, int], int] = {}
    for shard, block, size in sorted(blocks):
        open_ = due[shard]
        target = next((j for j, units in open_.items() if units >= size), None)
        if target is None and shard >= shards:  # the shard goes: everything leaves it
            target = max(open_ or [0], key=lambda j: (open_.get(j, 0), -j))
        if target is not None:
            moves[shard, block] = target
            open_[target] = open_.get(target, 0) - size
    return moves


def _folder(columns: list[str]) -> str:
    """The name before the number in a shard's folder: shard, or a longer one where a column has that name."""
    name = "shard"
    while name in map(str.lower, columns):
        name = f"_{name}"
    return name


def _range(columns: list[str], ranges: Column) -> Column:
    """Which of equal ranges of the hash a ``_row`` falls into."""
    step = F.pmod(F.xxhash64(*[F.col(f"_row.`{c}`") for c in columns]), F.lit(STEPS))
    return F.floor(step * ranges / STEPS).cast("int")


def _write(placed: DataFrame, columns: list[str], path: str) -> None:
    """Write ``_row`` into the folder of its ``_to``."""
    folder = _folder(columns)
    placed.select("_row.*", F.col("_to").alias(folder)).write.partitionBy(folder).parquet(path, compression="zstd")


def write_shards(rows: DataFrame, shard: Column, size: Column, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write ``rows`` under ``path``, one folder for each ``shard`` (0, 1, ..; null: 0).

    ``size`` gives a row's bytes.  A shard has as many files as ``file_bytes`` asks for, each written by one task.
    """
    placed = rows.select(F.struct("*").alias("_row"), F.coalesce(shard.cast("int"), F.lit(0)).alias("_to"), size.alias("_size"))
    sizes = {r[0]: r[1] or 0 for r in placed.groupBy("_to").agg(F.sum("_size")).collect()}  # one row per shard
    files = [min(STEPS, -(-sizes.get(s, 0) // file_bytes) or 1) for s in range(max(sizes, default=0) + 1)]
    starts = [sum(files[:s]) for s in range(len(files))]
    of_shard = lambda values: F.get(F.array(*map(F.lit, values)), F.col("_to"))
    file = of_shard(starts) + _range(rows.columns, of_shard(files))
    _write(placed.repartitionById(sum(files), file), rows.columns, path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The written rows (``_row``) with their ``shard`` and their place in the files (``_file``, ``_place``)."""
    folder = _folder(schema.names)
    rows = spark.read.schema(StructType([*schema.fields]).add(folder, IntegerType())).parquet(path)
    place = rows.metadataColumn("_metadata")
    return rows.select(
        F.struct(*[F.col(f"`{c}`") for c in schema.names]).alias("_row"), F.col(folder).alias("shard"),
        place["file_path"].alias("_file"), place["row_index"].alias("_place"),
    )


def level_shards(spark: SparkSession, path: str, schema: StructType, shards: int, size: Column, new_path: str, blocks: int = BLOCKS) -> DataFrame:
    """Bring the shards under ``path`` to ``shards`` shards of nearly equal bytes.

    ``size`` gives the bytes of a ``_row``.  Whole rows move, so a shard can be off by about the size of a
    large row.  Files that lose rows are written anew under ``new_path``; all others stay in use where
    they are.  Returns the rows as ``read_shards`` does, from the files that now count.
    """
    old = read_shards(spark, path, schema)
    block = _range(schema.names, F.lit(blocks))
    sums = old.groupBy("shard", block.alias("block"), "_file").agg(F.sum(size).cast("bigint").alias("size")).collect()  # one row per block or file
    held: dict[tuple[int, int], int] = defaultdict(int)
    for r in sums:
        held[r.shard, r.block] += r.size
    moves = plan_transfers([(*k, v) for k, v in held.items()], shards)
    affected = sorted({r["_file"] for r in sums if (r.shard, r.block) in moves})
    if not affected:
        return old
    target = spark.createDataFrame([(*k, to) for k, to in moves.items()], "shard int, _block int, _new int")
    rewritten = old.where(F.col("_file").isin(affected)).withColumn("_block", block).join(
        F.broadcast(target), ["shard", "_block"], "left"  # no larger than the sums
    )
    _write(rewritten.select("_row", F.coalesce("_new", "shard").alias("_to")), schema.names, new_path)
    return old.where(~F.col("_file").isin(affected)).union(read_shards(spark, new_path, schema))


def number_slots(rows: DataFrame) -> DataFrame:
    """Replace ``_file`` and ``_place`` by ``slot``: a row's place in its shard, gapless from 0."""
    files = rows.groupBy("shard", "_file").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    numbered = rows.join(offsets, "_file").withColumn("slot", (F.col("_offset") + F.col("_place")).cast("bigint"))
    return numbered.drop("_file", "_place", "_offset")
