"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

A fingerprint is a majority vote, bit by bit, over the hashes of all word shingles.  Equal
fingerprints are collapsed first, so copies cost one row.  Close fingerprints are found by
the pigeonhole rule: cut into ``distance + 2`` blocks, two fingerprints within the distance
agree on at least two whole blocks, so joining on every pair of blocks meets them all, and
the join condition verifies the bit distance.

Families of near copies can put very many fingerprints on the same two blocks.  Such a
bucket is not paired up.  There, each fingerprint stands beside all values within half the
distance of it, and those that meet in a value are linked to the smallest of them.  Two
fingerprints within the distance always meet half-way, so the groups are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.components import connected_components
from tunelake.llm.rows import DOCUMENT, id_column, raw_texts, slices

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Fingerprints that may share two blocks and still be compared in pairs.
PAIRED_BUCKET = 32


def simhash(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of one text: ASCII letters lower-cased, words joined by one space.

    A text shorter than the shingle counts as one shingle; one without words gives zero.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(first, last)), "<u8", len(last))
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[start : start + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``_id``, ``_key`` and ``fingerprint`` (bigint holding the 64 bits) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [simhash(text, shingle) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_key"), pa.array(found, pa.int64())], ["_id", "_key", "fingerprint"]
            )

    return raw_texts(docs).mapInArrow(run, "_id bigint, _key bigint, fingerprint bigint")


def _blocks(count: int) -> list[int]:
    """A bit mask for each of ``count`` blocks of nearly equal width, as signed 64-bit numbers."""
    edges = [64 * i // count for i in range(count + 1)]
    return [((1 << b) - (1 << a) + 2**63) % 2**64 - 2**63 for a, b in zip(edges, edges[1:])]


def _within(value: Column, distance: int) -> Column:
    """All values that differ from ``value`` in at most ``distance`` bits."""
    flips = [sum(1 << b for b in bits) for n in range(distance + 1) for bits in combinations(range(64), n)]
    signed = [(x + 2**63) % 2**64 - 2**63 for x in flips]
    return F.transform(F.array(*[F.lit(x) for x in signed]), lambda x: x.bitwiseXOR(value))


def close_links(values: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join all ``fingerprint`` values within ``distance`` bits into groups.

    ``values`` holds each fingerprint once.  The groups that the links span are exactly those of
    all pairs within the distance; inside very full buckets only links to the smallest are made.
    """
    masks = [x | y for x, y in combinations(_blocks(distance + 2), 2)]
    buckets = values.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("blocks", "shared"),
    )
    sizes = buckets.groupBy("blocks", "shared").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = buckets.join(sizes, ["blocks", "shared"]).checkpoint()
    few = members.where(F.col("size") <= PAIRED_BUCKET).drop("size")
    left, right = few.withColumnRenamed("fingerprint", "a"), few.withColumnRenamed("fingerprint", "b")
    pairs = left.join(right, ["blocks", "shared"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    )
    many = members.where(F.col("size") > PAIRED_BUCKET).select("fingerprint").distinct()
    meeting = many.select("fingerprint", F.explode(_within(F.col("fingerprint"), distance // 2)).alias("between"))
    smallest = meeting.groupBy("between").agg(F.min("fingerprint").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = meeting.join(smallest, "between").where(F.col("a") != F.col("fingerprint"))
    return pairs.select("a", "b").union(stars.select("a", F.col("fingerprint").alias("b"))).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``_id``, ``_key``, ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id``
    (the smallest doc_id of the group) and ``component`` (a number no other group has), one row per
    input row.  Null and
    wordless texts have fingerprint zero and are linked like any other.  A group whose rows
    all lack a doc_id has a null component_id; groups can share one where doc_ids repeat.  ``distance`` must be even.
    """
    if distance % 2:
        raise ValueError("distance must be even: close fingerprints are met half-way")
    prints = fingerprints(docs, shingle).checkpoint()
    values = prints.groupBy("fingerprint").agg(F.min("_id").alias("first"))
    groups = connected_components(close_links(values.select("fingerprint"), distance))
    placed = values.join(groups, values["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    named = placed.groupBy("component").agg(F.min("first").alias("smallest"))
    of_value = placed.join(named, "component").select("fingerprint", "smallest", "component")
    return prints.join(of_value, "fingerprint").select(
        *DOCUMENT,
        id_column(),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("smallest") != 2**63 - 1, F.col("smallest")).alias("component_id"),
        "component",
    )
