"""Find passages of benchmark items in documents, copied or lightly edited.

A window of an item's own length is compared with the item in three steps: it must share a
word shingle with it (without one their similarity is zero), its SimHash must lie within a
bit radius, and the exact weighted-shingle similarity then decides.  The radius is wide enough
for the fingerprints of windows at the least similarity.  So wide a radius leaves a table of
nearby block values nothing to rule out; a fingerprint is compared with those of all items of
the window's length at once.

Items are taken in batches of bounded size, each sent to all tasks, so the documents are read
once per batch however large the benchmark grows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.rows import id_column, mix, raw_texts, slices, window_hashes, word_hashes

#: UTF-8 bytes of item text sent to the tasks at once.
BATCH_BYTES = 4_000_000
FOUND = "_id bigint, _key bigint, item_id bigint, first_word bigint, last_word bigint, distance int, similarity double"


def shingle_hashes(text: bytes, shingle: int) -> tuple[np.ndarray, int]:
    """Hashes of the word shingles of a lower-cased text, and its number of words.

    A text shorter than the shingle counts as one shingle.
    """
    words = word_hashes(text.lower())
    return window_hashes(words, max(1, min(shingle, len(words)))), len(words)


def fingerprint(shingles: np.ndarray) -> int:
    """Majority of each bit over the shingle hashes, repeats counted."""
    bits = np.unpackbits(mix(shingles).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0) * 2 > len(shingles), bitorder="little").view("<u8")[0])


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared shingles over all, by how often each occurs."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class ItemIndex:
    """The items of one batch: by shingle, and their fingerprints by length."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, radius: int):
        self.shingle, self.radius = shingle, radius
        self.ids, self.words, self.prints, self.bags = [], [], [], []
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item_id, text in items:
            hashes, words = shingle_hashes(text.encode(), shingle)
            if not words:
                continue
            number = len(self.ids)
            self.ids.append(item_id)
            self.words.append(words)
            self.prints.append(fingerprint(hashes))
            self.bags.append(Counter(hashes.tolist()))
            for at, value in enumerate(hashes.tolist()):
                self.places[value].append((number, at))
        self.known = np.sort(np.fromiter(self.places, np.uint64, len(self.places)))
        self.short = sorted({min(shingle, n) for n in self.words})
        lengths, prints = np.array(self.words, np.int64), np.array(self.prints, np.uint64)
        self.of_length = {n: (own := np.flatnonzero(lengths == n), prints[own]) for n in set(self.words)}

    def within(self, value: int, length: int) -> dict[int, int]:
        """Items of ``length`` words whose fingerprint lies within the radius, with the bit distance."""
        items, prints = self.of_length[length]
        distances = np.bitwise_count(prints ^ np.uint64(value))
        near = distances <= self.radius
        return dict(zip(items[near].tolist(), distances[near].tolist()))

    def search(self, text: bytes, least: float) -> Iterator[tuple[int, int, int, int, float]]:
        """(item number, first word, last word, bits apart, similarity) of every window that matches."""
        words = word_hashes(text.lower())
        for width in self.short:
            hashes = window_hashes(words, width)
            if not len(hashes):
                continue
            at = np.searchsorted(self.known, hashes).clip(max=len(self.known) - 1)
            windows: dict[tuple[int, int], None] = {}
            for p in np.flatnonzero(self.known[at] == hashes).tolist():
                for item, q in self.places[int(hashes[p])]:
                    if min(self.shingle, self.words[item]) == width:
                        start = min(max(p - q, 0), max(len(words) - self.words[item], 0))
                        windows[start, self.words[item]] = None
            for start, length in windows:
                inside = hashes[start : start + length - width + 1]
                near = self.within(fingerprint(inside), length)
                if near:
                    bag = Counter(inside.tolist())
                    for item, bits in near.items():
                        if (alike := similarity(bag, self.bags[item])) >= least:
                            yield item, start, min(start + length, len(words)) - 1, bits, alike


def _search(rows: DataFrame, items: list[tuple[int, str]], shingle: int, radius: int, least: float) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(ItemIndex(items, shingle, radius))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in slices(batches):
            found = []
            for row, key, text in zip(*(batch.column(c).to_pylist() for c in ("_id", "_key", "text"))):
                best: dict[int, tuple] = {}
                for item, first, last, bits, alike in index.search(text, least):
                    if item not in best or (alike, -first) > (best[item][5], -best[item][2]):
                        best[item] = (row, key, first, last, bits, alike)
                found += [{"_id": r, "_key": k, "item_id": index.ids[i], "first_word": a, "last_word": b, "distance": d, "similarity": s}
                          for i, (r, k, a, b, d, s) in best.items()]
            if found:
                yield pa.RecordBatch.from_pylist(found, SCHEMA)

    return rows.mapInArrow(run, FOUND)


SCHEMA = pa.schema(
    [(n, {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}[t]) for n, t in (c.split() for c in FOUND.split(", "))]
)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least: float = 0.8, radius: int = 24
) -> DataFrame:
    """Documents that hold a benchmark item: one row per document and item, at its best window.

    Returns ``_id``, ``_key``, ``doc_id``, ``item_id``, ``first_word`` and ``last_word`` (0-based), the
    bit ``distance`` of the fingerprints and the ``similarity``.  Letter case is ignored.  Items or
    documents without words match nothing; an item shorter than the shingle is one shingle.
    Repeated items are reported under each of their ids.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = total // BATCH_BYTES + 1
    part = F.pmod(F.xxhash64("text"), F.lit(batches))
    rows = raw_texts(docs)
    found = [
        _search(rows, [tuple(r) for r in items.where(part == i).toLocalIterator()], shingle, radius, least)
        for i in range(batches)
    ]
    return reduce(DataFrame.union, found).select("_id", "_key", id_column(), *[c for c in SCHEMA.names if c[0] != "_"])
