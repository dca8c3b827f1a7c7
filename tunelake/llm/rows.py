"""How documents are told apart, and the word hashes that several operators share.

A document is a row with ``doc_id`` and ``text``.  Inside the operators it is addressed by
``_id`` (the doc_id, null standing for the largest value, so such rows come last) and
``_key`` (a hash of the text).  Rows that repeat both are one document and get the same
result; rows that repeat only the doc_id stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT = ["_id", "_key"]
NO_ID = 2**63 - 1


def identity() -> list[Column]:
    """The two columns that address a document; call on a frame with doc_id and text."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("_id"),
        F.xxhash64("text").alias("_key"),
    ]


def id_column() -> Column:
    """The doc_id that ``_id`` stands for."""
    return F.when(F.col("_id") != NO_ID, F.col("_id")).alias("doc_id")


def whole_rows(docs: DataFrame) -> DataFrame:
    """``_id``, ``_key`` and the untouched row as one struct, so that no column name can clash."""
    return docs.select(*identity(), F.struct("*").alias("_row"))


def raw_texts(docs: DataFrame) -> DataFrame:
    """``_id``, ``_key`` and the text as UTF-8 bytes (null: none), as the Arrow functions take it."""
    return docs.select(*identity(), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are what ASCII white space separates."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values; empty when there are fewer.

    Joins hashes of 1, 2, 4 .. values, so a long window costs few passes.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    three, power, size, offset, out = np.uint64(3), hashes, 1, 0, None
    while True:
        if length & size:
            piece = power[offset : offset + n]
            out = piece if out is None else mix(out * three + piece)
            offset += size
        if 2 * size > length:
            return out
        power = mix(power[:-size] * three + power[size:])
        size *= 2
