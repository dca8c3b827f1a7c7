"""Cut word passages that repeat what stands earlier, by suffix trees split over the cluster.

The suffixes of all documents are dealt into groups by a prefix just long enough that a group
fits in memory: a common beginning is told apart by its next word, and so on.  Each group
builds its part of the suffix tree.  Suffixes below one node of at least the wanted depth begin
with the same passage, and all but the first of them mark words to cut.  There are as many
groups as shuffle partitions.

Most passages are unique, and their suffixes need no tree.  Each window of words is therefore
represented by its rarest-looking gram (the one with the smallest hash), which is the same
wherever the window occurs; only windows whose gram occurs again anywhere go on.  Whatever a
task can settle among its own rows it does not send, so a passage shared by very many
documents reaches its group once per task and not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.rows import DOCUMENT, id_column, mix, raw_texts, slices, window_hashes, word_hashes

GRAM = 8
#: Documents looked at to find prefixes that are too common; affects only the size of groups.
PREFIX_SAMPLE = 2000
#: Share of the suffixes from which a prefix is told apart by its next word.
COMMON = 1 / 20_000

PARCEL = "part int, settled boolean, documents binary, index binary, at binary, high binary, low binary"
MARKS = "_id bigint, _key bigint, marks binary"


class Suffixes:
    """Words of a slice of documents, end to end, with the document and position of each."""

    def __init__(self, batch: pa.RecordBatch):
        self.documents = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in DOCUMENT], axis=1)
        each = [word_hashes(text) for text in batch.column("text").to_pylist()]
        self.sizes = np.array([len(x) for x in each], np.int64)
        self.words = np.concatenate([*each, np.zeros(0, np.uint64)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.index = np.repeat(np.arange(len(each)), self.sizes)
        self.at = np.arange(len(self.words)) - self.starts[self.index]
        self.left = self.sizes[self.index] - self.at

    def grams(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each gram, and for each window of ``depth`` words the place of its smallest gram."""
        gram = min(GRAM, depth)
        hashes = window_hashes(self.words, gram)
        best = np.arange(max(len(self.words) - depth + 1, 0))
        for i in range(1, depth - gram + 1):
            other = np.arange(i, i + len(best))
            best = np.where(hashes[other] < hashes[best], other, best)
        return hashes, best

    def windows(self, depth: int) -> np.ndarray:
        """Places where a window of ``depth`` words begins inside one document."""
        return np.flatnonzero(self.left >= depth)


def _runs(keys: list[np.ndarray]) -> np.ndarray:
    """For sorted keys: whether each row differs from the row before."""
    fresh = np.ones(len(keys[0]), bool)
    if len(fresh) > 1:
        fresh[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return fresh


def _distinct_leaves(order: np.ndarray, high: np.ndarray, low: np.ndarray, ids: np.ndarray, keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``order`` without places that come again because their row does: those are one place of one document."""
    return order[_runs([x[order] for x in (high, low, ids, keys, at)])]


def _parcels(documents: np.ndarray, index: np.ndarray, at: np.ndarray, part: np.ndarray, keys: list[np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
    """One row per part: the places sent there and the documents they are in.

    With ``keys`` they are suffixes for a prefix group, without them settled marks.
    """
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(_runs([part[order]])) if len(order) else []
    rows = []
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        own = order[a:b]
        used, local = np.unique(index[own], return_inverse=True)
        high, low = (k[own].tobytes() for k in keys) if keys else (b"", b"")
        rows.append({
            "part": int(part[own[0]]), "settled": not keys, "documents": documents[used].tobytes(),
            "index": local.astype(np.uint32).tobytes(), "at": at[own].astype(np.uint32).tobytes(), "high": high, "low": low,
        })
    if rows:
        yield pa.RecordBatch.from_pylist(rows, PARCEL_SCHEMA)


PARCEL_SCHEMA = pa.schema([("part", pa.int32()), ("settled", pa.bool_()), *[(c, pa.binary()) for c in ("documents", "index", "at", "high", "low")]])
MARK_SCHEMA = pa.schema([("_id", pa.int64()), ("_key", pa.int64()), ("marks", pa.binary())])


def _settled(documents: np.ndarray, index: np.ndarray, at: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Marks on their way to the part that gathers those of their document."""
    home = (mix(documents[:, 0].view(np.uint64) + mix(documents[:, 1].view(np.uint64))) % np.uint64(parts)).astype(np.int64)
    yield from _parcels(documents, index, at, home[index])


def _send(s: Suffixes, places: np.ndarray, high: np.ndarray, low: np.ndarray, part: np.ndarray, parts: int, first_too: bool) -> Iterator[pa.RecordBatch]:
    """Settle repeats inside the slice and send only the first of each key to its group.

    ``first_too``: the first occurrence of a repeated key is to be marked as well.
    """
    if not len(places):
        return
    ids, keys = s.documents[s.index[places]].T
    order = _distinct_leaves(np.lexsort((s.at[places], keys, ids, low, high)), high, low, ids, keys, s.at[places])
    fresh = _runs([high[order], low[order]])
    repeated = ~fresh
    if first_too:
        repeated = repeated | np.append(repeated[1:], False)
    first, again = np.sort(order[fresh]), places[np.sort(order[repeated])]
    yield from _parcels(s.documents, s.index[places[first]], s.at[places[first]], part[first], [high[first], low[first]])
    yield from _settled(s.documents, s.index[again], s.at[again], parts)


class Group:
    """The parcels of one part, joined."""

    def __init__(self, parcels: list[dict]):
        documents = [np.frombuffer(p["documents"], np.int64).reshape(-1, 2) for p in parcels]
        offsets = np.cumsum([0, *map(len, documents)])
        self.documents = np.concatenate(documents)
        self.index = np.concatenate([np.frombuffer(p["index"], np.uint32).astype(np.int64) + o for p, o in zip(parcels, offsets)])
        self.at = np.concatenate([np.frombuffer(p["at"], np.uint32) for p in parcels])
        self.high, self.low = (np.concatenate([np.frombuffer(p[c], np.uint64) for p in parcels]) for c in ("high", "low"))
        self.ids, self.keys = self.documents[self.index].T


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Group | dict]:
    """Each part's suffixes as one group; settled parcels as they come."""
    waiting: list[dict] = []
    for batch in batches:
        for parcel in batch.to_pylist():
            if parcel["settled"]:
                yield parcel
                continue
            if waiting and waiting[0]["part"] != parcel["part"]:
                yield Group(waiting)
                waiting = []
            waiting.append(parcel)
    if waiting:
        yield Group(waiting)


def _subtrees(parts: int, first_too: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the tree of one prefix group after the other and mark the leaves of its deep nodes.

    Sorting a group's suffixes lines up the leaves of each node; a node reaches the wanted depth
    where neighbours agree on the whole key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            if isinstance(group, dict):
                yield pa.RecordBatch.from_pylist([group], PARCEL_SCHEMA)
                continue
            order = np.lexsort((group.at, group.keys, group.ids, group.low, group.high))
            order = _distinct_leaves(order, group.high, group.low, group.ids, group.keys, group.at)
            leaves = ~_runs([group.high[order], group.low[order]])
            if first_too:
                leaves = leaves | np.append(leaves[1:], False)
            chosen = np.sort(order[leaves])
            yield from _settled(group.documents, group.index[chosen], group.at[chosen], parts)

    return run


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with all places marked in it."""

    def rows(parcels: list[dict]) -> Iterator[pa.RecordBatch]:
        group = Group(parcels)
        order = np.lexsort((group.at, group.keys, group.ids))
        cuts = np.flatnonzero(_runs([group.ids[order], group.keys[order]]))
        at = group.at[order]
        marks = [at[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(at)])]
        first = order[cuts]
        yield pa.RecordBatch.from_arrays([pa.array(group.ids[first]), pa.array(group.keys[first]), pa.array(marks, pa.binary())], schema=MARK_SCHEMA)

    waiting: list[dict] = []
    for batch in batches:
        for parcel in batch.to_pylist():
            if waiting and waiting[0]["part"] != parcel["part"]:
                yield from rows(waiting)
                waiting = []
            waiting.append(parcel)
    if waiting:
        yield from rows(waiting)


def _meet(parcels: DataFrame, parts: int, first_too: bool) -> DataFrame:
    """Deal parcels to their parts and return the marks of each document: ``_id``, ``_key``, ``marks``."""
    by_part = lambda frame: frame.repartitionById(parts, F.col("part")).sortWithinPartitions("part")
    return by_part(by_part(parcels).mapInArrow(_subtrees(parts, first_too), PARCEL)).mapInArrow(_gather, MARKS)


def common_prefixes(docs: DataFrame) -> list[np.ndarray]:
    """Hashes of word prefixes, by length, that begin too many suffixes to stay in one group."""
    sample = docs.select(F.substring("text", 1, 4000).alias("text")).where("text is not null").take(PREFIX_SAMPLE)
    words = np.concatenate([*(word_hashes(r.text.encode()) for r in sample), np.zeros(0, np.uint64)])
    open_, prefix, common = np.arange(len(words)), np.zeros(len(words), np.uint64), []
    for length in range(1, GRAM + 1):
        open_ = open_[open_ + length <= len(words)]
        prefix[open_] = mix(prefix[open_] + words[open_ + length - 1])
        found, times = np.unique(prefix[open_], return_counts=True)
        found = found[times > max(8, COMMON * len(words))]
        if not len(found):
            break
        common.append(found)
        open_ = open_[np.isin(prefix[open_], found)]
    return common


def _parts(words: np.ndarray, places: np.ndarray, common: list[np.ndarray], parts: int) -> np.ndarray:
    """The group of each suffix: its shortest prefix that is not common, dealt by hash."""
    prefix = mix(words[places])
    open_ = np.arange(len(places))
    for length, known in enumerate(common, 1):
        open_ = open_[np.isin(prefix[open_], known)]
        prefix[open_] = mix(prefix[open_] + words[places[open_] + length])
    return (prefix % np.uint64(parts)).astype(np.int64)


def repeated_passages(docs: DataFrame, depth: int = 20) -> DataFrame:
    """Where each document repeats ``depth`` words that stand earlier.

    Earlier means in a document with a smaller doc_id (then a smaller text hash), or further up.
    Returns ``_id``, ``_key`` and ``marks``: the word positions, as 32-bit numbers, at which such a
    passage begins.  Rows that repeat doc_id and text are one document,
    so none of them stands earlier than another.
    """
    if depth < GRAM + 2:
        raise ValueError(f"passages must have at least {GRAM + 2} words")
    texts = raw_texts(docs)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            s = Suffixes(batch)
            hashes, best = s.grams(depth)
            places = np.unique(best[s.windows(depth)])
            key = hashes[places]
            yield from _send(s, places, key, np.zeros_like(key), (key % np.uint64(parts)).astype(np.int64), parts, True)

    again = _meet(texts.mapInArrow(grams, PARCEL), parts, True)
    common = common_prefixes(docs)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            s = Suffixes(batch)
            _, best = s.grams(depth)
            seen = np.zeros(len(s.words) + 1, bool)
            for start, marks in zip(s.starts, batch.column("marks").to_pylist()):
                seen[start + np.frombuffer(marks, np.uint32).astype(np.int64)] = True
            places = s.windows(depth)
            places = places[seen[best[places]]]
            half = depth // 2
            high, low = window_hashes(s.words, half), window_hashes(s.words, depth - half)
            yield from _send(s, places, high[places], low[places + half], _parts(s.words, places, common, parts), parts, False)

    return _meet(texts.join(again, DOCUMENT).mapInArrow(suffixes, PARCEL), parts, False)


def drop_repeated_passages(docs: DataFrame, depth: int = 20) -> DataFrame:
    """Every document without the words covered by passages that stand earlier.

    Returns ``_id``, ``_key``, ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the kept words joined by
    one space; empty for null texts), one row per input row.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total, gone, texts = [], [], []
            for text, marks in zip(batch.column("text").to_pylist(), batch.column("marks").to_pylist()):
                words = text.split()
                kept = words
                if marks:
                    edges = np.zeros(len(words) + 1, np.int64)
                    begins = np.unique(np.frombuffer(marks, np.uint32)).astype(np.int64)
                    edges[begins] += 1
                    edges[begins + depth] -= 1
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                total.append(len(words))
                gone.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_key"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                [*DOCUMENT, "n_words", "n_removed", "text"],
            )

    marked = raw_texts(docs).join(repeated_passages(docs, depth), DOCUMENT, "left")
    return marked.mapInArrow(cut, "_id bigint, _key bigint, n_words bigint, n_removed bigint, text string").select(
        *DOCUMENT, id_column(), "n_words", "n_removed", "text"
    )
