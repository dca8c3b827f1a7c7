"""Byte-level BPE as a finite-state transducer, and its inverse.

Byte-pair merging gives a piece of text the one token sequence in which every two neighbours
fit: merging their joined bytes would not cross the border between them.  That makes encoding
a left-to-right machine.  Its state holds the tokens that may still grow; a byte extends them,
and exactly one of those completed fits its predecessor: the token that ends here, should the text
end here.  Tokens that lie behind every open one are settled and emitted.  The longest vocabulary
entry bounds how long a token can stay open.  A predecessor is forgotten as soon as no continuation
can clash with it, so many histories share a state.  States are built when first reached and kept,
and common text runs through a table.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.rows import DOCUMENT, id_column, raw_texts, slices

#: How text is cut into the pieces that are merged separately.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
WORD_START, WIDE_SPACE = regex.compile(r" (?=\S)"), regex.compile(r" (?:\s|$)")
NEVER = 1 << 60
#: Bytes of a piece after which settled tokens are emitted.
STRETCH = 4096
#: Transitions and pieces remembered at once; beyond it the machine starts afresh.
KEPT_TRANSITIONS, KEPT_PIECES = 400_000, 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


class State(dict):
    """Maps a byte to the token that ends with it and the next state, worked out when first asked for.

    ``alive`` has the open tokens, oldest first: bytes so far, and the token they must fit, if that
    is still open.
    """

    __slots__ = ("machine", "alive")

    def __init__(self, machine: Transducer, alive: tuple):
        self.machine, self.alive = machine, alive

    def __missing__(self, byte: int) -> tuple[int, State]:
        self[byte] = result = self.machine.advance(self.alive, byte)
        return result


class Transducer:
    """Encodes pieces of text by the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.spines: dict[int, tuple[list, list]] = {}
        reachable = [token for token in ranks if self._spine(token)]
        self.usable = {token: ranks[token] for token in reachable}
        self.prefixes = {token[:i] for token in reachable for i in range(1, len(token))}
        self.lowest: dict[bytes, int] = {}  # of all tokens that begin so
        for token, rank in ranks.items():
            for i in range(1, len(token) + 1):
                self.lowest[token[:i]] = min(rank, self.lowest.get(token[:i], NEVER))
        self.latest: dict[bytes, dict[bytes, int]] = {}  # when a first part is merged, at the latest, in tokens that begin so
        for token in reachable:
            for part, ends in self.spines[ranks[token]][0]:
                for i in range(len(part) + 1, len(token) + 1):
                    parts = self.latest.setdefault(token[:i], {})
                    parts[part] = max(ends, parts.get(part, 0))
        self.pieces: dict[str, list[int]] = {}
        self.words: dict[str, list[int]] = {}
        self.lengths = {rank: len(token) for rank, token in self.tokens.items()}
        self.decimal = {rank: str(rank) for rank in self.tokens}
        self._restart()

    def _restart(self) -> None:
        self.states: dict[tuple, State] = {}
        self.clashes: dict[tuple[int, bytes], bool] = {}
        self.transitions = 0
        self.start = self._state(((b"", None),))

    def _spine(self, token: bytes) -> bool:
        """Merge one token from its bytes; note its outer parts and when each is merged away.

        False if merging ends elsewhere: such a token occurs only as a whole piece.
        """
        parts = [token[i : i + 1] for i in range(len(token))]
        left, right = [], []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return False
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        self.spines[self.ranks[token]] = ([*left, (token, NEVER)], [*right, (token, NEVER)])
        return True

    def _fits(self, before: int, after: int) -> bool:
        """Whether merging leaves the border between two tokens alone.

        At any time the border has one part on each side.  It falls if those two merge before
        either is merged within its own token; equal ranks merge from left to right.
        """
        right, left = self.spines[before][1], self.spines[after][0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = right[i], left[j]
            crossing = self.ranks.get(a + b, NEVER)
            if crossing < a_ends and crossing <= b_ends and crossing != NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _may_clash(self, before: int, piece: bytes) -> bool:
        """Whether some token that begins with ``piece`` may not fit after ``before``; errs towards yes."""
        for part, ends in self.spines[before][1]:
            if self.lowest.get(part + piece, NEVER) < ends:
                return True
            for first, latest in self.latest.get(piece, {}).items():
                crossing = self.ranks.get(part + first, NEVER)
                if crossing < ends and crossing <= latest:
                    return True
        return False

    def _state(self, alive: tuple) -> State:
        state = self.states.get(alive)
        if state is None:
            state = self.states[alive] = State(self, alive)
        return state

    def advance(self, alive: tuple, byte: int) -> tuple[int, State]:
        """The token that ends with ``byte`` and the next state, while the tokens ``alive`` are open."""
        step, grown, complete = bytes((byte,)), [], None
        for piece, before in alive:
            piece += step
            if complete is None:
                token = self.usable.get(piece)
                if token is not None and (before is None or self._fits(before, token)):
                    complete = token
            if piece in self.prefixes:
                if before is not None:
                    clash = self.clashes.get((before, piece))
                    if clash is None:
                        clash = self.clashes[before, piece] = self._may_clash(before, piece)
                    before = before if clash else None
                grown.append((piece, before))
        self.transitions += 1
        return complete, self._state((*grown, (b"", complete)))

    def _settled(self, ends: list[int], state: State) -> int:
        """The last border that lies behind every open token."""
        behind = []
        for piece, _ in state.alive:
            borders, at = set(), len(ends) - len(piece)
            while at > 0:
                borders.add(at)
                at -= self.lengths[ends[at - 1]]
            behind.append(borders)
        return max(set.intersection(*behind), default=0)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself in the vocabulary is one token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        state, out, ends, lengths = self.start, [], [], self.lengths
        for start in range(0, len(piece), STRETCH):
            for byte in piece[start : start + STRETCH]:
                token, state = state[byte]
                ends.append(token)
            settled = self._settled(ends, state) if start + STRETCH < len(piece) else len(ends)
            found, at = [], settled
            while at > 0:
                token = ends[at - 1]
                found.append(token)
                at -= lengths[token]
            found.reverse()
            out += found
            ends = ends[settled:]
        return out

    def _encode_pieces(self, pieces: list[str]) -> list[int]:
        out: list[int] = []
        for piece in pieces:
            ids = self.pieces.get(piece)
            if ids is None:
                ids = self.pieces[piece] = self.encode_piece(piece.encode())
            out += ids
        return out

    def _encode_word(self, word: str) -> list[int]:
        """Token ids of a space and what follows it; words are remembered without their punctuation too."""
        if word.isalpha():
            ids = self.encode_piece(b" " + word.encode())
        else:
            first, *rest = SPLIT.findall(" " + word)
            if rest and first[1:].isalpha():
                ids = (self.words.get(first[1:]) or self._encode_word(first[1:])) + self._encode_pieces(rest)
            else:
                ids = self._encode_pieces([first, *rest])
        if len(word) < 40:
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, cut into pieces first.

        A space before anything but white space starts a piece, so what stands between such spaces is
        looked up whole.
        """
        if self.transitions > KEPT_TRANSITIONS:
            self._restart()
        if len(self.pieces) + len(self.words) > KEPT_PIECES:  # the older half goes
            self.pieces, self.words = ({k: kept[k] for k in islice(kept, len(kept) // 2, None)} for kept in (self.pieces, self.words))
        first, *rest = WORD_START.split(text) if WIDE_SPACE.search(text) else text.split(" ")
        out, known = self._encode_pieces(SPLIT.findall(first)), self.words.get
        for word in rest:
            out += known(word) or self._encode_word(word)
        return out

    def decode(self, ids: list[int], chunk: int = 4096) -> Iterator[str]:
        """Text in chunks; a character split between tokens waits in the UTF-8 decoder's state."""
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), chunk):
            yield utf8.decode(b"".join(map(self.tokens.__getitem__, ids[start : start + chunk])))
        yield utf8.decode(b"", final=True)


@lru_cache(2)
def transducer(path: str) -> Transducer:
    """The machine of a vocabulary file; kept as long as the Python worker lives."""
    return Transducer(read_ranks(path))


def _local(path: str) -> str:
    """Where a task finds the vocabulary file that the job was sent."""
    return path if Path(path).exists() else SparkFiles.get(Path(path).name)


def tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``_id``, ``_key``, ``ids`` (array<int>) of every row's whole text; null texts are empty.

    ``vocabulary`` is a rank file on the driver; it is sent to the tasks with the job.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(_local(vocabulary))
        for batch in slices(batches, size=2_000_000):
            ids = pa.array([machine.encode(str(text, "utf-8", "replace")) for text in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_key"), ids], [*DOCUMENT, "ids"])

    return raw_texts(docs).mapInArrow(run, "_id bigint, _key bigint, ids array<int>")


def token_rows(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every row."""
    return tokenize(docs, vocabulary).select(id_column(), F.size("ids").alias("n_tokens"), "ids")


def round_trips(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    Returns ``_id``, ``_key``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8).  Null texts are empty.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(_local(vocabulary))
        for batch in slices(batches, size=2_000_000):
            counts, encoded, decoded = [], [], []
            for text in batch.column("text").to_pylist():
                ids = machine.encode(str(text, "utf-8", "replace"))
                sha = hashlib.sha256()
                for chunk in machine.decode(ids):
                    sha.update(chunk.encode())
                counts.append(len(ids))
                encoded.append(hashlib.sha256(",".join(map(machine.decimal.__getitem__, ids)).encode()).hexdigest())
                decoded.append(sha.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_key"), pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)],
                [*DOCUMENT, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return raw_texts(docs).mapInArrow(run, "_id bigint, _key bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def detokenize(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``_id``, ``_key`` and the ``text`` that ``ids`` stand for; null ids give an empty text."""
    tokens.sparkSession.sparkContext.addFile(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(_local(vocabulary))
        for batch in batches:
            texts = ["".join(machine.decode(ids or [])) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_key"), pa.array(texts)], [*DOCUMENT, "text"])

    return tokens.select(*DOCUMENT, "ids").mapInArrow(run, "_id bigint, _key bigint, text string")
