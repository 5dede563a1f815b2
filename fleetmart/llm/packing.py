"""Packing of tokenised documents into sequences of equal length.

A sequence has room for ``capacity`` tokens. Piece lengths come in classes, each
about a reciprocal part of the capacity (the whole, a half, a third ...), and a
sequence of one class always holds the same number of pieces. A document is cut
into as few pieces of such lengths as possible, so filled sequences lose no more
than ``capacity // 256`` tokens. No sequence depends on another worker: each
worker fills the sequences of every class by itself and holds at most one
unfinished sequence per class. What is unfinished at its end is joined and cut
at the capacity; the rest gets sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fleetmart.llm.common import map_batches, text_groups

CAPACITY = 4096

#: A worker forgets its words once they are this many bytes (about half a million words).
REMEMBERED = 5_000_000

#: Unknown words that are encoded together.
JOINED_WORDS = 100

#: Punctuation that ends words.
TAIL = b".,;:!?#*&$%)"

PIECES = "id {key}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def piece_lengths(capacity: int = CAPACITY) -> list[int]:
    """The classes' piece lengths, longest first; one always belongs to them."""
    lengths = {capacity // i for i in range(1, capacity + 1)}
    return sorted((n for n in lengths if capacity % n <= capacity // 256), reverse=True)


def cutting_plan(capacity: int = CAPACITY) -> list[int]:
    """For every length below the capacity, the first piece to cut so that the fewest pieces result."""
    lengths = np.array(piece_lengths(capacity))
    fewest, first = np.zeros(capacity + 1, np.int64), [0] * (capacity + 1)
    for n in range(1, capacity + 1):
        fits = lengths[lengths <= n]
        best = int(np.argmin(fewest[n - fits]))
        first[n], fewest[n] = int(fits[best]), fewest[n - fits[best]] + 1
    return first


def split_tail(word: bytes) -> tuple[bytes, bytes]:
    """A word and the punctuation behind it, where the tokenizer surely separates them; ASCII words in lower case."""
    if word.isascii():
        word = word.lower()
    core = word.rstrip(TAIL)
    last = core.decode()[-1:]
    return (core, word[len(core):]) if last.isalnum() and last < "\u0530" else (word, b"")


class WordTokenizer:
    """A tokenizer that lower-cases, separates letters from punctuation and never joins text across white space.

    Ids of frequent words are remembered. Unknown words are encoded together and
    cut where a token ends a word.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # spellings of special tokens are ordinary text
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab(False).items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 4-byte little-endian integers."""
        if self.size > REMEMBERED:
            self.known.clear()
            self.size = 0
        words = [t.encode().split() for t in texts]
        new = set().union(*words).difference(self.known)
        cut = [(w, *split_tail(w)) for w in new]
        learnt = {part for _, *both in cut for part in both}.difference(self.known)
        self._learn(list(learnt))
        self.known.update([(w, self.known[core] + self.known[tail]) for w, core, tail in cut])
        found = [b"".join(map(self.known.__getitem__, w)) for w in words]
        self.size += sum(map(len, new))
        return found

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(c.ids, "<u4") for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        letters = [w for w in words if w.decode().isalpha()]
        groups = [letters[i:i + JOINED_WORDS] for i in range(0, len(letters), JOINED_WORDS)]
        for group, ids in zip(groups, self._ids([b" ".join(g).decode() for g in groups])):
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            if len(ends) == len(group):
                coded = ids.tobytes()
                self.known.update((w, coded[a:b]) for w, a, b in zip(group, [0, *ends], ends))
        rest = [w for w in words if w not in self.known]
        self.known.update((w, ids.tobytes()) for w, ids in zip(rest, self._ids([w.decode() for w in rest])))


class Packer:
    """Fills sequences with the pieces of one worker's documents; ``rows`` are the pieces placed so far."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.plan = cutting_plan(capacity)
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, doc, tokens: bytes) -> None:
        total, start = len(tokens) // 4, 0
        while start < total:
            n = self.plan[min(total - start, self.capacity)]
            waiting = self.open.setdefault(n, [])
            waiting.append((doc, start, total, tokens[4 * start:4 * (start + n)]))
            start += n
            if len(waiting) == self.capacity // n:
                self._place(self.open.pop(n))

    def finish(self) -> None:
        """Place the pieces of all unfinished sequences."""
        rest = [piece for n in sorted(self.open, reverse=True) for piece in self.open[n]]
        self.open = {}
        left = sum(len(p[3]) for p in rest) // 4
        room, sequence = 0, []
        for doc, start, total, tokens in rest:
            while tokens:
                if not room:
                    self._place(sequence)
                    room, sequence = (self.capacity if left >= self.capacity else 1 << left.bit_length() - 1), []
                    left -= room
                n = min(room, len(tokens) // 4)
                sequence.append((doc, start, total, tokens[:4 * n]))
                start, tokens, room = start + n, tokens[4 * n:], room - n
        self._place(sequence)

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, total, tokens in pieces:
            n = len(tokens) // 4
            self.rows.append((doc, start, n, total, self.next_id, offset, tokens))
            offset += n
        self.next_id += bool(pieces)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole documents, each followed by ``end_id``, and pack them into sequences.

    Returns one row per piece: ``key``, ``start`` (tokens of its document before
    it), ``length``, ``doc_tokens`` (the document's tokens, ``end_id`` included),
    ``sequence_id``, ``offset`` (its place in the sequence) and ``tokens`` (ids
    as 4-byte little-endian integers). Every token lies in exactly one piece.

    Null and empty texts consist of ``end_id`` alone. Rows with equal or missing
    keys are packed each for itself. Other columns are left out. The tokenizer
    must be of the kind that ``WordTokenizer`` describes.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rsplit("/", 1)[-1]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(SparkFiles.get(name))
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type
            ids, done = batch.column("id").to_pylist(), 0
            for group in text_groups(batch):
                for tokens in tokenizer.encode(group):
                    packer.add(ids[done], tokens + end)
                    done += 1
                yield _batch(packer, kind)
        packer.finish()
        if packer.rows:
            yield _batch(packer, kind)

    schema = PIECES.format(key=docs.schema[key].dataType.simpleString())
    rows = docs.select(docs[f"`{key}`"].alias("id"), docs[f"`{text}`"].alias("text"))
    return map_batches(rows, run, schema).withColumnRenamed("id", key)


def _batch(packer: Packer, kind: pa.DataType) -> pa.RecordBatch:
    """The placed pieces as one batch; the packer forgets them."""
    rows, packer.rows = packer.rows, []
    columns = list(zip(*rows)) or [()] * 7
    types = [kind, *[pa.int64()] * 5, pa.binary()]
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
