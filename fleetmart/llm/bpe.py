"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split by the vocabulary's pattern; each piece is encoded on its own.
Within a piece, an Aho-Corasick automaton over the vocabulary (bytes written as
Latin-1 characters) finds every token at every place. A token sequence is the
result of the merges exactly when each two neighbours are: encoding their joint
bytes gives the same two tokens back. So the encoder walks the piece from the
left, takes the longest token that agrees with the one before it and steps back
where none does. A position that failed once is never tried again, as only one
valid sequence can reach it; that keeps the walk linear in the piece's length.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.common import map_batches, packed, row_and, texts

#: How texts are split before merging: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same split for texts of characters below U+0250, whose letters and numbers are quickly listed.
_LATIN = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_LATIN_NUMBER = "0-9²³¹¼-¾"
_LATIN_SPACE = r"\t-\r \x85\xa0"
_LATIN_PATTERN = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN}]+| ?[{_LATIN_NUMBER}]+| ?[^{_LATIN_SPACE}{_LATIN}{_LATIN_NUMBER}]+"
    f"|[{_LATIN_SPACE}]+(?![^{_LATIN_SPACE}])|[{_LATIN_SPACE}]+"
)
_BEYOND_LATIN = re.compile("[\u0250-\U0010ffff]")
_ANY_PATTERN = regex.compile(SPLIT_PATTERN)


def split(text: str) -> list[str]:
    """The pieces that are encoded each on its own."""
    return (_ANY_PATTERN if _BEYOND_LATIN.search(text) else _LATIN_PATTERN).findall(text)


#: Encoded pieces and judged pairs kept per Python worker; beyond it the memory starts afresh.
CACHED_PIECES = 250_000
CACHED_PAIRS = 250_000

#: Rank of a pair that is no token.
NO_RANK = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank from a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Pairs(dict):
    """(left token, right token) -> whether both stay as they are side by side, worked out once."""

    def __init__(self, merge, vocabulary: dict[int, bytes]):
        super().__init__()
        self.merge, self.vocabulary = merge, vocabulary

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= CACHED_PAIRS:
            self.clear()
        left, right = pair
        self[pair] = agree = self.merge(self.vocabulary[left] + self.vocabulary[right]) == [left, right]
        return agree


class Encoder(dict):
    """Piece -> its token ids as the bytes of 32-bit integers, worked out once."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.vocabulary = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.pairs = _Pairs(self.merge, self.vocabulary)
        self.tokens = ahocorasick.Automaton()
        merged = {token: rank for token, rank in ranks.items() if self.merge(token) == [rank]}
        for token, rank in merged.items():
            self.tokens.add_word(token.decode("latin-1"), rank)
        self.tokens.make_automaton()
        #: Each token's longest proper prefix that is a token too.
        self.shorter = {rank: next((merged[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in merged), None) for token, rank in merged.items()}

    def merge(self, piece: bytes) -> list[int]:
        """The merges as defined: join the neighbours of lowest rank until none can be joined."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        rank_of = self.ranks.get
        joint = [rank_of(piece[i:i + 2], NO_RANK) for i in range(len(piece) - 1)]
        while joint and (rank := min(joint)) != NO_RANK:
            i = joint.index(rank)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joint[i]
            if i:
                joint[i - 1] = rank_of(parts[i - 1] + parts[i], NO_RANK)
            if i < len(joint):
                joint[i] = rank_of(parts[i] + parts[i + 1], NO_RANK)
        return [self.ranks[p] for p in parts]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The merges' result, by longest tokens and steps back."""
        token = self.ranks.get(piece)
        if token is not None:
            return [token]
        letters, size = piece.decode("latin-1"), len(piece)
        lengths, shorter, pairs, longest = self.lengths, self.shorter, self.pairs, self.tokens.iter_long
        failed, path, here, last = bytearray(size + 1), [], 0, None
        _, token = next(longest(letters))
        while True:
            while token is not None:
                end = here + lengths[token]
                if not failed[end] and (last is None or pairs[last, token]):
                    break
                token = shorter[token]
            if token is None:
                failed[here] = 1
                token = path.pop()
                here -= lengths[token]
                token, last = shorter[token], path[-1] if path else None
                continue
            path.append(token)
            if end == size:
                return path
            here, last = end, token
            _, token = next(longest(letters, here))

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.encode_piece(piece.encode())).tobytes()
        if len(piece) <= 64:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def forget(self) -> None:
        """Free what was remembered: an idle worker keeps the vocabulary only."""
        self.clear()
        self.pairs.clear()

    def encode(self, text: str) -> bytes:
        """The text's token ids as the bytes of 32-bit integers."""
        return b"".join(map(self.__getitem__, split(text)))


_ENCODERS: dict[str, Encoder] = {}


def _encoder(name: str) -> Encoder:
    """One encoder per Python worker and vocabulary; the rank file comes through Spark's file distribution."""
    if name not in _ENCODERS:
        _ENCODERS[name] = Encoder(read_ranks(SparkFiles.get(name)))
    return _ENCODERS[name]


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add ``out``: the token ids (array<int>) of each whole text.

    Null and empty texts give an empty array. Rows are neither dropped nor
    merged; equal texts get equal ids. A column already named ``out`` is
    replaced. Special tokens are never produced: their spellings are encoded
    as ordinary text. The rank file is sent to every executor, also to those
    that join later.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(rank_file)
    name = rank_file.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            coded = [encoder.encode(t) for t in texts(batch)]
            ends = pa.array(np.cumsum([0, *(len(c) // 4 for c in coded)]), pa.int32())
            ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(coded), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), ids], ["row", "ids"])
        encoder.forget()

    rows = packed(docs, text=docs[f"`{text}`"])
    coded = map_batches(rows, run, row_and(rows, "ids array<int>"))
    return _with(coded, docs, out, "ids")


def decode_tokens(docs: DataFrame, rank_file: str, tokens: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the bytes (binary) that the token ids stand for.

    A null or empty array gives empty bytes; an id outside the vocabulary
    raises ``KeyError``. A column already named ``out`` is replaced.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(rank_file)
    name = rank_file.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = {rank: token for token, rank in read_ranks(SparkFiles.get(name)).items()}
        for batch in batches:
            ids = batch.column("tokens").fill_null([])
            ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
            found = [b"".join(map(vocabulary.__getitem__, flat[a:b].tolist())) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.binary())], ["row", "bytes"])

    rows = packed(docs, tokens=docs[f"`{tokens}`"])
    return _with(map_batches(rows, run, row_and(rows, "bytes binary")), docs, out, "bytes")


def _with(rows: DataFrame, docs: DataFrame, out: str, column: str) -> DataFrame:
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != out.lower()]
    return rows.select(*kept, F.col(column).alias(out))
