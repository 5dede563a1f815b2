"""Removal of lines that several documents share.

A line is known by a 128-bit hash of its key. The hashes are counted over all
documents; those found in two documents or more are dealt over shards, and each
shard stores a minimal perfect hash with two arrays behind it: fingerprints and
the first document of each line, beside the counts. Documents never meet each
other's lines: each block of documents asks every shard once for its distinct
hashes and gets back the few that are shared. A line that stands in a third of
all documents is therefore asked for once per block, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.common import ASCII_SPACE, map_batches, packed, parts, row_and, stored, texts
from fleetmart.llm.perfect_hash import Index, build

#: Lines whose key has fewer characters are never shared lines.
MIN_CHARS = 10

#: Distinct lines per shard of the index (about 20 MB while in use) and documents per block.
SHARD_LINES = 500_000
BLOCK_DOCS = 4_000

#: Stands in for a missing document id: such documents come after all others.
NO_ID = (1 << 63) - 1

#: A 16-byte line hash as its two halves.
HALVES = np.dtype([("high", ">u8"), ("low", ">u8")])


def line_keys(text: str, min_chars: int = MIN_CHARS) -> list[bytes | None]:
    """Per line its 16-byte hash, or None for keys under ``min_chars`` characters.

    The key is the line without ASCII white space at its ends and with A-Z in
    lower case.
    """
    found: list[bytes | None] = []
    for line in text.encode().lower().split(b"\n"):
        key = line.strip(ASCII_SPACE)
        long = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)
        found.append(xxhash.xxh3_128_digest(key) if long else None)
    return found


def _pairs(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    halves = np.frombuffer(joined, HALVES)
    return halves["high"].astype(np.uint64), halves["low"].astype(np.uint64)


def _joined(high: np.ndarray, low: np.ndarray) -> bytes:
    halves = np.empty(len(high), HALVES)
    halves["high"], halves["low"] = high, low
    return halves.tobytes()


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [b"".join({k for k in line_keys(t, min_chars) if k}) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("id"), pa.array(keys, pa.binary())], ["block", "id", "keys"])
    return run


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's distinct hashes with their smallest and largest document and number of documents."""
    for batch in batches:
        keys = batch.column("keys").to_pylist()
        high, low = _pairs(b"".join(keys))
        ids = np.repeat(np.array(batch.column("id").to_pylist(), np.int64), [len(k) // 16 for k in keys])
        order = np.lexsort((ids, low, high))
        high, low, ids = high[order], low[order], ids[order]
        new = np.ones(len(ids), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(ids)) - 1 if len(first) else first
        yield pa.RecordBatch.from_arrays(
            [pa.array(high[first].view(np.int64)), pa.array(low[first].view(np.int64)), pa.array(ids[first]), pa.array(ids[last]), pa.array(last - first + 1)],
            ["high", "low", "first_id", "last_id", "docs"],
        )


def _index_shard(table: pa.Table) -> pa.Table:
    high = table.column("high").to_numpy().view(np.uint64)
    low = table.column("low").to_numpy().view(np.uint64)
    levels, slots = build(high, low)
    fingerprints, first, docs = np.empty_like(low), np.empty(len(low), np.int64), np.empty(len(low), np.int64)
    fingerprints[slots], first[slots], docs[slots] = low, table.column("first_id").to_numpy(), table.column("docs").to_numpy()
    return pa.table({
        "shard": table.column("shard").slice(0, 1).cast(pa.int32()),
        "sizes": pa.array([[len(level) for level in levels]], pa.list_(pa.int64())),
        "levels": pa.array([b"".join(np.packbits(level).tobytes() for level in levels)], pa.binary()),
        "fingerprints": pa.array([fingerprints.tobytes()], pa.binary()),
        "first_ids": pa.array([first.tobytes()], pa.binary()),
        "docs": pa.array([docs.tobytes()], pa.binary()),
    })


INDEX_SCHEMA = "shard int, sizes array<bigint>, levels binary, fingerprints binary, first_ids binary, docs binary"


def _read_shard(row: dict) -> Index:
    levels, at = [], 0
    for size in row["sizes"]:
        packed_bits = np.frombuffer(row["levels"], np.uint8, (size + 7) // 8, at)
        levels.append(np.unpackbits(packed_bits, count=size).astype(bool))
        at += (size + 7) // 8
    values = np.column_stack([np.frombuffer(row[c], np.int64) for c in ("first_ids", "docs")])
    return Index(levels, np.frombuffer(row["fingerprints"], np.uint64), values)


def shared_line_index(hashed: DataFrame) -> tuple[DataFrame, int]:
    """The sharded index over all lines found in two documents or more (one row per shard), and the number of shards.

    ``hashed`` has ``id`` (long) and ``keys`` (joined 16-byte hashes of the
    document's distinct lines). Rows with equal ids are one document.
    """
    counts = map_batches(hashed.select("id", "keys"), _count_lines, "high long, low long, first_id long, last_id long, docs long")
    shared = counts.groupBy("high", "low").agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"), F.sum("docs").alias("docs"))
    shared = stored(shared.where("first_id < last_id").select("high", "low", "first_id", "docs"), "shared-lines")
    shards = 1 + shared.count() // SHARD_LINES
    dealt = shared.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInArrow(_index_shard, INDEX_SCHEMA), shards


def _ask(shards: int):
    """Per batch, block and shard: the distinct hashes to look up, joined."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = np.array(batch.column("block").to_pylist(), np.int64)
            keys = batch.column("keys").to_pylist()
            out: list[tuple[int, int, bytes]] = []
            for block in np.unique(blocks):
                wanted = {k[i:i + 16] for k in (keys[j] for j in np.flatnonzero(blocks == block)) for i in range(0, len(k), 16)}
                high, low = _pairs(b"".join(wanted))
                shard = (high.view(np.int64) % shards).astype(np.int64)
                out += [(int(s), int(block), _joined(high[shard == s], low[shard == s])) for s in np.unique(shard)]
            columns = list(zip(*out)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.int64(), pa.binary()))], ["shard", "block", "keys"])
    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's index comes first, then the questions to it."""
    shard, index = None, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["keys"] is None:
                shard, index = row["shard"], _read_shard(row)
            elif row["shard"] == shard:
                high, low = _pairs(row["keys"])
                held, values = index.probe(high, low)
                if held.any():
                    out.append((row["block"], _joined(high[held], low[held]), values.tobytes()))
        columns = list(zip(*out)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], ["block", "keys", "values"])


def _rewrite(min_chars: int):
    """The answers to a block come first, then its documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, shared = None, {}
        for batch in batches:
            blocks, ids = batch.column("block").to_pylist(), batch.column("id").to_pylist()
            keys, values, bodies = (batch.column(c).to_pylist() for c in ("keys", "values", "text"))
            rows, kept, totals, dropped, most = [], [], [], [], []
            for i, b in enumerate(blocks):
                if b != block:
                    block, shared = b, {}
                if keys[i] is not None:
                    joined = keys[i]
                    shared.update(zip((joined[k:k + 16] for k in range(0, len(joined), 16)), np.frombuffer(values[i], np.int64).reshape(-1, 2).tolist()))
                    continue
                text, own = bodies[i] or "", ids[i]
                lines = text.split("\n")
                found = [shared.get(key) for key in line_keys(text, min_chars)]
                stay = [line for line, held in zip(lines, found) if held is None or held[0] == own]
                rows.append(i)
                kept.append("\n".join(stay))
                totals.append(len(lines))
                dropped.append(len(lines) - len(stay))
                most.append(max((held[1] for held in found if held), default=0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(rows, pa.int64())), pa.array(kept, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), pa.array(most, pa.int64())],
                ["row", "kept_text", "n_lines", "n_dropped", "most_shared"],
            )
    return run


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Drop every line that an earlier document holds too.

    A line counts by its key (see ``line_keys``). A key in two documents or more
    loses its lines everywhere but in the document of the smallest id, which
    keeps all of them. Returns a struct ``row`` (the caller's columns) beside
    ``kept_text``, ``n_lines`` (before dropping), ``n_dropped`` and
    ``most_shared`` (documents that hold the most widely shared of its lines; 0
    without one).

    A null or empty text has one empty line, which stays. Rows with equal ids
    are one document; rows without an id are together one document after all
    others. Short lines always stay.
    """
    rows = packed(docs, id=F.coalesce(docs[f"`{key}`"].cast("long"), F.lit(NO_ID)), text=docs[f"`{text}`"])
    blocks = 1 + docs.count() // BLOCK_DOCS
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    hashed = stored(map_batches(rows.select("block", "id", "text"), _hash_lines(min_chars), "block long, id long, keys binary"), "line-hashes")
    index, shards = shared_line_index(hashed)
    n = parts(docs.sparkSession)

    asked = map_batches(hashed.repartition(n, "block"), _ask(shards), "shard int, block long, keys binary")
    met = index.unionByName(asked, allowMissingColumns=True).repartition(n, "shard")
    met = met.sortWithinPartitions("shard", F.col("keys").isNotNull())
    answers = map_batches(met, _answer, "block long, keys binary, values binary")

    met = rows.unionByName(answers, allowMissingColumns=True).repartition(n, "block")
    met = met.sortWithinPartitions("block", F.col("keys").isNull())
    schema = row_and(rows, "kept_text string, n_lines long, n_dropped long, most_shared long")
    return map_batches(met, _rewrite(min_chars), schema)
