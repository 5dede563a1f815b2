"""Packed sequences hold every token once. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpus_words import words
from tokenizers import Tokenizer

from fleetmart.llm import jobs, packing


def whole_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def tricky_texts():
    rng = random.Random(9)
    signs = ["'s", "don't", "ΟΔΟΣ", "é", "́", "İx", "中文字", "\x1f", "\x85", " ", "\xa0", "<|endoftext|>", "12a3", "\x0b", "\r\n", "👍🏽", "…", "ß", "Å", "\x00"]
    return ["".join(rng.choice(signs) + rng.choice(["", " ", "\n", "\t "]) for _ in range(rng.randrange(1, 30))) for _ in range(80)]


def test_pieces_restore_every_document(spark, scratch, corpus, odd):
    rng = random.Random(2)
    rows = [(i, words(rng, rng.choice([3, 40, 700, 5000])), "s", "en") for i in range(60)]
    rows += [(100 + i, t, "s", "en") for i, t in enumerate(tricky_texts())] + odd
    corpus(rows).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    got = jobs.packed_sequences(spark, scratch).collect()
    ids = {i: whole_ids(t) for i, t, *_ in rows}
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()
        assert r.ids_crc32 == zlib.crc32(part) and r.doc_tokens == len(ids[r.doc_id])
        documents[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    copies = defaultdict(int)
    for i, *_ in rows:
        copies[i] += 1
    for i, pieces in documents.items():
        for k in range(copies[i]):  # repeated rows are packed each for itself
            place = 0
            for start, length in sorted(pieces)[k::copies[i]]:
                assert start == place
                place += length
            assert place == len(ids[i])
    assert set(documents) == set(copies)
    padding = 0
    for pieces in sequences.values():
        place = 0
        for offset, length in sorted(pieces):
            assert offset == place and length > 0
            place += length
        assert place <= 4096
        padding += 4096 - place if place & (place - 1) else 0
    assert padding <= 16 * len(sequences)


def test_classes_fill_sequences_and_cut_rarely():
    lengths, plan = packing.piece_lengths(), packing.cutting_plan()
    assert lengths[:4] == [4096, 2048, 1365, 1024] and lengths[-1] == 1
    for total in range(1, 4097):
        left, pieces = total, 0
        while left:
            assert plan[left] in lengths
            left, pieces = left - plan[left], pieces + 1
        assert pieces <= 5


@pytest.mark.parametrize("rows", [[], [(1, None, "s", "en")]])
def test_empty_tables_and_texts(corpus, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack_documents(corpus(rows), file, 2).collect()
    assert [(r.doc_id, r.start, r.length, r.doc_tokens, r.offset, bytes(r.tokens)) for r in got] == [(1, 0, 1, 1, 0, b"\x02\0\0\0")] * len(rows)
