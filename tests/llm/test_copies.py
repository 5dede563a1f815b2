"""Shared lines and near-copies against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from corpus_words import words
from fleetmart.llm import lines, near_copies, perfect_hash
from fleetmart.llm.components import stars
from fleetmart.llm.sketch import sketch

SPACE = " \t\n\v\f\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected_lines(rows):
    last = 1 << 63
    keys = lambda t: [lower(line).strip(SPACE) for line in (t or "").split("\n")]
    holders = defaultdict(set)
    for i, t, *_ in rows:
        for k in keys(t):
            holders[k].add(last if i is None else i)
    out = []
    for i, t, *_ in rows:
        own = last if i is None else i
        kept = [line for line, k in zip((t or "").split("\n"), keys(t)) if len(k) < 10 or min(holders[k]) == own]
        out.append((i, "\n".join(kept), (t or "").count("\n") + 1))
    return sorted(out, key=repr)


def test_shared_lines_match_brute_force(corpus, odd):
    rng = random.Random(1)
    pool = [words(rng, 6) for _ in range(30)] + ["short", "ÄÖÜäöüßéèê", "nine char"]
    rows = [(i, "\n".join(rng.choice(["", " ", "\t"]) + (x.upper() if rng.random() < 0.2 else x) for x in rng.choices(pool, k=rng.randrange(6))), "s", "en") for i in range(80)]
    rows += [(200 + i, "the very same line in every one of these\nown line number %d" % i, "s", "en") for i in range(60)] + odd
    got = lines.drop_shared_lines(corpus(rows)).select("row.doc_id", "kept_text", "n_lines", "row.row").collect()
    assert {r.row for r in got} == {"own"}
    assert sorted(((r.doc_id, r.kept_text, r.n_lines) for r in got), key=repr) == expected_lines(rows)


def test_shared_lines_of_an_empty_table(corpus):
    assert lines.drop_shared_lines(corpus([])).count() == 0


def test_perfect_hash_is_minimal_and_knows_strangers():
    rng = np.random.default_rng(2)
    high, low = rng.integers(0, 1 << 63, (2, 5000), np.int64).view(np.uint64)
    high[:50] = high[0]  # equal halves must still separate
    levels, slots = perfect_hash.build(high, low)
    assert sorted(slots) == list(range(5000))
    prints, values = np.empty_like(low), np.empty((5000, 1), np.int64)
    prints[slots], values[slots, 0] = low, np.arange(5000)
    index = perfect_hash.Index(levels, prints, values)
    found, got = index.probe(high, low)
    assert found.all() and (got[:, 0] == np.arange(5000)).all()
    assert not index.probe(high, low + np.uint64(1))[0].any()


def expected_groups(rows, size, percent):
    sets = {}
    for i, t, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(t or ""))
        k = min(size, len(found))
        sets[i] = {tuple(found[j:j + k]) for j in range(len(found) - k + 1)} if found else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and group[a] > group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_copies_match_brute_force(corpus, odd):
    rng = random.Random(3)
    rows, number = [], 0
    for size in (3, 30, 120):
        for _ in range(5):
            text = words(rng, size).split()
            for _ in range(9):  # a chain of edits: neighbours are near, the ends need not be
                rows.append((number, " ".join(text), "s", "en"))
                number += 1
                for _ in range(max(1, size // 25)):
                    text[rng.randrange(size)] = f"n{rng.randrange(10**6)}"
    rows += [(500 + i, "exactly the same text in many documents", "s", "en") for i in range(40)] + odd
    for size in (2, 5):
        got = near_copies.group_near_copies(corpus(rows), words=size).collect()
        assert len(got) == len(rows)
        known = {tuple(r) for r in got if r.doc_id is not None}
        assert known == {r for r in expected_groups(rows, size, 80) if r[0] is not None}
        assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_near_copies_of_an_empty_table(corpus):
    assert near_copies.group_near_copies(corpus([])).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(4)
    for size in (5, 60, 900):
        both = rng.integers(0, 1 << 62, 2 * size, np.int64).view(np.uint64)
        a, b = both[:size + size // 2], both[size // 2:]
        like = len(np.intersect1d(a, b)) / len(both)
        assert abs((sketch(a, 640) == sketch(b, 640)).mean() - like) < 0.1


def test_stars_join_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 105), (105, 103)], "a long, b long")
    got = {(r.a, r.b) for r in stars(edges).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(103, 100), (105, 100)}


def test_a_far_member_of_the_centres_group_still_links_others(spark):
    """A chain leads from the centre to a smaller, wholly different text; only that text links the last one."""
    tokens = [f"w{i}" for i in range(400)]
    chain = [tokens[10 * i:10 * i + 100] for i in range(12)]
    chain += [chain[-1][:82], chain[-1][:70]]
    chain.append(chain[-1] + tokens[300:315])
    met = {0, len(chain) - 2, len(chain) - 1}  # these three share a bucket
    rows = [(i, len(c), ([i, i + 1] if i < len(chain) - 1 else []) + [1000] * (i in met)) for i, c in enumerate(chain)]
    rows[-2] = (rows[-2][0], rows[-2][1], [rows[-2][0], 1000])
    classes = spark.createDataFrame(rows, "node long, n long, bands array<bigint>")
    bodies = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(chain)], "id long, text string")
    found = near_copies.link_classes(classes, bodies, words=1, percent=80)
    assert {(r.a, r.b) for r in found.collect()} == {(i, 0) for i in range(1, len(chain))}
