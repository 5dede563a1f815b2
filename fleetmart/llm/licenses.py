"""License notices in documents.

Two ways meet. Fixed phrases are found word for word. Reworded or shortened
notices are found by their word sets: a block of text (so many words in a row,
whatever the line breaks) matches a template when it holds a given share of the
template's distinct words, and those that tell the license from others. A
notice of a narrower license (non-commercial, say) gets that license's label and
not the wider one's. The words are ordered by how many documents of the whole corpus hold them, rarest
first. A block that reaches the share must hold one of a template's first few
words (prefix filter), must have enough distinct words (length filter), and the
place of the first common word must leave enough template words behind it
(position filter); only then are the sets compared. The filters drop no match.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.common import map_batches, packed, row_and, texts

#: Phrase -> label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU = "this program is free software you can redistribute it and or modify it under the terms of the gnu {} public license"
_COMMONS = "licensed under creative commons {}"

#: Label -> opening sentences of its usual notice, of which a block may leave out or change some words. Names are written as by ``name_words``.
TEMPLATES = {
    "agpl": _GNU.format("affero-general"),
    "apache": "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by": _COMMONS.format("by"),
    "cc-by-nc": _COMMONS.format("by-nc"),
    "cc-by-nc-nd": _COMMONS.format("by-nc-nd"),
    "cc-by-nc-sa": _COMMONS.format("by-nc-sa"),
    "cc-by-nd": _COMMONS.format("by-nd"),
    "cc-by-sa": _COMMONS.format("by-sa"),
    "gpl": _GNU.format("general"),
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl": _GNU.format("lesser-general"),
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
}

#: Label -> words that a block must hold whatever its share, as without them it may be another license's notice.
TELLING = {
    "agpl": "affero-general", "apache": "apache", "gpl": "general", "lgpl": "lesser-general", "mpl": "mozilla",
    "cc-by": "commons by", "cc-by-nc": "by-nc", "cc-by-nc-nd": "by-nc-nd", "cc-by-nc-sa": "by-nc-sa", "cc-by-nd": "by-nd", "cc-by-sa": "by-sa",
}

#: A Creative Commons license's name in joined words, and what tells that a condition is part of it.
_COMMONS_NAME = re.compile(rb" (?:cc by|creative commons attribution)(?= )((?: (?:nc|non ?commercial|nd|no ?deriv[a-z]*(?: works?)?|sa|share ?alike)(?= ))*)")
_CONDITIONS = {b"nc": re.compile(rb" n(?:c|on)"), b"nd": re.compile(rb" n(?:d|o ?d)"), b"sa": re.compile(rb" s")}

#: Least share of a template's distinct words in a block.
CONTAINMENT = 0.8

#: ASCII letters to lower case; ASCII characters other than letters and digits separate words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

#: Words of a block, in lengths of the template.
BLOCK = 2


def joined_words(text: str) -> bytes:
    """The text's words, joined and enclosed by spaces."""
    return b" " + b" ".join(text.encode().translate(_WORDS).split()) + b" "


def name_words(joined: bytes) -> bytes:
    """Joined words with what tells a license from its wider kin as one word: "by-nc-sa", "lesser-general"."""
    if b" gnu " in joined:
        joined = joined.replace(b" gnu affero general ", b" gnu affero-general ")
        for name in (b"lesser", b"library"):
            joined = joined.replace(b" gnu %s general " % name, b" gnu lesser-general ")
    if b" cc by " in joined or b" creative commons " in joined:
        joined = _COMMONS_NAME.sub(lambda m: b" creative commons " + b"-".join([b"by", *(c for c, sign in _CONDITIONS.items() if sign.search(m[1]))]), joined)
    return joined


def _places(joined: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which ``phrase`` starts in words joined (and enclosed) by spaces."""
    found, at = [], joined.find(b" " + phrase + b" ")
    while at >= 0:
        found.append(joined.count(b" ", 0, at))
        at = joined.find(b" " + phrase + b" ", at + 1)
    return found


@dataclass(frozen=True)
class Template:
    """``words`` are distinct, rarest first; a block must hold ``need`` of them and all of ``telling``."""

    words: list[bytes]
    whole: frozenset[bytes]
    telling: frozenset[bytes]
    need: int
    block: int


class TemplateIndex:
    """Templates by their rarest words."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], share: float, telling: dict[str, str]):
        self.templates: dict[str, Template] = {}
        self.by_prefix: dict[bytes, list[str]] = {}
        for label, text in templates.items():
            words = sorted(set(text.encode().split()), key=lambda w: (frequency.get(w, 0), w))
            need = ceil(share * len(words) - 1e-9)
            self.templates[label] = Template(words, frozenset(words), frozenset(words).intersection(telling.get(label, "").encode().split()), need, BLOCK * len(text.split()))
            for word in words[:len(words) - need + 1]:
                self.by_prefix.setdefault(word, []).append(label)
        self.prefixes = frozenset(self.by_prefix)

    def match(self, text: list[bytes]) -> dict[str, float]:
        """Label -> share of its words in the text's best block, for shares that reach the threshold."""
        if self.prefixes.isdisjoint(text):
            return {}
        near: dict[str, list[list[int]]] = {}  # label -> stretches of all blocks around its prefix words
        for k, word in enumerate(text):
            for label in self.by_prefix.get(word, ()):
                start, end = max(0, k - self.templates[label].block + 1), k + self.templates[label].block
                stretches = near.setdefault(label, [])
                if stretches and start <= stretches[-1][1]:
                    stretches[-1][1] = end
                else:
                    stretches.append([start, end])
        best = {label: max(_best_block(text[start:end], self.templates[label]) for start, end in stretches) for label, stretches in near.items()}
        return {label: part for label, part in best.items() if part}


def _best_block(stretch: list[bytes], template: Template) -> float:
    """Largest share of the template's words in a block of the stretch, 0 when none matches."""
    held = set(stretch)
    if len(held) < template.need or not template.telling <= held:
        return 0.0
    first = next(k for k, w in enumerate(template.words) if w in held)
    if len(template.words) - first < template.need or len(template.whole & held) < template.need:
        return 0.0
    best, inside = 0, Counter()
    for k, word in enumerate(stretch):
        if word in template.whole:
            inside[word] += 1
        if k >= template.block and (gone := stretch[k - template.block]) in template.whole:
            inside[gone] -= 1
            if not inside[gone]:
                del inside[gone]
        if len(inside) > best and template.telling <= inside.keys():
            best = len(inside)
    return best / len(template.words) if best >= template.need else 0.0


def word_frequencies(docs: DataFrame, templates: dict[str, str], text: str = "text") -> dict[bytes, int]:
    """How many documents of the whole corpus hold each word of the templates."""
    vocabulary = frozenset(w for t in templates.values() for w in t.encode().split())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for t in texts(batch):
                held.update(vocabulary.intersection(name_words(joined_words(t)).split()))
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "docs"])

    bodies = docs.select(docs[f"`{text}`"].alias("text"))
    rows = map_batches(bodies, count, "word binary, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    return {bytes(r.word): r.docs for r in rows.collect()}


def scan_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, share: float = CONTAINMENT, telling: dict[str, str] = TELLING) -> DataFrame:
    """Find license notices in every whole text; returns a struct ``row`` (the caller's columns) beside the findings.

    Columns: ``n_words``; ``places`` (word numbers at which a phrase starts,
    sorted, one per phrase and place); ``base_labels`` (labels of the phrases);
    ``labels`` (also those of matching templates), both distinct and sorted; and
    ``score`` (1 for a phrase, else the best template's share, else 0). Words
    are runs of ASCII letters and digits and of all other characters beyond
    ASCII. Null and empty texts have no words and no findings.
    """
    index = TemplateIndex(templates, word_frequencies(docs, templates, text), share, telling)
    wanted = {p.encode(): label for p, label in phrases.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for t in texts(batch):
                joined = joined_words(t)
                places = {p: _places(joined, p) for p in wanted if p in joined}
                base = {wanted[p] for p, at in places.items() if at}
                matches = index.match(name_words(joined).split())
                score = 1.0 if base else max(matches.values(), default=0.0)
                found.append((len(joined.split()), sorted(k for at in places.values() for k in at), sorted(base), sorted(base | set(matches)), score))
            columns = list(zip(*found)) or [[]] * 5
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, columns, kinds)], ["row", "n_words", "places", "base_labels", "labels", "score"])

    rows = packed(docs, text=docs[f"`{text}`"])
    return map_batches(rows, scan, row_and(rows, "n_words long, places array<bigint>, base_labels array<string>, labels array<string>, score double"))
