"""Toxicity of documents, learnt from labelled ones.

The terms of abuse are learnt first: words, and stems of inflected words, that
many toxic and hardly any clean documents hold, chosen so that each explains
toxic documents the others leave.
Every word of a text is then held against this lexicon, misspellings included
(``spelling``). Each term found is weighed by the words around it: in quotation
marks or beside words of reporting it counts little, beside an address to
somebody it counts more. A logistic model turns these sums into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.common import map_batches, packed, row_and, stored, texts
from fleetmart.llm.logistic import Logistic
from fleetmart.llm.spelling import Lexicon

#: Labelled rows at most that lexicon and model are learnt from, and candidate terms at most.
LABELLED_ROWS = 20_000
CANDIDATES = 2_000

#: A term is a candidate when toxic documents hold it this many times as often as clean ones, and weighs 1 from the second figure on.
LEAST_ODDS, SURE_ODDS = 10, 200

#: Letters of the stems that are tried.
STEM_LETTERS = range(4, 8)

#: Words on either side of a term that make its context.
WINDOW = 8

#: Words that report what somebody else said, and words that address somebody.
REPORTING = frozenset("said says say word words term terms quote quoted quotes called calling wrote writes reads phrase insult insults slur example".split())
ADDRESSING = frozenset("you your yours you're u ur yourself".split())
QUOTES = "\"“”«»„"

_WORD = re.compile(r"[^\W_]+")

FEATURES = ("abuse", "abuse_rate", "terms", "misspelled", "quoted")


@dataclass(frozen=True)
class ToxicityModel:
    """``terms`` have a weight each: 1 for terms that clean documents never hold, less for others."""

    terms: dict[str, float]
    ordinary: frozenset[str]
    weights: Logistic


def _context(text: str, start: int, end: int) -> float:
    """Weight of a term by its surroundings: 1 plain, less in quotation or report, more in address."""
    left, right = text[max(0, start - 8 * WINDOW):start], text[end:end + 8 * WINDOW]
    line = left.rsplit("\n", 1)[-1]
    inside = any(q in line for q in QUOTES) and any(q in right.split("\n", 1)[0] for q in QUOTES) and sum(map(line.count, QUOTES)) % 2 == 1
    near = {w.lower() for w in _WORD.findall(left)[-WINDOW:] + _WORD.findall(right)[:WINDOW]}
    weight = 0.25 if inside or near & REPORTING else 1.0
    return weight * (1.5 if near & ADDRESSING else 1.0)


def toxicity_features(text: str, lexicon: Lexicon, weights: dict[str, float]) -> list[float]:
    """Sums over the terms found in the whole text."""
    low = text.lower()
    words = _WORD.findall(low)
    found = {w for w in set(words) if lexicon[w]}
    if not found:
        return [0.0] * len(FEATURES)
    abuse = misspelled = quoted = 0.0
    for m in re.finditer(r"(?<![^\W_])(?:" + "|".join(sorted(map(re.escape, found))) + r")(?![^\W_])", low):
        term, edits = lexicon[m[0]]
        around = _context(low, *m.span())
        weight = around * weights[term]
        if edits:
            misspelled += weight / (1 + edits)
        else:
            abuse += weight
            quoted += around < 1
    return [float(np.log1p(abuse)), float(np.log1p(100 * abuse / len(words))), len({lexicon[w][0] for w in found if not lexicon[w][1]}) ** 0.5, float(np.log1p(misspelled)), float(np.log1p(quoted))]


def _terms_of(text: str) -> set[str]:
    """The text's words and, written with a final ``*``, their beginnings."""
    words = {w for w in _WORD.findall(text.lower()) if len(w) >= 3 and not w.isdigit()}
    return words.union(w[:k] + "*" for w in words for k in STEM_LETTERS if k < len(w))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term, toxic and clean."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part, held = batch.slice(start, 500), (Counter(), Counter())
            for text, label in zip(texts(part), part.column("label").to_pylist()):
                held[label > 0].update(_terms_of(text))
            terms = list(held[0] | held[1])
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([held[1][t] for t in terms], pa.int64()), pa.array([held[0][t] for t in terms], pa.int64())], ["term", "toxic", "clean"])


def _find_terms(candidates: frozenset[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sorted(candidates & _terms_of(t)) for t in texts(batch)], pa.list_(pa.string()))], ["terms"])
    return run


def _choose_terms(held: list[set[str]], weights: dict[str, float], least: int) -> list[str]:
    """Greedy cover: the term of most weight in toxic documents not yet explained, again and again.

    Of equals a whole word is taken first, then the longest term. Sure words half
    as frequent as the rarest term of the cover are terms too, though others
    explain their documents; so are words as frequent behind a stem, sure or not,
    as a short stem allows no misspelling. Rarer inflections are not: too many
    ordinary words look like them.
    """
    terms, left = [], [h for h in held if h]
    everywhere = Counter(t for h in left for t in h)
    while left:
        counts = Counter(t for h in left for t in h)
        term = max(counts, key=lambda t: (counts[t] * weights[t], t[-1] != "*", len(t), t))
        if counts[term] < least:
            break
        terms.append(term)
        left = [h for h in left if term not in h]
    stems = tuple(t[:-1] for t in terms if t[-1] == "*")
    frequent = min((everywhere[t] for t in terms), default=0) / 2
    return terms + sorted(t for t, n in everywhere.items() if n >= frequent and (weights[t] == 1 or t.startswith(stems)) and t[-1] != "*" and t not in terms)


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn terms and weights from at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``key`` and ``label`` (1 toxic, 0 clean); rows with a null
    in either are left out. The chosen labels go to the texts, so no text is shuffled.
    """
    known = labels.select(labels[f"`{key}`"].alias("id"), labels[f"`{label}`"].cast("int").alias("label")).dropna()
    known = known.orderBy(F.xxhash64("id"), "id").limit(rows)
    bodies = docs.select(docs[f"`{key}`"].alias("id"), docs[f"`{text}`"].alias("text")).join(F.broadcast(known), "id").select("text", "label")
    bodies = stored(bodies, "labelled-texts")
    counts = map_batches(bodies, _count_terms, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = stored(counts, "term-counts")
    total = {r.label > 0: r["count"] for r in bodies.groupBy("label").count().collect()}
    odds = (F.col("toxic") / total.get(True, 1)) / ((F.col("clean") + 0.5) / total.get(False, 1))
    telling = counts.where((F.col("toxic") >= 3) & (odds >= LEAST_ODDS)).orderBy(F.desc("toxic"), "term").limit(CANDIDATES)
    weights = {r.term: min(1.0, float(np.log(r.odds) / np.log(SURE_ODDS))) for r in telling.select("term", odds.alias("odds")).collect()}
    held = map_batches(bodies.where("label > 0").select("text"), _find_terms(frozenset(weights)), "terms array<string>").collect()
    chosen = _choose_terms([set(t) for t in {tuple(r.terms) for r in held}], weights, max(3, len(held) // 400))
    terms = {t: weights[t] for t in chosen}
    near = map_batches(counts.where("clean > 0 AND NOT endswith(term, '*')").select(F.col("term").alias("word")), _near_words(list(terms)), "word string")
    ordinary = frozenset(r.word for r in near.collect())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(list(terms), ordinary)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([toxicity_features(t, lexicon, terms) for t in texts(batch)], pa.list_(pa.float64())), batch.column("label")], ["features", "label"])

    table = map_batches(bodies, features, "features array<double>, label int").toPandas()
    weights = Logistic(np.array(table["features"].tolist()).reshape(-1, len(FEATURES)), table["label"].to_numpy(float))
    return ToxicityModel(terms, ordinary, weights)


def _near_words(terms: list[str]):
    """Words of clean documents that look like a misspelled term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([w for w in batch.column("word").to_pylist() if (lexicon[w] or ("", 0))[1]], pa.string())], ["word"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Score every whole text; returns a struct ``row`` (the caller's columns) beside the results.

    Columns: ``score`` (0 to 1, higher is more toxic) and ``terms`` (the lexicon
    terms found, sorted). Null and empty texts get the score of a text without
    terms. Equal texts get equal scores.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(list(model.terms), model.ordinary)
        for batch in batches:
            bodies = texts(batch)
            found = np.array([toxicity_features(t, lexicon, model.terms) for t in bodies]).reshape(-1, len(FEATURES))
            terms = [sorted({lexicon[w][0] for w in set(_WORD.findall(t.lower())) if lexicon[w]}) if f.any() else [] for t, f in zip(bodies, found)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.weights.probability(found)), pa.array(terms, pa.list_(pa.string()))], ["row", "score", "terms"])

    rows = packed(docs, text=docs[f"`{text}`"])
    return map_batches(rows, run, row_and(rows, "score double, terms array<string>"))
