"""Document quality from the text and from the site it came from.

A classifier reads the text alone. Its probabilities are then averaged by site
and by section of a site, and each average is shrunk: a section's towards its
site, a site's towards the whole corpus, the more so the fewer documents it
has. How strongly is estimated from the averages' own spread (empirical Bayes).
The odds of a document are those of its text times what its section adds to the
odds of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.common import map_batches, packed, row_and, stored, texts
from fleetmart.llm.logistic import Logistic

#: Labelled rows at most that the classifier is fitted on.
LABELLED_ROWS = 20_000

#: What the classifier sees of a text.
FEATURES = ("words", "word_length", "distinct_words", "repeated_lines", "symbols", "bars", "exclamations", "digits", "stops", "upper", "line_length")

#: Prior strengths, in documents, are kept within these bounds.
STRENGTH = (5.0, 10_000.0)


def text_features(text: str) -> list[float]:
    """The features of one text, each a rate that does not depend on its length (but for the first)."""
    data = text.encode()
    words = data.split()
    n, chars, lines = max(1, len(words)), max(1, len(text)), data.split(b"\n")
    upper = len(data.translate(None, bytes(range(65))).translate(None, bytes(range(91, 256))))
    letters = max(1, len(data.translate(None, bytes(range(65)))))
    return [
        float(np.log1p(len(words))), len(text) / n, len(set(words)) / n ** 0.8, 1 - len(set(lines)) / len(lines),
        sum(map(data.count, (b"#", b"*", b"$", b"%", b"&", b"<", b">"))) / n, data.count(b"|") / n,
        (data.count(b"!") + data.count(b"?")) / n, sum(data.count(b"%d" % d) for d in range(10)) / chars,
        (data.count(b".") + data.count(b",")) / n, upper / letters, float(np.log1p(chars / len(lines))),
    ]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(list(map(text_features, texts(batch))), pa.list_(pa.float64())), batch.column("label")], ["features", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = LABELLED_ROWS) -> Logistic:
    """Fit the text classifier on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``key`` and ``label`` (1 good, 0 bad); rows with a null in
    either are left out. The chosen labels go to the texts, so no text is shuffled.
    """
    known = labels.select(labels[f"`{key}`"].alias("id"), labels[f"`{label}`"].cast("double").alias("label")).dropna()
    known = known.orderBy(F.xxhash64("id"), "id").limit(rows)
    bodies = docs.select(docs[f"`{key}`"].alias("id"), docs[f"`{text}`"].alias("text")).join(F.broadcast(known), "id").select("text", "label")
    table = map_batches(bodies, _features, "features array<double>, label double").toPandas()
    return Logistic(np.array(table["features"].tolist()).reshape(-1, len(FEATURES)), table["label"].to_numpy())


def _score(model: Logistic):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array(list(map(text_features, texts(batch)))).reshape(-1, len(FEATURES))
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(model.probability(found))], [*kept, "evidence"])
    return run


def _strength(groups: DataFrame, towards: Column) -> float:
    """Prior strength from the spread of the groups' means around ``towards``, by moments.

    The means' spread is what documents differ by within a group, divided by
    the group's size, plus what groups differ by. The strength is the ratio.
    """
    within = F.greatest(F.col("squares") - F.col("total") * F.col("total") / F.col("docs"), F.lit(0.0))
    spread = F.pow(F.col("total") / F.col("docs") - towards, F.lit(2))
    row = groups.agg(F.sum(within).alias("w"), F.sum(F.col("docs") - 1).alias("free"), F.sum(F.col("docs") * spread).alias("b"), F.count(F.lit(1)).alias("k"), F.sum("docs").alias("n")).first()
    if not row.k or row.k < 2 or not row.free:
        return STRENGTH[1]
    noise = row.w / row.free
    between = (row.b - row.k * noise) / row.n
    return float(np.clip(noise / between if between > 0 else STRENGTH[1], *STRENGTH))


def _log_odds(p: Column) -> Column:
    inside = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(inside / (1 - inside))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """Per ``site`` and ``section``: ``shift``, what the section adds to a document's log odds.

    ``scored`` has ``site``, ``section`` and ``evidence``, one row per document.
    """
    sums = [F.count(F.lit(1)).alias("docs"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") * F.col("evidence")).alias("squares")]
    sections = stored(scored.groupBy("site", "section").agg(*sums), "site-sections")
    sites = sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("docs", "total", "squares")])
    corpus = sites.agg(F.sum("total") / F.sum("docs")).first()[0]
    corpus = 0.5 if corpus is None else corpus
    k = _strength(sites, F.lit(corpus))
    sites = sites.select("site", ((F.col("total") + k * corpus) / (F.col("docs") + k)).alias("site_mean"))
    sections = sections.join(sites.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of"))).drop("of")
    k = _strength(sections, F.col("site_mean"))
    mean = (F.col("total") + k * F.col("site_mean")) / (F.col("docs") + k)
    return sections.select("site", "section", (_log_odds(mean) - _log_odds(F.lit(corpus))).alias("shift"))


def score_quality(docs: DataFrame, model: Logistic, site: str = "source", section: str = "lang", text: str = "text", least: float = 0.5) -> DataFrame:
    """Score every document; returns a struct ``row`` (the caller's columns) beside the scores.

    Columns: ``evidence`` (the text's own probability of being good),
    ``quality`` (with its site's and section's share) and ``kept`` (quality is
    ``least`` or more). Null and empty texts are scored as empty texts. A null
    site or section is a site or section of its own. Equal rows score equally.
    """
    own = packed(docs, text=docs[f"`{text}`"], site=docs[f"`{site}`"].cast("string"), section=docs[f"`{section}`"].cast("string"))
    scored = map_batches(own.select("text", "site", "section"), _score(model), "site string, section string, evidence double")
    shifts = stored(site_posteriors(scored), "site-shifts").withColumnsRenamed({"site": "of", "section": "part"})
    schema = row_and(own, "site string, section string, evidence double")
    rows = map_batches(own.select("row", "site", "section", "text"), _score(model), schema)
    rows = rows.join(shifts, F.col("site").eqNullSafe(F.col("of")) & F.col("section").eqNullSafe(F.col("part")), "left")
    quality = 1 / (1 + F.exp(-(_log_odds(F.col("evidence")) + F.coalesce("shift", F.lit(0.0)))))
    return rows.select("row", "evidence", quality.alias("quality"), (quality >= least).alias("kept"))
