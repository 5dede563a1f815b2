"""Near-copies among documents: groups linked by a high Jaccard similarity of word shingles.

1. Every text becomes a set of word shingles. Texts with equal sets are one
   class, of which the smallest id goes on.
2. A fast similarity sketch (``sketch``) of each class is cut into bands; classes
   that agree on a whole band share a bucket.
3. Each bucket's smallest member is its centre, and every other is compared with
   it on the full sets. That takes at most as many comparisons as members and
   joins nearly all groups.
4. A link may still be missing between members of one bucket that are in
   different groups. Their sets are searched by their rarest shingles
   (``possible_links``), which finds every link that is left, and nearly nothing else.

With 32 bands of 5 rows, a pair at similarity 0.8 shares no bucket three times
in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.common import map_batches, stored, text_groups, texts
from fleetmart.llm.components import stars
from fleetmart.llm.sketch import bands, sketch

#: Words per shingle and least similarity in percent, where the caller names none.
WORDS, PERCENT = 5, 80

BANDS, ROWS = 32, 5

def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit hashes.

    Words are runs without ASCII white space, A-Z in lower case. A text with
    fewer words than a shingle has one shingle, its whole sequence.
    """
    found = text.encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    words = min(words, len(found))
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    joint = np.full(len(found) - words + 1, np.uint64(words))
    for k in range(words):
        joint = (joint ^ each[k:len(found) - words + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        joint ^= joint >> np.uint64(29)
    return np.unique(joint)


def _sketch_texts(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, words) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([bands(sketch(s, BANDS * ROWS), ROWS).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["id", "n", "digest", "bands"])
    return run


def _shingle_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column("node"), 0
            for group in text_groups(batch):
                sets = [shingles(t, words).view(np.int64) for t in group]
                yield pa.RecordBatch.from_arrays([ids.slice(done, len(group)), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])
                done += len(group)
    return run


def _linked(common: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with so many common elements are linked."""
    return F.lit(100) * common >= F.lit(percent) * (a + b - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    size_a, size_b = F.size("of_a"), F.size("of_b")
    possible = _linked(F.least(size_a, size_b), size_a, size_b, percent)
    common = F.when(possible, F.size(F.array_intersect("of_a", "of_b"))).otherwise(0)
    return pairs.join(left, "a").join(right, "b").where(_linked(common, size_a, size_b, percent)).select("a", "b")


def _size_class(n: Column) -> Column:
    """Sizes within about 5% of each other share a class."""
    return F.floor(F.log(n.cast("double")) / F.log(F.lit(1.05))).cast("int")


def possible_links(sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes with different labels that may be linked; no linked pair is missing.

    Shingles are ordered by how many sets hold them, the rarest first. Two linked
    sets share so much that their first common shingle stands early in both: the
    shingles from there on must suffice for the whole overlap. So a set is entered
    under its early shingles only, together with its size class, and is looked up
    under those sizes for which the place is still early enough. A copy with many
    changes begins with shingles of its own and meets nobody. Keys under which only
    one label occurs are dropped before anything is paired.
    """
    share = percent / 100
    nodes = sets.join(labels, "node").withColumn("n", F.size("shingles"))
    each = nodes.select("node", F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    shared = each.join(held, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("shared"))
    # shingles that no other set holds come first and are only counted
    early = nodes.select("node", "n", "label").join(shared, "node").withColumn("own", F.col("n") - F.size("shared"))
    most = F.floor(F.col("n") * F.lit(1 - share) + 1e-6).cast("int") + 1
    early = early.where(F.col("own") < most).select("node", "n", "label", "own", F.posexplode(F.slice("shared", F.lit(1), most - F.col("own"))).alias("i", "entry"))
    early = stored(early.select("node", "n", "label", F.col("entry.shingle").alias("shingle"), (F.col("n") - F.col("own") - F.col("i")).alias("left")), "early-shingles")

    # of two sets the larger one looks the smaller one up
    largest_fit = F.least(F.col("n").cast("double"), F.col("left") * F.lit((1 + share) / share) - F.col("n") + 1e-6)
    classes = F.sequence(_size_class(F.col("n") * share), _size_class(largest_fit))
    asking = early.where(largest_fit >= F.greatest(F.col("n") * share - 1e-6, F.lit(1.0))).withColumn("class", F.explode(classes))
    entered = early.where(F.col("left") * F.lit((1 + share) / share) + 1e-6 >= 2 * F.col("n")).withColumn("class", _size_class(F.col("n")))
    key = ["shingle", "class"]
    mixed = asking.select(*key, "label").unionByName(entered.select(*key, "label")).groupBy(*key).agg(F.min("label").alias("least"), F.max("label").alias("most"))
    mixed = stored(mixed.where("least < most").select(*key), "mixed-keys")
    x, y = (df.join(mixed, key, "left_semi").alias(name) for df, name in ((asking, "x"), (entered, "y")))
    fits = _linked(F.least("x.left", "y.left"), F.col("x.n"), F.col("y.n"), percent)
    in_order = F.struct("x.n", "x.node") > F.struct("y.n", "y.node")
    met = x.join(y, [F.col(f"x.{c}") == F.col(f"y.{c}") for c in key] + [F.col("x.label") != F.col("y.label"), in_order, fits])
    return met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def link_classes(classes: DataFrame, bodies: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): every class a that is linked to another, with the smallest class b it reaches.

    ``classes`` has ``node`` and ``bands``; ``bodies`` the ``id`` and ``text`` of
    all documents.
    """
    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre < last")
    met = stored(buckets.join(centres.drop("last"), "bucket"), "buckets")
    texts_met = bodies.select(F.col("id").alias("node"), "text").join(met.select("node").distinct(), "node", "left_semi")
    sets = stored(map_batches(texts_met, _shingle_sets(words), "node long, shingles array<bigint>").dropDuplicates(["node"]), "shingle-sets")
    pairs = met.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    links = stored(_confirmed(pairs, sets, percent), "links")

    groups = stars(links).select(F.col("a").alias("node"), F.col("b").alias("label"))
    labelled = met.select("node", "bucket").join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    labels = stored(labelled.join(mixed, "bucket", "left_semi").select("node", "label").distinct(), "unsettled")
    return stars(links.unionByName(_confirmed(possible_links(sets, labels, percent), sets, percent)))


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    Two documents are linked when ``100 * common >= percent * joint`` for the
    sizes of their common and joint shingle sets. Returns one row per row of
    ``docs``: ``key``, ``n_shingles``, ``component_id`` (smallest id that can be
    reached, itself included) and ``kept`` (the id is its component's smallest).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with equal ids are one document and share their verdict. Rows without
    an id are linked with nothing and kept, with a null component. Other columns
    are left out.
    """
    bodies = docs.select(docs[f"`{key}`"].cast("long").alias("id"), docs[f"`{text}`"].alias("text"))
    sets = stored(map_batches(bodies, _sketch_texts(words), "id long, n long, digest binary, bands array<bigint>"), "sketches")
    known = sets.where("id IS NOT NULL AND digest IS NOT NULL")
    heads = stored(known.groupBy("digest").agg(F.min("id").alias("node")), "classes")
    classes = known.join(heads.select("digest", F.col("node").alias("id")), ["digest", "id"], "left_semi").select(F.col("id").alias("node"), "bands")
    links = link_classes(classes, bodies.where("id IS NOT NULL"), words, percent)
    groups = heads.join(links.select(F.col("a").alias("node"), "b"), "node", "left").select("digest", F.coalesce("b", "node").alias("group"))
    found = sets.select("id", "n", "digest").join(groups, "digest", "left")
    component = F.coalesce(F.when(F.col("id").isNotNull(), F.col("group")), F.col("id"))
    return found.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
