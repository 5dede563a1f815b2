"""Placement of rows on shards by a weighted hash tree.

The cluster is a tree: regions hold racks, racks hold shards, and a node weighs
as much as the shards below it. A row descends from the root. At each level
every child draws a number from the hash of the row's key and the child's name,
scaled by the child's weight, and the smallest draw takes the row. A draw
depends on nothing but the key, the name and the weight, so a change moves rows
only between the subtrees whose weights changed: a shard added in a region of
its own takes its share from everywhere and moves no other row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.llm.common import stored

#: Numbering groups per shard: slots are counted within a group, then shifted by the groups before it.
SLOT_GROUPS = 1024


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_topology(shards: int, regions: int = 2, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards dealt over ``regions`` x ``racks``."""
    return [Shard(f"region-{i % regions}", f"rack-{i // regions % racks}", i) for i in range(shards)]


def with_new_region(topology: list[Shard], weight: float = 1.0) -> list[Shard]:
    """One more shard in a region of its own: rows move into it and nowhere else."""
    number = max((s.shard for s in topology), default=-1) + 1
    return [*topology, Shard(f"region-of-{number}", "rack-0", number, weight)]


def _winner(key: Column, path: str, children: dict[str, float]) -> Column:
    """Name of the child with the smallest draw: exponential draws, so each wins in proportion to its weight."""
    draws = []
    for name, weight in sorted(children.items()):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws)).getField("name")


def shard_of(key: Column, topology: list[Shard]) -> Column:
    """The shard number that ``key`` descends to."""
    if not topology or any(s.weight <= 0 for s in topology):
        raise ValueError("a topology needs shards, each of positive weight")

    def descend(path: str, below: list[Shard], levels: list) -> Column:
        weights: dict[str, float] = {}
        for s in below:
            weights[levels[0](s)] = weights.get(levels[0](s), 0.0) + s.weight
        won = _winner(key, path, weights) if len(weights) > 1 else F.lit(next(iter(weights)))
        if len(levels) == 1:
            return won.cast("int")
        found = F.lit(None).cast("int")
        for name in sorted(weights):
            inner = descend(f"{path}/{name}", [s for s in below if levels[0](s) == name], levels[1:])
            found = F.when(won == name, inner).otherwise(found)
        return found

    return descend("", topology, [lambda s: s.region, lambda s: s.rack, lambda s: str(s.shard)])


def assign_shards(docs: DataFrame, topology: list[Shard], grown: list[Shard] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row of ``docs`` on a shard and number the rows of each shard.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, 2 ... without gaps in each shard) and
    ``grown_shard`` (the shard under the topology ``grown``; null without one).
    A null text counts as empty. Rows with equal keys share a shard, each with a
    slot of its own. Rows without a key are placed by size and checksum of
    their text, so that many of them spread too. Other columns are left out.
    Slots are numbered in small groups by hash and shifted by the sizes of the
    groups before, so no task orders a whole shard.
    """
    body = F.coalesce(docs[f"`{text}`"], F.lit(""))
    rows = docs.select(
        docs[f"`{key}`"].alias("id"),
        (F.octet_length(body).cast("long") + 1).alias("size"),
        F.crc32(body.cast("binary")).alias("crc"),
    )
    name = F.coalesce(F.col("id").cast("string"), F.concat_ws(":", F.lit("text"), "size", "crc"))
    placed = rows.withColumn("name", name).select(
        "id", "size", "crc",
        shard_of(F.col("name"), topology).alias("shard"),
        (shard_of(F.col("name"), grown) if grown else F.lit(None).cast("int")).alias("grown"),
        F.pmod(F.xxhash64("name", "size", "crc", F.lit("slot")), F.lit(SLOT_GROUPS)).cast("int").alias("part"),
    )
    placed = stored(placed, "shards")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "part").orderBy("id", "size", "crc")
    numbered = placed.withColumn("place", F.row_number().over(inside) - 1)
    return numbered.join(starts, ["shard", "part"]).select(
        F.col("id").alias(key), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("start") + F.col("place")).cast("long").alias("slot"), F.col("grown").alias("grown_shard"),
    )
