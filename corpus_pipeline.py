"""From raw documents to training tokens, in five stages.

Each stage takes the documents its predecessor kept and returns those that go
on, with the columns of ``documents``; the last adds token ids. ``run`` writes
every stage's result to the shared checkpoint folder and reads it again, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import bpe, leaks, lines, near_copies, site_quality
from fleetmart.llm.common import packed, stored
from fleetmart.llm.jobs import rank_file
from fleetmart.session import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of sufficient quality; the classifier learns from ``labels``."""
    model = site_quality.fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return site_quality.score_quality(docs, model).where("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that an earlier document holds; documents left without a word go."""
    found = lines.drop_shared_lines(docs)
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length(text).cast(docs.schema["n_chars"].dataType))
    emptied = (F.col("n_dropped") > 0) & ~F.col("kept_text").rlike(r"[^\x20\x09-\x0D]")
    return found.where(~emptied).select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest id."""
    groups = near_copies.group_near_copies(docs)
    gone = stored(groups.where("NOT kept").select(F.col("doc_id").alias("gone")).distinct(), "near-copies")
    rows = packed(docs, id=docs["doc_id"].cast("long"))
    return rows.join(gone, F.col("id") == F.col("gone"), "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    found = leaks.find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return leaks.drop_leaked(docs, found)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, each checked to decode to the text it came from."""
    coded = bpe.encode_texts(docs, rank_file())
    back = bpe.decode_tokens(coded, rank_file())
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    checked = F.when(exact, F.col("token_ids")).otherwise(F.raise_error(F.lit("token ids do not decode to their text")).cast("array<int>"))
    return back.select(*[c for c in docs.columns if c != "token_ids"], checked.alias("token_ids"))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
