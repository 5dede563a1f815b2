"""The text operators applied to the corpus tables.

Each job takes ``(spark, data_dir)``, reads whole tables and returns one row per
document or page (leaks: per document and benchmark text).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import bpe, leaks, licenses, lines, main_text, near_copies, packing, rules, sharding, site_quality, toxicity, vector_codes, whitening
from fleetmart.llm.common import stored
from fleetmart.session import table_path

#: The rank file, within the folder that the environment variable TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: The tokenizer that packed sequences are made with, in the same folder, and the id that ends a document.
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2

#: Shards that the corpus is dealt over.
SHARDS = 16


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before, lines dropped and a checksum of what stays, per document."""
    found = lines.drop_shared_lines(_table(spark, data_dir, "documents"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"), "most_shared")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of each document's token ids, and a checksum of what they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_texts(docs, rank_file()).select("doc_id", "token_ids")
    coded = coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), "token_ids")
    return bpe.decode_tokens(coded, rank_file()).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_copies.group_near_copies(_table(spark, data_dir, "documents"), words=2, percent=80)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality from its text and its source, and whether it is good enough."""
    docs = _table(spark, data_dir, "documents")
    model = site_quality.fit_quality(docs, _table(spark, data_dir, "labels"))
    return site_quality.score_quality(docs, model).select("row.doc_id", "row.source", "evidence", "quality", "kept")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity; labels of the held-out fifth of the ids are never learnt from."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.learn_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model).select("row.doc_id", "score", "terms")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark text, with that text's id and the share covered."""
    return leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page and its length."""
    found = main_text.extract_main_text(_table(spark, data_dir, "pages"))
    return found.select("row.page_id", "row.url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document among 16 shards, and its shard once one more is added."""
    topology = sharding.even_topology(SHARDS)
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), topology, grown=sharding.with_new_region(topology))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules and the cascade's verdict, per document."""
    found = rules.apply_rules(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of the tokenised documents in sequences of 4,096 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer, END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector on up to 16 uncorrelated components of variance one, one row per component."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.variances]).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("row.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code and error, the error of all vectors with its label, and a checksum of the codebooks."""
    coded = vector_codes.compress_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    digits = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    rows = stored(coded.rows.select("row.vec_id", "row.label", digits.alias("code"), "error"), "vector-codes")
    by_label = stored(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    numbers = ",".join(str(v) for book in coded.codebooks for entry in book for v in entry)
    checksum = hashlib.sha256(numbers.encode()).hexdigest()
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
