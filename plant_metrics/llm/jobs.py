"""One job per operation, over a folder of Parquet tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_metrics.llm.fill_in_middle import fill_in_middle, restored
from plant_metrics.llm.language_id import fit_languages, identify
from plant_metrics.llm.manifest import folded, proof_digest, row_digest, with_proofs
from plant_metrics.llm.near_duplicates import Similarity, near_duplicates
from plant_metrics.llm.nearest import nearest_neighbours
from plant_metrics.llm.packing import pack_documents
from plant_metrics.llm.personal_data import KINDS, personal_spans
from plant_metrics.llm.pieces import decode_pieces, encode_pieces
from plant_metrics.llm.quality import judge_quality
from plant_metrics.llm.repeats import without_repeats
from plant_metrics.llm.sharding import interleaved_shards
from plant_metrics.llm.url_filter import judge_urls
from plant_metrics.llm.web_archive import archive_pages, read_archives
from plant_metrics.session import fresh_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), with_tokens=False)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), Similarity(words=3, percent=85))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, and whether they decode to its text again."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), model, ranked=True)
    return decode_pieces(encoded, model).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, judged by their URLs."""
    return judge_urls(table(spark, folder, "pages")).select(
        "page_id", "host", "path", "rule", "verdict", "term_weight", "terms")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts, a digest and the list of spans."""
    found = personal_spans(table(spark, folder, "documents").select("doc_id", "text"))
    base = KINDS[:4]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("personal", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        F.sha2(listed(F.filter("personal", lambda s: s.kind.isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("personal")).alias("spans"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model that has not seen the held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that stand earlier in the corpus."""
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards with the corpus's mixture of sources and row counts at most one apart."""
    rows = table(spark, folder, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return interleaved_shards(rows, 24).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                               F.lit(None).cast("int").alias("grown_shard"), "source")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's form measures and whether it is good enough to train on."""
    trusted = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return judge_quality(table(spark, folder, "documents").select("doc_id", "text"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "wording")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What each page's record holds after all pages went into WARC files and were read back."""
    path = fresh_folder(spark, "web_archive")
    archive_pages(table(spark, folder, "pages"), path)
    return read_archives(spark, f"{path}/archives").select(
        F.col("page").cast("long").alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def tamper_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof in the manifest of all documents, tried on a copy in which every third text has lost its capitals."""
    docs = table(spark, folder, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", "lang", row_digest(*values, F.col("text")).alias("leaf"),
                         F.when(altered, row_digest(*values, lowered)).alias("copy"))
    root = folded(F.coalesce("copy", "leaf"), F.col("proof"))
    return with_proofs(leaves).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                                      root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Documents rearranged for filling in a missing middle, and what they are when put back in order."""
    docs = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
