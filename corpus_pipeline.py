"""Raw documents to packed training sequences: five stages, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_metrics.llm.jobs import tokenizer_path
from plant_metrics.llm.language_id import UNKNOWN, fit_languages, identify
from plant_metrics.llm.near_duplicates import near_duplicates
from plant_metrics.llm.packing import pack_documents
from plant_metrics.llm.personal_data import redact
from plant_metrics.llm.repeats import without_repeats
from plant_metrics.llm.storage import stored, stored_alone

TEXTS_PER_BATCH = 1000


def in_small_batches(spark: SparkSession) -> None:
    """From now on, hand at most ``TEXTS_PER_BATCH`` rows at once to Python workers.

    Every stage asks for it: Spark's own 10,000 rows of text fill several times their
    size in each worker and beside it in the JVM.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, unique: the ``doc_id`` where one row alone has it.

    Ids may be missing or stand on several rows, so all later stages go by this key.
    Rows with such ids come after all others. The key holds once the result is written.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    last = docs.agg(F.max("doc_id")).first()[0] or 0
    unclear = stored(ids.where("n > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("of_id"), F.lit(True).alias("unclear")), "unclear_ids")
    return (docs.join(unclear, F.col("doc_id").eqNullSafe(F.col("of_id")), "left")
            .withColumn("row_key", F.when(F.col("unclear"), F.monotonically_increasing_id() + (last + 1)).otherwise(F.col("doc_id")))
            .select(*docs.columns, "row_key"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters; ``lang`` becomes the language that their text is in.

    Where no document names a language, none can be learned: ``lang`` stays missing.
    """
    in_small_batches(spark)
    model = fit_languages(docs)
    if not model.languages:
        return numbered(docs).where(F.col("text").rlike(r"\p{L}"))
    judged = identify(numbered(docs), model).where(F.col("lang_pred") != UNKNOWN)
    return judged.withColumn("lang", F.col("lang_pred")).select(*docs.columns, "row_key")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document, by id, of every group of near duplicates."""
    in_small_batches(spark)
    kept = near_duplicates(docs, key="row_key").where("kept").select("row_key")
    return docs.join(kept, "row_key", "left_semi").select(*docs.columns)


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold; those left empty go."""
    in_small_batches(spark)
    kept = without_repeats(docs, key="row_key", as_text=True).select("row_key", "kept_text", "n_removed")
    cut = docs.drop("text", "n_chars").join(kept, "row_key").withColumnRenamed("kept_text", "text")
    return (cut.withColumn("n_chars", F.length("text").cast("long")).where((F.length("text") > 0) | (F.col("n_removed") == 0))
            .select(*docs.columns))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and credentials replaced by marks."""
    in_small_batches(spark)
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 1024 tokens."""
    in_small_batches(spark)
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("fresh_passages", fresh_passages),
    ("without_personal_data", without_personal_data),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; every stage starts from the files of the one before.

    The results of all stages stay in storage; what a stage wrote on the way is removed.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_alone(lambda: stage(spark, docs, sf_dir), name)
    return docs
