"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the corpus tables. All
stages except the last preserve the input columns. Null and empty texts, duplicate rows, extra columns and empty
tables are handled as documented by each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.decontamination import drop_contaminated
from vitalspark.llm.jaccard_join import JaccardSettings, drop_similar_documents
from vitalspark.llm.quality import filter_by_quality
from vitalspark.llm.queries import (
    MIN_QUALITY,
    build_packing_manifest,
    fit_corpus_quality_model,
    read_corpus,
)
from vitalspark.llm.secret_scan import redact_secrets
from vitalspark.llm.staging import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return filter_by_quality(docs, fit_corpus_quality_model(spark, sf_dir), MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 over five-word shingles)."""
    return drop_similar_documents(docs, JaccardSettings(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and set ``n_chars`` to the length of the redacted text. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written to Parquet and read back."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
