"""Predefined corpus queries. Each takes a Spark session and a directory of tables stored as ``<name>.parquet``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.sql import string_list
from vitalspark.llm.decontamination import find_leaks
from vitalspark.llm.embedding_dedup import EmbeddingSettings, group_embeddings
from vitalspark.llm.jaccard_join import JaccardSettings, group_similar_documents
from vitalspark.llm.license_scan import scan_licenses
from vitalspark.llm.packing import pack_pieces
from vitalspark.llm.quality import QualityModel, train_quality_model
from vitalspark.llm.secret_scan import PATTERN_KINDS, ScanSettings, find_secrets
from vitalspark.llm.staging import configure
from vitalspark.llm.token_counts import Vocabulary, count_tokens
from vitalspark.llm.token_pieces import tokenize_and_split
from vitalspark.llm.warc import read_archives, resolve_revisits, write_archives
from vitalspark.session import new_scratch_dir, repartition_small_scan

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
MIN_QUALITY = 0.7

# Hold out a quarter of the documents from training so they can be used to measure accuracy.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 = 2"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return configure(spark).read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label links at cosine similarity >= 0.93, its duplicate group and a ``kept`` flag."""
    groups = group_embeddings(
        read_corpus(spark, data_dir, "embeddings"), EmbeddingSettings(min_cosine=0.93)
    )
    return groups.selectExpr("*", "vec_id = component_id AS kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated (document, benchmark item) pairs with their BM25 scores and overlaps."""
    return find_leaks(
        repartition_small_scan(read_corpus(spark, data_dir, "documents")),
        read_corpus(spark, data_dir, "benchmark"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per fixed pattern, a digest of those spans, and all spans as a string.

    A fixed pattern's span covers the full match, so the span of an assignment starts at the keyword.
    """

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_secrets = f"filter(secrets, s -> s.kind IN ({string_list(PATTERN_KINDS)}))"
    return find_secrets(
        read_corpus(spark, data_dir, "documents"), ScanSettings(whole_matches=True)
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans(pattern_secrets)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality classifier on the labelled documents outside the holdout set."""
    labels = (
        read_corpus(spark, data_dir, "labels")
        .filter(f"NOT {HOLDOUT_CONDITION}")
        .selectExpr("doc_id", "quality AS label")
    )
    return train_quality_model(read_corpus(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = fit_corpus_quality_model(spark, data_dir).score()
    scored = repartition_small_scan(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", score.alias("score")
    )
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}) AS predicted",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and links at Jaccard similarity >= 0.85 over four-word shingles."""
    documents = repartition_small_scan(read_corpus(spark, data_dir, "documents"))
    return group_similar_documents(
        documents, JaccardSettings(shingle_words=4, percent=85)
    )


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = tokenize_and_split(
        repartition_small_scan(documents),
        resolve_tokenizer_path(),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    with_checksums = pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_pieces(with_checksums, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest for all documents."""
    return build_packing_manifest(read_corpus(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back each page's record metadata."""
    archive_dir = new_scratch_dir(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    record_metadata = read_archives(spark, archive_dir).selectExpr(
        "page_id",
        "record_type",
        "payload_digest",
        "bigint(length(payload)) AS size",
        "sha2(payload, 256) AS sha256",
    )
    return resolve_revisits(record_metadata, inherited=("size", "sha256")).selectExpr(
        "page_id",
        "size AS payload_bytes",
        "sha256 AS payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention offsets, mentioned or matched labels, and highest template containment."""

    def format_labels(labels: str) -> str:
        return f"array_join(sort_array(array_distinct({labels})), ',')"

    scanned = scan_licenses(read_corpus(spark, data_dir, "documents"))
    return scanned.withColumn(
        "matches", F.expr("filter(matches, m -> NOT m.outranked)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        f"{format_labels('mentions.label')} AS base_labels",
        f"{format_labels('mentions.label || matches.label')} AS labels",
        "coalesce(array_max(matches.containment), 0D) AS score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and tokens, using greedy longest-match tokenization with the byte-level vocabulary."""
    return count_tokens(
        repartition_small_scan(read_corpus(spark, data_dir, "documents")),
        Vocabulary.from_file(resolve_tokenizer_path()),
    )
