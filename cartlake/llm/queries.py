"""Jobs on a corpus: a folder that holds ``documents.parquet``. Each reports on every whole document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    greatest,
    isnull,
    sha2,
    size,
    sort_array,
)

from cartlake.llm import (
    credentials,
    jaccard,
    licenses,
    packing,
    pieces,
    pii,
    quality,
    repeats,
)
from cartlake.llm.corpus import read_corpus, get_tokenizer_path
from cartlake.llm.expressions import SpanDetector, count_where, format_spans
from cartlake.session import tuned

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def _count_spans(field: str, value: str) -> Column:
    return count_where(col("spans"), lambda span: span[field] == value).alias(
        f"n_{value}"
    )


def _span_report_columns(
    high_confidence_detectors: Sequence[SpanDetector],
) -> list[Column]:
    """Build the report columns: per-kind counts and a digest of the high-confidence spans, and a list of all spans."""
    digest = sha2(format_spans(F.filter("spans", lambda span: span["certain"])), 256)
    counts = [
        _count_spans("kind", detector.kind) for detector in high_confidence_detectors
    ]
    return [
        col("doc_id"),
        *counts,
        digest.alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]


@tuned
def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List where each document holds personal data, without repeating the data."""
    return pii.find_pii(read_corpus(spark, data_dir)).select(
        *_span_report_columns(pii.CERTAIN)
    )


@tuned
def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets and how many appear live, treating sources as owners and documents as repos."""
    verdict_counts = [
        _count_spans("verdict", verdict) for verdict in ("live", "example", "weak")
    ]
    return credentials.scan_secrets(read_corpus(spark, data_dir)).select(
        *_span_report_columns(credentials.HIGH_CONFIDENCE_DETECTORS), *verdict_counts
    )


@tuned
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length, symbol and repetition metrics, and whether it passes the quality rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = greatest(*(rule(col) for rule in quality.BASE_RULES.values()))
    assessed_df = quality.assess(read_corpus(spark, data_dir), reported=metric_names)
    return assessed_df.select(
        "doc_id",
        *metric_names,
        base_failed.alias("base_failed"),
        isnull("rejected_by").alias("kept"),
    )


@tuned
def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and verify that its ids decode to the original text."""
    model_path = get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    encoded_df = pieces.encode_pieces(
        read_corpus(spark, data_dir), model_path, verify=True
    )
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


@tuned
def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and report the placement of each document chunk."""
    tokenizer_path = get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    return packing.build_piece_report(
        packing.pack_documents(read_corpus(spark, data_dir), tokenizer_path)
    )


@tuned
def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, transitively linking documents with at least 90% Jaccard similarity on word trigrams."""
    return jaccard.similar_documents(
        read_corpus(spark, data_dir), n_words=3, percent=90
    )


@tuned
def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses that it names or quotes, and locate the key phrases."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    phrases = F.filter("spans", lambda span: span["phrase"])
    return licenses.scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["start"]).alias("first_word"),
        array_max(phrases["start"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        "score",
    )


@tuned
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating 50-byte substrings found in earlier documents."""
    return repeats.find_repeats(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
