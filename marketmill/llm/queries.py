"""Queries that run each corpus operator with its production parameters on the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.llm import (
    decontamination,
    embedding_dedup,
    html_templates,
    near_dedup,
    packing,
    pii,
    quality,
    secret_scan,
    spans,
    suffix_dedup,
    token_counts,
)
from marketmill.llm.encoders import get_tokenizer_path
from marketmill.llm.runtime import whole_text
from marketmill.operators.grouping import alias_columns
from marketmill.sources.tables import TableFolder

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"


def is_held_out() -> Column:
    """Check whether a document is in the 25% holdout set used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def build_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the holdout set."""
    labels = TableFolder(docs.sparkSession, data_dir).read("labels")
    return quality.train_quality_model(docs, labels.where(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = _read_documents(spark, data_dir)
    scores = quality.score_quality(docs, build_quality_model(docs, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(
        _read_documents(spark, data_dir), get_tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per sentence. A token crossing a boundary counts toward the sentence with most of its characters."""
    sentence_spans = token_counts.find_sentence_spans(whole_text())
    docs = _read_documents(spark, data_dir)
    return token_counts.count_tokens_by_section(
        docs, sentence_spans, get_tokenizer_path(COUNTING_TOKENIZER), "majority"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = html_templates.extract_main_text(
        TableFolder(spark, data_dir).read("pages")
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate substrings of at least 400 bytes per document, with a digest of the remaining text."""
    return suffix_dedup.remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed=F.col("n_bytes") - F.length("kept"),
            n_spans=F.size("removed").cast("long"),
            kept_sha256=F.sha2("kept", 256),
        ),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at a cosine similarity threshold of 0.95, and its connected component."""
    return embedding_dedup.find_embedding_duplicates(
        TableFolder(spark, data_dir).read("embeddings")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity threshold of 0.8."""
    return near_dedup.find_near_duplicate_groups(_read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items."""
    benchmark = TableFolder(spark, data_dir).read("benchmark")
    return decontamination.contamination_report(
        _read_documents(spark, data_dir), benchmark
    )


def build_randomness_model(docs: DataFrame) -> secret_scan.RandomnessModel:
    """Train the Markov models on samples generated for these documents."""
    return secret_scan.train_randomness_model(
        secret_scan.generate_training_samples(docs)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets detected in each document, ordered by position."""
    docs = _read_documents(spark, data_dir)
    findings = secret_scan.find_secrets(docs, build_randomness_model(docs))
    return _summarize_findings(
        findings, secret_scan.RULE_KINDS, secret_scan.KINDS, order=["start", "kind"]
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII detected in each document, ordered by kind."""
    docs = _read_documents(spark, data_dir)
    findings = pii.find_pii(docs, pii.train_span_classifier(docs))
    return _summarize_findings(
        findings, pii.RULE_KINDS, pii.KINDS, order=["kind", "start"]
    )


def _summarize_findings(
    findings: DataFrame,
    rule_kinds: Sequence[str],
    kinds: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return counts and a digest of the rule matches, plus a formatted list of all rule and model spans."""
    rule_spans = F.col("by_rule")
    return findings.select(
        "doc_id",
        *[
            spans.count_spans(rule_spans, kind).alias(f"n_{kind}")
            for kind in rule_kinds
        ],
        F.sha2(spans.format_spans(rule_spans, kinds, order), 256).alias("base_sha256"),
        spans.format_spans(F.concat(rule_spans, "by_model"), kinds, order).alias(
            "spans"
        ),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("documents")
