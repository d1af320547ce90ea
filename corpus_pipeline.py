"""Pipeline that converts raw documents into packed training sequences. This module is part of `marketmill.llm`.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its output is
materialized to shared storage to truncate lineage, so losing an executor never recomputes earlier stages.
See each operator for how it handles nulls, empty text, duplicate rows and empty tables. All stages except the last
preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from marketmill.llm.decontamination import drop_contaminated
from marketmill.llm.encoders import get_tokenizer_path
from marketmill.llm.near_dedup import drop_near_duplicates
from marketmill.llm.packing import pack_documents
from marketmill.llm.quality import filter_by_quality_score
from marketmill.llm.queries import (
    PACKING_TOKENIZER,
    build_quality_model,
    build_randomness_model,
)
from marketmill.llm.runtime import materialize
from marketmill.llm.secret_scan import redact_secrets
from marketmill.sources.tables import TableFolder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the `labels` table."""
    return filter_by_quality_score(docs, build_quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, TableFolder(spark, sf_dir).read("benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No documents are dropped."""
    return redact_secrets(docs, build_randomness_model(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token IDs."""
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = TableFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
