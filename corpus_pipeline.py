"""The training-corpus pipeline: raw documents in, token ids out.

Each stage takes (spark, docs, data_dir) with the rows that the stage before kept, and returns the next
rows. run() writes every stage to the shared work folder and reads it back, so that a lost executor costs
at most the current stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.common import read_table
from shopmetrics.llm.decontaminate import clean_documents
from shopmetrics.llm.pieces import MODEL_FILE, encode_documents
from shopmetrics.llm.quality import good_documents
from shopmetrics.llm.secrets import redact_secrets
from shopmetrics.llm.simhash import keep_first_of_groups
from shopmetrics.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the fixed limits or differ too much from others of their kind."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_first_of_groups(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def secret_scans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces live-looking secrets in the texts, and updates n_chars to the new length."""
    redacted = redact_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def piece_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, ids (array<int>) and n_tokens. The folder of the model file is
    $TOKENIZER_DIR."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_scans),
    ("SentencePiece encoding", piece_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents that pass every stage."""
    rows = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, rows, data_dir).write.parquet(f"{folder}/{number}")
        rows = spark.read.parquet(f"{folder}/{number}")
    return rows
