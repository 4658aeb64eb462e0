"""Corpus pipeline from raw documents to token ids: clean, deduplicate, decontaminate, redact, encode.

Each stage reads the previous stage's output. Outputs are checkpointed to Parquet so that they can
be inspected, a lost executor only requires a task retry, and an interrupted run can be resumed.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm import bpe, decontamination, jobs, quality, secret_scan, simhash
from metricloom.sources.storage import HadoopFolder, resolve_output_folder
from metricloom.sources.tables import open_table


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate and noise, and drop documents that fail the quality rules.

    Null and empty texts are dropped. Duplicate rows and other columns pass through.
    """
    return _refresh_n_chars(quality.clean_documents(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Null and empty texts form one cluster. At most one row per id is kept. Other columns pass
    through.
    """
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the source's `benchmark` table.

    Null and empty texts never match. Duplicate rows and other columns pass through.
    """
    return decontamination.drop_contaminated(
        docs, open_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders, preserving all rows and columns, including null texts."""
    return _refresh_n_chars(secret_scan.redact_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, `token_ids` and `decoded_sha256`.

    A null text has no tokens. Other columns are dropped.
    """
    ranks = bpe.read_ranks(jobs.vocabulary_path(jobs.RANK_FILE))
    return bpe.encode_and_decode(docs, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the source's `documents` table and return the final stage's output.

    Each completed stage is committed to `output` under its name. Stages with existing output are
    skipped, so use a new folder for new input.
    """
    output_dir = resolve_output_folder(spark, output, "corpus_pipeline")
    staging = HadoopFolder(spark, f"{output_dir}/drafts-{uuid.uuid4().hex}")
    docs = open_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not HadoopFolder(spark, output_dir).has(name):
            stage(spark, docs, sf_dir).write.parquet(f"{staging.path}/{name}")
            staging.hand_over(name, output_dir)
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
