"""Jobs that run each operator on its source table and report one row per document or page.

A source is either a directory containing `<table>.parquet` or `catalog:<database>`. The tables are
`documents (doc_id, text)`, `benchmark (item_id, text)`, `labels (doc_id, toxic)` and
`pages (page_id, url)`. Reports replace large results with digests so that runs can be compared;
call the operators directly for the full results.
"""

import hashlib
import os
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metricloom.llm import (
    batches,
    bpe,
    decontamination,
    quality,
    repeats,
    secret_scan,
    simhash,
    token_files,
    toxicity,
    url_filter,
)
from metricloom.sources.storage import resolve_output_folder
from metricloom.sources.tables import open_table

# Vocabulary files, located in the directory set by the TOKENIZER_DIR environment variable.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"

# (host, path, verdict) rules that allow or block site paths in a crawl.
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Wildcard patterns for gambling, adult, drug, advertising and spam sites.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^adult^",
    "^porn^",
    "^xxx^",
    "^viagra^",
    "^cheap^pills^",
    "^ads^",
    "^adserver^",
    "^spam^",
)


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def bpe_round_trip(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and hash both results."""
    ranks = bpe.read_ranks(vocabulary_path(RANK_FILE, tokenizer_dir))
    encoded = bpe.encode(open_table(spark, source, "documents"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_sha256_of_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_export(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the corpus as token files in `output/tokens` and return a per-document summary."""
    tokens_dir = f"{resolve_output_folder(spark, output, 'token_file_export')}/tokens"
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    token_files.write_token_files(
        open_table(spark, source, "documents"), tokens_dir, tokenizer, end_id
    )
    return token_files.read_token_files(spark, tokens_dir, as_bytes=True).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def repeated_passages(
    spark: SparkSession, source: str, *, min_bytes: int = 50
) -> DataFrame:
    """Report how much of each document duplicates an earlier one, and hash the remaining text."""
    return repeats.remove_repeats(
        open_table(spark, source, "documents"), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's hex SimHash and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(open_table(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, and by how much."""
    docs, benchmark = (
        open_table(spark, source, table) for table in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end` spans, with counts by kind.

    `base_sha256` hashes the list of pattern-matched spans, which is independent of other documents.
    These spans cover the full match, so an assignment's span starts at the variable name.
    """

    def format_spans(secrets: Column) -> Column:
        entries = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    pattern_matches = F.filter("secrets", lambda secret: secret["kind"] != "random")
    docs = open_table(spark, source, "documents")
    return secret_scan.find_secrets(docs, whole_assignments=True).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def toxicity_scores(
    spark: SparkSession, source: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score each document for toxicity. A quarter of the ids are `held_out` from training."""
    docs = open_table(spark, source, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, open_table(spark, source, "labels").filter(~held_out))
    predicted = (F.col("score") >= threshold).cast("int")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by site `rule`, falling back to a wildcard `pattern`."""
    sites = _literal_table(spark, SITE_RULES, "host", "path", "verdict")
    patterns = _literal_table(
        spark, [(p, "block") for p in BLOCKED_PATTERNS], "pattern", "verdict"
    )
    rules = url_filter.build_site_rules(sites).union(
        url_filter.build_wildcard_rules(patterns)
    )
    is_site_rule = F.col("priority") == url_filter.SITE_PRIORITY
    return url_filter.classify_urls(open_table(spark, source, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's statistics, the lines removed by cleaning, and whether it is kept."""
    return quality.assess_quality(open_table(spark, source, "documents")).drop(
        "clean_text"
    )


def _sha256_of_ids(lists: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each list, encoded as little-endian 32-bit integers."""
    ids, offsets = batches.unpack_lists(lists)
    data = memoryview(ids.astype("<i4", copy=False))
    digests = [
        hashlib.sha256(data[a:b]).hexdigest() for a, b in pairwise(offsets.tolist())
    ]
    return pa.array(digests, pa.string())


def _literal_table(
    spark: SparkSession, rows: Sequence[tuple], *columns: str
) -> DataFrame:
    """Build a small DataFrame from literals, since `createDataFrame` would start Python workers."""
    structs = (F.struct(*map(F.lit, row)) for row in rows)
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*structs)))
        .toDF(*columns)
    )
