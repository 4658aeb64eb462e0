"""Tokenize a corpus into binary files for a training data loader, and read them back.

The output folder holds the token files, in `pfor` format, and `manifest`, a Parquet table that
lists them in token stream order. Each task attempt writes uniquely named files and Spark commits
the manifest last, so files from failed or duplicate attempts are never read.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metricloom.llm import batches, pfor
from metricloom.llm.joins import estimate_partition_count
from metricloom.llm.tokenizing import build_text_encoder
from metricloom.operators.groups import repartition_for_parallelism, with_running_total

_MANIFEST_SCHEMA = "task long, part long, file string, n_documents long, n_tokens long"

# Approximate bytes of text tokenized per task, and per chunk within a task.
_TASK_BYTES = 64 << 20
_CHUNK_BYTES = 4 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    eos_id: int,
    *,
    percentile: float = 90,
    file_tokens: int = 4_000_000,
) -> None:
    """Write the token ids of all texts in ascending `doc_id` order, appending `eos_id` to each.

    A null or empty text produces only `eos_id`. Rows with the same `doc_id` are all written,
    ordered by a hash of their text, and null ids come first. Other columns are ignored. A file
    rolls over at the first document boundary at or after `file_tokens` tokens, so a document never
    spans two files.

    `folder` must not already contain a manifest, and must be on a file system that PyArrow can
    open on every executor: a shared mount, HDFS, S3 or GCS.
    """
    docs = batches.select_text_input(docs)
    uri = _resolve_uri(docs.sparkSession, folder)
    tokenizer_json = tokenizer.to_str()
    encode_special_tokens = tokenizer.encode_special_tokens

    def tokenize(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        task_tokenizer = Tokenizer.from_str(tokenizer_json)
        task_tokenizer.encode_special_tokens = encode_special_tokens
        encode = build_text_encoder(task_tokenizer)
        for chunk in batches.iter_text_chunks(record_batches, _CHUNK_BYTES):
            yield _build_document_records(
                chunk["doc_id"], encode(chunk["text"]), eos_id
            )
            pa.default_memory_pool().release_unused()

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        for part, (documents, ids) in enumerate(
            _group_chunks_into_files(tokenize(record_batches), file_tokens)
        ):
            name = f"tokens-{partition_id:06}-{part:04}-{uuid.uuid4().hex}.pfor"
            with fs.open_output_stream(f"{root}/{name}") as file:
                file.write(pfor.encode(documents, ids, percentile))
            counts = {"n_documents": len(documents), "n_tokens": len(ids)}
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "part": part, "file": name, **counts}]
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = docs.repartitionByRange(
        estimate_partition_count(docs, _TASK_BYTES), *sort_keys
    )
    manifest = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per `file`, with `start`, the total token count of all preceding files."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    manifest = with_running_total(manifest, ["task", "part"], F.col("n_tokens"), "end")
    return manifest.withColumn("start", F.col("end") - F.col("n_tokens")).drop("end")


def read_token_files(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Return each stored document's `doc_id`, `token_ids` and `start` offset in the token stream.

    Token ids are an array or, if `as_bytes` is set, packed little-endian unsigned 32-bit integers.
    """
    uri = _resolve_uri(spark, folder)

    def read_partition(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(
            batch.to_pylist() for batch in manifest_batches
        ):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _read_document_batches(
                    pfor.TokenFileReader(file.read_at), entry["start"], as_bytes
                )

    manifest = repartition_for_parallelism(
        read_manifest(spark, folder).select("file", "start"), "file"
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return manifest.mapInArrow(
        read_partition, f"doc_id long, start long, token_ids {ids_type}"
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Resolve `folder` against Spark's Hadoop configuration and return a URI for PyArrow."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    return qualified.toUri().toASCIIString().replace("s3a://", "s3://", 1)


def _build_document_records(
    doc_ids: pa.Array, token_ids: pa.Array, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `pfor.DOCUMENT_DTYPE` records and flat token ids with `eos_id` after each document."""
    ids, offsets = batches.unpack_lists(token_ids)
    documents = np.empty(len(doc_ids), pfor.DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = np.diff(offsets) + 1
    return documents, np.insert(ids, offsets[1:], eos_id)


def _group_chunks_into_files(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]], file_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup chunks into one `(documents, token ids)` pair per output file."""
    documents = np.empty(0, pfor.DOCUMENT_DTYPE)
    ids = np.empty(0, np.uint32)
    for chunk_documents, chunk_ids in chunks:
        documents = np.append(documents, chunk_documents)
        ids = np.append(ids, chunk_ids)
        while len(ids) >= max(file_tokens, 1):
            end_offsets = np.cumsum(documents["n_tokens"])
            last_index = np.searchsorted(end_offsets, file_tokens)
            yield documents[: last_index + 1], ids[: end_offsets[last_index]]
            documents = documents[last_index + 1 :]
            ids = ids[end_offsets[last_index] :]
    if len(documents):
        yield documents, ids


def _read_document_batches(
    reader: pfor.TokenFileReader, file_start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    offsets = batches.sizes_to_offsets(reader.documents["n_tokens"])
    for row_slice in batches.slice_by_size(
        reader.documents["n_tokens"], batches.CHUNK_BYTES // 4
    ):
        documents = reader.documents[row_slice]
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        ids = reader.ids(bounds[0], bounds[-1])
        batch_offsets = bounds - bounds[0]
        if as_bytes:
            token_ids = batches.binary_array(
                ids.view(np.uint8), 4 * batch_offsets
            ).cast(pa.binary())
        else:
            token_ids = batches.list_array(ids.view(np.int32), batch_offsets)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": file_start + bounds[:-1],
                "token_ids": token_ids,
            }
        )
