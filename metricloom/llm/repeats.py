"""Exact substring deduplication across documents, using suffix sorting.

A window is a substring of `min_bytes` bytes. Identical windows are adjacent in suffix order, which
`prefix_free` computes. They also contain the same first trigger, so the sort can be partitioned by
trigger into independent shards.

Documents are shuffled once, into blocks. Blocks and shards then exchange two rounds of messages:

1. Blocks send their trigger hashes, and shards classify each as unique, shared or hot. A window
   with a unique trigger cannot be a duplicate, so most text is never shuffled again.
2. Blocks send the distinct excerpts around the remaining triggers. Each shard sorts the suffixes of
   this highly repetitive text and flags the windows that occur in an earlier document. Windows with
   a hot trigger are partitioned by their own hash instead, to avoid skew.

Hashes are used only for routing; every removal is verified by comparing bytes. Responses preserve
request order, and a block is rebuilt from its rows each time, so any task can be safely retried.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from metricloom.llm import batches
from metricloom.llm.joins import estimate_partition_count
from metricloom.llm.prefix_free import Triggers, suffix_order

_UNIQUE, _SHARED, _HOT = range(3)

_TRIGGER_COUNTS_SCHEMA = "block int, shard int, hashes array<int>, counts array<int>"
_STATUSES_SCHEMA = "block int, shard int, statuses array<tinyint>"
_EXCERPTS_SCHEMA = """
    block int, shard int, texts binary, windows array<smallint>, doc_ids array<bigint>,
    lanes array<tinyint>"""
_REPEAT_FLAGS_SCHEMA = "block int, shard int, repeated array<boolean>"
_RESULT_SCHEMA = """
    doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"""

# Approximate number of suffixes that a shard sorts per batch.
_SORT_BATCH_SIZE = 200_000

# A run is a sequence of consecutive windows from one document, routed to a shard by `key`.
_RUN_DTYPE = np.dtype(
    [("start", "i8"), ("windows", "i8"), ("doc_id", "i8"), ("key", "u8")]
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = 8 << 20,
    hot_count: int = 16_384,
    max_tasks: int = 100_000,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` bytes that occur in a document with a smaller id.

    For each row, returns `doc_id`, `n_bytes`, the `removed` UTF-8 byte spans (maximal, end
    exclusive) and the `kept` bytes. Span boundaries may split a multi-byte character. Matches may
    overlap, never cross document boundaries, and are evaluated against the original input.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Duplicates within
    a text, or across rows with the same id, are preserved. A null id is treated as the largest id.
    Other columns are ignored.

    A task holds about `block_bytes` of text at a time, or a single text if that is longer. Spark
    tracks shuffle metadata for every pair of tasks, so above `max_tasks` blocks each task processes
    several blocks sequentially. A trigger is a hot key if it occurs at least `hot_count` times.
    These tuning parameters do not affect the result.
    """
    if not 16 <= min_bytes <= 1000:
        raise ValueError(f"min_bytes must lie between 16 and 1000, not {min_bytes}")
    docs = batches.select_text_input(docs)
    n_blocks = estimate_partition_count(docs, block_bytes)
    config = _SearchConfig(
        min_bytes, Triggers.inside_every(min_bytes), n_blocks, max(hot_count, 2)
    )
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")

    def partition_and_group(id_column: str, rows: DataFrame) -> GroupedData:
        """Group by id and assign groups to tasks round-robin, ignoring session shuffle settings."""
        return rows.repartitionById(min(n_blocks, max_tasks), id_column).groupBy(
            id_column
        )

    docs_by_block = partition_and_group("block", docs.withColumn("block", block_id))
    trigger_counts_df = docs_by_block.applyInArrow(
        lambda rows: _DocumentBlock(rows, config).census(), _TRIGGER_COUNTS_SCHEMA
    )
    statuses_df = partition_and_group("shard", trigger_counts_df).applyInArrow(
        lambda requests: _classify_triggers(requests, config), _STATUSES_SCHEMA
    )
    excerpts_df = docs_by_block.cogroup(
        partition_and_group("block", statuses_df)
    ).applyInArrow(
        lambda rows, responses: _DocumentBlock(rows, config).excerpts(responses),
        _EXCERPTS_SCHEMA,
    )
    repeat_flags_df = partition_and_group("shard", excerpts_df).applyInArrow(
        lambda requests: _flag_repeated_windows(requests, config), _REPEAT_FLAGS_SCHEMA
    )
    responses_df = statuses_df.unionByName(repeat_flags_df, allowMissingColumns=True)
    return docs_by_block.cogroup(
        partition_and_group("block", responses_df)
    ).applyInArrow(
        lambda rows, responses: _DocumentBlock(rows, config).cut(responses),
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _SearchConfig:
    min_bytes: int
    triggers: Triggers
    shards: int
    hot_count: int


@dataclass(frozen=True)
class _BlockQueries:
    """A block's locally detected duplicates and the runs that still need a shard lookup."""

    settled: np.ndarray  # Runs that also occur in an earlier document of the same block
    open: np.ndarray  # Unresolved runs that may contain duplicates
    asked: np.ndarray  # Unresolved runs, deduplicated by text and sorted by key
    asked_as: np.ndarray  # Index into `asked` for each unresolved run


class _DocumentBlock:
    """A block of documents concatenated in a deterministic order, regardless of input order."""

    def __init__(self, rows: pa.Table, config: _SearchConfig):
        self._search = config
        self._number = rows["block"][0].as_py()
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._data, self._offsets = batches.unpack_strings(
            self._rows["text"].combine_chunks()
        )

    def census(self) -> pa.Table:
        """Return the block's trigger counts, as one request row per shard."""
        keys, counts = np.unique(self._runs()["key"], return_counts=True)
        routing, boundaries = self._parcels(keys)
        payload = {"hashes": keys.astype(np.int32), "counts": counts.astype(np.int32)}
        return pa.table(
            routing | {k: batches.list_array(v, boundaries) for k, v in payload.items()}
        )

    def excerpts(self, responses: pa.Table) -> pa.Table:
        """Return the text of runs that may occur in other blocks, as one request row per shard."""
        runs = self._questions(responses).asked
        routing, boundaries = self._parcels(runs["key"])
        data, offsets = batches.unpack_strings(self._texts(runs))
        compressed = [
            pa.compress(part, "zstd", asbytes=True)
            for part in np.split(data, offsets[boundaries])
        ]
        payload = {
            "windows": runs["windows"].astype(np.int16),
            "doc_ids": runs["doc_id"].copy(),
            "lanes": runs["key"].astype(np.int8),
        }
        list_columns = {
            name: batches.list_array(values, boundaries)
            for name, values in payload.items()
        }
        return pa.table(
            routing | {"texts": pa.array(compressed[1:-1], pa.binary())} | list_columns
        )

    def cut(self, responses: pa.Table) -> pa.Table:
        """Return the documents with all bytes covered by duplicate windows removed."""
        starts, ends = self._covered_spans(self._repeated_windows(responses))
        span_offsets = np.searchsorted(starts, self._offsets)
        doc_starts = self._offsets[batches.offsets_to_parent_indices(span_offsets)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self._data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        kept_offsets = (
            self._offsets - batches.sizes_to_offsets(ends - starts)[span_offsets]
        )
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "n_bytes": np.diff(self._offsets),
                "kept": batches.binary_array(self._data[keep_mask], kept_offsets).cast(
                    pa.binary()
                ),
                "removed": batches.list_array(spans, span_offsets),
            }
        )

    def _runs(self) -> np.ndarray:
        """Group the block's windows into runs by the first trigger each window contains."""
        trigger_positions, row_indices = self._search.triggers.find(
            self._data, self._offsets
        )
        runs = np.empty(len(trigger_positions), _RUN_DTYPE)
        runs["start"] = np.maximum(
            np.append(0, trigger_positions + 1)[:-1], self._offsets[row_indices]
        )
        last_starts = np.minimum(
            trigger_positions, self._offsets[row_indices + 1] - self._search.min_bytes
        )
        runs["windows"] = last_starts - runs["start"] + 1
        runs["doc_id"] = (
            self._rows["doc_id"]
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()[row_indices]
        )
        runs["key"] = _hash_windows(
            self._data, trigger_positions, self._search.triggers.width
        )
        return runs.compress(runs["windows"] > 0)

    def _questions(self, responses: pa.Table) -> _BlockQueries:
        runs = self._runs()
        status = _merge_shard_responses(responses, "statuses")[
            np.unique(runs["key"], return_inverse=True)[1]
        ]

        hot_runs = runs.compress(status == _HOT)
        is_hot_duplicate = self._compare(hot_runs)[1]
        hot_windows = self._single_windows(hot_runs.compress(~is_hot_duplicate))

        runs = np.concatenate([runs.compress(status == _SHARED), hot_windows])
        runs = runs.take(np.argsort(runs["key"], kind="stable"))
        text_ids, is_duplicate = self._compare(runs)
        unresolved_runs = runs.compress(~is_duplicate)
        _, first_indices, query_indices = np.unique(
            text_ids[~is_duplicate], return_index=True, return_inverse=True
        )
        local_duplicates = np.concatenate(
            [hot_runs.compress(is_hot_duplicate), runs.compress(is_duplicate)]
        )
        return _BlockQueries(
            local_duplicates,
            unresolved_runs,
            unresolved_runs.take(first_indices),
            query_indices,
        )

    def _compare(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign text ids in first-seen order and flag runs that occur in an earlier document."""
        text_ids = self._texts(runs).dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(len(runs), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, text_ids, runs["doc_id"])
        return text_ids, min_doc_ids[text_ids] < runs["doc_id"]

    def _single_windows(self, runs: np.ndarray) -> np.ndarray:
        exploded = np.repeat(runs, runs["windows"])
        exploded["start"], exploded["windows"] = _window_starts(runs), 1
        exploded["key"] = _hash_windows(
            self._data, exploded["start"], self._search.min_bytes
        )
        return exploded

    def _texts(self, runs: np.ndarray) -> pa.Array:
        sizes = runs["windows"] + self._search.min_bytes - 1
        return batches.substrings(self._data, runs["start"], sizes)

    def _parcels(self, keys: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Partition sorted keys by shard and return the routing columns and boundary offsets."""
        shard_ids = ((keys >> 32) * self._search.shards >> 32).astype(np.int32)
        starts = batches.run_starts(shard_ids)
        routing = {
            "block": np.full(len(starts), self._number, np.int32),
            "shard": shard_ids[starts],
        }
        return routing, np.append(starts, len(keys))

    def _repeated_windows(self, responses: pa.Table) -> np.ndarray:
        """Return the start offset of every window that occurs in an earlier document."""
        queries = self._questions(responses)
        response_offsets = batches.sizes_to_offsets(queries.asked["windows"])[
            queries.asked_as
        ]
        repeat_flags = _merge_shard_responses(responses, "repeated")
        is_duplicate = np.zeros(len(self._data), bool)
        is_duplicate[_window_starts(queries.settled)] = True
        is_duplicate[_window_starts(queries.open)] = repeat_flags[
            batches.concatenate_ranges(response_offsets, queries.open["windows"])
        ]
        return np.flatnonzero(is_duplicate)

    def _covered_spans(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent windows into spans within each document."""
        ends = starts + self._search.min_bytes
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] > ends[:-1]
        is_boundary[np.searchsorted(starts, self._offsets)] = True
        return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _classify_triggers(requests: pa.Table, config: _SearchConfig) -> pa.Table:
    """Classify each block's triggers as unique, shared or hot by their corpus-wide counts."""
    trigger_ids = np.unique(
        batches.flatten_lists(requests["hashes"]), return_inverse=True
    )[1]
    total_counts = np.bincount(trigger_ids, batches.flatten_lists(requests["counts"]))
    statuses = np.digitize(total_counts, [2, config.hot_count]).astype(np.int8)[
        trigger_ids
    ]
    responses = batches.list_array(statuses, batches.list_offsets(requests["hashes"]))
    return requests.select(["block", "shard"]).append_column("statuses", responses)


def _flag_repeated_windows(requests: pa.Table, config: _SearchConfig) -> pa.Table:
    """Flag the windows in each block's excerpts that occur in a document with a smaller id."""
    window_counts = batches.flatten_lists(requests["windows"]).astype(np.int64)
    doc_ids = batches.flatten_lists(requests["doc_ids"])
    bucket_ids = batches.flatten_lists(requests["lanes"]).view(np.uint8)
    boundaries = batches.list_offsets(requests["windows"])
    offsets = batches.sizes_to_offsets(window_counts + config.min_bytes - 1)
    data = b"".join(
        pa.decompress(compressed.as_buffer(), size, "zstd", asbytes=True)
        for compressed, size in zip(
            requests["texts"], np.diff(offsets[boundaries]), strict=True
        )
    )
    texts = batches.binary_array(np.frombuffer(data, np.uint8), offsets)

    # The `lanes` column holds the low byte of the key, used as a bucket id. Identical windows fall
    # in the same bucket, so buckets can be sorted independently.
    window_offsets = batches.sizes_to_offsets(window_counts)
    is_duplicate = np.zeros(window_offsets[-1], bool)
    for batch in batches.slice_by_size(
        np.bincount(bucket_ids, window_counts).astype(np.int64), _SORT_BATCH_SIZE
    ):
        row_indices = np.flatnonzero(
            (bucket_ids >= batch.start) & (bucket_ids < batch.stop)
        )
        is_duplicate[
            batches.concatenate_ranges(
                window_offsets[row_indices], window_counts[row_indices]
            )
        ] = _occurs_in_earlier_document(
            texts.take(row_indices), doc_ids[row_indices], config
        )
    responses = batches.list_array(is_duplicate, window_offsets[boundaries])
    return requests.select(["block", "shard"]).append_column("repeated", responses)


def _occurs_in_earlier_document(
    texts: pa.Array, doc_ids: np.ndarray, config: _SearchConfig
) -> np.ndarray:
    """Use suffix sorting to flag each window that also occurs in a document with a smaller id."""
    data, offsets = batches.unpack_strings(texts)
    window_counts = np.diff(offsets) - config.min_bytes + 1
    starts = batches.concatenate_ranges(offsets[:-1], window_counts)
    order = suffix_order(data, offsets, starts, config.triggers)

    is_group_start = np.arange(len(order)) == 0
    for word in _iter_uint64_words(data, starts[order], config.min_bytes):
        is_group_start[1:] |= word[1:] != word[:-1]
    window_doc_ids = np.repeat(doc_ids, window_counts)[order]
    min_doc_ids = np.minimum.reduceat(window_doc_ids, np.flatnonzero(is_group_start))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = min_doc_ids[np.cumsum(is_group_start) - 1] < window_doc_ids
    return is_duplicate


def _merge_shard_responses(responses: pa.Table, column: str) -> np.ndarray:
    """Concatenate the shard responses for one round, in the block's request order."""
    round_responses = responses.select(["shard", column]).filter(
        pc.is_valid(responses[column])
    )
    return batches.flatten_lists(round_responses.sort_by("shard")[column])


def _window_starts(runs: np.ndarray) -> np.ndarray:
    return batches.concatenate_ranges(runs["start"], runs["windows"])


def _iter_uint64_words(
    data: np.ndarray, starts: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the 64-bit words that cover `width` bytes from each start offset."""
    words = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    for offset in (*range(0, width - 8, 8), width - 8):
        yield words[starts + offset]


def _hash_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for word in _iter_uint64_words(data, starts, width):
        hashes = batches.splitmix64(hashes + word)
    return hashes
