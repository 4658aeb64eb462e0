"""Byte-level BPE encoding and decoding using the merge ranks in a `.tiktoken` file.

Texts are pre-tokenized into pieces with a regex. The distinct pieces in a chunk are bucketed by
length, and each bucket becomes a padded matrix of token ids. Each iteration merges the leftmost
lowest-rank pair in every row and compacts the row; rows with no remaining merges are removed from
the matrix. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm import batches

# Pre-tokenization pattern for the public 50,000-token rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. `regex` recognises them, but tiktoken splits them as
# unassigned code points, so this encoder must do the same to produce matching ids.
_AFTER_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 16FF4-16FF6 187F8-187FF
    18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEW_LETTER = regex.sub(
    r"\s*(\w+)", lambda match: chr(int(match[1], 16)), f"[{_AFTER_UNICODE_16}]"
)
_UNASSIGNED = "\uffff"

# Matrix merging is quadratic in the width, so longer pieces use an equivalent heap-based merge.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)

_NO_MERGE = np.iinfo(np.int32).max
_PADDING = _NO_MERGE - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank (also its id) per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row. No special tokens are added or recognised.

    Null and empty texts produce empty arrays, and texts are never truncated. Duplicate rows and
    null ids pass through; other columns are dropped.
    """
    return batches.map_texts(
        docs, "token_ids array<int>", _Encoder(ranks, pattern).encode
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `token_ids` into the `decoded` column, replacing it if it exists.

    The output is binary because a slice of token ids may end inside a multi-byte character. The
    result is null if the array is null or contains a null or unknown id.
    """
    tokens = _tokens_by_id(ranks)

    @F.arrow_udf("binary")
    def to_bytes(id_lists: pa.Array) -> pa.Array:
        chunks = batches.slice_by_size(
            np.diff(batches.list_offsets(id_lists)), batches.CHUNK_BYTES // 4
        )
        return pa.concat_arrays([_decode(id_lists[rows], tokens) for rows in chunks])

    return encoded.withColumn("decoded", to_bytes("token_ids"))


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Compute `decode(encode(docs))` using one Python worker per task instead of two."""
    schema = "token_ids array<int>, decoded binary"
    return batches.map_texts(docs, schema, _Encoder(ranks, pattern).encode_and_decode)


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    """Return tokens indexed by id, with nulls for unused ids and a trailing null sentinel."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary())


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(tokens) - 1
    token_bytes = tokens.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    decoded = pc.binary_join(
        batches.list_array(token_bytes, batches.list_offsets(id_lists)), b""
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)


class _PairTable:
    """An open-addressing hash table mapping pairs of adjacent token ids to their merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        slots = self._home_slots(np.fromiter(merges, np.int64)).tolist()
        for slot, (key, rank) in zip(slots, merges.items(), strict=True):
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `_NO_MERGE` if it has none."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home_slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def as_dict(self) -> dict[int, int]:
        occupied = self._keys >= 0
        return dict(
            zip(
                self._keys[occupied].tolist(),
                self._ranks[occupied].tolist(),
                strict=True,
            )
        )

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> (64 - self._bits)).view(np.int64)


class _Encoder:
    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._tokens = _tokens_by_id(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _PairTable(ranks)

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        has_new_letters = pc.match_substring_regex(texts, _NEW_LETTER).to_pylist()
        splits = list(map(self._split, texts.to_pylist(), has_new_letters))
        pieces = pa.array(
            list(chain.from_iterable(splits)), pa.string()
        ).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary.cast(pa.binary())).take(
            pieces.indices
        )
        return [
            batches.concatenate_lists(
                ids, batches.sizes_to_offsets(list(map(len, splits)))
            )
        ]

    def encode_and_decode(self, texts: pa.Array) -> list[pa.Array]:
        (ids,) = self.encode(texts)
        return [ids, _decode(ids, self._tokens)]

    def _split(self, text: str, has_new_letters: bool) -> list[str]:
        if not has_new_letters:
            return self._pattern.findall(text)
        masked = regex.sub(_NEW_LETTER, _UNASSIGNED, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, starting from its byte ids and merging in place."""
        data, offsets = batches.unpack_strings(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        sizes = np.diff(offsets)

        # A piece found in the vocabulary is a single token, even if no merge sequence produces it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]], sizes[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )

        buckets = np.where(sizes > 1, np.searchsorted(BUCKET_WIDTHS, sizes), -1)
        for bucket, width in enumerate(BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(rows), width), _PADDING, np.int32)
            token_mask = np.arange(width) < sizes[rows, None]
            matrix[token_mask] = ids[
                batches.concatenate_ranges(starts[rows], sizes[rows])
            ]
            merged = merge_rows(matrix, self._pairs)
            sizes[rows] = (merged != _PADDING).sum(axis=1)
            ids[batches.concatenate_ranges(starts[rows], sizes[rows])] = merged[
                merged != _PADDING
            ]

        oversized_rows = np.flatnonzero(buckets == len(BUCKET_WIDTHS))
        merges = self._pairs.as_dict() if len(oversized_rows) else {}
        for row in oversized_rows:
            merged = merge_long_piece(
                ids[offsets[row] : offsets[row + 1]].tolist(), merges
            )
            ids[starts[row] : starts[row] + len(merged)], sizes[row] = merged, len(
                merged
            )

        return batches.list_array(
            ids[batches.concatenate_ranges(starts, sizes)],
            batches.sizes_to_offsets(sizes),
        )


def merge_rows(matrix: np.ndarray, pair_table: _PairTable) -> np.ndarray:
    """Apply BPE merges to each row of a padded token id matrix until no mergeable pairs remain."""
    result = np.full_like(matrix, _PADDING)
    row_ids = np.arange(len(matrix))
    # Pad both sides so that every merged token has two neighbours.
    ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_PADDING)
    ranks = pair_table.lookup(ids[:, :-1], ids[:, 1:])

    while len(row_ids):
        best = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(best)), best]
        active = merged != _NO_MERGE
        result[row_ids[~active], : ids.shape[1] - 2] = ids[~active, 1:-1]
        row_ids, ids, ranks, best, merged = (
            a[active] for a in (row_ids, ids, ranks, best, merged)
        )

        rows = np.arange(len(best))
        shift_mask = np.arange(ranks.shape[1]) > best[:, None]
        ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
        ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
        ids[rows, best] = merged
        ranks[rows, best - 1] = pair_table.lookup(ids[rows, best - 1], merged)
        ranks[rows, best] = pair_table.lookup(merged, ids[rows, best + 1])
    return result


def merge_long_piece(ids: list[int], merges: Mapping[int, int]) -> list[int]:
    """Apply BPE merges to one piece in O(n log n), in the same order as `merge_rows`."""
    ids = [_PADDING, *ids, _PADDING]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))

    def get_rank(left: int) -> int | None:
        return merges.get(ids[left] << 32 | ids[next_pos[left]])

    heap = [
        (rank, pos)
        for pos in range(len(ids) - 1)
        if (rank := get_rank(pos)) is not None
    ]
    heapq.heapify(heap)
    while heap:
        rank, left = heapq.heappop(heap)
        if get_rank(left) != rank:
            continue
        right = next_pos[left]
        ids[left], ids[right] = rank, _PADDING
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (prev_pos[left], left):
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))
    return [token for token in ids if token != _PADDING]
