"""Token file format using patched frame-of-reference (PFOR) encoding (Zukowski et al., 2006).

Each block of 256 ids is stored relative to its minimum and bit-packed at the smallest width that
fits a chosen percentile of the values. Outliers keep their low bits in the block; their positions
and high bits are stored in exception lists. An index of block offsets allows random access to any
range of ids. All numbers are little-endian, and the sections are stored in this order:

    header               `_HEADER_DTYPE`
    documents            one `DOCUMENT_DTYPE` per document, in token stream order
    index                one `_BLOCK_DTYPE` per block, plus a sentinel with the end offsets
    packed ids           256 * width bits per block, least significant bit first
    exception positions  one byte each: the position within the block
    exception bits       `high_bytes` bytes each: the bits above the block's width
"""

import math
from collections.abc import Callable

import numpy as np

from metricloom.llm import batches

BLOCK_IDS = 256
MAGIC = b"PFORIDS1"

# This limit ensures that every offset fits in the index's 32-bit fields.
MAX_IDS = 1_000_000_000

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])

_HEADER_DTYPE = np.dtype(
    [("magic", "S8"), ("documents", "<u8"), ("ids", "<u8"), ("high_bytes", "<u8")]
)
_BLOCK_DTYPE = np.dtype(
    [("minimum", "<u4"), ("packed_at", "<u4"), ("exceptions_at", "<u4")]
)

# A block's bit width is its packed size in bytes divided by this value.
_BYTES_PER_BIT = BLOCK_IDS // 8

# Encode blocks in batches to bound memory, since packing temporarily expands each bit to a byte.
_BATCH_BLOCKS = 4096


def encode(documents: np.ndarray, ids: np.ndarray, percentile: float = 90) -> bytes:
    """Serialize `DOCUMENT_DTYPE` records and their concatenated uint32 ids as a token file."""
    if not 0 < percentile <= 100:
        raise ValueError(
            f"the percentile must lie above 0 and up to 100, not {percentile}"
        )
    if len(ids) > MAX_IDS:
        raise ValueError(f"a file holds at most {MAX_IDS} ids, not {len(ids)}")
    step = _BATCH_BLOCKS * BLOCK_IDS
    parts = [
        _encode_blocks(ids[i : i + step], percentile)
        for i in range(0, len(ids) + 1, step)
    ]
    minima, widths, n_outliers, packed, positions, high = map(
        np.concatenate, zip(*parts, strict=True)
    )
    high = high.astype(np.min_scalar_type(high.max(initial=0)).newbyteorder("<"))

    index = np.zeros(len(minima) + 1, _BLOCK_DTYPE)
    index["minimum"][:-1] = minima
    index["packed_at"] = batches.sizes_to_offsets(widths * _BYTES_PER_BIT)
    index["exceptions_at"] = batches.sizes_to_offsets(n_outliers)

    header = np.array([(MAGIC, len(documents), len(ids), high.itemsize)], _HEADER_DTYPE)
    sections = [header, documents, index, packed, positions, high]
    return b"".join(section.tobytes() for section in sections)


class TokenFileReader:
    """Random-access token file reader backed by a `read_at(size, offset)` callable."""

    def __init__(self, read_at: Callable[[int, int], bytes]):
        self._read_at = read_at
        magic, n_docs, self.size, high_bytes = self._read(0, _HEADER_DTYPE, 0, 1)[
            0
        ].tolist()
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.documents = self._read(_HEADER_DTYPE.itemsize, DOCUMENT_DTYPE, 0, n_docs)
        index_offset = _HEADER_DTYPE.itemsize + self.documents.nbytes
        self._index = self._read(
            index_offset, _BLOCK_DTYPE, 0, math.ceil(self.size / BLOCK_IDS) + 1
        )
        self._packed_at = index_offset + self._index.nbytes
        self._places_at = self._packed_at + int(self._index["packed_at"][-1])
        self._high_at = self._places_at + int(self._index["exceptions_at"][-1])
        self._high_type = np.dtype(f"<u{high_bytes}")

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the ids at positions `[start, end)`, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.size:
            raise IndexError(
                f"ids {start} to {end} are not among the file's {self.size}"
            )
        first_block = start // BLOCK_IDS
        index = self._index[first_block : math.ceil(end / BLOCK_IDS) + 1]
        packed_offsets = index["packed_at"]
        exception_offsets = index["exceptions_at"]
        widths = np.diff(packed_offsets) // _BYTES_PER_BIT
        byte_dtype = np.dtype(np.uint8)

        blocks = _unpack(
            self._read(self._packed_at, byte_dtype, *packed_offsets[[0, -1]]), widths
        )
        positions = self._read(self._places_at, byte_dtype, *exception_offsets[[0, -1]])
        high = self._read(self._high_at, self._high_type, *exception_offsets[[0, -1]])
        block_indices = batches.offsets_to_parent_indices(exception_offsets)
        blocks[block_indices, positions] |= (
            high.astype(np.uint32) << widths[block_indices]
        )
        blocks += index["minimum"][:-1, None]
        return blocks.ravel()[
            start - first_block * BLOCK_IDS : end - first_block * BLOCK_IDS
        ]

    def _read(
        self, section_offset: int, dtype: np.dtype, start: int, end: int
    ) -> np.ndarray:
        size = int(end - start) * dtype.itemsize
        data = (
            self._read_at(size, section_offset + int(start) * dtype.itemsize)
            if size
            else b""
        )
        if len(data) != size:
            raise ValueError("the token file is cut short")
        return np.frombuffer(data, dtype)


def _encode_blocks(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, ...]:
    """Return per-block minima, widths and outlier counts, then packed ids and exception lists."""
    blocks = np.pad(ids.astype("<u4"), (0, -len(ids) % BLOCK_IDS), "edge").reshape(
        -1, BLOCK_IDS
    )
    minima = blocks.min(axis=1)
    blocks -= minima[:, None]

    rank = math.ceil(BLOCK_IDS * percentile / 100) - 1
    widths = np.frexp(np.partition(blocks, rank, axis=1)[:, rank])[1].astype(np.uint32)
    high = blocks >> widths[:, None]
    is_outlier = high > 0
    positions = np.nonzero(is_outlier)[1].astype(np.uint8)
    return (
        minima,
        widths,
        is_outlier.sum(axis=1),
        _pack(blocks, widths),
        positions,
        high[is_outlier],
    )


def _pack(blocks: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Pack the low `width` bits of each value, in block order."""
    starts = batches.sizes_to_offsets(widths)
    packed = np.empty((starts[-1], _BYTES_PER_BIT), np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        value_bytes = blocks[rows].view(np.uint8).reshape(-1, 4)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        output_rows = batches.concatenate_ranges(starts[rows], widths[rows])
        packed[output_rows] = np.packbits(bits, bitorder="little").reshape(
            -1, _BYTES_PER_BIT
        )
    return packed


def _unpack(packed: np.ndarray, widths: np.ndarray) -> np.ndarray:
    starts = batches.sizes_to_offsets(widths * _BYTES_PER_BIT)
    words = np.ndarray(len(packed), "<u8", np.pad(packed, (0, 8)), strides=(1,))
    blocks = np.zeros((len(widths), BLOCK_IDS), "<u4")
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        byte, bit = np.divmod(np.arange(BLOCK_IDS) * width, 8)
        blocks[rows] = (
            words[starts[rows, None] + byte] >> bit.astype(np.uint64) & (1 << width) - 1
        )
    return blocks
