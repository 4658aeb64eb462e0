"""Near-duplicate detection with SimHash and an anchor-point similarity join (Afrati et al., 2014).

The anchors are the codewords of the Hamming code of length 31, whose covering radius is 1: every
31-bit string has exactly one *home* anchor within one bit. If two strings differ in at most t bits,
some string lies halfway between them. Each fingerprint is therefore replicated to the home anchors
of all strings within t / 2 bits, and compared with the other fingerprints sent to those anchors.

A code over all 64 bits would need hundreds of replicas per fingerprint. Instead, each half has its
own anchors: of 4 differing bits, either the low half has at most 2 or the high half has at most 1.
This gives a replication factor of about 26, with no false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, product, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm import batches
from metricloom.llm.components import connected_components, spanning_star_edges
from metricloom.llm.joins import LookupTable, broadcast_if_small, document_key
from metricloom.operators.groups import repartition_for_parallelism, union_all
from metricloom.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_CODE_BITS = 31
_CHECK_BITS = 5

# The low half also takes the two bits not covered by either code. Its anchors include them
# unchanged, so it has four times as many anchors and fewer false candidates per anchor.
_LOW_BITS = 64 - _CODE_BITS

# An anchor has one extra bit that identifies its half.
_ANCHOR_BITS = _LOW_BITS + 1

_RESIDENTS, _OUTSIDERS = 0, -1

# Approximate comparisons per batch, and edges a task buffers before reducing them to star graphs.
_COMPARISON_BATCH_SIZE = 200_000
_EDGE_BUFFER_SIZE = 500_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, its component's minimum id.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows
    are preserved. Rows with null ids are matched too, but `component_id` is null only if the
    component has no other id. Other columns are ignored. Identical texts enter the search once.
    """
    groups = _with_component_min(
        compute_fingerprints(docs, shingle_words), "doc_id", max_distance
    )
    return groups.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each near-duplicate group, with all columns.

    Null ids sort last, and ties are broken by a hash of the text. Exact duplicates are dropped too.
    """
    sort_key = F.struct(F.col("doc_id").isNull(), document_key(docs).alias("document"))
    fingerprints = compute_fingerprints(
        docs, shingle_words, sort_key.alias("seniority")
    )
    duplicates = materialize(
        _with_component_min(fingerprints, "seniority", max_distance)
        .groupBy(
            "seniority.document", (F.col("seniority") == F.col("least")).alias("leads")
        )
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.select("document"))
        return docs.join(keys, document_key(docs) == keys["document"], how)

    unique_docs = join_docs(duplicates, "left_anti")
    repeated_canonicals = duplicates.filter("leads")
    if repeated_canonicals.count() == 0:
        return unique_docs
    return unique_docs.union(
        join_docs(repeated_canonicals, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *extra_cols: Column
) -> DataFrame:
    """Return `doc_id`, `extra_cols` and the 64-bit SimHash `fingerprint` for each row.

    A bit is set if it is set in the XXH64 of more than half of the text's shingles. ASCII letters
    are lowercased. A text shorter than a shingle forms one shingle, and one without words gives 0.
    """

    def simhash(text: bytes) -> int:
        words = text.lower().split()
        shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0]

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.fromiter(map(simhash, texts.cast(pa.binary()).to_pylist()), np.int64)
        ]

    return batches.map_texts(docs, "fingerprint long", fingerprint_batch, *extra_cols)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, tile_side: int = 1024
) -> DataFrame:
    """Return edges `(a, b)` that transitively connect fingerprints within `max_distance` bits.

    `fingerprints` must be distinct. The replicated rows are shuffled once. To mitigate skew, a hot
    anchor's rows are split into buckets of about `tile_side`; each pair of buckets forms a tile,
    and tiles are spread across tasks. Tasks emit star graphs rather than the compared pairs.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(f"max_distance must lie between 0 and 7, not {max_distance}")
    halves = _split_fingerprints(
        repartition_for_parallelism(fingerprints.select("fingerprint"), "fingerprint"),
        max_distance,
    )
    hot_anchors = broadcast_if_small(_find_hot_anchors(halves, tile_side))

    # Replicate each row to one tile per bucket other than its own. Two buckets give a single tile.
    num_buckets = F.col("shares")
    bucket = F.pmod(F.xxhash64("fingerprint"), num_buckets)
    other_bucket = (bucket + F.col("step")) % num_buckets
    tile = F.least(bucket, other_bucket) * num_buckets + F.greatest(
        bucket, other_bucket
    )
    tile_key = F.shiftleft(tile, _ANCHOR_BITS) + F.col("anchor")
    tile_assignments = (
        _explode_anchors(halves)
        .join(hot_anchors, "anchor", "left")
        .fillna(2, ["shares"])
        .withColumn("step", F.explode(F.sequence(F.lit(1), num_buckets - 1)))
        .select(tile_key.alias("tile"), "fingerprint")
    )
    return (
        repartition_for_parallelism(tile_assignments, "tile")
        .withColumn("party", _comparison_group_key(max_distance))
        .sortWithinPartitions("tile", "party")
        .mapInArrow(
            lambda record_batches: _compare_tiles(record_batches, max_distance),
            "a long, b long",
        )
    )


def _with_component_min(
    fingerprints: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Add `least`, the minimum of `column` within each connected component of fingerprints."""
    fingerprints = materialize(fingerprints)
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(column).alias("own"), F.count("*").alias("copies")
        )
    )
    components = connected_components(find_hamming_edges(distinct, max_distance))
    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(members.withColumn("root", F.coalesce("root", "fingerprint")))

    # Most rows are singletons and need no entry in either lookup table.
    groups = members.groupBy("root").agg(F.min("own"), F.sum("copies").alias("size"))
    min_by_root = LookupTable(groups.filter(F.col("size") > 1).drop("size"))
    members = min_by_root.add("least", members, "root", salt_by="fingerprint")
    min_by_fingerprint = LookupTable(members.select("fingerprint", "least").dropna())
    labelled = min_by_fingerprint.add(
        "least", fingerprints, "fingerprint", salt_by=column
    )
    return labelled.withColumn("least", F.coalesce("least", column))


def _split_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint half's `word`, `home` anchor and `flips` (XOR masks to its anchors).

    An odd distance cannot be split evenly. Of two words an odd distance apart, exactly one has odd
    parity, and that one uses the larger search radius.
    """

    def build_half(half_index: int, threshold: int) -> DataFrame:
        word = F.col("word")
        width = (_LOW_BITS, _CODE_BITS)[half_index]
        even_flips = _array_literal(_flips_by_syndrome(width, threshold // 2))
        odd_flips = _array_literal(_flips_by_syndrome(width, (threshold + 1) // 2))
        flips = F.when(F.bit_count(word) % 2 == 1, odd_flips).otherwise(even_flips)
        return (
            fingerprints.withColumn("word", _tagged_half(half_index))
            .withColumn("flips", flips[_syndrome(word)])
            .withColumn("home", word.bitwiseXOR(F.col("flips")[0]))
        )

    thresholds = enumerate(_half_distance_thresholds(max_distance))
    return union_all(
        build_half(i, threshold) for i, threshold in thresholds if threshold >= 0
    )


def _half_distance_thresholds(max_distance: int) -> tuple[int, int]:
    """Return distance thresholds for the low and high halves. Every match meets at least one."""
    return max_distance // 2, (max_distance - 1) // 2


def _tagged_half(half_index: int) -> Column:
    """Extract one half of `fingerprint`, tagged with `half_index` in the top bit."""
    bits = F.shiftrightunsigned("fingerprint", _LOW_BITS * half_index).bitwiseAND(
        (1 << _LOW_BITS) - 1
    )
    return bits + (half_index << _LOW_BITS)


def _explode_anchors(halves: DataFrame) -> DataFrame:
    """Return one row for each `anchor` that a `fingerprint` is assigned to."""
    exploded = halves.withColumn("flip", F.explode("flips"))
    return exploded.select(
        F.col("word").bitwiseXOR(F.col("flip")).alias("anchor"), "fingerprint"
    )


def _find_hot_anchors(halves: DataFrame, tile_side: int) -> DataFrame:
    """Return the bucket count (`shares`) for each anchor that needs more than one tile.

    Only rows with a hot home anchor have to be counted. An anchor receives rows from a fixed number
    of home anchors, so the remaining ones contribute a bounded number of rows in total.
    """
    hot_homes = (
        halves.groupBy("home").count().filter(F.col("count") > tile_side).select("home")
    )
    return (
        _explode_anchors(
            halves.join(broadcast_if_small(hot_homes), "home", "left_semi")
        )
        .groupBy("anchor")
        .agg(F.ceil(F.count("*") / tile_side).alias("shares"))
        .filter(F.col("shares") > 2)
    )


def _comparison_group_key(max_distance: int) -> Column:
    """Build a key that groups the rows of a `tile` to skip redundant comparisons.

    Rows with the same word share all their anchors, so they are compared with each other only at
    their home anchor, keyed as `_RESIDENTS`. Rows keyed as `_OUTSIDERS` needed the larger radius of
    an odd threshold to reach the anchor, and are compared only with rows that did not.
    """
    anchor = F.col("tile").bitwiseAND((1 << _ANCHOR_BITS) - 1)

    def key_for_half(half_index: int) -> Column:
        flip = _tagged_half(half_index).bitwiseXOR(anchor)
        radius = F.bit_count(flip) - 1
        past_midpoint = 2 * radius > _half_distance_thresholds(max_distance)[half_index]
        return (
            F.when(radius <= 0, _RESIDENTS)
            .when(past_midpoint, _OUTSIDERS)
            .otherwise(flip)
        )

    return F.when(anchor < 1 << _LOW_BITS, key_for_half(0)).otherwise(key_for_half(1))


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the set bits' 1-based positions (0 for anchors)."""

    def parity(check_bit: int) -> Column:
        mask = sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1)
        return F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << check_bit)

    return reduce(add, map(parity, range(_CHECK_BITS)))


def _flips_by_syndrome(width: int, radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks to the home anchors of all words within `radius` bits.

    Words have `width` bits. The mask to the word's own home anchor comes first.
    """
    bit_subsets = [
        bits
        for length in range(radius + 1)
        for bits in combinations(range(width), length)
    ]
    flips = [[] for _ in range(1 << _CHECK_BITS)]
    for syndrome, bits in product(range(len(flips)), bit_subsets):
        error_position = reduce(
            xor, (bit + 1 for bit in bits if bit < _CODE_BITS), syndrome
        )
        correction_mask = 1 << (error_position - 1) if error_position else 0
        flips[syndrome].append(sum(1 << bit for bit in bits) ^ correction_mask)
    return [list(dict.fromkeys(masks)) for masks in flips]


def _array_literal(table: list[list[int]]) -> Column:
    """Build a nested array literal in one JVM call; `lit` would make one call per element."""
    rows = (f"array({', '.join(map(str, row))})" for row in table)
    return F.expr(f"array({', '.join(rows)})")


def _compare_tiles(
    record_batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edges = [np.empty((2, 0), np.int64)]
    buffer_size = 0
    for left, right in _iter_candidate_pairs(record_batches):
        matches = np.flatnonzero(
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        edges.append(np.stack([left[matches], right[matches]]))
        if (buffer_size := buffer_size + len(matches) + 1) >= _EDGE_BUFFER_SIZE:
            yield _build_star_edge_batch(edges)
            edges, buffer_size = edges[:1], 0
    yield _build_star_edge_batch(edges)


def _build_star_edge_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(spanning_star_edges(*np.hstack(edges))), names=["a", "b"]
    )


def _iter_candidate_pairs(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate fingerprint pairs from rows sorted by `tile` and `party`.

    Each row is paired with the rows of later comparison groups in its tile. Rows in the
    `_RESIDENTS` group are also paired with the later rows of that group.
    """
    for table in batches.iter_complete_groups(record_batches, "tile"):
        tiles, fingerprints, group_keys = (
            column.to_numpy() for column in table.columns
        )
        tile_ends = _run_ends(tiles)
        group_ends = np.minimum(_run_ends(group_keys), tile_ends)
        starts = np.where(
            group_keys == _RESIDENTS, np.arange(len(table)) + 1, group_ends
        )
        counts = tile_ends - starts
        for row_slice in batches.slice_by_size(counts, _COMPARISON_BATCH_SIZE):
            right_indices = batches.concatenate_ranges(
                starts[row_slice], counts[row_slice]
            )
            yield np.repeat(fingerprints[row_slice], counts[row_slice]), fingerprints[
                right_indices
            ]


def _run_ends(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the exclusive end index of its run of equal values."""
    bounds = np.append(batches.run_starts(values), len(values))
    return np.repeat(bounds[1:], np.diff(bounds))
