import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from metricloom.llm import jobs, joins, simhash
from metricloom.llm.components import connected_components
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    make_sentence,
    read_stored_rows,
    table,
)
from tests.support import collect_shuffle_row_counts


@pytest.fixture(params=[joins.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "salted"])
def either_lookup(request, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", request.param)


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[pos : pos + 4] for pos in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_close_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )
    for doc_id, value in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other in doc_fingerprints
            if other in components[value] and other_id is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


def flip_random_bits(rng, value, num_bits):
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    )


def test_job_matches_brute_force(spark, sample_source):
    expected = brute_force_clusters(
        read_stored_rows(sample_source, "documents", "doc_id", "text")
    )
    assert to_multiset(jobs.near_duplicates(spark, sample_source)) == to_multiset(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )


def test_edge_cases_match_brute_force(spark, either_lookup):
    rows = make_edge_case_documents()
    expected = [
        (doc_id, to_signed_int64(value), component_id)
        for doc_id, value, component_id in brute_force_clusters(rows)
    ]
    assert to_multiset(
        simhash.near_duplicate_groups(documents(spark, rows))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "distance, tile_side", [(0, 1024), (3, 1024), (4, 1024), (4, 3), (5, 16)]
)
def test_components_match_brute_force_regardless_of_tile_size(
    spark, distance, tile_side
):
    rng = random.Random(distance)
    centres = [to_signed_int64(rng.getrandbits(64)) for _ in range(500)]
    neighbours = [
        flip_random_bits(rng, centre, distance + rng.randint(0, 1))
        for centre in centres
    ]
    dense_cluster = [flip_random_bits(rng, -1, rng.randint(2, 5)) for _ in range(200)]
    fingerprints = {*centres, *neighbours, *dense_cluster}

    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = simhash.find_hamming_edges(fingerprints_df, distance, tile_side).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("distance", range(8))
def test_components_match_brute_force_for_bit_flips_across_halves(spark, distance):
    rng = random.Random(distance)
    boundary_bits = (0, 1, 30, 31, 32, 33, 34, 62, 63)
    bit_flips = [
        bits
        for count in range(distance + 2)
        for bits in combinations(boundary_bits, count)
    ]
    for num_low_bits in [*range(distance + 1)] * 30:
        bit_flips.append(
            rng.sample(range(32), num_low_bits)
            + rng.sample(range(32, 64), distance - num_low_bits)
        )
    fingerprints = set()
    for bits in bit_flips:
        centre = rng.getrandbits(64)
        fingerprints |= {
            to_signed_int64(centre),
            to_signed_int64(centre ^ sum(1 << bit for bit in bits)),
        }

    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = simhash.find_hamming_edges(fingerprints_df, distance).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_each_shuffle_has_fewer_than_thirty_rows_per_fingerprint(spark):
    rng = random.Random(1)
    fingerprints = [(to_signed_int64(rng.getrandbits(64)),) for _ in range(2000)]
    edges_df = simhash.find_hamming_edges(
        table(spark, "fingerprint long", fingerprints)
    )
    assert (
        len(fingerprints)
        < max(collect_shuffle_row_counts(edges_df))
        < 30 * len(fingerprints)
    )


@pytest.mark.parametrize("tile_side", [1024, 1])
def test_duplicate_fingerprints_add_no_distinct_edges(spark, tile_side):
    fingerprints = [(0,), (0,), (0,), (15,), (-1,), (-1,)]
    edges_df = simhash.find_hamming_edges(
        table(spark, "fingerprint long", fingerprints), tile_side=tile_side
    )
    assert set(to_multiset(edges_df)) == {(15, 0)}


def test_groups_near_duplicates_with_null_and_duplicate_ids(spark):
    text = make_sentence(1, 600)
    ids = [None, 4, 4, None, 9, 2]
    rows = [
        (doc_id, f"{text} {make_sentence(seed, 2)}") for seed, doc_id in enumerate(ids)
    ]
    rows += [*rows[:2], (None, None), (7, None), (7, "")]
    expected = [
        (doc_id, to_signed_int64(value), component_id)
        for doc_id, value, component_id in brute_force_clusters(rows)
    ]
    assert len({value for _, value, component_id in expected if component_id == 2}) > 2
    assert to_multiset(
        simhash.near_duplicate_groups(documents(spark, rows))
    ) == to_multiset(expected)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    fingerprints = [
        (to_signed_int64(1 << a | 1 << b),) for a, b in combinations(range(64), 2)
    ]
    edges_df = simhash.find_hamming_edges(
        table(spark, "fingerprint long", fingerprints)
    )
    assert len(fingerprints) - 1 <= edges_df.count() < 20 * len(fingerprints)


def test_long_chains_and_hubs_resolve_to_minimum_node_id(spark, either_lookup):
    chain = random.Random(1).sample(range(-150, 150), 300)
    edges = [
        *pairwise(chain),
        *((5000, n) for n in range(1000, 1500)),
        (7, 7),
        (9000, 9000),
    ]
    components_df = connected_components(table(spark, "a long, b long", edges))
    expected = [(n, -150) for n in range(-149, 150)] + [
        (n, 1000) for n in range(1001, 1500)
    ]
    assert to_multiset(components_df) == to_multiset([*expected, (5000, 1000)])


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = make_sentence(1, 3000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (8, make_sentence(2, 50)),
        (6, None),
    ]
    docs = documents(
        spark,
        [*rows, (7, ""), (None, make_sentence(3, 50)), (None, make_sentence(3, 50))],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(3,), (6,), (8,), (None,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
