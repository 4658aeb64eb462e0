import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricloom.llm import batches, jobs
from metricloom.llm.prefix_free import Triggers, suffix_order
from metricloom.llm.repeats import remove_repeats
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    make_sentence,
    read_stored_rows,
)
from tests.support import collect_plan_nodes, find_parquet_scans

TEXT_FRAGMENTS = [
    b"a",
    b"b",
    b"\0",
    b"ab",
    b"aaaaaaa",
    b"abracadabra",
    b"the quick brown fox ",
]
REPETITIVE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map(b"".join)
REPETITIVE_TEXTS = st.lists(REPETITIVE_TEXT, max_size=6)


def brute_force_repeats(rows, length=50):
    docs = [
        (2**63 if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, _, data in sorted(docs, key=lambda doc: doc[0]):
        for pos in range(len(data) - length + 1):
            first_seen.setdefault(data[pos : pos + length], sort_key)
    for sort_key, doc_id, data in docs:
        repeat_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if first_seen[data[pos : pos + length]] < sort_key:
                repeat_mask[pos : pos + length] = b"x" * length
        deduplicated = bytes(
            byte
            for byte, is_repeat in zip(data, repeat_mask, strict=True)
            if not is_repeat
        )
        yield doc_id, len(data), deduplicated, [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ]


def make_overlapping_texts(seed, count):
    """Generate documents from overlapping slices of a few shared sources and some unique text."""
    rng = random.Random(seed)
    sources = [make_sentence(seed, 60), "ab" * 200, "é" * 200, "the " * 100]

    def sample_fragment():
        start = rng.randrange(200)
        return rng.choice([*sources, make_sentence(rng.random(), 60)])[
            start : start + rng.randrange(90)
        ]

    return [
        (rng.randrange(count), "".join(sample_fragment() for _ in range(4)))
        for _ in range(count)
    ]


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_TEXTS, st.integers(3, 24))
def test_prefix_free_parsing_produces_sorted_suffixes(texts, length):
    data, offsets = batches.unpack_strings(pa.array(texts, pa.binary()))
    suffixes = [text[pos:] for text in texts for pos in range(len(text))]
    order = suffix_order(
        data, offsets, np.arange(len(data)), Triggers.inside_every(length)
    )
    assert [suffixes[pos] for pos in order] == sorted(suffixes)


@settings(deadline=None)
@given(
    st.one_of(REPETITIVE_TEXTS.map(b"".join), st.binary(min_size=100)),
    st.integers(3, 60),
)
def test_every_window_contains_a_trigger(text, length):
    triggers = Triggers.inside_every(length)
    starts, _ = triggers.find(*batches.unpack_strings(pa.array([text])))
    for pos in range(len(text) - length + 1):
        assert ((starts >= pos) & (starts + triggers.width <= pos + length)).any()


def test_job_matches_brute_force(spark, sample_source):
    rows = read_stored_rows(sample_source, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, deduplicated, spans in brute_force_repeats(rows)
    ]
    assert to_multiset(jobs.repeated_passages(spark, sample_source)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "length, layout",
    [
        (50, {}),
        (50, {"hot_count": 2}),
        (16, {"hot_count": 30, "block_bytes": 2000}),
        (77, {}),
    ],
)
def test_result_is_independent_of_block_size_and_hot_trigger_threshold(
    spark, length, layout
):
    rows = make_overlapping_texts(length, 400)
    result = remove_repeats(documents(spark, rows), length, **layout)
    assert to_multiset(result) == to_multiset(brute_force_repeats(rows, length))


def test_all_three_passes_share_one_parquet_scan(spark, sample_source):
    assert (
        len(
            find_parquet_scans(
                collect_plan_nodes(jobs.repeated_passages(spark, sample_source))
            )
        )
        == 1
    )


def test_edge_cases_match_brute_force(spark):
    rows = [
        *make_edge_case_documents(),
        (20, "a" * 60),
        (21, make_sentence(6, 40_000)[1000:9000]),
    ]
    assert to_multiset(remove_repeats(documents(spark, rows))) == to_multiset(
        brute_force_repeats(rows)
    )


def test_repeat_requires_fifty_bytes_in_a_single_earlier_document(spark):
    text = "".join(map(chr, range(33, 127)))
    rows = [(1, text[:30]), (2, text[30:]), (3, text[:79]), (4, f"  {text[30:80]} ")]
    removed_spans_df = remove_repeats(documents(spark, rows)).select(
        "doc_id", "removed"
    )
    assert to_multiset(removed_spans_df) == to_multiset(
        [(1, []), (2, []), (3, []), (4, [(2, 52)])]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_empty_null_and_short_inputs(spark, rows):
    assert to_multiset(remove_repeats(documents(spark, rows))) == to_multiset(
        brute_force_repeats(rows)
    )


def test_multiple_blocks_per_partition_match_brute_force(spark):
    rows = make_overlapping_texts(5, 150)
    result = remove_repeats(documents(spark, rows), block_bytes=2000, max_tasks=3)
    assert to_multiset(result) == to_multiset(brute_force_repeats(rows))
    assert len(to_multiset(result.selectExpr("spark_partition_id()"))) == 3
