import hashlib
import random
import struct
from itertools import batched

import pytest
import tiktoken

from metricloom.llm import bpe, jobs
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    read_stored_rows,
    table,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(jobs.vocabulary_path(jobs.RANK_FILE))


def make_tiktoken_encoder(ranks):
    settings = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **settings).encode_ordinary


def test_job_digests_match_tiktoken(spark, sample_source, ranks):
    encode = make_tiktoken_encoder(ranks)
    expected = []
    for doc_id, text in read_stored_rows(sample_source, "documents", "doc_id", "text"):
        ids = encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [hashlib.sha256(data).hexdigest() for data in (packed, text.encode())]
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(jobs.bpe_round_trip(spark, sample_source)) == to_multiset(
        expected
    )


def test_edge_cases_match_tiktoken_and_round_trip(spark, ranks):
    encode = make_tiktoken_encoder(ranks)
    rows = make_edge_case_documents()
    expected = to_multiset(
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    )
    assert (
        to_multiset(bpe.decode(bpe.encode(documents(spark, rows), ranks), ranks))
        == expected
    )
    assert to_multiset(bpe.encode_and_decode(documents(spark, rows), ranks)) == expected


def test_pretokenization_matches_tiktoken_for_first_four_unicode_planes(spark, ranks):
    """The apostrophe groups with `s` after a letter or digit, otherwise with the preceding character."""
    code_points = [cp for cp in range(0x40000) if not 0xD800 <= cp < 0xE000]
    texts = (
        "".join(f"{chr(cp)}'s " for cp in batch) for batch in batched(code_points, 4096)
    )
    encode = make_tiktoken_encoder(ranks)
    rows = list(enumerate(texts))
    assert to_multiset(bpe.encode(documents(spark, rows), ranks)) == to_multiset(
        (doc_id, encode(text)) for doc_id, text in rows
    )


def test_matrix_and_heap_merges_handle_shuffled_ranks(spark):
    """With shuffled ranks, a merge can create a higher-priority pair and tokens can be unreachable."""
    rng = random.Random(1)
    tokens = {
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(150)
    }
    ranks = BYTE_RANKS | {
        token: 256 + i
        for i, token in enumerate(rng.sample(sorted(tokens), len(tokens)))
    }
    sizes = [*range(1, 300), 1000, *(rng.randint(2, 6) for _ in range(300))]
    rows = [
        (doc_id, "".join(rng.choices("abc", k=size)))
        for doc_id, size in enumerate(sizes)
    ]

    encode = make_tiktoken_encoder(ranks)
    assert to_multiset(bpe.encode(documents(spark, rows), ranks)) == to_multiset(
        (doc_id, encode(text)) for doc_id, text in rows
    )


def test_merges_leftmost_pair_on_rank_tie(spark):
    result = bpe.encode(documents(spark, [(1, "aaa")]), BYTE_RANKS | {b"aa": 256})
    assert result.first().token_ids == [256, 97]


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [256], [-1], [0xC3]]
    encoded_df = table(spark, "n long, token_ids array<int>", list(enumerate(id_lists)))
    decoded = dict(bpe.decode(encoded_df, BYTE_RANKS).select("n", "decoded").collect())
    assert decoded == dict(enumerate([b"hi", b"", None, None, None, None, b"\xc3"]))


def test_invalid_bytes_are_encoded_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS string) AS text")
    assert bytes(bpe.encode(docs, BYTE_RANKS).first().token_ids) == "a\ufffd".encode()


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), BYTE_RANKS), BYTE_RANKS).collect()
        == []
    )


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents(spark, []), {b"a": 0})
