import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from metricloom.llm import jobs, pfor
from metricloom.llm.token_files import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from metricloom.llm.tokenizing import build_text_encoder
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    make_sentence,
    read_stored_rows,
)

EMPTY_DOCUMENTS = np.empty(0, pfor.DOCUMENT_DTYPE)
EDGE_CASE_FRAGMENTS = [
    *" \n.,!'sJßÿÉµİ\u030c\u00a0\x1c",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def load(filename=jobs.TOKENIZER_FILE):
    return Tokenizer.from_file(jobs.vocabulary_path(filename))


@pytest.fixture(scope="module")
def word_tokenizer():
    return load(), build_text_encoder(load())


def encode_document(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def make_reader(data):
    return pfor.TokenFileReader(lambda size, offset: data[offset : offset + size])


@settings(deadline=None)
@given(
    st.integers(0, 1500), st.integers(0, 32), st.floats(0.1, 100), st.integers(0, 1000)
)
def test_any_slice_of_token_ids_round_trips(size, max_bits, percentile, seed):
    rng = np.random.default_rng(seed)
    ids = rng.integers(0, 2 ** rng.integers(0, max_bits + 1, size)).astype(np.uint32)
    reader = make_reader(pfor.encode(EMPTY_DOCUMENTS, ids, percentile))
    start, end = sorted(rng.integers(0, size + 1, 2).tolist())
    assert reader.ids(0, size).tolist() == ids.tolist()
    assert reader.ids(start, end).tolist() == ids[start:end].tolist()


def test_sparse_outliers_do_not_increase_block_bit_width():
    ids = 40_000 + np.arange(25_600, dtype=np.uint32) % 8
    ids[::100] = 2**32 - 1
    patched, unpatched = (
        pfor.encode(EMPTY_DOCUMENTS, ids, percentile) for percentile in (90, 100)
    )
    assert len(patched) < len(ids) * 4 / 8 and len(unpatched) > len(ids) * 4
    assert make_reader(patched).ids(0, len(ids)).tolist() == ids.tolist()


def test_indexed_read_fetches_only_one_block():
    data = pfor.encode(EMPTY_DOCUMENTS, np.arange(100_000, dtype=np.uint32))
    read_sizes = []
    reader = pfor.TokenFileReader(
        lambda size, offset: read_sizes.append(size) or data[offset : offset + size]
    )
    read_sizes.clear()
    assert reader.ids(70_000, 70_002).tolist() == [70_000, 70_001]
    assert sum(read_sizes) == pfor.BLOCK_IDS


def test_rejects_corrupt_files():
    # Both inputs are intentionally corrupted: one has an invalid header, the other is truncated.
    data = pfor.encode(EMPTY_DOCUMENTS, np.arange(1000, dtype=np.uint32))
    with pytest.raises(ValueError, match="not a token file"):
        make_reader(b"?" + data[1:])
    with pytest.raises(ValueError, match="cut short"):
        make_reader(data[:-1]).ids(0, 1000)


def test_export_job_matches_tokenizer_output(spark, sample_source):
    tokenizer, start, expected = load(), 0, []
    for doc_id, text in sorted(
        read_stored_rows(sample_source, "documents", "doc_id", "text")
    ):
        ids = encode_document(tokenizer, text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert to_multiset(jobs.token_file_export(spark, sample_source)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("vocabulary", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_cases_form_contiguous_token_stream_across_files(
    spark, tmp_path, vocabulary
):
    tokenizer = load(vocabulary)
    rows = make_edge_case_documents()
    output_dir = str(tmp_path / "token files")
    write_token_files(documents(spark, rows), output_dir, tokenizer, 1, file_tokens=100)
    token_rows = read_token_files(spark, output_dir).orderBy("start").collect()

    assert to_multiset(
        (row.doc_id, row.token_ids) for row in token_rows
    ) == to_multiset(
        (doc_id, encode_document(tokenizer, text)) for doc_id, text in rows
    )
    assert [row.doc_id for row in token_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id),
    ]
    token_counts = [len(row.token_ids) for row in token_rows]
    assert [row.start for row in token_rows] == [
        sum(token_counts[:i]) for i in range(len(token_counts))
    ]
    assert read_manifest(spark, output_dir).count() > 8


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_tokenizer, texts):
    tokenizer, encode = word_tokenizer
    ids = encode(pa.array(texts, pa.string())).to_pylist()
    assert ids == [encode_document(tokenizer, text)[:-1] for text in texts]


def test_ignores_orphaned_files_and_does_not_overwrite_completed_output(spark, output):
    docs = documents(
        spark, [(doc_id, make_sentence(doc_id, 10)) for doc_id in range(3)]
    )
    Path(output).mkdir()
    (Path(output) / "tokens-000000-0000-lost.pfor").write_bytes(b"PFOR")
    write_token_files(docs, output, load(), 1)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs.limit(1), output, load(), 1)
    assert read_token_files(spark, output).count() == 3


def test_empty_input_writes_no_token_files(spark, output):
    write_token_files(documents(spark, []), output, load(), 1)
    assert read_token_files(spark, output).collect() == []
    assert not list(Path(output).glob("*.pfor"))
