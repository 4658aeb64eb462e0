import hashlib

import pytest

import corpus_pipeline
from metricloom.llm import bpe, jobs
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    make_sentence,
    table,
)
from tests.support import list_data_files

BENCHMARK_ITEM = make_sentence(100, 20)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        1: make_sentence(1, 2000),
        2: f"Home | News | Help\n{make_sentence(1, 2000)}",
        3: f"Also {make_sentence(1, 2000)}",
        4: "Too short.",
        5: None,
        6: f"{make_sentence(6, 50)} {BENCHMARK_ITEM}",
        7: f"{make_sentence(7, 50)} password=not-a-real-one here.",  # Fake credential
        8: f"{make_sentence(8, 50)}\nAll rights reserved.",
    }
    rows = [(doc_id, text, len(text or "")) for doc_id, text in texts.items()]
    docs = table(spark, "doc_id long, text string, n_chars long", rows)
    docs.write.parquet(f"{source_dir}/documents.parquet")
    benchmark_df = table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{source_dir}/benchmark.parquet")
    return str(source_dir)


def test_each_stage_processes_previous_stage_output(spark, source, output):
    result = corpus_pipeline.run(spark, source, output=output).collect()
    stages = dict(corpus_pipeline.STAGES)
    stage_outputs = [
        spark.read.parquet(f"{output}/{name}").collect() for name in stages
    ]
    ids_by_stage = [sorted(row.doc_id for row in rows) for rows in stage_outputs]
    assert ids_by_stage == [
        [1, 2, 3, 6, 7, 8],
        [1, 6, 7, 8],
        [1, 7, 8],
        [1, 7, 8],
        [1, 7, 8],
    ]
    assert all(
        row.n_chars == len(row.text) for rows in stage_outputs[:-1] for row in rows
    )

    expected = {
        1: make_sentence(1, 2000),
        7: f"{make_sentence(7, 50)} password=[REDACTED] here.",
        8: make_sentence(8, 50),
    }
    tokens_by_id = {
        rank: token
        for token, rank in bpe.read_ranks(jobs.vocabulary_path(jobs.RANK_FILE)).items()
    }
    for row in result:
        expected_bytes = expected[row.doc_id].encode()
        assert b"".join(map(tokens_by_id.get, row.token_ids)) == expected_bytes
        assert row.decoded_sha256 == hashlib.sha256(expected_bytes).hexdigest()


def test_interrupted_run_resumes_at_failed_stage(spark, source, output, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        return docs.selectExpr("cast(raise_error('interrupted') AS string) AS text")

    first_stage = corpus_pipeline.STAGES[0]
    last_stage = corpus_pipeline.STAGES[-1]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], failing_stage)]
    )
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.run(spark, source, output=output)
    first_stage_files = list_data_files(f"{output}/{first_stage[0]}")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, last_stage])
    assert corpus_pipeline.run(spark, source, output=output).count() == 6
    assert list_data_files(f"{output}/{first_stage[0]}") == first_stage_files


@pytest.mark.parametrize(
    "stage, rows_left",
    [
        ("quality_rules", 9),
        ("near_duplicates", 10),
        ("decontamination", 15),
        ("secret_scan", 15),
    ],
)
def test_filter_stages_handle_edge_cases_and_empty_input(
    spark, source, stage, rows_left
):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    docs = documents(spark, make_edge_case_documents())
    result = run_stage(spark, docs, source)
    assert result.dtypes == docs.dtypes and len(result.collect()) == rows_left
    assert run_stage(spark, documents(spark, []), source).collect() == []


def test_encoding_handles_edge_cases_and_empty_input(spark, source):
    encoded = corpus_pipeline.encode(
        spark, documents(spark, make_edge_case_documents()), source
    ).collect()
    assert to_multiset(row[:1] for row in encoded) == to_multiset(
        row[:1] for row in make_edge_case_documents()
    )
    assert corpus_pipeline.encode(spark, documents(spark, []), source).collect() == []
