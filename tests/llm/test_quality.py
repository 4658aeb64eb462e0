import pyarrow as pa
import pyarrow.parquet as pq

from metricloom.llm import jobs, jobs_sql
from metricloom.llm.quality import (
    QualityRules,
    assess_quality,
    clean_documents,
    first_failed_line_rule,
)
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    make_sentence,
    run_sql,
    read_stored_rows,
)

# Synthetic lines, some intentionally malformed.
EXPECTED_QUALITY_FAILURES = {
    "A plain sentence.": None,
    "She said: “It costs $5 & is 10% off, which is a fair price for such a fine thing!”": None,
    "It ends here. And trails off": None,
    "The parts are:": None,
    "これは文です。": None,
    "  ": None,
    "Home | About us | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "« Previous page": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    f"A long essay on a privacy policy is no notice. {make_sentence(1, 40)}": None,
    "buy now best price": "punctuation",
    "WIN!! BIG!! NOW!!": "punctuation",
    "some### noisy$$$ words%%% here.": "punctuation",
}


def test_reports_first_failed_rule_per_line(spark):
    lines_df = documents(spark, list(enumerate(EXPECTED_QUALITY_FAILURES)))
    assert (
        dict(lines_df.select("text", first_failed_line_rule(lines_df.text)).collect())
        == EXPECTED_QUALITY_FAILURES
    )


def test_word_statistics_match_reference_sql(spark, sample_source, tmp_path):
    texts = [text for _, text in make_edge_case_documents()]
    texts += [
        "a\n\n \n \na\na \r\na",
        "ha " * 8,
        "ha " * 9,
        f"{make_sentence(1, 9)} x {make_sentence(1, 9)} <#>",
    ]
    edge_cases = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(edge_cases, tmp_path / "documents.parquet")
    for source in (sample_source, str(tmp_path)):
        arrow_table = pq.read_table(f"{source}/documents.parquet")
        report = jobs.quality_report(spark, source).collect()
        assert to_multiset(row[:7] for row in report) == run_sql(
            jobs_sql.WORD_STATISTICS_SQL, documents=arrow_table
        )
        assert not any(row.kept and row.base_failed for row in report)


def test_quality_filter_agrees_with_labels(spark, large_source):
    labels = dict(read_stored_rows(large_source, "labels", "doc_id", "quality"))
    report = jobs.quality_report(spark, large_source).collect()
    confusion_matrix = to_multiset(
        (labels[r.doc_id], r.kept)
        for r in report
        if r.doc_id in labels and not r.base_failed
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_rejects_document_exceeding_max_lost_percent(spark):
    body = "word " * 11 + "ends."
    docs = documents(
        spark, [(lost_chars, f"{'x' * lost_chars}\n{body}") for lost_chars in (40, 41)]
    )
    rules = QualityRules(min_words=1, max_repeat_percent=100, max_lost_percent=40)
    quality_df = assess_quality(docs, rules).select("lost_chars", "kept", "clean_text")
    assert to_multiset(quality_df) == to_multiset([(40, True, body), (41, False, body)])


def test_cleaning_removes_lines_and_preserves_other_columns(spark):
    first = make_sentence(1, 30)
    second = make_sentence(2, 30)
    docs = documents(
        spark, [(1, f"Home | News | Help\n{first}\n\n{second}\nAll rights reserved.")]
    )
    clean_df = clean_documents(docs)
    assert clean_df.first().asDict() == docs.first().asDict() | {
        "text": f"{first}\n\n{second}"
    }


def test_assesses_every_edge_case_row(spark):
    rows = make_edge_case_documents()
    quality_df = assess_quality(documents(spark, rows)).select("doc_id", "kept")
    assert to_multiset(quality_df) == to_multiset(
        (doc_id, doc_id not in (1, 2, 3, 4, 5, 7)) for doc_id, _ in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert clean_documents(documents(spark, [])).collect() == []
