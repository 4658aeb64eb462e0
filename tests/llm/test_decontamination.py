import random
from itertools import combinations

import pytest
import regex

from metricloom.llm import decontamination, jobs
from metricloom.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    make_sentence,
    read_stored_rows,
    table,
)


def split_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def make_benchmark_df(spark, rows):
    return table(spark, "item_id long, text string", rows)


def brute_force_contamination(docs, items):
    for doc_id, doc_words in ((row_id, split_words(text)) for row_id, text in docs):
        for item_id, item_words in (
            (row_id, split_words(text)) for row_id, text in items
        ):
            size = min(13, len(item_words))
            for doc_pos in range(len(doc_words) - size + 1):
                for item_pos in range(len(item_words) - size + 1):
                    mismatches = sum(
                        doc_words[doc_pos + k] != item_words[item_pos + k]
                        for k in range(size)
                    )
                    if size >= 8 and mismatches <= (2 if size == 13 else 0):
                        yield doc_id, item_id, doc_pos, item_pos, size, mismatches


def replace_words(words, positions):
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(words)
    )


@pytest.mark.parametrize("max_broadcast_seeds", [10_000, 0])
def test_overlaps_match_brute_force_for_both_join_strategies(
    spark, max_broadcast_seeds
):
    rng = random.Random(1)
    items = [
        (item_id, make_sentence(item_id, size))
        for item_id, size in enumerate([5, 8, 12, 13, 14, 30, 40])
    ]
    items.append((7, "again and " * 9))
    docs = []
    for doc_id in range(150):
        excerpt = rng.choice(items)[1].split()[rng.choice([0, 0, 1, 9]) :]
        edited = replace_words(excerpt, rng.sample(range(40), rng.randint(0, 8)))
        padding = [
            make_sentence(rng.random(), rng.choice([0, 2, 20])) for _ in range(2)
        ]
        docs.append((doc_id, f"{padding[0]} {edited} {padding[1]}"))

    overlaps_df = find_overlaps(
        documents(spark, docs),
        make_benchmark_df(spark, items),
        max_broadcast_seeds=max_broadcast_seeds,
    )
    expected = to_multiset(brute_force_contamination(docs, items))
    assert len(expected) > 300
    assert (
        to_multiset(overlaps_df.select("document.doc_id", *overlaps_df.columns[1:]))
        == expected
    )


def test_matching_allows_at_most_two_substitutions_at_any_position(spark):
    words = [f"word{n}" for n in range(13)]
    edits = [
        positions
        for count in (0, 1, 2, 3)
        for positions in combinations(range(13), count)
    ]
    docs = documents(
        spark,
        [
            (doc_id, replace_words(words, positions))
            for doc_id, positions in enumerate(edits)
        ],
    )
    flags_df = flag_contaminated(docs, make_benchmark_df(spark, [(1, " ".join(words))]))
    assert dict(flags_df.select("doc_id", "contaminated").collect()) == {
        doc_id: len(positions) <= 2 for doc_id, positions in enumerate(edits)
    }


def test_passage_shared_by_many_items_is_verified_once(spark):
    shared_passage = " ".join(f"word{n}" for n in range(40))
    rule = OverlapRule()
    docs = documents(spark, [(1, " ".join(shared_passage.split()[10:25]))])
    single_item, many_items = (
        [(n, f"{shared_passage} {make_sentence(n, 10)}") for n in range(count)]
        for count in (1, 200)
    )

    def count_matching_windows(rows):
        seeds = decontamination._build_benchmark_seeds(
            make_benchmark_df(spark, rows), rule
        )
        return decontamination._find_matching_windows(docs, seeds, rule).count()

    assert count_matching_windows(many_items) == count_matching_windows(single_item) > 0
    assert to_multiset(
        flag_contaminated(docs, make_benchmark_df(spark, many_items))
    ) == to_multiset([(1, True, 3, 0)])
    assert find_overlaps(docs, make_benchmark_df(spark, many_items)).count() == 3 * 200


def test_matching_ignores_case_punctuation_and_line_breaks(spark):
    item = " ".join(f"word{n}" for n in range(14))
    docs = documents(spark, [(1, item.upper().replace(" ", ",\n"))])
    assert to_multiset(
        flag_contaminated(docs, make_benchmark_df(spark, [(1, item)]))
    ) == to_multiset([(1, True, 2, 1)])


def test_job_flags_documents_containing_benchmark_ngrams(spark, sample_source):
    items = [
        split_words(text)
        for (text,) in read_stored_rows(sample_source, "benchmark", "text")
    ]
    ngrams = {
        tuple(item[pos : pos + 13]) for item in items for pos in range(len(item) - 12)
    }
    expected_ids = set()
    for doc_id, text in read_stored_rows(sample_source, "documents", "doc_id", "text"):
        words = split_words(text)
        if any(tuple(words[pos : pos + 13]) in ngrams for pos in range(len(words))):
            expected_ids.add(doc_id)
    flags = jobs.benchmark_contamination(spark, sample_source).collect()
    assert (
        expected_ids
        and {row.doc_id for row in flags if row.contaminated} == expected_ids
    )


def test_edge_case_rows_are_flagged_independently(spark):
    rows = make_edge_case_documents()
    benchmark_texts = [make_sentence(8, 60), make_sentence(10, 30)]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (None, benchmark_texts[0]),
            *[(1, benchmark_texts[1])] * 2,
            (2, None),
            (3, ""),
        ],
    )
    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, benchmark_df)

    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        row for row in rows if row[1] not in benchmark_texts
    )
    expected_by_text = {
        benchmark_texts[0]: (True, 48, None),
        benchmark_texts[1]: (True, 18, 1),
    }
    assert to_multiset(flag_contaminated(docs, benchmark_df)) == to_multiset(
        (doc_id, *expected_by_text.get(text, (False, 0, None))) for doc_id, text in rows
    )


def test_handles_empty_inputs(spark):
    rows = [(1, make_sentence(1, 20))]
    assert (
        flag_contaminated(
            documents(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, rows), make_benchmark_df(spark, [])).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        OverlapRule(masks=("11111111",))
