import math
import random
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metricloom.llm import batches, jobs, toxicity
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    make_sentence,
    read_stored_rows,
    table,
)
from tests.support import collect_shuffle_row_counts


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


def make_labelled_texts(spark, rows):
    docs = table(spark, "doc_id long, text string, toxic boolean", rows)
    return batches.select_text_input(docs, "toxic")


def make_corpus(num_docs):
    """Generate synthetic texts and their labels.

    A text is toxic if "blorp" comes two words before "snarf", which only a skip-gram can detect.
    """
    rng = random.Random(num_docs)
    labels = [(n, int(rng.random() < 0.3)) for n in range(num_docs)]
    phrases = ("snarf w{} blorp", "blorp w{} snarf")
    texts = [
        (
            n,
            f"{make_sentence(n, 20)} {phrases[y].format(n)} {make_sentence(n + 0.5, 20)}",
        )
        for n, y in labels
    ]
    return texts, labels


def test_held_out_recall_and_precision_exceed_thresholds(spark, large_source):
    labels = dict(read_stored_rows(large_source, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, large_source).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )

    confusion = to_multiset(
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) > 0.9
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.85


def test_held_out_labels_do_not_affect_scores(spark, sample_source, tmp_path):
    labels = [
        {
            "doc_id": n,
            "toxic": 1 - toxic if zlib.crc32(str(n).encode()) % 4 == 2 else toxic,
        }
        for n, toxic in read_stored_rows(sample_source, "labels", "doc_id", "toxic")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_source}/documents.parquet", tmp_path)
    flipped, original = (
        jobs.toxicity_scores(spark, s) for s in (str(tmp_path), sample_source)
    )
    assert to_multiset(flipped) == to_multiset(original)


@pytest.mark.parametrize("shard_examples", [10_000, 150])
def test_learns_skip_gram_with_sparse_weights(spark, shard_examples):
    texts, labels = make_corpus(800)
    docs = documents(spark, texts)
    params = toxicity.FtrlParams(shard_examples=shard_examples)
    model = toxicity.train(docs, make_labels_df(spark, labels[:600]), params)
    scores = dict(toxicity.score(docs, model).collect())
    assert all((scores[n] >= 0.3) == toxic for n, toxic in labels[600:])
    assert 0 < len(model.features) < 20


def test_features_of_edge_case_rows_are_counted_once_per_row(spark):
    texts = [*make_corpus(300)[0], *make_edge_case_documents()]
    rows = [(doc_id, text, n % 3 == 0) for n, (doc_id, text) in enumerate(texts)]
    doc_counts, toxic_counts = Counter(), Counter()
    for _, text, is_toxic in rows:
        features = set(
            toxicity.extract_hashed_features(pa.array([text or ""]))[1].tolist()
        )
        doc_counts.update(features)
        toxic_counts.update(features if is_toxic else ())
    counts = toxicity._aggregate_feature_counts(make_labelled_texts(spark, rows))
    assert to_multiset(counts) == to_multiset(
        (feature, doc_counts[feature], toxic_counts[feature]) for feature in doc_counts
    )


def test_texts_without_words_have_no_feature_counts(spark):
    rows = [(1, None, True), (None, "", False), (2, " … ", True)]
    assert (
        toxicity._aggregate_feature_counts(make_labelled_texts(spark, rows)).collect()
        == []
    )


def test_feature_counting_shuffles_far_fewer_rows_than_features(spark):
    rows = [(n, make_sentence(n, 300), n % 3 == 0) for n in range(200)]
    counts = toxicity._aggregate_feature_counts(make_labelled_texts(spark, rows))
    assert sum(collect_shuffle_row_counts(counts)) < counts.count() / 10


def test_each_epoch_shuffles_only_shard_states(spark, monkeypatch):
    texts, labels = make_corpus(600)
    docs, shuffle_counts = documents(spark, texts), []
    to_arrow = type(docs).toArrow

    def to_arrow_spy(df):
        if "coordinate" in df.columns:
            shuffle_counts.append(len(collect_shuffle_row_counts(df)))
        return to_arrow(df)

    monkeypatch.setattr(type(docs), "toArrow", to_arrow_spy)
    toxicity.train(
        docs, make_labels_df(spark, labels), toxicity.FtrlParams(shard_examples=150)
    )
    assert shuffle_counts == [1, 1]


def test_state_averaging_excludes_empty_shards(spark):
    rows = [(n, None) for n in (1, 1, 1, 2, 3, 3, 4, None)]
    docs = documents(spark, rows)
    ftrl = toxicity.FtrlParams(shard_examples=1)
    model = toxicity.train(
        docs, make_labels_df(spark, [(n, 1) for n in range(7)]), ftrl
    )

    shard_sizes = to_multiset(
        docs.dropna(subset="doc_id").selectExpr("pmod(hash(doc_id), 7)")
    ).values()
    state, value = np.zeros((2, 1)), np.array([3.0])
    for _ in range(ftrl.epochs):
        shard_states = [state.copy() for _ in shard_sizes]
        for shard_state, size in zip(shard_states, shard_sizes, strict=True):
            for _ in range(size):
                ftrl.learn(*shard_state, np.array([0]), value, True)
        state = np.mean(shard_states, axis=0)
    assert 0 < model.intercept == pytest.approx(ftrl.weights(*state) @ value)


def test_ftrl_update_matches_manual_calculation():
    ftrl = toxicity.FtrlParams(alpha=0.5, beta=1, l1=0.6, l2=1)
    z = np.zeros(3)
    n = np.zeros(3)
    ftrl.learn(z, n, np.array([0, 2]), np.array([1.0, 2.0]), True)
    assert z.tolist() == [-0.5, 0, -1] and n.tolist() == [0.25, 0, 1]
    assert ftrl.weights(z, n) == pytest.approx([0, 0, 0.4 / 5])


def test_features_ignore_case_and_punctuation_and_do_not_span_documents():
    texts = pa.array(["", "Été — one, TWO!", "été one two", "…"])
    row_indices, features = toxicity.extract_hashed_features(texts)
    assert np.bincount(row_indices, minlength=4).tolist() == [0, 6, 6, 0]
    assert features[row_indices == 1].tolist() == features[row_indices == 2].tolist()
    assert len(set(features.tolist())) == 6


def test_scores_all_edge_case_rows_without_truncation(spark):
    texts, labels = make_corpus(300)
    rows = [
        *texts[20:],
        *make_edge_case_documents(),
        (-5, f"{make_sentence(1, 40_000)} blorp it snarf"),
    ]
    edge_case_labels = [
        *labels,
        *labels[:30],
        (None, 1),
        (1, None),
        (8, 0),
        (8, 1),
        (5000, 1),
    ]
    docs = documents(spark, rows)
    model = toxicity.train(docs, make_labels_df(spark, edge_case_labels))
    scores = toxicity.score(docs, model).collect()

    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in rows
    )
    assert (
        dict(scores)[1]
        == dict(scores)[2]
        == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )
    assert dict(scores)[-5] > 0.5


def test_handles_empty_labels_or_documents(spark):
    docs = documents(spark, [(1, "text")])
    empty_docs = documents(spark, [])
    assert (
        toxicity.score(docs, toxicity.train(docs, make_labels_df(spark, [])))
        .first()
        .score
        == 0.5
    )
    assert (
        toxicity.score(
            empty_docs, toxicity.train(empty_docs, make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )
