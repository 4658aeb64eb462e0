"""A toxicity classifier: logistic regression fitted by FTRL-Proximal (McMahan et al., 2013).

Features are hashed word unigrams, bigrams and 1-skip bigrams, each counted once per text.
Training has two stages:

1. Spark counts features by label and selects those associated with one label, using the absolute
   log-count ratio as the feature value (Wang and Manning, 2012). Without this selection, the
   thousands of neutral features in a text would outweigh the few informative ones.
2. FTRL runs in parallel on shards of the examples, and their states are averaged after each epoch.
   L1 regularization leaves most weights at exactly 0, so the model broadcast to executors is tiny.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm import batches
from metricloom.sources.storage import materialize

# Unigrams hash into the first 2^22 features and bigrams into the next, so the two never collide.
_HASH_BITS = 22
NUM_FEATURES = 2 << _HASH_BITS

# Counts are aggregated in blocks of features, sized so that an in-block index fits a `smallint`.
_BLOCK_FEATURES = 1 << 15

# Distances between the words of a bigram: adjacent, or with one word skipped.
_PAIR_DISTANCES = (1, 2)

# Minimum absolute z-score against the base rate to select a feature seen in at least two examples.
_MIN_DEVIATIONS = 3.0

# Pseudo-count that smooths each feature's toxic rate toward the base rate.
_PRIOR_EXAMPLES = 10.0

# Value of the constant bias feature. A value above 1 lets the intercept update faster.
_INTERCEPT_VALUE = 3.0


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters.

    The per-coordinate learning rate is `alpha / (beta + sqrt(n))`, where n is the sum of that
    coordinate's squared gradients.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    epochs: int = 2
    shard_examples: int = 12_500

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, z: np.ndarray, n: np.ndarray, indices: np.ndarray, x: np.ndarray, y: bool
    ) -> None:
        """Update `z` and `n` in place from one sparse example with values `x` at `indices`."""
        weights = self.weights(z[indices], n[indices])
        gradient = (_sigmoid(weights @ x) - y) * x
        sigma = (np.sqrt(n[indices] + gradient**2) - np.sqrt(n[indices])) / self.alpha
        z[indices] += gradient - sigma * weights
        n[indices] += gradient**2


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model holding the sorted features with nonzero weights, at most `NUM_FEATURES`."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    ftrl: FtrlParams = FtrlParams(),
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Fit a model to the texts whose ids are in `labels`, a table of `(doc_id, toxic)`.

    At most `max_examples` ids are sampled by hash and broadcast. Null ids and null labels are
    skipped, and an id with conflicting labels is toxic. Without examples every score is 0.5.
    The model does not depend on the order or partitioning of the rows.
    """
    sampled_labels = materialize(
        labels.select("doc_id", (F.col("toxic").cast("int") != 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = batches.select_text_input(docs).join(F.broadcast(sampled_labels), "doc_id")
    features, values = _select_features(texts)
    values = np.append(values, _INTERCEPT_VALUE)

    num_shards = max(1, math.ceil(sampled_labels.count() / ftrl.shard_examples))
    examples = materialize(
        _to_feature_indices(texts, features)
        .withColumns(
            {"shard": F.pmod(F.hash("doc_id"), num_shards), "turn": F.xxhash64("*")}
        )
        .repartitionById(num_shards, "shard")
    )
    z = n = np.zeros(len(values))
    for _ in range(ftrl.epochs):
        z, n = _run_epoch(examples, ftrl, values, z, n)

    *weights, intercept = ftrl.weights(z, n) * values
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        features[nonzero], np.array(weights)[nonzero], float(intercept)
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that the text as a whole is toxic.

    A null or empty text is scored from the intercept alone. Duplicate rows and null ids are
    preserved; other columns are ignored. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    intercept = model.intercept

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features, weights = broadcast_model.value
        rows, indices = _lookup_known_features(texts, features)
        return [_sigmoid(intercept + np.bincount(rows, weights[indices], len(texts)))]

    return batches.map_texts(docs, "score double", score_batch)


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature id of every unigram and bigram, including duplicates."""
    rows, word_hashes = _hash_words(texts)
    all_rows = [rows]
    features = [word_hashes >> (64 - _HASH_BITS)]
    for distance in _PAIR_DISTANCES:
        same_text = rows[:-distance] == rows[distance:]
        pair_hashes = batches.splitmix64(
            word_hashes[:-distance] * np.uint64(2 * distance + 1)
            + word_hashes[distance:]
        )
        all_rows.append(rows[distance:][same_text])
        features.append(pair_hashes[same_text] >> (64 - _HASH_BITS) | 1 << _HASH_BITS)
    return np.concatenate(all_rows), np.concatenate(features).view(np.int64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and case-insensitive hash of every alphanumeric word."""
    joined = "".join(f" {text}" for text in texts.to_pylist()) + " "
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lowercase_map = np.zeros(code_points.max() + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        lowercase_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalnum() else 0
        )
    chars = lowercase_map[code_points]

    in_word = chars > 0
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    sizes = ends - starts
    positions = batches.concatenate_ranges(np.zeros_like(sizes), sizes)
    factors = batches.splitmix64(
        np.arange(1, sizes.max(initial=0) + 1, dtype=np.uint64)
    )
    sums = np.add.reduceat(
        chars[in_word] * factors[positions], batches.sizes_to_offsets(sizes)[:-1]
    )
    text_offsets = batches.sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    return batches.offsets_to_parent_indices(
        np.searchsorted(starts, text_offsets)
    ), batches.splitmix64(sums)


def _deduplicate_features(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(rows * NUM_FEATURES + features)
    return np.divmod(keys[batches.run_starts(keys)], NUM_FEATURES)


def _lookup_known_features(
    texts: pa.Array, known_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the index into sorted `known_features` of each distinct match."""
    rows, features = extract_hashed_features(texts)
    is_known = np.zeros(NUM_FEATURES, bool)
    is_known[known_features] = True
    known_mask = is_known[features]
    rows, features = _deduplicate_features(rows[known_mask], features[known_mask])
    return rows, np.searchsorted(known_features, features)


def _count_features(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each feature's total and toxic document frequency within one partition."""
    doc_counts, toxic_counts = np.zeros((2, NUM_FEATURES), np.int32)
    for chunk in batches.iter_text_chunks(texts):
        rows, features = _deduplicate_features(*extract_hashed_features(chunk["text"]))
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[rows]
        np.add.at(doc_counts, features, np.int32(1))
        np.add.at(toxic_counts, features[is_toxic], np.int32(1))
    for block_start in range(0, NUM_FEATURES, _BLOCK_FEATURES):
        block = slice(block_start, block_start + _BLOCK_FEATURES)
        if doc_counts[block].any():
            yield _group_features_by_counts(
                block_start, doc_counts[block], toxic_counts[block]
            )


def _group_features_by_counts(
    block_start: int, doc_counts: np.ndarray, toxic_counts: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct pair of counts in a block, with its features' in-block indices.

    Most features occur once or twice per task, so a row per feature would be larger than the texts.
    """
    indices = np.flatnonzero(doc_counts)
    indices = indices[np.lexsort((toxic_counts[indices], doc_counts[indices]))]
    doc_counts = doc_counts[indices]
    toxic_counts = toxic_counts[indices]
    starts = np.union1d(
        batches.run_starts(doc_counts), batches.run_starts(toxic_counts)
    )
    index_lists = batches.list_array(
        indices.astype(np.int16), np.append(starts, len(indices))
    )
    columns = [
        np.full(len(starts), block_start, np.int32),
        doc_counts[starts],
        toxic_counts[starts],
        index_lists,
    ]
    return pa.record_batch(columns, names=["block", "seen", "toxic", "places"])


def _sum_block_counts(
    key: tuple[pa.Scalar], lists: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts of one block. Memory use is independent of the number of tasks."""
    doc_counts, toxic_counts = np.zeros((2, _BLOCK_FEATURES), np.int64)
    for batch in lists:
        indices, offsets = batches.unpack_lists(batch["places"])
        for totals, counts in (
            (doc_counts, batch["seen"]),
            (toxic_counts, batch["toxic"]),
        ):
            np.add.at(
                totals, indices, np.repeat(np.array(counts, np.int64), np.diff(offsets))
            )
    nonzero = np.flatnonzero(doc_counts).astype(np.int32)
    features = key[0].as_py() + nonzero
    yield pa.record_batch(
        {
            "feature": features,
            "seen": doc_counts[nonzero],
            "toxic": toxic_counts[nonzero],
        }
    )


def _aggregate_feature_counts(texts: DataFrame) -> DataFrame:
    """Return each `feature`'s document frequency in all texts (`seen`) and toxic ones (`toxic`)."""
    schema = "block int, seen int, toxic int, places array<smallint>"
    return (
        texts.mapInArrow(_count_features, schema)
        .groupBy("block")
        .applyInArrow(_sum_block_counts, "feature int, seen long, toxic long")
    )


def _select_features(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features associated with one label, and their absolute log-count ratios."""
    counts = materialize(_aggregate_feature_counts(texts).filter(F.col("seen") > 1))
    doc_count = F.col("seen")
    toxic_count = F.col("toxic")
    base_rate = counts.select(
        F.try_divide(F.sum(toxic_count), F.sum(doc_count))
    ).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int32), np.empty(0)

    z_score = F.abs(toxic_count - base_rate * doc_count) / F.sqrt(
        doc_count * base_rate * (1 - base_rate)
    )
    smoothed_rate = (toxic_count + _PRIOR_EXAMPLES * base_rate) / (
        doc_count + _PRIOR_EXAMPLES
    )
    value = F.abs(
        F.log(smoothed_rate / (1 - smoothed_rate))
        - math.log(base_rate / (1 - base_rate))
    )
    selected = counts.filter(z_score >= _MIN_DEVIATIONS).select(
        "feature", value.alias("value")
    )
    table = selected.toArrow().sort_by("feature")
    return table["feature"].to_numpy(), table["value"].to_numpy()


def _to_feature_indices(texts: DataFrame, features: np.ndarray) -> DataFrame:
    """Encode each text as an array of indices into the selected `features`."""

    def encode_batch(chunk: pa.Array) -> list[pa.Array]:
        rows, indices = _lookup_known_features(chunk, features)
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        return [batches.list_array(indices.astype(np.int32), offsets)]

    return batches.map_texts(texts, "coordinates array<int>", encode_batch, "toxic")


def _run_epoch(
    examples: DataFrame,
    ftrl: FtrlParams,
    values: np.ndarray,
    z: np.ndarray,
    n: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Train every shard for one epoch from the same initial state, then average the final states.

    Each partition of `examples` must be one shard. A checkpoint preserves the partitions but not
    the partitioning metadata, so grouping by shard would reshuffle the examples in every epoch.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        coordinates, offsets = batches.unpack_lists(
            shard["coordinates"].combine_chunks()
        )
        local_z, local_n = z.copy(), n.copy()
        for i, label in enumerate(shard["toxic"].to_pylist()):
            indices = np.append(
                coordinates[offsets[i] : offsets[i + 1]], len(values) - 1
            )
            ftrl.learn(local_z, local_n, indices, values[indices], label)
        return pa.table(
            {"coordinate": np.arange(len(values)), "z": local_z, "n": local_n}
        )

    def train_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in batches.iter_complete_groups(record_batches, "shard"):
            yield from train_shard(shard).to_batches()

    state = (
        examples.mapInArrow(train_partition, "coordinate long, z double, n double")
        .groupBy("coordinate")
        .agg(F.avg("z").alias("z"), F.avg("n").alias("n"))
        .toArrow()
        .sort_by("coordinate")
    )
    return (state["z"].to_numpy(), state["n"].to_numpy()) if len(state) else (z, n)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
