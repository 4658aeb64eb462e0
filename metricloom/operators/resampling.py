"""Seeded sampling and resampling of experiment units.

Samples depend only on the seed and the data values, never on row order or partitioning, so results
are deterministic across reruns and task retries.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators.arms import Arms
from metricloom.operators.groups import (
    null_safe_join,
    repartition_for_parallelism,
    build_sum_aggregates,
    top_k,
    union_all,
    with_dense_index,
)

# Broadcast up to this many units (about 50 MB); use a sort-merge join above that.
_BROADCAST_UNITS = 1_000_000

# Replicates are drawn in batches of about this many rows.
_DRAWS_PER_BATCH = 200_000


def sample_exact(
    units: DataFrame, unit_col: str, by: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample exactly `size` units per group, or all units if the group is smaller.

    Adds the draw order as `draw_no` and the group's size before sampling as `group_size`.
    """
    sampled_df = top_k(
        units, [F.xxhash64(F.lit(seed), *by, unit_col), unit_col], size, by
    )
    group_sizes = units.groupBy(*by).agg(F.count("*").alias("group_size"))
    return null_safe_join(
        sampled_df.withColumnRenamed("place", "draw_no"), group_sizes, by
    )


def draw_repeated_samples(
    units: DataFrame,
    arms: Arms,
    unit_col: str,
    value_col: str,
    replicates: int,
    size: int,
    seed: int,
) -> DataFrame:
    """Sample the values of `size` units per arm without replacement for each `replicate`.

    If an arm has fewer than `size` units, half of them are sampled so that replicates still differ.
    Positions are sampled first and then joined to the units, generating at most replicates * size
    rows per arm regardless of its size. `units` is read more than once, so materialize it first.
    """
    units = units.filter(arms.has_row())
    arm_sizes = units.agg(
        *(F.count_if(in_arm) for in_arm in arms.sides().values())
    ).first()
    draws = _draw_positions(
        units.sparkSession, dict(enumerate(arm_sizes)), replicates, size, seed
    )

    # Even positions index the first arm's units; odd positions index the second arm's.
    position = 2 * F.col("index") + arms.sides()[2].cast("int")
    lookup = with_dense_index(units, [arms.column], unit_col).select(
        position.alias("position"), arms.column, value_col
    )
    lookup = (
        F.broadcast(lookup)
        if sum(arm_sizes) <= _BROADCAST_UNITS
        else lookup.hint("merge")
    )
    return draws.join(lookup, "position").drop("position")


def _draw_positions(
    spark: SparkSession,
    arm_sizes: Mapping[int, int],
    replicates: int,
    size: int,
    seed: int,
) -> DataFrame:
    sample_sizes = {
        parity: size if n >= size else n // 2 for parity, n in arm_sizes.items()
    }
    draws_per_replicate = sum(sample_sizes.values())
    replicates_per_batch = max(1, _DRAWS_PER_BATCH // max(1, draws_per_replicate))

    def sample_positions(replicate: int) -> list[np.ndarray]:
        rng = np.random.default_rng([seed % 2**64, replicate])
        return [
            2 * rng.choice(arm_sizes[parity], count, replace=False, shuffle=False)
            + parity
            for parity, count in sample_sizes.items()
        ]

    def generate_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, replicates_per_batch):
                replicate_ids = (
                    batch["replicate"].slice(start, replicates_per_batch).to_numpy()
                )
                positions = [
                    sample
                    for replicate in replicate_ids
                    for sample in sample_positions(replicate)
                ]
                yield pa.record_batch(
                    {
                        "replicate": np.repeat(replicate_ids, draws_per_replicate),
                        "position": np.concatenate(positions),
                    }
                )

    return create_replicate_ids(spark, replicates).mapInArrow(
        generate_draws, "replicate int, position long"
    )


def create_replicate_ids(spark: SparkSession, replicates: int) -> DataFrame:
    return spark.range(1, replicates + 1).select(
        F.col("id").cast("int").alias("replicate")
    )


def poisson_bootstrap(
    units: DataFrame, arms: Arms, counters: Sequence[str], replicates: int, seed: int
) -> DataFrame:
    """Sum the integer `counters` per `replicate` and arm, using Poisson(1) unit weights.

    The weights of k units with identical counters sum to a single Poisson(k) weight. Units are
    therefore pre-aggregated, so the cost per replicate scales with the number of distinct counter
    combinations rather than the number of units.
    """
    sum_columns = [f"{counter}_{side}" for side in arms.sides() for counter in counters]
    grouped_df = (
        units.filter(arms.has_row())
        .groupBy(arms.column, *counters)
        .count()
        .select(
            "count",
            F.xxhash64(F.lit(seed), arms.column, *counters).alias("seed"),
            *(
                F.zeroifnull(F.when(in_arm, F.col(counter)))
                .cast("long")
                .alias(f"{counter}_{side}")
                for side, in_arm in arms.sides().items()
                for counter in counters
            ),
        )
    )

    def compute_weighted_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weighted_sums = np.zeros((len(sum_columns), replicates), dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                rng = np.random.default_rng(row["seed"] % 2**64)
                weights = rng.poisson(row["count"], replicates)
                weighted_sums += np.outer(
                    [row[column] for column in sum_columns], weights
                )
        replicate_ids = np.arange(1, replicates + 1, dtype=np.int32)
        yield pa.record_batch(
            [replicate_ids, *weighted_sums], names=["replicate", *sum_columns]
        )

    schema = ", ".join(["replicate int", *(f"{column} long" for column in sum_columns)])
    partial_sums = repartition_for_parallelism(grouped_df, "seed").mapInArrow(
        compute_weighted_sums, schema
    )
    all_replicates = union_all(
        [partial_sums, create_replicate_ids(units.sparkSession, replicates)]
    )
    return all_replicates.groupBy("replicate").agg(*build_sum_aggregates(*sum_columns))
