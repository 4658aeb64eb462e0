"""Skew-resistant helpers for grouped DataFrame operations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.sources.storage import materialize

# Number of hash shards used to split a potentially skewed group.
NUM_SHARDS = 4096

# Number of buckets in a salted join; each group's summary is replicated once per bucket.
_NUM_SALT_BUCKETS = 64


def get_shard_id(*columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SHARDS))


def explode_literals(values: Iterable[object]) -> Column:
    """Explode a small collection of literals into one row per value."""
    return F.explode(F.lit(list(values)))


def create_labels_df(
    spark: SparkSession, column: str, values: Iterable[object]
) -> DataFrame:
    """Create a single-column DataFrame of labels that a report must show even without data."""
    return spark.range(1, numPartitions=1).select(
        explode_literals(values).alias(column)
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a row-expanding or CPU-intensive step.

    Spark sizes partitions by bytes, so a small input would otherwise run in a single task.
    Hashing the unique key in `keys` keeps the partitioning deterministic across task retries. The
    raw key would not work: after an aggregation on it, Spark removes the shuffle as redundant.
    """
    return df.repartition(_get_num_partitions(df.sparkSession), F.xxhash64(*keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_sum_aggregates(*columns: str) -> list[Column]:
    """Build a sum expression for each column, keeping its name and replacing a null sum with 0."""
    return [F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in columns]


def merge_on_keys(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Full outer join DataFrames in a single shuffle. Each must have at most one row per key."""
    unioned_df = union_all(dfs)
    aggregates = [
        F.max(column).alias(column) for column in unioned_df.columns if column not in by
    ]
    return unioned_df.groupBy(*by).agg(*aggregates)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join that treats null keys as equal, as `groupBy` does.

    Spark does not infer not-null filters from a null-safe join. Two sides derived from the same
    aggregation therefore keep identical plans and reuse its scan and shuffle.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str], *, salt_by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's single `summary` row. Intended for a few large groups.

    The join key is salted with a hash of `salt_by`, which avoids skew even if Spark does not
    broadcast the summary.
    """
    salted_df = df.withColumn(
        "_copy", F.pmod(F.hash(*salt_by), F.lit(_NUM_SALT_BUCKETS))
    )
    salts = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    return null_safe_join(
        salted_df, summary.withColumn("_copy", salts), [*by, "_copy"]
    ).drop("_copy")


def with_group_minimum(
    df: DataFrame, by: Sequence[str], input_col: str, output_col: str, *, row_id: str
) -> DataFrame:
    """Add the per-group minimum of `input_col` as `output_col`.

    A plain window would put an entire group in one task. Instead, the window runs over per-shard
    minima, and the result is joined back on group and shard.
    """
    sharded_df = df.withColumn("_shard", get_shard_id(row_id))
    minima = (
        sharded_df.groupBy(*by, "_shard")
        .agg(F.min(input_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(*by)))
    )
    return null_safe_join(sharded_df, minima, [*by, "_shard"]).drop("_shard")


def with_dense_index(df: DataFrame, by: Sequence[str], row_id: str) -> DataFrame:
    """Add a contiguous zero-based `index` per group, independent of row order and partitioning."""
    sharded_df = df.withColumn("_shard", get_shard_id(row_id))
    offset_window = Window.partitionBy(*by).orderBy("_shard")
    offset = F.sum("count").over(offset_window) - F.col("count")
    offsets = (
        sharded_df.groupBy(*by, "_shard")
        .count()
        .select(*by, "_shard", offset.alias("_offset"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy(*by, "_shard").orderBy(row_id)) - 1
    )
    return (
        null_safe_join(sharded_df, offsets, [*by, "_shard"])
        .withColumn("index", F.col("_offset") + local_index)
        .drop("_shard", "_offset")
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add the inclusive running total of `amount` as `output_col`. `order_by` must have no ties.

    A global window would put all rows in one task. Instead, rows are range-partitioned and only the
    partition totals are combined. Range boundaries are sampled, so the partitioned data is
    materialised before it is read twice.
    """
    amount = F.zeroifnull(amount)
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    totals = partitioned_df.groupBy("_range").agg(F.sum(amount).alias("_total"))
    offset = F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")
    partition_offsets = totals.select("_range", offset.alias("_before"))
    local_total = F.sum(amount).over(Window.partitionBy("_range").orderBy(*order_by))
    return (
        partitioned_df.repartitionById(_get_num_partitions(df.sparkSession), "_range")
        .join(F.broadcast(partition_offsets), "_range")
        .withColumn(output_col, F.col("_before") + local_total)
        .drop("_range", "_before")
    )


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows per group, ranked in `place`. `order_by` must have no ties.

    For `k` up to `windowGroupLimitThreshold`, Spark keeps only each task's top rows before the
    shuffle. For larger `k`, the same pruning is applied explicitly per shard.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        shard_window = Window.partitionBy(*by, get_shard_id(*df.columns)).orderBy(
            *order_by
        )
        df = df.withColumn("place", F.row_number().over(shard_window)).filter(
            F.col("place") <= k
        )
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def filter_max_with_ties(df: DataFrame, measure: Column) -> DataFrame:
    """Return all rows where `measure` equals its global maximum."""
    return df.filter(measure == df.select(F.max(measure)).scalar())


def _get_num_partitions(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
