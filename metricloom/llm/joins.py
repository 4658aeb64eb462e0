"""Join and partitioning helpers that adapt to input size and data skew."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.operators.groups import get_shard_id
from metricloom.sources.storage import materialize

# Row limit for broadcasting a narrow table, equivalent to a few tens of megabytes.
MAX_BROADCAST_ROWS = 250_000

# Join keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join on `key`, broadcasting `table` up to `max_rows` rows and salting otherwise."""
    table = materialize(table)
    if table.count() <= max_rows:
        return rows.join(F.broadcast(table), key)
    return salted_join(rows, table, key, salt_by)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str,
    share_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner shuffle join, salting hot keys to handle skew in `rows`.

    Keys are counted first. Each hot key's rows are hashed by `salt_by` into buckets of about
    `share_rows` rows, and the matching `table` rows are replicated to every bucket. The hot key
    list is broadcast, so it is capped to the most frequent keys. Any other key accounts for a tiny
    fraction of the rows and is joined in a single bucket.
    """
    n_buckets = F.col("_shares")
    hot_keys = materialize(
        rows.groupBy(key)
        .agg(F.ceil(F.count("*") / share_rows).alias("_shares"))
        .filter(n_buckets > 1)
        .orderBy(n_buckets.desc(), key)
        .limit(MAX_BROADCAST_ROWS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(F.broadcast(hot_keys), key, "left").fillna(1, ["_shares"])
        return df.withColumn("_salt", salt).drop("_shares")

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(salt_by), n_buckets))
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return salted_rows.join(replicated_table, [key, "_salt"]).drop("_salt")


def document_key(docs: DataFrame) -> Column:
    """Build a composite join key from the document id and text hash.

    The hash distinguishes rows with null or duplicate ids, and the id prevents duplicate texts
    from skewing a single task. Structs with null fields compare equal in a join.
    """
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))


class LookupTable:
    """A `(key, value)` lookup table with unique keys, for joining to heavily skewed data."""

    def __init__(self, table: DataFrame):
        self._table = materialize(table)
        self._is_small = self._table.count() <= MAX_BROADCAST_ROWS

    def add(self, name: str, rows: DataFrame, key: str, salt_by: str) -> DataFrame:
        """Add column `name` with the lookup value for each row's `key`, or null if unmatched.

        If the table is too large to broadcast, rows are salted by `salt_by` and each value is
        replicated to the salt buckets that contain its key.
        """
        table = self._table.toDF(key, name)
        if self._is_small:
            return rows.join(F.broadcast(table), key, "left")
        salted_rows = rows.withColumn("_salt", get_shard_id(salt_by))
        replicated_table = salted_rows.select(key, "_salt").distinct().join(table, key)
        return salted_rows.join(replicated_table, [key, "_salt"], "left").drop("_salt")


def estimate_partition_count(docs: DataFrame, target_bytes: int) -> int:
    """Estimate the partitions needed for `target_bytes` of text each, with at least one per core."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(n_bytes / target_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
