import pytest
from pyspark.sql import functions as F

from metricloom.llm.joins import salted_join
from tests.llm.support import to_multiset


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins and AQE (including skew handling) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


def test_spreads_hot_key_across_partitions_and_preserves_matches(shuffling):
    join_key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 101 != 0, F.col("id"))
    skewed_df = shuffling.range(6000).withColumn("key", join_key)
    lookup_df = shuffling.range(8000).selectExpr("id DIV 2 AS key", "id AS value")

    joined_df = salted_join(skewed_df, lookup_df, "key", salt_by="id", share_rows=50)
    partition_counts = to_multiset(joined_df.select(F.spark_partition_id()))
    assert to_multiset(joined_df) == to_multiset(skewed_df.join(lookup_df, "key"))
    assert max(partition_counts.values()) < 0.15 * partition_counts.total()


def test_empty_input_on_either_side_returns_no_rows(shuffling):
    df = shuffling.range(3).withColumn("key", F.col("id"))
    assert (
        salted_join(df.limit(0), df.select("key"), "key", salt_by="id").collect() == []
    )
    assert (
        salted_join(df, df.select("key").limit(0), "key", salt_by="id").collect() == []
    )
