"""Daily feed and messenger activity per user, and aggregates by user attribute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.operators.ctr import action_counts
from metricloom.operators.groups import build_sum_aggregates, union_all

USER_DAY_KEY = ("event_date", "user_id")
ATTRIBUTES = ("os", "gender", "age")
COUNTERS = (
    "views",
    "likes",
    "messages_sent",
    "messages_received",
    "users_sent",
    "users_received",
)

_SENT = ("messages_sent", "users_sent")
_RECEIVED = ("messages_received", "users_received")


def deduplicate_actions(feed: DataFrame) -> DataFrame:
    """Deduplicate feed actions, recording the row count (`copies`) and earliest load time."""
    return feed.groupBy("user_id", "post_id", "action", "time").agg(
        F.count("*").alias("copies"), F.min("loaded_at").alias("first_loaded_at")
    )


def user_day_feed(feed: DataFrame) -> DataFrame:
    """Count views and likes by day, user and the attribute values recorded on each event."""
    return feed.groupBy(*USER_DAY_KEY, *ATTRIBUTES).agg(
        *action_counts(), F.max("loaded_at").alias("last_loaded_at")
    )


def combine_user_day_feed(parts: DataFrame) -> DataFrame:
    """Merge partial `user_day_feed` aggregates computed from different subsets of the log."""
    return parts.groupBy(*USER_DAY_KEY, *ATTRIBUTES).agg(
        *build_sum_aggregates("views", "likes"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def user_day_messages(messages: DataFrame) -> DataFrame:
    """Count messages sent and received, and distinct recipients and senders, per day and user.

    Includes receive-only users. Messages to deleted accounts are excluded from all counts.
    """
    pairs = messages.groupBy(*USER_DAY_KEY, "receiver_id").agg(
        F.count("receiver_id").alias("messages")
    )
    has_receiver = F.col("receiver_id").isNotNull()
    is_sender = F.col("side") == 0
    return (
        pairs.select(
            "event_date",
            "messages",
            has_receiver.alias("delivered"),
            F.posexplode(F.array("user_id", "receiver_id")).alias("side", "user_id"),
        )
        .filter(is_sender | F.col("delivered"))
        .groupBy(*USER_DAY_KEY)
        .agg(
            F.sum(F.when(is_sender, F.col("messages")).otherwise(0)).alias(
                "messages_sent"
            ),
            F.count_if(is_sender & F.col("delivered")).alias("users_sent"),
            F.sum(F.when(~is_sender, F.col("messages")).otherwise(0)).alias(
                "messages_received"
            ),
            F.count_if(~is_sender).alias("users_received"),
        )
    )


def user_day_activity(
    feed: DataFrame, messages: DataFrame, *, keep_receive_only: bool = True
) -> DataFrame:
    """Compute the six activity counters by day, user and attributes.

    A user's attributes can change within a day, and messages lack the receiver's attributes.
    Received counts are therefore assigned only to the user's first row in attribute order. If
    `keep_receive_only` is set, users who only received that day get a row with null attributes.
    """
    sent = messages.groupBy(*USER_DAY_KEY, *ATTRIBUTES).agg(
        F.count("receiver_id").alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
    )
    received = (
        messages.filter(F.col("receiver_id").isNotNull())
        .groupBy("event_date", "receiver_id")
        .agg(
            F.count("*").alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
        .withColumnRenamed("receiver_id", "user_id")
    )
    actions = feed.select(
        *USER_DAY_KEY,
        *ATTRIBUTES,
        (F.col("action") == "view").cast("long").alias("views"),
        (F.col("action") == "like").cast("long").alias("likes"),
    )
    initiated_activity = (
        union_all([actions, sent])
        .groupBy(*USER_DAY_KEY, *ATTRIBUTES)
        .agg(*build_sum_aggregates("views", "likes", *_SENT), F.lit(True).alias("own"))
    )

    # Each window partition has one row per attribute combination, regardless of event volume.
    user_day_window = Window.partitionBy(*USER_DAY_KEY).orderBy(
        F.desc_nulls_last("own"), *map(F.asc_nulls_last, ATTRIBUTES)
    )
    full_day_window = user_day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = F.row_number().over(user_day_window) == 1
    activity = union_all([initiated_activity, received]).withColumns(
        {"is_first": is_first}
        | {
            counter: F.when(is_first, F.sum(counter).over(full_day_window))
            for counter in _RECEIVED
        }
    )
    return (
        activity.filter(F.col("own") | (F.col("is_first") & F.lit(keep_receive_only)))
        .select(*USER_DAY_KEY, *ATTRIBUTES, "views", "likes", *_SENT, *_RECEIVED)
        .fillna(0, list(COUNTERS))
    )


def unpivot_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot `dimensions` into `dimension` (column name) and `dimension_value` (string value)."""
    id_columns = [column for column in df.columns if column not in dimensions]
    value_columns = [
        F.col(dimension).cast("string").alias(dimension) for dimension in dimensions
    ]
    return df.unpivot(id_columns, value_columns, "dimension", "dimension_value")


def aggregate_by_dimension(
    activity: DataFrame, dimensions: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Sum the counters per day and dimension value, labelling null values as `unknown`.

    `users_sent` and `users_received` sum per-user contacts, so they count sender-receiver pairs.
    """
    return (
        unpivot_dimensions(activity, dimensions)
        .fillna("unknown", ["dimension_value"])
        .groupBy("event_date", "dimension", "dimension_value")
        .agg(*build_sum_aggregates(*COUNTERS))
    )
