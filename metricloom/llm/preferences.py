"""Format chosen/rejected conversation pairs for preference training using Spark SQL.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns on
each side form its completion, with a loss mask that covers only the assistant's responses.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.expressions import prefix_sums, text_or_empty
from metricloom.llm.joins import LookupTable, broadcast_or_salted_join

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn: `opening`, role, `after_role`, text, `closing`, `separator`.

    Defaults to ChatML. Loss is computed on the text and `closing` of turns with the `learner` role.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    learner: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Pair two tables of `(conv_id, turn, role, text)` by `conv_id`; turns are numbered from 0.

    Returns `conv_id`, `part`, `prompt`, `n_prompt_turns`, the completions `chosen` and `rejected`,
    and their loss masks `chosen_mask` and `rejected_mask`. Masks are lists of end-exclusive spans
    measured in code points. `trainable` is true if both masks are non-empty.

    Each pair produces one row with `part` 0. To bound row size, pairs with more than
    `turns_per_row` turns are split into multiple parts whose texts should be concatenated.

    Turns match if their number, role and text are equal. Identical conversations have empty
    completions, and an unmatched conversation has an empty prompt. Null text is treated as empty,
    a null role becomes `unknown`, and null turn numbers sort first. Duplicate rows count once.
    Distinct turns with the same number are ordered by role and text; if they exceed the part size
    limit, they are first hash-partitioned into multiple parts. Null ids form a single
    conversation. Other columns are ignored.
    """
    turns = _chunk_turns(chosen, "chosen", turns_per_row)
    turns = turns.union(_chunk_turns(rejected, "rejected", turns_per_row))
    turns = _with_part_key(turns, len(_SIDES) * turns_per_row)
    parts = turns.groupBy("key").agg(
        *(
            F.sort_array(
                F.collect_set(F.when(F.col("side") == side, F.col("turn")))
            ).alias(side)
            for side in _SIDES
        )
    )

    # The common prefix ends in the first part that differs. The window shuffles only one flag per
    # part, not the turns themselves.
    conv_window = Window.partitionBy("key.conv_id").orderBy("key")
    diverged = F.bool_or("differs").over(
        conv_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    later_parts = (
        parts.select("key", (F.col("chosen") != F.col("rejected")).alias("differs"))
        .select(
            "key",
            (F.row_number().over(conv_window) - 1).alias("part"),
            diverged.alias("forked"),
        )
        .filter(F.col("part") > 0)
    )

    turn_matches = F.zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = (
        F.array_position(F.array_append(turn_matches, False), False) - 1
    ).cast("int")
    n_prompt_turns = F.col("n_prompt_turns")
    split_parts = (
        parts.join(later_parts, "key", "left")
        .withColumn(
            "n_prompt_turns", F.when(F.col("forked"), 0).otherwise(prefix_length)
        )
        .withColumn("prompt", F.slice("chosen", 1, n_prompt_turns))
        .withColumns(
            {side: F.slice(side, n_prompt_turns + 1, F.size(side)) for side in _SIDES}
        )
    )
    return split_parts.select(
        "key.conv_id",
        F.zeroifnull("part").cast("long").alias("part"),
        _render_turns(F.col("prompt"), template).alias("prompt"),
        n_prompt_turns,
        *(_render_turns(F.col(side), template).alias(side) for side in _SIDES),
        *(_loss_spans(F.col(side), template).alias(f"{side}_mask") for side in _SIDES),
    ).withColumn(
        "trainable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    )


def _chunk_turns(conversations: DataFrame, side: str, turns_per_row: int) -> DataFrame:
    """Assign each `turn` to a conversation chunk (`stretch`) of `turns_per_row` turn numbers."""
    chunk_index = F.greatest(F.floor(F.col("turn") / turns_per_row), F.lit(0))
    role = F.coalesce("role", F.lit("unknown"))
    turn = F.struct("turn", role.alias("role"), text_or_empty("text").alias("text"))
    chunk_key = F.struct("conv_id", chunk_index.alias("index"))
    return conversations.select(chunk_key, F.lit(side), turn).toDF(
        "stretch", "side", "turn"
    )


def _with_part_key(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's part `key`. Keys sort in turn order and are consistent across both sides.

    Each chunk is a single part unless duplicate turn numbers push it above `max_turns` distinct
    turns. In that case, each turn number is split into as many parts as needed.
    """
    turn_key = F.struct("stretch", "turn.turn")
    turns = turns.withColumns({"slot": turn_key, "hash": F.xxhash64("turn")})
    large_chunks = (
        turns.groupBy("stretch")
        .count()
        .filter(F.col("count") > max_turns)
        .drop("count")
    )
    part_counts = (
        broadcast_or_salted_join(turns, large_chunks, "stretch", salt_by="hash")
        .groupBy("slot")
        .agg(F.count_distinct("hash").alias("count"))
        .withColumn(
            "in_stretch", F.sum("count").over(Window.partitionBy("slot.stretch"))
        )
        .filter(F.col("in_stretch") > max_turns)
        .select("slot", F.ceil(F.col("count") / max_turns))
    )
    turn_number = F.when(F.col("pieces").isNotNull(), F.col("turn.turn")).alias(
        "number"
    )
    bucket = F.pmod("hash", "pieces").alias("piece")
    key = F.struct("stretch.conv_id", "stretch.index", turn_number, bucket)
    return (
        LookupTable(part_counts)
        .add("pieces", turns, "slot", salt_by="hash")
        .withColumn("key", key)
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    header = F.concat(F.lit(template.opening), turn["role"], F.lit(template.after_role))
    return F.concat(header, turn["text"], F.lit(template.closing + template.separator))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return F.array_join(
        F.transform(turns, lambda turn: _render_turn(turn, template)), ""
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    """Compute loss mask spans from lengths, so template markers in the text cannot shift them."""

    def build_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.separator)
        start = end - len(template.closing) - F.length(turn["text"])
        is_trainable = turn["role"] == template.learner
        return F.when(is_trainable, F.struct(start.alias("start"), end.alias("end")))

    lengths = F.transform(turns, lambda turn: F.length(_render_turn(turn, template)))
    return F.array_compact(F.zip_with(turns, prefix_sums(lengths), build_span))
