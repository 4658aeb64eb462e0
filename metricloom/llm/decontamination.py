"""Detect benchmark contamination in training documents with spaced seeds, allowing substitutions.

A seed is a hash of the words selected by a fixed mask, so it is unaffected by changes to the words
the mask skips. Document seeds are joined to benchmark seeds, and each candidate match is verified
by comparing the surrounding words. The masks guarantee that every overlap within the substitution
limit matches at least one seed. Everything runs in Spark SQL.

A *passage* is a benchmark seed together with its context. Passages are deduplicated before the
join, so an instruction prefix shared by thousands of items is verified only once.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.expressions import text_or_empty
from metricloom.llm.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    document_key,
    broadcast_or_salted_join,
    salted_join,
)
from metricloom.sources.storage import materialize

# Words are lowercased and stripped of surrounding punctuation before comparison.
_WORD = r"[\p{L}\p{M}\p{N}]+"

# The Bloom filter has at most 2^22 64-bit cells. At 20 million seeds, the false positive rate is
# 1 in 70.
_FILTER_CELL_BITS = 22


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` consecutive item words with up to `substitutions` mismatches.

    In a mask, 1 marks a hashed word and 0 marks an ignored word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110011", "11010111")

    def __post_init__(self):
        if any(
            len(mask) != self.span or set(mask) - {"0"} != {"1"} for mask in self.masks
        ):
            raise ValueError("masks must be strings of 0 and 1 of one length")
        seeds = [
            {shift + pos for pos in positions}
            for positions in self.hashed_places
            for shift in range(self.margin + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if all(seed.intersection(mismatches) for seed in seeds):
                raise ValueError(
                    f"no mask finds an overlap whose words {mismatches} differ"
                )

    @property
    def hashed_places(self) -> list[list[int]]:
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """Maximum number of words in a window on either side of a seed."""
        return self.window - self.span


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Find every window shared by a document and a benchmark item `(item_id, text)`.

    Returns `document` (a struct of `doc_id` and `text_hash`), `item_id`, the zero-based start
    positions `doc_word` and `item_word`, `n_words` and `n_substituted`.

    Items shorter than a window must match exactly and in full. Items and documents whose text is
    null or shorter than a mask never match. Duplicate rows count once. Other columns are ignored.

    This lists every item containing a matched passage and is intended for auditing a subset of
    documents. For a full corpus, use `flag_contaminated` or `drop_contaminated`, which do not list
    the items.

    Up to `max_broadcast_seeds`, the benchmark is broadcast and only overlaps are shuffled. Above
    that, document seeds are prefiltered with a broadcast Bloom filter and then shuffle-joined,
    with hot keys salted. Both strategies return the same result.
    """
    item_seeds = _build_benchmark_seeds(benchmark, rule)
    matches = _find_matching_windows(docs, item_seeds, rule, max_broadcast_seeds)
    passage_items = item_seeds.select("passage", "item_id", "item_at")
    item_word = (F.col("item_at") - F.col("lead")).alias("item_word")
    return (
        broadcast_or_salted_join(
            matches,
            passage_items,
            "passage",
            salt_by="document",
            max_rows=max_broadcast_seeds,
        )
        .select(
            "document", "item_id", "doc_word", item_word, "n_words", "n_substituted"
        )
        .distinct()
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_windows` and `first_item` for each input row.

    `n_windows` is the number of word positions at which an overlap starts, and `first_item` is the
    smallest non-null matching `item_id`, if any. Rows with null or duplicate ids are evaluated on
    their own text. See `find_overlaps` for the matching rules.
    """
    match_stats = (
        _find_matching_windows(docs, _build_benchmark_seeds(benchmark, rule), rule)
        .groupBy("document")
        .agg(
            F.count_distinct("doc_word").alias("n_windows"),
            F.min("item").alias("first_item"),
        )
    )
    return (
        docs.select(document_key(docs).alias("document"))
        .join(broadcast_if_small(match_stats), "document", "left")
        .fillna(0, ["n_windows"])
        .withColumn("contaminated", F.col("n_windows") > 0)
        .select("document.doc_id", "contaminated", "n_windows", "first_item")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose text overlaps the benchmark, preserving all columns."""
    matches = _find_matching_windows(
        docs, _build_benchmark_seeds(benchmark, rule), rule
    )
    matched_keys = broadcast_if_small(matches.select("document").distinct())
    return docs.join(
        matched_keys, document_key(docs) == matched_keys["document"], "left_anti"
    )


def _build_benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per item seed, with a `passage` id that is independent of the item."""
    return (
        _extract_seeds(
            benchmark.select("item_id", "text").distinct(), F.col("item_id"), rule
        )
        .toDF("item_id", "seed", "item_at", "item_before", "item_context")
        .withColumn("passage", F.xxhash64("seed", "item_before", "item_context"))
    )


def _find_matching_windows(
    docs: DataFrame,
    item_seeds: DataFrame,
    rule: OverlapRule,
    max_broadcast_seeds: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Find windows shared by a `document` and a `passage`, with the passage's smallest `item`."""
    by_passage = item_seeds.groupBy("passage", "seed", "item_before", "item_context")
    passages = materialize(by_passage.agg(F.min("item_id").alias("item")))
    seeds = _extract_seeds(docs, document_key(docs), rule).withColumnRenamed(
        "key", "document"
    )
    if passages.count() <= max_broadcast_seeds:
        hits = seeds.join(F.broadcast(passages), "seed")
    else:
        hits = salted_join(
            _apply_bloom_filter(seeds, passages), passages, "seed", salt_by="document"
        )
    return hits.select("document", "passage", "item", F.inline(_verified_windows(rule)))


def _extract_seeds(df: DataFrame, key: Column, rule: OverlapRule) -> DataFrame:
    """Return one row per word position and mask, with the `seed`, its start `at` and `context`.

    `context` holds the surrounding words, and `before` is how many of them precede the seed. Words
    are replaced by 64-bit hashes, so row size does not depend on the text.
    """
    words, start = F.col("words"), F.col("at")
    tokens = F.regexp_extract_all(F.lower(text_or_empty("text")), F.lit(_WORD), 0)
    seeds = [
        F.xxhash64(F.lit(mask_index), *(words[start + pos] for pos in positions))
        for mask_index, positions in enumerate(rule.hashed_places)
    ]
    starts = F.when(
        F.size(words) >= rule.span, F.sequence(F.lit(0), F.size(words) - rule.span)
    )
    before = F.least(start, F.lit(rule.margin))
    context = F.slice(words, start - before + 1, before + rule.window)
    return (
        df.select(
            key.alias("key"),
            F.transform(tokens, lambda w: F.xxhash64(w)).alias("words"),
        )
        .withColumn("at", F.explode(starts))
        .withColumn("seed", F.explode(F.array(*seeds)))
        .select("key", "seed", "at", before.alias("before"), context.alias("context"))
    )


def _apply_bloom_filter(seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """Filter `seeds` to those present in `passages`, allowing a few false positives.

    Uses a blocked Bloom filter in which each seed sets three bits in a single cell.
    """
    seed, bits = F.col("seed"), F.col("bits")
    cell = F.shiftrightunsigned(seed, 64 - _FILTER_CELL_BITS)
    bit_positions = (
        F.shiftright(seed, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    one = F.lit(1).cast("long")
    first, second, third = (
        F.call_function("shiftleft", one, pos) for pos in bit_positions
    )
    bitmask = first.bitwiseOR(second).bitwiseOR(third)
    cells = passages.groupBy(cell.alias("cell")).agg(F.bit_or(bitmask).alias("bits"))
    might_contain = (cell == F.col("cell")) & (bits.bitwiseAND(bitmask) == bitmask)
    return seeds.join(F.broadcast(cells), might_contain, "left_semi")


def _verified_windows(rule: OverlapRule) -> Column:
    """Return the windows around a seed hit that fit both texts and meet the substitution limit.

    A window starts `lead` words before the hit. A context is shorter than a window only when it
    covers the entire text.
    """
    before = F.col("before")
    item_before = F.col("item_before")
    length = F.least(F.size("item_context"), F.lit(rule.window))
    max_mismatches = F.when(length == rule.window, rule.substitutions).otherwise(0)

    def is_in_bounds(lead: Column) -> Column:
        remaining = F.least(
            F.size("context") - before, F.size("item_context") - item_before
        )
        return length - lead <= remaining

    def build_window(lead: Column) -> Column:
        doc_words = F.slice("context", before - lead + 1, length)
        item_words = F.slice("item_context", item_before - lead + 1, length)
        mismatches = F.filter(
            F.zip_with(doc_words, item_words, lambda a, b: a != b), lambda d: d
        )
        return F.struct(
            lead.alias("lead"),
            (F.col("at") - lead).alias("doc_word"),
            length.alias("n_words"),
            F.size(mismatches).alias("n_substituted"),
        )

    leads = F.filter(F.sequence(F.lit(0), F.least(before, item_before)), is_in_bounds)
    return F.filter(
        F.transform(leads, build_window), lambda w: w["n_substituted"] <= max_mismatches
    )
