"""Line-level text cleaning and document-level quality filtering.

Each line is checked independently against navigation, boilerplate and punctuation rules, and
failing lines are removed. A document is rejected if cleaning removes too much of its text, or if
the original text is too short or too repetitive. No shuffle is required.
"""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.batches import configure_arrow_batch_size
from metricloom.llm.expressions import SPACES, bind, evaluate_once, text_or_empty, total

_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 8

# Navigation markers: menu entry separators and standalone link texts.
_MENU_SEPARATOR = r"\x20[|>»›·•/]\x20"
_LINK_TEXTS = (
    "home",
    "menu",
    "search",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "back to top",
    "skip to content",
    "log in",
    "sign in",
    "sign up",
    "share",
)

# Phrases commonly found in site notices and footers.
_BOILERPLATE = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

# Sentence terminators (including a trailing colon), and punctuation that is rare in prose.
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]|:\s*$"""
_NOISE = r"[#*$%&|<>^~=_{}\\]+|[!?]{2,}"


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level quality thresholds.

    A line is a menu if its entries average at most `menu_entry_words` words. It is boilerplate if
    it contains a `boilerplate` phrase and has at most `boilerplate_chars` characters. It fails the
    punctuation rule if it has no sentence terminator, or if it has multiple noise matches and more
    than `max_noise_per_word` of them per word.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_percent: int = 40
    menu_entry_words: int = 3
    boilerplate: tuple[str, ...] = _BOILERPLATE
    boilerplate_chars: int = 200
    max_noise_per_word: float = 0.25


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return `doc_id`, original text statistics, quality flags and `clean_text` for each row.

    - `n_words`, `word_chars`: the number of words and their total length in code points
    - `n_symbols`: occurrences of the characters `#*$%&|<>`
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text
    - `base_failed`: the text has too few words or too many repeated words
    - `kept`: `base_failed` is false and cleaning removed at most `max_lost_percent` of the text
    - `n_navigation_lines`, `n_boilerplate_lines`, `n_punctuation_lines`: removed lines, counted
      under the first rule they fail
    - `lost_chars`: the total length of the removed lines in code points

    Null text is treated as empty and fails the minimum word count. Blank lines are preserved, and
    long texts are not truncated. Duplicate rows and null ids pass through; other columns are
    ignored.
    """
    return _assess(docs, F.col("doc_id"), rules).withColumnRenamed("row", "doc_id")


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass `assess_quality`, with `text` cleaned and other columns intact."""
    passed_df = _assess(docs, F.struct("*"), rules).filter("kept")
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    return passed_df.select(cleaned_row.alias("row")).select("row.*")


def first_failed_line_rule(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return the first failed rule (`navigation`, `boilerplate` or `punctuation`), or null."""
    n_words = F.regexp_count(line, F.lit(f"[^{SPACES}]+"))

    def is_menu(n_separators: Column) -> Column:
        return (n_separators > 1) & (
            n_words - n_separators <= rules.menu_entry_words * (n_separators + 1)
        )

    def is_noisy(noise_count: Column) -> Column:
        return (noise_count > 1) & (noise_count > rules.max_noise_per_word * n_words)

    is_link_line = line.rlike(
        rf"(?iU)^\W*+(?:{_build_phrase_pattern(_LINK_TEXTS)})\W*+$"
    )
    is_menu_line = bind(F.regexp_count(line, F.lit(_MENU_SEPARATOR)), is_menu)
    has_boilerplate = line.rlike(f"(?iu){_build_phrase_pattern(rules.boilerplate)}")
    is_noisy_line = bind(F.regexp_count(line, F.lit(_NOISE)), is_noisy)
    return (
        F.when(~line.rlike(f"[^{SPACES}]"), F.lit(None))
        .when(is_link_line | is_menu_line, "navigation")
        .when(
            (F.length(line) <= rules.boilerplate_chars) & has_boilerplate, "boilerplate"
        )
        .when(~line.rlike(_SENTENCE_END) | is_noisy_line, "punctuation")
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"


def _assess(docs: DataFrame, row: Column, rules: QualityRules) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    text = text_or_empty("text")
    n_words = F.col("counts.n_words")
    lost_chars = F.col("lines.lost_chars")
    is_repetitive = (
        100 * F.col("counts.n_repeat_words") > rules.max_repeat_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | is_repetitive
    total_chars = lost_chars + F.length("lines.clean_text")
    passes_quality = ~base_failed & (
        100 * lost_chars <= rules.max_lost_percent * total_chars
    )
    statistics_udf = F.arrow_udf(
        _word_statistics, ", ".join(f"{name} long" for name in _STATISTICS)
    )
    return docs.select(
        row.alias("row"),
        statistics_udf(text).alias("counts"),
        evaluate_once(_clean_lines(text, rules)).alias("lines"),
    ).select(
        "row",
        "counts.*",
        base_failed.alias("base_failed"),
        passes_quality.alias("kept"),
        "lines.*",
    )


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"), first_failed_line_rule(line, rules).alias("fault")
        )

    def summarise_lines(lines: Column) -> Column:
        def count_failures(rule_name: str) -> Column:
            failed_lines = F.filter(lines, lambda line: line["fault"] == rule_name)
            return F.size(failed_lines).cast("long").alias(f"n_{rule_name}_lines")

        valid_lines = F.filter(lines, lambda line: line["fault"].isNull())
        removed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())
        return F.struct(
            *map(count_failures, ("navigation", "boilerplate", "punctuation")),
            total(
                F.transform(removed_lines, lambda line: F.length(line["text"]))
            ).alias("lost_chars"),
            F.array_join(valid_lines["text"], "\n").alias("clean_text"),
        )

    return bind(F.transform(F.split(text, "\n"), classify_line), summarise_lines)


def _word_statistics(texts: pa.Array) -> pa.Array:
    rows = [_count_text(text.as_py()) for text in texts.cast(pa.large_binary())]
    columns = np.array(rows, np.int64).reshape(-1, len(_STATISTICS)).T
    return pa.StructArray.from_arrays(list(columns), _STATISTICS)


def _count_text(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(words[offset:] for offset in range(_REPEAT_WINDOW)), strict=False)
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW)))
