"""Detect and redact credentials using Spark SQL.

Three regex patterns match known secret formats. Any other long sequence of key characters is a
candidate, and is treated as a secret unless the tests in `randomness` reject the null hypothesis
that it is random. Rejections are controlled by a corpus-wide Benjamini-Hochberg procedure, so the
expected fraction of truly random keys among rejected candidates is at most `false_discovery_rate`.
The procedure runs separately for each length class, because statistical power and the proportion
of ordinary words vary widely with length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.distributions import NORMAL_DF, with_p_value
from metricloom.llm.expressions import bind, evaluate_once, prefix_sums, text_or_empty
from metricloom.llm.randomness import max_entropy_bits, structure_score

# Tie-break order for spans with the same start offset. All but `random` are pattern-based.
KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_ASSIGNED = f"(?=[pstaPSTA]){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)"
_ACCESS_KEY = "(AKIA[A-Z0-9]{16,})"
_HEX = "([0-9a-f]{24,})"
_CANDIDATE = "(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,})"

_MIN_ASSIGNED_LENGTH = 6
_MIN_KEY_BITS = 80

# Inclusive lower bound of each candidate length class after the first.
_LENGTH_CLASSES = (24, 28, 32, 40, 48, 64, 128)

# Scores are clamped to [0, 6] and floored into bins of width 0.02 to keep the histogram small.
_BINS_PER_UNIT = 50
_MAX_SCORE_BIN = 300


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.01,
    *,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add or replace a `secrets` column of (`start`, `end`, `kind`) spans, sorted by start.

    Offsets are zero-based, measured in code points and end-exclusive. For an assignment, the span
    covers only the value; with `whole_assignments`, it starts at the name, such as `password`.
    Spans of the same kind never overlap. Spans of different kinds may overlap, but a `random` span
    is dropped if it exactly duplicates a secret matched by a pattern.

    Null or empty text yields no secrets, and long texts are not truncated. All rows and other
    columns are preserved. The text is scanned twice and never shuffled.
    """
    thresholds = compute_rejection_thresholds(docs, false_discovery_rate)
    secrets = _detect_secrets(text_or_empty("text"), thresholds, whole_assignments)
    return docs.withColumn("secrets", evaluate_once(secrets))


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, preserving all rows.

    Overlapping secrets share one placeholder. Null text and text without secrets are unchanged.
    """
    spans = _detect_secrets(
        text_or_empty("text"), compute_rejection_thresholds(docs, false_discovery_rate)
    )

    def redact(secrets: Column) -> Column:
        redacted = _replace_spans(F.col("text"), secrets, placeholder)
        return F.when(F.size(secrets) > 0, redacted).otherwise(F.col("text"))

    return docs.withColumn("text", bind(spans, redact))


def compute_rejection_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> list[int]:
    """Return the lowest score bin that is rejected as non-random for each length class."""
    if not 0 < false_discovery_rate < 0.5:
        raise ValueError(
            f"the rate must lie between 0 and 0.5, not {false_discovery_rate}"
        )
    candidates = F.regexp_extract_all(text_or_empty("text"), F.lit(_CANDIDATE))
    candidate = F.col("candidate")
    score_bin = F.col("step")
    histogram_df = (
        docs.select(F.explode(candidates).alias("candidate"))
        .filter(max_entropy_bits(candidate) >= _MIN_KEY_BITS)
        .select(
            _length_class(candidate).alias("class"), _score_bin(candidate).alias("step")
        )
        .groupBy("class", "step")
        .count()
    )
    class_window = Window.partitionBy("class")
    rank = F.sum("count").over(class_window.orderBy(score_bin.desc()))
    critical_value = false_discovery_rate * rank / F.sum("count").over(class_window)
    thresholds = dict(
        with_p_value(histogram_df, score_bin / _BINS_PER_UNIT, F.lit(NORMAL_DF))
        .withColumn("level", critical_value)
        .filter(F.col("p_value") / 2 <= F.col("level"))
        .groupBy("class")
        .agg(F.min(score_bin))
        .collect()
    )
    return [
        thresholds.get(class_id, _MAX_SCORE_BIN)
        for class_id in range(len(_LENGTH_CLASSES) + 1)
    ]


def _length_class(candidate: Column) -> Column:
    return sum(
        (F.length(candidate) >= length).cast("int") for length in _LENGTH_CLASSES
    )


def _score_bin(candidate: Column) -> Column:
    bin_index = F.floor(structure_score(candidate) * _BINS_PER_UNIT)
    return F.greatest(F.lit(0), F.least(bin_index, F.lit(_MAX_SCORE_BIN)))


def _detect_secrets(
    text: Column, thresholds: list[int], whole_assignments: bool = False
) -> Column:
    def is_random_key(candidate: Column) -> Column:
        threshold = F.lit(thresholds)[_length_class(candidate)]
        return (max_entropy_bits(candidate) >= _MIN_KEY_BITS) & (
            _score_bin(candidate) < threshold
        )

    def append_random_spans(known_spans: Column) -> Column:
        candidates = _find_match_spans(text, _CANDIDATE, is_random_key)
        random_spans = F.array_except(
            candidates["value"], F.flatten(known_spans)["value"]
        )
        reported_spans = F.transform(
            known_spans, lambda spans: spans["match" if whole_assignments else "value"]
        )
        return F.array_append(reported_spans, random_spans)

    def tag_with_kind(spans: Column, kind_index: Column) -> Column:
        return F.transform(
            spans, lambda span: F.array(_span_start(span), kind_index, _span_end(span))
        )

    def to_struct(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span[1].cast("int")]
        return F.struct(
            span[0].alias("start"), span[2].alias("end"), kind.alias("kind")
        )

    spans_by_pattern = F.array(
        _find_match_spans(
            text, _ASSIGNED, lambda value: F.length(value) >= _MIN_ASSIGNED_LENGTH
        ),
        _find_match_spans(text, _ACCESS_KEY),
        _find_match_spans(text, _HEX),
    )
    spans = F.flatten(
        F.transform(bind(spans_by_pattern, append_random_spans), tag_with_kind)
    )
    return F.transform(F.sort_array(spans), to_struct)


def _find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Return the spans of each regex `match` and its `value`, packed as start * 2^32 + end.

    The value is capture group 1, which must end the match. Spark does not expose match offsets, so
    they are computed from the cumulative lengths of the matches and the gaps before them.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(F.zip_with(matches, prefix_sums(lengths), build_spans))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    def build_spans(match: Column, end: Column) -> Column:
        def pack_span(suffix: Column) -> Column:
            return F.shiftleft((end - F.length(suffix)).cast("long"), 32) + end

        def build_struct(value: Column) -> Column:
            span_pair = F.struct(
                pack_span(match).alias("match"), pack_span(value).alias("value")
            )
            return F.when(predicate(value), span_pair) if predicate else span_pair

        return bind(F.regexp_extract(match, pattern, 1), build_struct)

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _span_start(span: Column) -> Column:
    return F.shiftright(span, 32)


def _span_end(span: Column) -> Column:
    return span % (1 << 32)


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace `spans`, which must be sorted by start, with `placeholder`, merging overlaps.

    With starts and ends sorted independently, unredacted text lies between an end and the next
    start.
    """
    starts = F.array_append(spans["start"], F.length(text).cast("long"))
    ends = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))

    def join_gaps(characters: Column) -> Column:
        def extract_gap(end: Column, start: Column) -> Column:
            gap_chars = F.slice(
                characters, (end + 1).cast("int"), (start - end).cast("int")
            )
            return F.when(end <= start, F.array_join(gap_chars, ""))

        return F.array_join(F.zip_with(ends, starts, extract_gap), placeholder)

    return bind(F.split(text, ""), join_gaps)
