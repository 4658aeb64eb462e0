"""Statistical randomness tests for short strings, implemented in Spark SQL.

A generated key is sampled uniformly from the alphabet of its encoding; words, paths and identifiers
are not. After inferring a string's encoding and mapping each character to its alphabet index, three
tests check for structure: a chi-squared uniformity test, a runs test around the alphabet's
midpoint, and a lag-1 serial correlation test.
"""

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.llm.expressions import bind

# Alphabets, smallest first. Each has an even size. base64 also accepts `-` and `_` for `+` and `/`.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
}

# The chi-squared test groups adjacent symbols into bins to reach this expected count per bin.
_MIN_EXPECTED_PER_BIN = 5


def detect_alphabet(string: Column) -> Column:
    """Return the smallest alphabet that contains every character of the string.

    Alphabets smaller than base62 require at least one digit, as ordinary words would otherwise
    match them.
    """
    *small_alphabets, base62, base64 = ENCODINGS.values()
    matches = [
        F.when(string.rlike(rf"^(?=.*\d)[{re.escape(a)}]+$"), F.lit(a))
        for a in small_alphabets
    ]
    fallback = F.when(string.rlike("[^A-Za-z0-9]"), F.lit(base64)).otherwise(
        F.lit(base62)
    )
    return F.coalesce(*matches, fallback)


def max_entropy_bits(string: Column) -> Column:
    """Return the entropy in bits of a uniformly random string of the same length and alphabet."""
    return F.length(string) * F.log2(F.length(detect_alphabet(string)))


def structure_score(string: Column) -> Column:
    """Return a z-score of the evidence against randomness. Requires at least 10 characters."""

    def compute_score(alphabet: Column) -> Column:
        characters = F.split(F.translate(string, "-_", "+/"), "")
        indices = F.transform(characters, lambda c: F.position(c, alphabet) - 1)
        return bind(indices, lambda values: _combined_score(values, F.length(alphabet)))

    return bind(detect_alphabet(string), compute_score)


def _combined_score(values: Column, n_symbols: Column) -> Column:
    """Sum the tests as independent chi-squared terms and apply the Wilson-Hilferty transform."""
    n_bins = F.least(F.floor(F.size(values) / _MIN_EXPECTED_PER_BIN), n_symbols)
    degrees_of_freedom = n_bins + 1

    # The runs and serial correlation scores are negatively correlated. To avoid double counting,
    # use only the residual serial correlation that the runs score does not explain.
    rho = 0.75 * n_symbols**2 / (n_symbols**2 - 1)

    def sum_sequence_terms(runs_z: Column) -> Column:
        return runs_z**2 + (
            _serial_correlation_score(values, n_symbols) + rho * runs_z
        ) ** 2 / (1 - rho**2)

    chi_squared = _uniformity_chi_squared(values, n_symbols, n_bins) + bind(
        _runs_score(values, n_symbols), sum_sequence_terms
    )
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(chi_squared / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)


def _uniformity_chi_squared(
    values: Column, n_symbols: Column, n_bins: Column
) -> Column:
    """Compute Pearson's chi-squared statistic over `n_bins` contiguous ranges of the alphabet."""

    def add_bin_term(acc: Column, bin_index: Column) -> Column:
        start, end = (
            F.floor(edge * n_symbols / n_bins) for edge in (bin_index, bin_index + 1)
        )

        def compute_term(bounds: Column) -> Column:
            observed = F.size(
                F.filter(values, lambda value: value.between(bounds[0], bounds[1] - 1))
            )
            expected = F.size(values) * (bounds[1] - bounds[0]) / n_symbols
            return (observed - expected) ** 2 / expected

        return acc + bind(F.array(start, end), compute_term)

    return F.aggregate(F.sequence(F.lit(0), n_bins - 1), F.lit(0.0), add_bin_term)


def _runs_score(values: Column, n_symbols: Column) -> Column:
    """Compute the z-score of the runs test around the alphabet's midpoint.

    In a random string, adjacent characters fall in different halves with probability 0.5.
    """
    return -_lag_one_score(
        F.transform(values, lambda value: F.signum(2 * value + 1 - n_symbols))
    )


def _serial_correlation_score(values: Column, n_symbols: Column) -> Column:
    mean = (n_symbols - 1) / 2
    stddev = F.sqrt((n_symbols**2 - 1) / 12)
    return _lag_one_score(F.transform(values, lambda value: (value - mean) / stddev))


def _lag_one_score(standardised: Column) -> Column:
    """Sum the products of adjacent values and scale the result to unit variance."""

    def compute_scaled_sum(values: Column) -> Column:
        n_pairs = F.size(values) - 1
        indices = F.sequence(F.lit(1), n_pairs)
        product_sum = F.aggregate(
            indices, F.lit(0.0), lambda acc, i: acc + values[i - 1] * values[i]
        )
        return product_sum / F.sqrt(n_pairs)

    return bind(standardised, compute_scaled_sum)
